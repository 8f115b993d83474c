"""The per-wave status ledger and its upsert.

The update job applies batch rows one after another: a row is skipped when it
would not change the stored state, otherwise it rewrites the respondent's
status, part code and completion time. The set-based equivalent:

1. line up each respondent's stored row (``seq = -1``) and batch rows by seq;
2. mark a row skipped by comparing it with the previous row (the first row is
   never skipped);
3. identity (panel ID, sample source) comes from the first row;
4. the mutable values come from the last row that was not skipped.

Steps 3 and 4 are ``min_by``/``max_by`` aggregates, which combine map-side,
and step 2 uses :func:`with_previous`, so a respondent ID shared by a large
share of rows never lands in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldwork import settings
from fieldwork.functions import clock_time, normalize_part_code
from fieldwork.operators.ordering import with_previous

LEDGER_COLUMNS = (
    "respondent_id",
    "panel_id",
    "sample_source",
    "status",
    "part_code",
    "completed_at",
    "completed_on",
    "updated_at",
    "wave",
)

MODES = ("refresh", "on_change")


def skip_test(mode: str) -> Column:
    """Whether a row leaves the state of the previous row alone.

    ``refresh`` is the update job's own test: same status (both set) and both
    part codes 1; every other row rewrites the respondent, even when nothing
    changed. ``on_change`` skips a row whose status and normalised part code
    both equal the previous row's, NULL equal to NULL.
    """
    if mode == "refresh":
        same = (
            F.col("status").isNotNull()
            & (F.col("status") == F.col("prev_status"))
            & (F.col("part_code") == 1)
            & (F.col("prev_part_code") == 1)
        )
    elif mode == "on_change":
        same = F.col("status").eqNullSafe(F.col("prev_status")) & normalize_part_code("part_code").eqNullSafe(
            normalize_part_code("prev_part_code")
        )
    else:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return F.col("has_previous") & F.coalesce(same, F.lit(False))


def stored_rows(ledger: DataFrame, wave: str) -> DataFrame:
    """Ledger rows of one wave."""
    return ledger.where(F.col("wave") == wave)


def new_respondents(batch: DataFrame, ledger: DataFrame, wave: str) -> DataFrame:
    """Batch rows whose respondent has no stored row in the wave."""
    known = stored_rows(ledger, wave).select("respondent_id")
    return batch.join(known, "respondent_id", "left_anti").select(*batch.columns)


def changed_respondents(batch: DataFrame, ledger: DataFrame, wave: str, mode: str = "refresh") -> DataFrame:
    """Batch rows of known respondents that fail the skip test of ``mode``.

    Each batch row is compared with the stored row, not with earlier batch
    rows. Returns the batch columns plus the stored status and part code.
    """
    stored = stored_rows(ledger, wave).select(
        "respondent_id",
        F.col("status").alias("stored_status"),
        F.col("part_code").alias("stored_part_code"),
    )
    if mode == "refresh":
        unchanged = (
            F.col("status").isNotNull()
            & (F.col("status") == F.col("stored_status"))
            & (F.col("part_code") == 1)
            & (F.col("stored_part_code") == 1)
        )
    elif mode == "on_change":
        unchanged = F.col("status").eqNullSafe(F.col("stored_status")) & normalize_part_code("part_code").eqNullSafe(
            normalize_part_code("stored_part_code")
        )
    else:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    kept = batch.join(stored, "respondent_id").where(~F.coalesce(unchanged, F.lit(False)))
    return kept.select(*batch.columns, "stored_status", "stored_part_code")


def _flag_skips(rows: DataFrame, mode: str, bucket_rows: int) -> DataFrame:
    lagged = with_previous(rows, ["respondent_id"], "seq", ["status", "part_code"], bucket_rows=bucket_rows)
    return lagged.withColumn("skipped", skip_test(mode))


def collapse_duplicates(
    batch: DataFrame, mode: str = "refresh", bucket_rows: int = settings.ORDER_BUCKET_ROWS
) -> DataFrame:
    """Net effect of each respondent's batch rows applied one after another."""
    flagged = _flag_skips(batch, mode, bucket_rows)
    values = F.struct("status", "part_code", "completed_at", "completed_on")
    folded = flagged.groupBy("respondent_id").agg(
        F.min("seq").alias("first_seq"),
        F.min_by(F.struct("panel_id", "sample_source"), F.col("seq")).alias("_first"),
        F.max_by(values, F.when(~F.col("skipped"), F.col("seq"))).alias("_last"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("skipped")).cast("long").alias("skipped"),
    )
    return folded.select(
        "respondent_id",
        "first_seq",
        F.col("_first.panel_id").alias("panel_id"),
        F.col("_first.sample_source").alias("sample_source"),
        F.col("_last.status").alias("status"),
        normalize_part_code("_last.part_code").alias("part_code"),
        F.col("_last.completed_at").alias("completed_at"),
        F.col("_last.completed_on").alias("completed_on"),
        "rows",
        "skipped",
    )


def fold_into_ledger(
    stored: DataFrame,
    batch: DataFrame,
    wave: str,
    run_time: Column,
    mode: str = "refresh",
    bucket_rows: int = settings.ORDER_BUCKET_ROWS,
) -> DataFrame:
    """Apply ordered ``batch`` rows to one wave's ``stored`` rows.

    ``batch`` needs a unique, ordered ``seq`` (>= 0; a long, or a struct of longs) and may carry its own
    ``run_time`` column, the write time of the row's run; otherwise
    ``run_time`` applies. Returns one ledger row per respondent of either side.
    """
    if "run_time" not in batch.columns:
        batch = batch.withColumn("run_time", run_time)
    mutable = ["status", "part_code", "completed_at", "completed_on"]
    kind = batch.schema["seq"].dataType
    first = F.lit(-1).cast("long")
    stored_side = stored.select(
        "respondent_id",
        (F.struct(*[first.alias(name) for name in kind.names]) if isinstance(kind, StructType) else first).alias("seq"),
        F.lit(True).alias("is_stored"),
        "panel_id",
        "sample_source",
        *mutable,
        F.col("updated_at").alias("run_time"),
    )
    batch_side = batch.select(
        "respondent_id",
        "seq",
        F.lit(False).alias("is_stored"),
        "panel_id",
        "sample_source",
        *mutable,
        F.col("run_time").cast("timestamp_ntz").alias("run_time"),
    )
    flagged = _flag_skips(stored_side.unionByName(batch_side), mode, bucket_rows)
    folded = flagged.groupBy("respondent_id").agg(
        F.min_by(F.struct("panel_id", "sample_source"), F.col("seq")).alias("_first"),
        F.max_by(F.struct("is_stored", *mutable, "run_time"), F.when(~F.col("skipped"), F.col("seq"))).alias(
            "_last"
        ),
    )
    last = F.col("_last")
    return folded.select(
        "respondent_id",
        F.col("_first.panel_id").alias("panel_id"),
        F.col("_first.sample_source").alias("sample_source"),
        last["status"].alias("status"),
        F.when(last["is_stored"], last["part_code"]).otherwise(normalize_part_code(last["part_code"])).alias(
            "part_code"
        ),
        last["completed_at"].alias("completed_at"),
        last["completed_on"].alias("completed_on"),
        last["run_time"].alias("updated_at"),
        F.lit(wave).alias("wave"),
    )


def row_fates(stored: DataFrame, batch: DataFrame, mode: str = "refresh", bucket_rows: int = settings.ORDER_BUCKET_ROWS) -> DataFrame:
    """``seq`` and ``fate`` of every batch row: skipped, overwritten by a later row, or applied."""
    columns = ["respondent_id", "seq", "status", "part_code"]
    rows = stored.withColumn("seq", F.lit(-1).cast("long")).select(columns).unionByName(batch.select(columns))
    flagged = _flag_skips(rows, mode, bucket_rows)
    last = flagged.where(~F.col("skipped")).groupBy("respondent_id").agg(F.max("seq").alias("_last"))
    fate = F.when(F.col("skipped"), "skipped").when(F.col("seq") < F.col("_last"), "overwritten").otherwise("applied")
    return flagged.where("seq >= 0").join(last, "respondent_id").select("seq", fate.alias("fate"))


def differences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Respondents whose ``stored`` and ``expected`` ledger rows disagree, and in which columns; update times aside."""
    columns = sorted({*LEDGER_COLUMNS} - {"respondent_id", "updated_at", "wave"})
    sides = [df.select("respondent_id", F.struct(*columns).alias(name)) for df, name in ((stored, "_stored"), (expected, "_expected"))]
    both = sides[0].join(sides[1], "respondent_id", "full")
    differ = F.array(*[F.when(~F.col("_stored")[c].eqNullSafe(F.col("_expected")[c]), c) for c in columns])
    one_sided = F.col("_stored").isNull() | F.col("_expected").isNull()
    finding = F.when(F.col("_stored").isNull(), "missing").when(F.col("_expected").isNull(), "unexplained").otherwise("different")
    found = both.select(
        "respondent_id",
        finding.alias("finding"),
        F.when(one_sided, F.array().cast("array<string>")).otherwise(F.filter(differ, lambda c: c.isNotNull())).alias("differing"),
        F.col("_stored.status").alias("stored_status"),
        F.col("_expected.status").alias("expected_status"),
    )
    return found.where((F.col("finding") != "different") | (F.size("differing") > 0))


def row_changes(
    stored: DataFrame | Sequence[DataFrame],
    batch: DataFrame,
    wave: str = settings.CURRENT_WAVE,
    run_ts: dt.datetime = settings.RUN_TS,
    mode: str = "refresh",
    bucket_rows: int = settings.ORDER_BUCKET_ROWS,
) -> DataFrame:
    """The ledger rows that :func:`upsert_status` inserts or rewrites, and nothing else.

    ``stored`` has at most one row per respondent of the wave; it may come in
    layers, of which the first with a respondent counts. ``change`` is
    ``insert`` or ``update``; the other columns are the whole row after the
    update. Only the batch's own rows are put in order: the stored row decides
    about a respondent's first batch row alone, so it is looked up afterwards,
    by one join on ``respondent_id`` that can use the ledger's buckets.
    """
    values = F.struct("status", "part_code", "completed_at", "completed_on")
    flagged = _flag_skips(batch, mode, bucket_rows)
    folded = flagged.groupBy("respondent_id").agg(
        F.min_by(F.struct("panel_id", "sample_source", values.alias("values")), F.col("seq")).alias("_first"),
        F.max_by(values, F.when(F.col("has_previous") & ~F.col("skipped"), F.col("seq"))).alias("_later"),
    )
    layers = [stored] if isinstance(stored, DataFrame) else stored
    joined, row = folded, F.struct("panel_id", "sample_source", "status", "part_code")
    for number, layer in enumerate(layers):
        joined = joined.join(layer.select("respondent_id", row.alias(f"_layer{number}")), "respondent_id", "left")
    joined = joined.withColumn("_stored", F.coalesce(*[f"_layer{number}" for number in range(len(layers))]))
    is_known, first = F.col("_stored").isNotNull(), F.col("_first.values")
    compared = joined.withColumns(
        {
            "has_previous": is_known,
            "status": first["status"],
            "part_code": first["part_code"],
            "prev_status": F.col("_stored.status"),
            "prev_part_code": F.col("_stored.part_code"),
        }
    )
    last = F.coalesce(F.col("_later"), F.when(~skip_test(mode), first))
    return compared.select(
        F.when(is_known, "update").otherwise("insert").alias("change"),
        "respondent_id",
        *[F.when(is_known, F.col("_stored")[c]).otherwise(F.col("_first")[c]).alias(c) for c in ("panel_id", "sample_source")],
        last.alias("_last"),
    ).where(F.col("_last").isNotNull()).select(
        "change",
        "respondent_id",
        "panel_id",
        "sample_source",
        F.col("_last.status").alias("status"),
        normalize_part_code("_last.part_code").alias("part_code"),
        F.col("_last.completed_at").alias("completed_at"),
        F.col("_last.completed_on").alias("completed_on"),
        clock_time(run_ts).alias("updated_at"),
        F.lit(wave).alias("wave"),
    )


def upsert_status(
    ledger: DataFrame,
    batch: DataFrame,
    wave: str = settings.CURRENT_WAVE,
    run_ts: dt.datetime = settings.RUN_TS,
    mode: str = "refresh",
    bucket_rows: int = settings.ORDER_BUCKET_ROWS,
) -> DataFrame:
    """The whole new ledger after applying ``batch`` to ``wave``.

    New respondents are inserted; known ones get status, part code,
    completion time and date and update time rewritten by their last row that
    was not skipped, never panel ID or sample source. Rows of other waves and
    of respondents absent from the batch pass unchanged; nothing is deleted.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    stored = stored_rows(ledger, wave)
    others = ledger.where(~F.col("wave").eqNullSafe(F.lit(wave)))
    folded = fold_into_ledger(
        stored, batch, wave, clock_time(run_ts), mode=mode, bucket_rows=bucket_rows
    )
    return others.select(*LEDGER_COLUMNS).unionByName(folded.select(*LEDGER_COLUMNS))
