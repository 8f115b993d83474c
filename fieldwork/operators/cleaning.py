"""From raw export rows to the repaired export and the typed status batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import backfill_id, completion_date, normalize_panel_id, parse_completion_ts
from fieldwork.operators.ordering import number_rows

# Column order of a repaired export row.
REPAIRED_COLUMNS = (
    "path",
    "feed",
    "row_no",
    "sheet_row_no",
    "record",
    "uuid",
    "date",
    "id_temp",
    "ID",
    "status",
    "EndPartCode",
    "SampleSource",
    "PPRespID",
    "IsTest",
    "markers",
)

# Column order of a repaired export workbook, as the repair job writes it.
REPAIRED_EXPORT_ORDER = (
    "record",
    "uuid",
    "date",
    "id_temp",
    "ID",
    "status",
    "EndPartCode",
    "SampleSource",
    "PPRespID",
    "IsTest",
    "markers",
)

# Column order of the status batch the ledger update applies.
BATCH_COLUMNS = (
    "seq",
    "respondent_id",
    "panel_id",
    "sample_source",
    "status",
    "part_code",
    "completed_at",
    "completed_on",
)

# What the status batch needs of a repaired row: its place and the columns that are typed.
NUMBERED_COLUMNS = (
    "path",
    "row_no",
    "sheet_row_no",
    "id_temp",
    "PPRespID",
    "SampleSource",
    "status",
    "EndPartCode",
    "date",
)


def null_key_salts(df: DataFrame) -> int:
    """Salts for a NULL join key: at least the session's shuffle partitions.

    The hot side then spreads over as many tasks as the shuffle has; the
    copied side is the sheet's few NULL-ID rows.
    """
    try:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        partitions = 0
    return max(settings.NULL_KEY_SALT, partitions)


def enrich_with_sample(
    export: DataFrame, sample: DataFrame, salt_buckets: int | None = None, within: Sequence[str] = ("feed",)
) -> DataFrame:
    """Join export rows to the sample-sheet rows of the same feed (the columns ``within``) on ``ID``.

    Matching is exact and NULL matches NULL; unmatched rows vanish and each
    matching sheet row yields one row. Rows without an ID can be a large share
    of an export (one hot key), so the join key carries a salt: an export row
    without ID takes one of ``salt_buckets`` salts and the sheet's NULL-ID rows
    are copied once per salt. Rows with an ID keep salt 0. It stays one
    equi-join, so the export side is scanned once.
    """
    if salt_buckets is None:
        salt_buckets = null_key_salts(export)
    no_id = F.col("ID").isNull()
    salt = F.when(no_id, F.pmod(F.xxhash64("path", "row_no"), F.lit(salt_buckets))).otherwise(F.lit(0).cast("long"))
    left = export.withColumns(
        {"_no_id": no_id, "_id_key": F.coalesce(F.col("ID"), F.lit("")), "_salt": salt}
    )
    every_salt = F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))
    sheet = sample.select(
        *within,
        F.col("ID").isNull().alias("_no_id"),
        F.coalesce(F.col("ID"), F.lit("")).alias("_id_key"),
        F.explode(F.when(F.col("ID").isNull(), every_salt).otherwise(F.array(F.lit(0).cast("long")))).alias("_salt"),
        F.col("row_no").alias("sheet_row_no"),
        "SampleSource",
        "PPRespID",
        "IsTest",
    )
    return left.join(sheet, [*within, "_no_id", "_id_key", "_salt"]).drop("_no_id", "_id_key", "_salt")


def repair_exports(
    rows: DataFrame, sample: DataFrame, within: Sequence[str] = ("feed",), extra: Sequence[str] = ()
) -> DataFrame:
    """Backfill ``id_temp`` from ``ID`` and enrich rows from the sample sheet.

    ``rows`` are export rows carrying ``path`` and ``feed``. The join key is
    ``ID``, not the backfilled ``id_temp``, among rows that agree on
    ``within``. ``extra`` names further columns of ``rows`` to keep.
    """
    backfilled = rows.withColumn("id_temp", backfill_id("id_temp", "ID"))
    return enrich_with_sample(backfilled, sample, within=within).select(*REPAIRED_COLUMNS, *extra)


def unmatched_rows(rows: DataFrame, sample: DataFrame) -> DataFrame:
    """Export rows the sample join drops: no sheet row of their feed has their ID."""
    sheet_ids = sample.select("feed", F.col("ID").alias("_sheet_id")).distinct()
    backfilled = rows.withColumn("id_temp", backfill_id("id_temp", "ID"))
    return backfilled.join(
        sheet_ids,
        (backfilled["feed"] == sheet_ids["feed"]) & backfilled["ID"].eqNullSafe(sheet_ids["_sheet_id"]),
        "left_anti",
    )


def flag_invited(repaired: DataFrame, invite_list: DataFrame, wave: str) -> DataFrame:
    """Add ``_invited``: the row's ``id_temp`` is on the wave's invitation list.

    A left join to the distinct invited IDs, so a repeated invitation does not
    multiply rows and both feeds stay in one scan.
    """
    invited = (
        invite_list.where(F.col("wave") == wave)
        .select(F.col("respondent_id").alias("_invited_id"))
        .distinct()
        .withColumn("_invited", F.lit(True))
    )
    joined = repaired.join(invited, F.col("id_temp") == F.col("_invited_id"), "left").drop("_invited_id")
    return joined.withColumn("_invited", F.coalesce(F.col("_invited"), F.lit(False)))


def split_by_invitation(repaired: DataFrame, invite_list: DataFrame, wave: str) -> tuple[DataFrame, DataFrame]:
    """Rows the update keeps and online rows it drops for lack of an invitation.

    Online rows must be invited to ``wave``; offline rows only need an ID.
    """
    flagged = flag_invited(repaired, invite_list, wave)
    online = F.col("feed") == "online"
    keep = (online & F.col("_invited")) | ((F.col("feed") == "offline") & F.col("id_temp").isNotNull())
    kept = flagged.where(keep).drop("_invited")
    dropped = flagged.where(online & ~F.col("_invited")).drop("_invited")
    return kept, dropped


def union_feeds(kept: DataFrame, order: Sequence[str] = ("path", "row_no", "sheet_row_no")) -> DataFrame:
    """Stack the feeds, offline first, and number the rows from 0 as ``seq``."""
    ranked = kept.withColumn("_feed_rank", F.when(F.col("feed") == "offline", 0).otherwise(1))
    return number_rows(ranked, ["_feed_rank", *order]).drop("_feed_rank")


def type_batch(numbered: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed status-batch columns of numbered repaired rows (plus ``extra`` columns).

    A completion time that came as a time (``date_time``) is taken as it is.
    """
    completed_at = parse_completion_ts("date", "date_time" if "date_time" in numbered.columns else None)
    return numbered.select(
        "seq",
        F.col("id_temp").alias("respondent_id"),
        normalize_panel_id("PPRespID").alias("panel_id"),
        F.col("SampleSource").alias("sample_source"),
        "status",
        F.col("EndPartCode").alias("part_code"),
        completed_at.alias("completed_at"),
        completion_date(completed_at).alias("completed_on"),
        *extra,
    )


def prepare_status_batch(repaired: DataFrame, invite_list: DataFrame, wave: str = settings.CURRENT_WAVE) -> DataFrame:
    """Repaired export rows to the ordered, typed status batch.

    Keeps invited online rows and offline rows with an ID (the test flag
    filters nothing), numbers them offline first, then by path, row and sheet
    row, and types the batch columns.
    """
    kept, _ = split_by_invitation(repaired, invite_list, wave)
    times = [c for c in ("date_time",) if c in kept.columns]
    return type_batch(union_feeds(kept.select("feed", *NUMBERED_COLUMNS, *times)))
