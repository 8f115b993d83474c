"""The export history: every daily snapshot, not only the newest.

Each export workbook repeats every respondent seen so far, so the history is
the largest input. Jobs here aggregate it per file or per respondent first
(partial aggregation shrinks the shuffle) and join on small file-level tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import snapshot_status_counts
from fieldwork.operators import cleaning, files, ledger
from fieldwork.operators.ordering import with_previous
from fieldwork.session import run_folder, stored

RESPONDENT = ("folder", "feed", "record")


def progress(daily: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Status counts of each daily file; a header-only file gives zeros.

    Rows are counted per path before the join, so only one small row per
    file crosses the shuffle.
    """
    per_path = export_rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows"), *snapshot_status_counts())
    counts = ["rows", "completed", "disqualified", "over_quota", "part_one_only", "in_progress", "other"]
    joined = daily.select("folder", "feed", "name_date", "path").join(per_path, "path", "left")
    return joined.select(
        "folder", "feed", "name_date", "path", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def respondent_rows(daily: DataFrame, export_rows: DataFrame) -> DataFrame:
    """One row per daily file and respondent: the respondent's last row in that file.

    Also carries ``last_id_temp``, the file's last non-NULL ``id_temp`` of the
    respondent (by row), so later steps need no second pass over the rows.
    """
    rows = files.rows_of_files(daily, export_rows, extra=("folder", "name_date"))
    last = F.max_by(F.struct("status", "EndPartCode", "row_no"), F.col("row_no"))
    last_id = F.max_by("id_temp", F.when(F.col("id_temp").isNotNull(), F.col("row_no")))
    return rows.groupBy("folder", "feed", "name_date", "path", "record").agg(
        last.alias("_r"), last_id.alias("last_id_temp")
    ).select(
        "folder",
        "feed",
        "name_date",
        "path",
        "record",
        F.col("_r.status").alias("status"),
        F.col("_r.EndPartCode").alias("EndPartCode"),
        F.col("_r.row_no").alias("row_no"),
        "last_id_temp",
    )


def timeline_of(per_file: DataFrame) -> DataFrame:
    """Per respondent (folder, feed, record) from its per-file rows.

    First and last seen, first part-one and final-outcome dates, first
    completion, status and part code in the last file, and the last non-NULL
    ``id_temp`` by name date then row.
    """
    final = F.col("status").isin(settings.STATUS_DISQUALIFIED, settings.STATUS_OVER_QUOTA, settings.STATUS_COMPLETED)
    folded = per_file.groupBy(*RESPONDENT).agg(
        F.min("name_date").alias("first_seen"),
        F.max("name_date").alias("last_seen"),
        F.min(F.when(F.col("EndPartCode") == 1, F.col("name_date"))).alias("part_one_on"),
        F.min(F.when(final, F.col("name_date"))).alias("final_on"),
        F.min(F.when(F.col("status") == settings.STATUS_COMPLETED, F.col("name_date"))).alias("completed_on"),
        F.max_by(F.struct("status", "EndPartCode"), F.col("name_date")).alias("_last"),
        F.max_by("last_id_temp", F.when(F.col("last_id_temp").isNotNull(), F.col("name_date"))).alias("id_temp"),
    )
    return folded.select(
        *RESPONDENT,
        "first_seen",
        "last_seen",
        "part_one_on",
        "final_on",
        F.col("_last.status").alias("last_status"),
        F.col("_last.EndPartCode").alias("last_part_code"),
        "id_temp",
        "completed_on",
    )


def timeline(daily: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Per respondent (folder, feed, record): first and last seen, part one, final outcome."""
    return timeline_of(respondent_rows(daily, export_rows))


def transitions(daily: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Status changes of respondents between consecutive daily files of a folder and feed.

    Consecutive files come from a window over the file table (one row per
    day); respondent rows then meet their next file's rows in an equi-join on
    folder, feed, record and date.
    """
    nxt = Window.partitionBy("folder", "feed").orderBy("name_date")
    pairs = daily.select("folder", "feed", "name_date", F.lead("name_date").over(nxt).alias("next_date"))
    per_file = respondent_rows(daily, export_rows).select(*RESPONDENT, "name_date", "status")
    before = per_file.join(pairs.where(F.col("next_date").isNotNull()), ["folder", "feed", "name_date"]).select(
        *RESPONDENT, F.col("next_date"), F.col("status").alias("from_status")
    )
    after = per_file.select(*RESPONDENT, F.col("name_date").alias("next_date"), F.col("status").alias("to_status"))
    moved = before.join(after, [*RESPONDENT, "next_date"]).where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moved.groupBy("feed", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("folder", "record").alias("respondents"),
    )


def days_to_complete(timelines: DataFrame) -> DataFrame:
    """Per completed respondent: whole days from first seen to first completed."""
    return timelines.where(F.col("completed_on").isNotNull()).select(
        "feed", F.datediff("completed_on", "first_seen").cast("int").alias("days")
    )


def exact_lower_median(values: DataFrame, by: str, value: str) -> DataFrame:
    """Smallest value reached by at least half of a group's values, in ascending order.

    Works on the histogram of (group, value), so a group's values never
    gather in one task; the histogram has one row per distinct value.
    """
    hist = values.groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(by)
    ranked = hist.withColumns({"_cum": F.sum("_n").over(w), "_total": F.sum("_n").over(total)})
    return ranked.where(F.col("_cum") * 2 >= F.col("_total")).groupBy(by).agg(F.min(value).alias("median"))


def repair_history(export_files: DataFrame, export_rows: DataFrame, sample: DataFrame) -> DataFrame:
    """The repair (ID backfill and sample join) applied to every export file, with its ``name_date``."""
    rows = files.rows_of_files(files.export_catalogue(export_files), export_rows, extra=("name_date",))
    return cleaning.repair_exports(rows, sample, extra=("name_date",))


def _placed(daily: DataFrame, export_rows: DataFrame) -> DataFrame:
    """The daily files that have rows, with the ``_rows`` of each, those ``_before`` it in replay order, and its row numbers.

    One task sees a row per day, the others one day's files.
    """
    numbers = export_rows.groupBy("path").agg(F.count("*").alias("_rows"), F.min("row_no").alias("_first"), F.max("row_no").alias("_last"))
    sized = stored(daily.join(numbers, "path"), run_folder(daily.sparkSession, "placed") + "/files")
    earlier = Window.orderBy("name_date").rowsBetween(Window.unboundedPreceding, -1)
    days = sized.groupBy("name_date").agg(F.sum("_rows").alias("_day")).select("name_date", F.sum("_day").over(earlier).alias("_earlier"))
    feed_rank = F.when(F.col("feed") == "offline", 0).otherwise(1)
    same_day = Window.partitionBy("name_date").orderBy(feed_rank, "path").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce("_earlier", F.lit(0)) + F.coalesce(F.sum("_rows").over(same_day), F.lit(0))
    return sized.join(days, "name_date").withColumn("_before", before).drop("_earlier")


def _place() -> Column:
    """About how many rows precede a row in replay order, never fewer than precede its file, or more than precede the next.

    It follows from the row number, so no row is sorted or moved for it; where
    row numbers have gaps, rows may share a place.
    """
    share = F.col("_rows") / (F.col("_last") - F.col("_first") + 1)
    return F.col("_before") + F.least(F.floor((F.col("row_no") - F.col("_first")) * share), F.col("_rows") - 1)


def replay_batches(
    daily: DataFrame, export_rows: DataFrame, sample: DataFrame, invite_list: DataFrame, wave: str
) -> DataFrame:
    """Every day's status batch, in replay order, with that day's run time.

    Each day's batch is built as the update job builds it from that day's
    files; ``seq``, a row's place, number and sheet row, orders all batches
    together by (name date, batch order). They are written once, as later
    steps read them several times.
    """
    placed = ("name_date", "_before", "_rows", "_first", "_last")
    rows = files.rows_of_files(_placed(daily, export_rows), export_rows, extra=placed)
    repaired = cleaning.enrich_with_sample(
        rows.withColumns({"id_temp": F.coalesce("id_temp", "ID"), "place": _place()}).drop(*placed[1:]), sample
    )
    kept, _ = cleaning.split_by_invitation(repaired, invite_list, wave)
    numbered = stored(
        cleaning.type_batch(kept.withColumn("seq", F.struct("place", "row_no", "sheet_row_no")), extra=("name_date",)),
        run_folder(daily.sparkSession, "replay") + "/batches",
    )
    run_time = F.make_timestamp_ntz(
        F.year("name_date"),
        F.month("name_date"),
        F.dayofmonth("name_date"),
        F.lit(settings.REPLAY_RUN_TIME.hour),
        F.lit(settings.REPLAY_RUN_TIME.minute),
        F.lit(settings.REPLAY_RUN_TIME.second),
    )
    return numbered.withColumn("run_time", run_time)


def replay(
    stored: DataFrame,
    batches: DataFrame,
    wave: str = settings.CURRENT_WAVE,
    bucket_rows: int = settings.ORDER_BUCKET_ROWS,
) -> DataFrame:
    """The ledger after applying every day's batch in order, as one set-based fold.

    In refresh mode a day's first row is compared with the stored state, and
    that state has the status and part-code-1 flag of the previous row, so
    applying the days one by one equals one fold over all their rows in order.
    The current wave starts empty; other waves pass unchanged.
    """
    others = stored.where(~F.col("wave").eqNullSafe(F.lit(wave)))
    empty = stored.where(F.lit(False))
    folded = ledger.fold_into_ledger(empty, batches, wave, F.lit(None), bucket_rows=bucket_rows)
    return others.select(*ledger.LEDGER_COLUMNS).unionByName(folded.select(*ledger.LEDGER_COLUMNS))


def report_history(batches: DataFrame, bucket_rows: int = settings.ORDER_BUCKET_ROWS) -> DataFrame:
    """Vendor totals after each replayed day, from state changes only.

    A row that the update skips has the state of the row before it, so every
    row moves its respondent's report cell from the previous row's state to its
    own: -1 in the old cell, +1 in the new. A running sum of those moves per
    label over the days gives every day's report without materialising every
    ledger. Only a respondent's first row, which has the label, and rows that
    change cells are kept.
    """
    rows = with_previous(batches, ["respondent_id"], "seq", ["status", "part_code"], bucket_rows=bucket_rows)

    def cells(status: Column, part: Column) -> list[Column]:
        return [
            (status == settings.STATUS_COMPLETED).cast("long"),
            (status == settings.STATUS_DISQUALIFIED).cast("long"),
            (status == settings.STATUS_OVER_QUOTA).cast("long"),
            ((status == settings.STATUS_PARTIAL) & ~F.coalesce(part == 1, F.lit(False))).cast("long"),
            ((status == settings.STATUS_PARTIAL) & (part == 1)).cast("long"),
        ]

    names = ["completed", "disqualified", "over_quota", "in_progress", "part_one_only"]
    new = cells(F.col("status"), F.col("part_code"))
    old = cells(F.col("prev_status"), F.col("prev_part_code"))
    moves = rows.select(
        "respondent_id",
        "name_date",
        (~F.col("has_previous")).alias("_is_first"),
        F.when(~F.col("has_previous"), F.col("sample_source")).alias("_label"),
        *[
            (F.coalesce(n, F.lit(0)) - F.when(F.col("has_previous"), F.coalesce(o, F.lit(0))).otherwise(0)).alias(name)
            for n, o, name in zip(new, old, names)
        ],
    )
    moves = stored(
        moves.where(F.col("_is_first") | F.greatest(*[F.abs(c) for c in names]).cast("boolean")),
        run_folder(batches.sparkSession, "report_history") + "/moves",
    )
    first = moves.where("_is_first").select("respondent_id", F.col("_label").alias("label"))
    return moves.join(first, "respondent_id").groupBy("label", "name_date").agg(*[F.sum(c).alias(c) for c in names])


def cumulative_report(per_label_day: DataFrame, days: DataFrame) -> DataFrame:
    """Running report per label and day, plus a ``Total`` row per day.

    ``days`` lists the replayed dates. A label appears from its first day on:
    its calendar days from then to the last replayed day, kept where they are
    replayed dates (an equi-join, so no date list passes through the driver).
    """
    names = ["completed", "disqualified", "over_quota", "in_progress", "part_one_only"]
    last_day = days.agg(F.max("name_date")).scalar()
    labels = per_label_day.groupBy("label").agg(F.min("name_date").alias("_from"))
    span = labels.select(
        "label", F.explode(F.sequence("_from", F.lit(last_day).cast("date"))).alias("name_date")
    )
    grid = span.join(days.select("name_date").distinct(), "name_date")
    moves = grid.join(
        per_label_day.withColumnRenamed("label", "_l").withColumnRenamed("name_date", "_d"),
        F.col("label").eqNullSafe(F.col("_l")) & (F.col("name_date") == F.col("_d")),
        "left",
    )
    upto = Window.partitionBy("label").orderBy("name_date").rowsBetween(Window.unboundedPreceding, 0)
    running = moves.select(
        "name_date", "label", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(upto).cast("long").alias(c) for c in names]
    )
    totals = running.groupBy("name_date").agg(*[F.sum(c).cast("long").alias(c) for c in names])
    all_days = days.join(totals, "name_date", "left").select(
        "name_date",
        F.lit("Total").alias("label"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names],
    )
    return running.unionByName(all_days)


def name_dates(daily: DataFrame) -> DataFrame:
    """Distinct name dates that have a daily file in some folder and feed."""
    return daily.select("name_date").distinct()


def status_periods(daily: DataFrame, export_rows: DataFrame) -> DataFrame:
    """One row per period in which a respondent's status and part code stayed the same.

    A period is a longest run of successive daily files that hold the
    respondent unchanged; a file without the respondent ends it. ``valid_to``
    is the next daily file's date, NULL for the current state. Windows run
    over one folder's days or one respondent's days, both bounded by the
    calendar; repeated rows within a file are reduced before.
    """
    by_day = Window.partitionBy("folder", "feed").orderBy("name_date")
    days = daily.select(
        "folder", "feed", "path", "name_date",
        F.row_number().over(by_day).alias("_day"), F.lead("name_date").over(by_day).alias("_next_date"),
    )
    rows = files.rows_of_files(days, export_rows, extra=("folder", "name_date", "_day", "_next_date"))
    respondent = ["folder", "feed", "record"]
    last = F.max(F.struct("row_no", "status", "EndPartCode"))
    states = rows.groupBy(*respondent, "_day", "name_date", "_next_date").agg(last.alias("_last")).select(
        *respondent, "_day", "name_date", "_next_date", "_last.status", F.col("_last.EndPartCode").alias("part_code")
    )
    in_time = Window.partitionBy(*respondent).orderBy("_day")
    goes_on = (
        (F.lag("_day").over(in_time) == F.col("_day") - 1)
        & F.lag("status").over(in_time).eqNullSafe(F.col("status"))
        & F.lag("part_code").over(in_time).eqNullSafe(F.col("part_code"))
    )
    started = states.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    periods = started.withColumn("_period", F.sum("_starts").over(in_time))
    return periods.groupBy(*respondent, "_period", "status", "part_code").agg(
        F.min("name_date").alias("valid_from"),
        F.max_by("_next_date", "_day").alias("valid_to"),
        F.count(F.lit(1)).alias("files"),
    ).select(*respondent, "valid_from", "valid_to", "status", "part_code", "files")
