"""Jobs over the whole export history: progress, timelines, replays, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import export_feed
from fieldwork.operators import cleaning, files, history, ledger, models
from fieldwork.plans.common import replay_batches, tables
from fieldwork.session import materialize, run_folder, stored
from fieldwork.sources import sinks

PROGRESS_COLUMNS = (
    "folder",
    "feed",
    "name_date",
    "path",
    "rows",
    "completed",
    "disqualified",
    "over_quota",
    "part_one_only",
    "in_progress",
    "other",
)


def partition_export_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the export rows in folders by feed and name date; returns each folder's files and rows.

    The daily jobs take the stored table in place of ``export_rows`` and then
    read the folders of the newest files only, however long the history is.
    """
    rows = tables(spark, sf_dir).export_rows.withColumns({"feed": export_feed("path"), "name_date": files.history_day()})
    out = run_folder(spark, "partition_export_history") + "/export_rows.parquet"
    sinks.publish_by_name_date(rows.where(F.col("feed").isNotNull()), out)
    return spark.read.parquet(out).groupBy("feed", "name_date").agg(
        F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def repair_export_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The repair applied to every export file, published by feed and name date."""
    t = tables(spark, sf_dir)
    repaired = history.repair_history(t.export_files, t.export_rows, t.sample_sheet)
    out = run_folder(spark, "repair_export_history") + "/repaired"
    sinks.publish_by_name_date(repaired, out)
    return spark.read.parquet(out).select(*cleaning.REPAIRED_COLUMNS)


def fieldwork_progress_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status counts of every daily export snapshot, per folder, feed and day."""
    t = tables(spark, sf_dir)
    return history.progress(files.daily_files(t.export_files), t.export_rows).select(*PROGRESS_COLUMNS)


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Respondents' status changes between consecutive daily snapshots, per feed."""
    t = tables(spark, sf_dir)
    return history.transitions(files.daily_files(t.export_files), t.export_rows)


def status_history_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily exports as a compact history table: one row per period of unchanged status."""
    t = tables(spark, sf_dir)
    periods = history.status_periods(files.daily_files(t.export_files), t.export_rows)
    return stored(periods, run_folder(spark, "status_history_periods") + "/periods")


def _timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables(spark, sf_dir)
    return history.timeline(files.daily_files(t.export_files), t.export_rows)


def respondent_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per respondent: first and last seen, part one done, final outcome, last status."""
    return _timeline(spark, sf_dir).drop("completed_on")


def time_to_complete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed: days from first appearance to first completion (count, mean, median, max)."""
    days = history.days_to_complete(_timeline(spark, sf_dir))
    stats = days.groupBy("feed").agg(
        F.count(F.lit(1)).alias("completes"),
        F.avg("days").alias("mean_days"),
        F.max("days").cast("int").alias("max_days"),
    )
    median = history.exact_lower_median(days, "feed", "days")
    return stats.join(median, "feed").select(
        "feed", "completes", "mean_days", F.col("median").cast("int").alias("median_days"), "max_days"
    )


def daily_new_respondents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed and day: respondents first seen that day, and the running total."""
    t = tables(spark, sf_dir)
    daily = files.daily_files(t.export_files)
    first = history.timeline(daily, t.export_rows).groupBy("feed", F.col("first_seen").alias("name_date")).agg(
        F.count(F.lit(1)).alias("_new")
    )
    days = daily.select("feed", "name_date").distinct()
    joined = days.join(first, ["feed", "name_date"], "left")
    upto = Window.partitionBy("feed").orderBy("name_date").rowsBetween(Window.unboundedPreceding, 0)
    new = F.coalesce(F.col("_new"), F.lit(0)).cast("long")
    return joined.select("feed", "name_date", new.alias("new_respondents"), F.sum(new).over(upto).alias("cumulative"))


def replay_snapshot_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current wave's ledger rebuilt by applying every day's snapshot in order."""
    t = tables(spark, sf_dir)
    return history.replay(t.wave_ledger, replay_batches(t), settings.CURRENT_WAVE)


def reconcile_stored_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the stored ledger differs from a replay of the exports up to its last update."""
    t = tables(spark, sf_dir)
    stored_rows = ledger.stored_rows(t.wave_ledger, settings.CURRENT_WAVE)
    last = stored_rows.agg(F.to_date(F.max("updated_at"))).first()[0]
    batches = replay_batches(t, until=F.lit(last).cast("date"))  # none if nothing is stored
    expected = history.replay(t.wave_ledger, batches, settings.CURRENT_WAVE).where(F.col("wave") == settings.CURRENT_WAVE)
    return ledger.differences(stored_rows.dropDuplicates(["respondent_id"]), expected)


def daily_report_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vendor totals as they would have read after each replayed day."""
    t = tables(spark, sf_dir)
    moves = materialize(history.report_history(replay_batches(t)))
    return history.cumulative_report(moves, history.name_dates(files.daily_files(t.export_files)))


def approx_daily_respondents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct respondents per feed in each day's snapshots (HyperLogLog++)."""
    t = tables(spark, sf_dir)
    rows = files.rows_of_files(files.daily_files(t.export_files), t.export_rows, extra=("name_date",))
    return rows.groupBy("feed", "name_date").agg(
        F.approx_count_distinct("id_temp", 0.01).cast("double").alias("respondents_estimate")
    )


def approx_marker_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quota markers carried by at least 2% of all export rows, with their row counts.

    Counts are exact: each task pre-aggregates its markers before the shuffle,
    so the shuffle carries one row per marker and task.
    """
    from fieldwork.plans.daily import marker_items

    rows = tables(spark, sf_dir).export_rows
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.select(F.explode(marker_items()).alias("marker")).groupBy("marker").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return counts.where(F.col("_rows") >= total * F.lit(0.02)).select(
        "marker", F.col("_rows").cast("double").alias("rows_estimate")
    )


def approx_time_to_complete_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed: completes and approximate p50, p90, p99 of days to complete."""
    days = history.days_to_complete(_timeline(spark, sf_dir))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], 10000)
    return days.groupBy("feed").agg(F.count(F.lit(1)).alias("completes"), q.alias("_q")).select(
        "feed",
        "completes",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def predict_final_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted final outcome of respondents still in progress, learned from finished ones."""
    t = tables(spark, sf_dir)
    return models.predict_final_status(files.daily_files(t.export_files), t.export_rows, t.sample_sheet)


def forecast_daily_completes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Completes per sample source forecast for the next two weeks of fieldwork."""
    t = tables(spark, sf_dir)
    completes = models.daily_completes(files.daily_files(t.export_files), t.export_rows, t.wave_ledger, settings.CURRENT_WAVE)
    return models.forecast_completes(completes)
