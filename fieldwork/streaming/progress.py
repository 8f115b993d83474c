"""Per-snapshot fieldwork progress kept current as export rows arrive.

Rows stream in; each micro-batch adds its per-file counts to a per-file
count table (sums merge exactly). The report picks each day's newest file
from the current file catalogue, so a later copy of a day's file replaces the
earlier one's counts instead of adding to them, and a file listed before its
rows arrive shows zeros until they do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import snapshot_status_counts
from fieldwork.operators import files
from fieldwork.streaming import state

COUNTS = ("rows", "completed", "disqualified", "over_quota", "part_one_only", "in_progress", "other")
COUNT_SCHEMA = "path string, " + ", ".join(f"{c} bigint" for c in COUNTS)


def file_counts(rows: DataFrame) -> DataFrame:
    """Per-file status counts of a set of export rows."""
    return rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows"), *snapshot_status_counts())


def merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("path").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])


def progress_report(catalogue: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per folder, feed and day: the newest file's counts, zeros if none yet."""
    daily = files.daily_files(catalogue)
    joined = daily.select("folder", "feed", "name_date", "path").join(counts, "path", "left")
    return joined.select(
        "folder", "feed", "name_date", "path", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS]
    )


def stream_fieldwork_progress(
    spark: SparkSession,
    rows_source: str,
    catalogue: DataFrame,
    counts_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the progress stream over every row available; return the current report."""
    versions = state.VersionedState(spark, counts_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = file_counts(batch)
        prior = versions.before(batch_id)
        if prior is not None:
            touched = new.select("path")
            kept = prior.join(touched, "path", "left_anti")
            new = kept.unionByName(merge_counts(prior.join(touched, "path", "left_semi").unionByName(new)))
        versions.write(new, batch_id)

    state.run_available(state.file_stream(spark, rows_source, max_files_per_trigger), handle, checkpoint)
    current = versions.current()
    if current is None:
        current = spark.createDataFrame([], COUNT_SCHEMA)
    return progress_report(catalogue, current)
