"""Sinks of the fieldwork jobs: versioned ledgers, dated snapshots, archives.

Built-in Parquet tables have no ``MERGE``; a ledger update therefore writes a
complete new version into its own folder and readers take the newest version
that finished (it carries Spark's ``_SUCCESS`` marker). The version being read
is never overwritten, so a failed write leaves the stored ledger intact.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import clock_time

#: Size of a compacted archive file.
ARCHIVE_FILE_BYTES = 256 << 20
_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, target = _fs(spark, path)
    return fs.getFileStatus(target).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _fs(spark, path)
    return fs.exists(target)


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Completed versions under ``root``, ascending."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:012d}"


def remove_version(spark: SparkSession, root: str, version: int) -> None:
    """Remove a version that the calling run wrote itself and that nothing reads any more."""
    fs, target = _fs(spark, version_path(root, version))
    fs.delete(target, True)


def rebalanced(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    The rebalance hint hashes rows by those columns, so each output folder
    gets few files, and adaptive execution splits a folder's share that is
    too large for one task and merges small ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_version(df: DataFrame, root: str, version: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``.

    Rewriting the same version (a replayed stream batch) replaces it; readers
    only see it once Spark has committed the whole job.
    """
    path = version_path(root, version)
    writer = rebalanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Newest completed version of the table at ``root``, or None."""
    versions = list_versions(spark, root)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, versions[-1]))


def write_ledger(ledger: DataFrame, root: str, version: int | None = None) -> str:
    """Publish a complete ledger as the next version, partitioned by wave.

    The wave partitioning lets a report that reads one wave prune the rest.
    """
    spark = ledger.sparkSession
    if version is None:
        known = list_versions(spark, root)
        version = (known[-1] + 1) if known else 1
    return write_version(ledger, root, version, partition_by=("wave",))


def publish_snapshot(df: DataFrame, root: str, snapshot_date: dt.date) -> None:
    """Publish each feed's rows under the day's date.

    Partitioned by ``feed`` and ``snapshot_date`` with dynamic partition
    overwrite, so a second publish on the same day replaces the first and
    other days stay.
    """
    (
        rebalanced(df.withColumn("snapshot_date", F.lit(snapshot_date).cast("date")), ("feed", "snapshot_date"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "snapshot_date")
        .parquet(root)
    )


def publish_by_name_date(df: DataFrame, root: str) -> None:
    """Publish rows partitioned by their own ``feed`` and ``name_date``.

    Dynamic partition overwrite replaces only the days present in ``df``. Rows
    move together by week: a respondent's rows of neighbouring days are nearly
    alike, so where ``df`` has them side by side they compress well on the way.
    """
    weekly = rebalanced(df.withColumn("_week", F.date_trunc("week", "name_date")), ("feed", "_week")).drop("_week")
    (
        weekly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        .partitionBy("feed", "name_date")
        .parquet(root)
    )


def archive_snapshot(df: DataFrame, root: str, archived_at: dt.datetime) -> None:
    """Keep processed input rows in the history, stamped with the archive time.

    Each run's rows go to the partition of its archive time; dynamic partition
    overwrite makes a retried run replace its own partition instead of adding
    a second copy, and earlier runs stay.
    """
    (
        df.withColumn("archived_at", clock_time(archived_at))
        .withColumn("archive_run", F.lit(archived_at.strftime("%Y%m%dT%H%M%S")))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("archive_run")
        .parquet(root)
    )


def _months(root: str) -> str:
    return f"{root.rstrip('/')}_months"


def compact_archive(spark: SparkSession, root: str, month: str, file_bytes: int = ARCHIVE_FILE_BYTES) -> int:
    """Write a past month (``yyyyMM``) of the archive anew in files of about ``file_bytes``; returns their number.

    The month's runs stay where they are, but :func:`read_archive` no longer
    opens them, so the storage's own clean-up may take them. Runs of a month
    that is compacted already are not looked at again; compact it once it is over.
    """
    fs, runs = _fs(spark, root)
    size = sum(fs.getContentSummary(s.getPath()).getLength() for s in fs.listStatus(runs) if s.getPath().getName().startswith(f"archive_run={month}"))
    files = max(1, -(-size // file_bytes))
    rows = spark.read.parquet(root).where(F.col("archive_run").startswith(month))
    target = f"{_months(root)}/archive_month={month}"
    rows.repartition(files).write.mode("errorifexists").parquet(target)
    return files


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every archived row: compacted months from their own files, all else from the runs."""
    runs = spark.read.parquet(root)
    if not exists(spark, _months(root)):
        return runs
    fs, months = _fs(spark, _months(root))
    done = [s.getPath() for s in fs.listStatus(months) if fs.exists(s.getPath().suffix("/_SUCCESS"))]
    if not done:
        return runs
    names = [path.getName().removeprefix("archive_month=") for path in done]
    compacted = spark.read.parquet(*[path.toString() for path in done])
    return runs.where(~F.substring("archive_run", 1, 6).isin(names)).unionByName(compacted.select(runs.columns))


def write_quarantine(df: DataFrame, root: str) -> None:
    """Write set-aside rows to a quarantine table, replacing an earlier run's."""
    df.write.mode("overwrite").parquet(root)
