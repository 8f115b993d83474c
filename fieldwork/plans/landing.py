"""Jobs over downloaded archives: unzip, read, validate and stage workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import file_name, folder_of
from fieldwork.plans.common import tables
from fieldwork.session import publish_folder, run_folder, stored
from fieldwork.sources import workbooks


def unzip_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first member of every downloaded zip archive."""
    return workbooks.unzip_exports(tables(spark, sf_dir).landing_files)


def read_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed export rows of every landed workbook's first sheet.

    Workbooks missing a required column give no rows; they are listed in a
    table written beside the run, as are broken archives, so one bad file does
    not stop the others.
    """
    out = run_folder(spark, "read_workbooks")
    decoded = stored(workbooks.read_archives(tables(spark, sf_dir).landing_files), f"{out}/decoded")
    workbooks.archive_problems(decoded).write.parquet(f"{out}/invalid_workbooks")
    return workbooks.sound_rows(decoded).drop("date_time")


def workbook_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each landed workbook's missing and extra columns and its data rows."""
    return workbooks.validate_workbooks(workbooks.unzip_exports(tables(spark, sf_dir).landing_files))


def newest_archives(landing: DataFrame) -> DataFrame:
    """Per folder and feed, the newest ``{feed}_export_yyyyMMdd.zip`` by modification time.

    Ties go to the greatest path; names must match exactly, case included.
    """
    name = file_name("path")
    feed = F.regexp_extract(name, r"^(offline|online)_export_\d{8}\.zip\z", 1)
    candidates = landing.select(
        "path", "modification_time", folder_of("path").alias("folder"), feed.alias("feed")
    ).where(F.col("feed") != "")
    return candidates.groupBy("folder", "feed").agg(
        F.max(F.struct("modification_time", "path")).alias("_win")
    ).select("folder", "feed", F.col("_win.path").alias("source_path"))


def stage_landing_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage each folder's newest archive per feed as the run date's workbook.

    Only the chosen archives are read and unzipped. Each staged workbook is
    written under ``{folder}/{feed}_status_{run date}.xlsx``; a rerun on the
    same date replaces the file rather than adding one.
    """
    landing = tables(spark, sf_dir).landing_files
    chosen = newest_archives(landing.select("path", "modification_time"))
    picked = landing.select("path", "content").join(
        chosen.withColumnRenamed("source_path", "path"), "path"
    )
    day = settings.RUN_DATE.strftime("%Y%m%d")
    unzipped = stored(workbooks.unzip_exports(picked), run_folder(spark, "stage_landing_exports") + "/unzipped").join(
        chosen.withColumnRenamed("source_path", "path"), "path"
    )
    staged = unzipped.select(
        "folder",
        "feed",
        F.col("path").alias("source_path"),
        "member",
        F.concat(F.col("feed"), F.lit(f"_status_{day}.xlsx")).alias("staged_name"),
        "content",
        F.length("content").cast("long").alias("length"),
    )
    out = publish_folder(spark, "stage_landing_exports", sf_dir) + "/staged"
    workbooks.write_files(
        staged.select(F.concat_ws("/", "folder", "staged_name").alias("name"), "content"), out
    ).count()
    return staged
