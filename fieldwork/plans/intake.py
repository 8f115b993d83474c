"""Jobs over intake folders: each holds its downloaded archives and its own sample workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import clock_time, folder_of, snapshot_name
from fieldwork.operators import cleaning, ledger
from fieldwork.plans.common import tables
from fieldwork.plans.landing import newest_archives
from fieldwork.session import run_folder, stored
from fieldwork.sources import sinks, workbooks
from fieldwork.sources.tables import SCHEMAS


def read_sample_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sample frame of both feeds from every intake folder's sample workbook."""
    return workbooks.read_sample_workbooks(tables(spark, sf_dir).intake_samples)


def ingest_archives_to_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily update from downloaded archives to the new ledger.

    Each folder's newest archive per feed is unpacked, repaired from the
    folder's sample workbook and applied to the current wave. Archives that
    are broken or lack a column are listed in ``rejected_archives`` beside the
    ledger. The ledger is published as one version; only then are the
    processed workbooks archived, so a failed run archives nothing.
    """
    t = tables(spark, sf_dir)
    out = run_folder(spark, "ingest_archives_to_ledger")
    chosen = newest_archives(t.intake_archives.select("path", "modification_time")).withColumnRenamed("source_path", "path")
    archives = t.intake_archives.join(chosen.select("path"), "path", "left_semi")
    decoded = stored(workbooks.read_archives(archives), f"{out}/decoded")
    rejected = workbooks.archive_problems(decoded)
    rejected.write.parquet(f"{out}/rejected_archives")

    sample = stored(workbooks.read_sample_workbooks(t.intake_samples), f"{out}/sample")
    repaired = cleaning.repair_exports(
        workbooks.sound_rows(decoded).join(chosen, "path"),
        sample.withColumn("folder", folder_of("path")),
        within=("folder", "feed"),
        extra=("date_time",),
    )
    batch = cleaning.prepare_status_batch(repaired, t.invite_list, settings.CURRENT_WAVE)
    new = ledger.upsert_status(t.wave_ledger, batch, settings.CURRENT_WAVE, settings.RUN_TS)
    published = sinks.write_ledger(new, f"{out}/ledger")

    processed = workbooks.unzip_exports(archives.join(rejected, "path", "left_anti")).join(chosen, "path")
    name = snapshot_name(F.concat("feed", F.lit("_status")), clock_time(settings.RUN_TS), archived=True)
    workbooks.write_files(
        processed.select(F.concat_ws("/", "folder", F.lit("history"), name).alias("name"), "content"), f"{out}/archive"
    ).count()
    return spark.read.schema(SCHEMAS["wave_ledger"]).parquet(published).select(*ledger.LEDGER_COLUMNS)
