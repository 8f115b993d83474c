"""Export ingestion as a stream: newly listed export files update the ledger.

The file catalogue is the stream; the rows of each listed file are read from
the export-row table. Each micro-batch runs the daily update on the files it
brought (newest per folder and feed), applies it to the ledger version left
by the previous batch, publishes the next version, and archives the processed
rows under the batch ID. Replaying a batch rewrites the same version and the
same archive partition, so no file is applied twice; with no new file there
is no batch and nothing is reapplied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import clock_time
from fieldwork.operators import cleaning, files, ledger
from fieldwork.streaming import state


def apply_files(
    arrived: DataFrame,
    export_rows: DataFrame,
    sample: DataFrame,
    invite_list: DataFrame,
    stored: DataFrame,
    wave: str,
    run_ts: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """The new ledger after the newest of ``arrived`` files, and the processed rows."""
    cat = files.export_catalogue(arrived)
    newest = cat.groupBy("folder", "feed").agg(F.max(F.struct("modification_time", "path")).alias("_w")).select(
        "folder", "feed", F.col("_w.path").alias("path")
    )
    rows = files.rows_of_files(newest, export_rows)
    batch = cleaning.prepare_status_batch(cleaning.repair_exports(rows, sample), invite_list, wave)
    return ledger.upsert_status(stored, batch, wave, run_ts), rows


def incremental_status_ingest(
    spark: SparkSession,
    catalogue_source: str,
    export_rows: DataFrame,
    sample: DataFrame,
    invite_list: DataFrame,
    base_ledger: DataFrame,
    ledger_root: str,
    archive_root: str,
    checkpoint: str,
    wave: str = settings.CURRENT_WAVE,
    clock=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the ingest stream over every file listed so far; return the current ledger.

    ``clock`` gives each micro-batch's write time (defaults to the wall clock).
    """
    now = clock or dt.datetime.now
    versions = state.VersionedState(spark, ledger_root, partition_by=("wave",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = versions.before(batch_id)
        if stored is None:
            stored = base_ledger
        new, processed = apply_files(batch, export_rows, sample, invite_list, stored, wave, now())
        versions.write(new.select(*ledger.LEDGER_COLUMNS), batch_id)
        (
            processed.withColumn("archived_at", clock_time(now()))
            .write.mode("overwrite")
            .parquet(f"{archive_root.rstrip('/')}/batch={batch_id:012d}")
        )

    state.run_available(state.file_stream(spark, catalogue_source, max_files_per_trigger), handle, checkpoint)
    current = versions.current()
    return (current if current is not None else base_ledger).select(*ledger.LEDGER_COLUMNS)
