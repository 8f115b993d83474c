"""Streaming jobs run over the tables as they stand.

Each run gets fresh state and checkpoint folders in the shared folder, reads
everything available as one stream and stops; the stream functions in
``fieldwork.streaming`` take explicit folders so that a long-lived stream can
be stopped and resumed from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.plans.common import tables
from fieldwork.session import run_folder
from fieldwork.sources.tables import table_path
from fieldwork.streaming import ingest, progress, runlog


def stream_run_log_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current state of every run, maintained as run-log events stream in."""
    out = run_folder(spark, "stream_run_log_state")
    return runlog.stream_run_log_state(spark, table_path(sf_dir, "task_log"), f"{out}/state", f"{out}/checkpoint")


def stream_task_daily_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-task, per-day run outcomes, maintained as run-log events stream in."""
    out = run_folder(spark, "stream_task_daily_outcomes")
    return runlog.stream_task_daily_outcomes(
        spark, table_path(sf_dir, "task_log"), f"{out}/state", f"{out}/outcomes", f"{out}/checkpoint"
    )


def stream_fieldwork_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-snapshot status counts, maintained as export rows stream in."""
    out = run_folder(spark, "stream_fieldwork_progress")
    t = tables(spark, sf_dir)
    return progress.stream_fieldwork_progress(
        spark, table_path(sf_dir, "export_rows"), t.export_files, f"{out}/counts", f"{out}/checkpoint"
    )


def incremental_status_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger after ingesting every listed export file through the stream."""
    out = run_folder(spark, "incremental_status_ingest")
    t = tables(spark, sf_dir)
    return ingest.incremental_status_ingest(
        spark,
        table_path(sf_dir, "export_files"),
        t.export_rows,
        t.sample_sheet,
        t.invite_list,
        t.wave_ledger,
        f"{out}/ledger",
        f"{out}/archive",
        f"{out}/checkpoint",
    )
