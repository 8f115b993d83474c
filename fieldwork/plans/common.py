"""Shared pieces of the ready-made jobs: the current exports and the batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.operators import cleaning, files, history
from fieldwork.sources.tables import Tables


def newest_export_rows(t: Tables) -> DataFrame:
    """Export rows of each folder's newest workbook per feed."""
    return files.rows_of_files(files.latest_snapshot(t.export_files), t.export_rows)


def repaired_newest(t: Tables) -> DataFrame:
    """The repaired newest exports (ID backfill and sample-sheet join)."""
    return cleaning.repair_exports(newest_export_rows(t), t.sample_sheet)


def status_batch(t: Tables, wave: str = settings.CURRENT_WAVE) -> DataFrame:
    """The ordered, typed status batch of the newest exports.

    Its numbered rows are written once, so that the several reads of the
    upsert (ordering, previous rows, folding) don't repair the exports again.
    """
    return cleaning.prepare_status_batch(repaired_newest(t), t.invite_list, wave)


def replay_batches(t: Tables, wave: str = settings.CURRENT_WAVE, until: Column | None = None) -> DataFrame:
    """Every day's status batch of the export history, in replay order; no later days than ``until``, none if that is NULL."""
    daily = files.daily_files(t.export_files)
    if until is not None:
        daily = daily.where(F.col("name_date") <= until)
    return history.replay_batches(daily, t.export_rows, t.sample_sheet, t.invite_list, wave)


def tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(spark, sf_dir)
