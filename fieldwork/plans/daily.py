"""The daily fieldwork run and the checks around it.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs that publish write under a fresh run folder inside the shared
folder named by ``spark.checkpoint.dir`` and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import clock_time, folder_of
from fieldwork.operators import cleaning, files, ledger, reports
from fieldwork.plans.common import newest_export_rows, repaired_newest, status_batch, tables
from fieldwork.session import publish_folder, run_folder, stored
from fieldwork.sources import sinks
from fieldwork.sources.ledger_store import LedgerStore
from fieldwork.sources.tables import SCHEMAS, table_path


def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest export workbook per folder and feed, by modification time."""
    return files.latest_snapshot(tables(spark, sf_dir).export_files)


def repair_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the newest exports and publish them.

    The repaired rows are published by feed and snapshot date (a same-day
    rerun replaces them) in their own table, apart from the raw exports, and
    one workbook per folder and feed is written beside them.
    """
    from fieldwork.sources import workbooks

    t = tables(spark, sf_dir)
    repaired = repaired_newest(t)
    out = publish_folder(spark, "repair_exports", sf_dir)
    sinks.publish_snapshot(repaired, f"{out}/repaired", settings.RUN_DATE)
    today = F.col("snapshot_date") == F.lit(settings.RUN_DATE)
    published = spark.read.parquet(f"{out}/repaired").where(today).drop("snapshot_date")
    day = settings.RUN_DATE.strftime("%Y%m%d")
    workbooks.write_workbooks(
        published.withColumn("folder", folder_of("path")),
        f"{out}/workbooks",
        by=("folder", "feed"),
        name=F.concat(F.col("folder"), F.lit("/"), F.col("feed"), F.lit(f"_status_{day}.xlsx")),
        columns=cleaning.REPAIRED_EXPORT_ORDER,
        order_by=("path", "row_no", "sheet_row_no"),
    ).count()
    return published.select(*cleaning.REPAIRED_COLUMNS)


def prepare_status_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ordered, typed status batch of the repaired newest exports."""
    return status_batch(tables(spark, sf_dir))


def new_respondents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch rows whose respondent has no stored row in the current wave."""
    t = tables(spark, sf_dir)
    return ledger.new_respondents(status_batch(t), t.wave_ledger, settings.CURRENT_WAVE)


def changed_respondents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch rows of known respondents that would rewrite their stored row."""
    t = tables(spark, sf_dir)
    return ledger.changed_respondents(status_batch(t), t.wave_ledger, settings.CURRENT_WAVE)


def collapse_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each respondent's batch rows collapsed into their net effect."""
    return ledger.collapse_duplicates(status_batch(tables(spark, sf_dir)))


def run_update(spark: SparkSession, sf_dir: str, mode: str = "refresh", job: str = "update_status_ledger") -> DataFrame:
    """The update job: upsert the batch, publish the ledger, archive the exports.

    The new ledger is written as a complete version in its own folder; the
    stored ledger is only read. The processed exports are archived after the
    ledger is published, so a failed update archives nothing.
    """
    t = tables(spark, sf_dir)
    new = ledger.upsert_status(t.wave_ledger, status_batch(t), settings.CURRENT_WAVE, settings.RUN_TS, mode=mode)
    out = run_folder(spark, job)
    published = sinks.write_ledger(new, f"{out}/ledger")
    sinks.archive_snapshot(newest_export_rows(t), f"{out}/archive", settings.RUN_TS)
    return spark.read.schema(SCHEMAS["wave_ledger"]).parquet(published).select(*ledger.LEDGER_COLUMNS)


def update_status_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the batch into the current wave as the update job does (refresh mode)."""
    return run_update(spark, sf_dir, "refresh", "update_status_ledger")


def update_status_ledger_on_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert where a batch row only rewrites a respondent when something changed."""
    return run_update(spark, sf_dir, "on_change", "update_status_ledger_on_change")


def ledger_row_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The update as single-row inserts and updates: only changed rows are written.

    The stored ledger becomes the first version of a ledger store without
    being copied. The changes are published together, and the processed
    exports are archived only then, so a failed update leaves both as they were.
    """
    t = tables(spark, sf_dir)
    out = run_folder(spark, "ledger_row_changes")
    store = LedgerStore(spark, f"{out}/ledger")
    store.adopt(table_path(sf_dir, "wave_ledger"))
    batch = status_batch(t)
    changes = store.update(settings.CURRENT_WAVE, lambda stored: ledger.row_changes(stored, batch))
    sinks.archive_snapshot(newest_export_rows(t), f"{out}/archive", settings.RUN_TS)
    return changes.select("change", *ledger.LEDGER_COLUMNS)


def trace_export_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of every row of the newest exports on the way to the ledger.

    The repaired rows are written once, since their numbering, the skip test
    and the result all start from them.
    """
    t = tables(spark, sf_dir)
    place = ["path", "row_no", "sheet_row_no"]
    newest = newest_export_rows(t)
    repaired = cleaning.flag_invited(cleaning.repair_exports(newest, t.sample_sheet), t.invite_list, settings.CURRENT_WAVE)
    reason = F.when(F.col("id_temp").isNull(), "no_id").when((F.col("feed") == "online") & ~F.col("_invited"), "not_invited")
    repaired = stored(repaired.withColumn("fate", reason), f"{run_folder(spark, 'trace_export_rows')}/repaired")
    left_out = repaired.where(F.col("fate").isNotNull()).select(*place, "feed", F.col("id_temp").alias("respondent_id"), "fate")
    kept = repaired.where(F.col("fate").isNull()).select("feed", *cleaning.NUMBERED_COLUMNS)
    batch = cleaning.type_batch(cleaning.union_feeds(kept), extra=(*place, "feed"))
    fates = ledger.row_fates(ledger.stored_rows(t.wave_ledger, settings.CURRENT_WAVE), batch)
    unmatched = cleaning.unmatched_rows(newest, t.sample_sheet).select(
        "path", "row_no", F.lit(None).cast("long").alias("sheet_row_no"), "feed", F.col("id_temp").alias("respondent_id"), F.lit("no_sample_row").alias("fate")
    )
    return batch.join(fates, "seq").select(*place, "feed", "respondent_id", "fate").unionByName(left_out).unionByName(unmatched)


def vendor_totals_after_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily run end to end: repair, batch, upsert, publish, then the wave's totals.

    The report reads the published ledger, whose wave partitioning prunes the
    other waves at the scan.
    """
    new = run_update(spark, sf_dir, "refresh", "vendor_totals_after_update")
    totals = reports.vendor_totals(new, settings.CURRENT_WAVE)
    position = F.row_number().over(
        Window.orderBy((F.col("label") == reports.TOTAL_LABEL).asc_nulls_first(), F.col("label").asc_nulls_first())
    )
    return totals.select(position.cast("int").alias("position"), "label", *reports.COUNT_COLUMNS)


def ledger_change_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many ledger rows one update inserted, rewrote and left alone."""
    t = tables(spark, sf_dir)
    stored = t.wave_ledger
    new = ledger.upsert_status(stored, status_batch(t), settings.CURRENT_WAVE, settings.RUN_TS)
    old = stored.select("wave", "respondent_id", F.col("status").alias("_old_status"), F.lit(True).alias("_known"))
    joined = new.join(old, ["wave", "respondent_id"], "left")
    run_ts = clock_time(settings.RUN_TS)
    change = (
        F.when(F.col("_known").isNull(), F.lit("inserted"))
        .when(F.col("updated_at") == run_ts, F.lit("rewritten"))
        .otherwise(F.lit("unchanged"))
    )
    staged = joined.withColumn("change", change)
    status_changed = (F.col("change") == "rewritten") & ~F.col("status").eqNullSafe(F.col("_old_status"))
    return staged.groupBy("wave", "sample_source", "change").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(status_changed).cast("long").alias("status_changed")
    )


def test_respondents_counted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test respondents that reach the status batch, per feed, source and test flag."""
    t = tables(spark, sf_dir)
    kept, _ = cleaning.split_by_invitation(repaired_newest(t), t.invite_list, settings.CURRENT_WAVE)
    return kept.groupBy("feed", "SampleSource", "IsTest").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id_temp").alias("respondents"),
        F.count_if(F.col("status") == settings.STATUS_COMPLETED).cast("long").alias("completed"),
    )


def uninvited_online_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repaired online rows the update drops as uninvited, per respondent ID."""
    t = tables(spark, sf_dir)
    online = repaired_newest(t).where(F.col("feed") == "online")
    # Counted before the join, so that an ID shared by very many rows enters it once per file.
    per_file = online.groupBy("id_temp", "path").agg(F.count(F.lit(1)).alias("_rows"))
    flagged = cleaning.flag_invited(per_file, t.invite_list, settings.CURRENT_WAVE)
    return flagged.where(~F.col("_invited")).groupBy("id_temp").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files")
    )


def unmatched_sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest-export rows lost in the repair for want of a sample-sheet row."""
    t = tables(spark, sf_dir)
    lost = cleaning.unmatched_rows(newest_export_rows(t), t.sample_sheet)
    return lost.select("path", "row_no", "feed", "ID", "id_temp", "status")


def panel_id_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Known respondents whose incoming panel ID differs from the stored one."""
    t = tables(spark, sf_dir)
    stored = ledger.stored_rows(t.wave_ledger, settings.CURRENT_WAVE).select(
        "respondent_id", F.col("panel_id").alias("stored_panel_id")
    )
    incoming = (
        status_batch(t).where(F.col("panel_id").isNotNull())
        .groupBy("respondent_id", "panel_id").agg(F.count(F.lit(1)).alias("_rows"))
    )
    pairs = incoming.join(stored, "respondent_id").where(F.col("panel_id") != F.col("stored_panel_id"))
    return pairs.groupBy("respondent_id", "stored_panel_id").agg(
        F.array_sort(F.collect_set("panel_id")).alias("batch_panel_ids"),
        F.sum("_rows").alias("rows"),
    )


def completion_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Completed batch rows per sample source and hour of completion."""
    batch = status_batch(tables(spark, sf_dir))
    done = batch.where((F.col("status") == settings.STATUS_COMPLETED) & F.col("completed_at").isNotNull())
    return done.groupBy("sample_source", F.hour("completed_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("completes"), F.count_distinct("respondent_id").alias("respondents")
    )


def marker_items(markers: str = "markers"):
    """Distinct non-empty ',' separated items of a marker list (exact text)."""
    items = F.array_distinct(F.split(F.col(markers), ",", -1))
    return F.filter(items, lambda m: m != "")


def quota_marker_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quota markers in the newest exports per feed, with outcome counts."""
    rows = newest_export_rows(tables(spark, sf_dir))
    exploded = rows.select("feed", "status", F.explode(marker_items()).alias("marker"))
    return exploded.groupBy("feed", "marker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == settings.STATUS_COMPLETED).cast("long").alias("completed"),
        F.count_if(F.col("status") == settings.STATUS_OVER_QUOTA).cast("long").alias("over_quota"),
        F.count_if(F.col("status") == settings.STATUS_PARTIAL).cast("long").alias("in_progress"),
    )
