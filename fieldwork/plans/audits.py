"""Data-quality audits and the report variants over the stored tables."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import count_where, parse_completion_ts, vendor_status_counts
from fieldwork.operators import files, reports
from fieldwork.plans.common import tables
from fieldwork.session import run_folder, stored
from fieldwork.sources import sinks

EXPORT_CONTENT = ("record", "uuid", "date", "id_temp", "ID", "status", "EndPartCode", "markers")


def missing_id_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per export file: rows missing the respondent ID, backfillable, still missing, conflicting."""
    rows = tables(spark, sf_dir).export_rows
    tmp, id_ = F.col("id_temp"), F.col("ID")
    return rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(tmp.isNull(), "id_temp_missing"),
        count_where(tmp.isNull() & id_.isNotNull(), "backfilled"),
        count_where(tmp.isNull() & id_.isNull(), "still_missing"),
        count_where(tmp.isNotNull() & id_.isNotNull() & (tmp != id_), "conflicting"),
    )


def completion_time_parse_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per export file: empty, parsed and unparsable completion times, and the parsed range."""
    rows = tables(spark, sf_dir).export_rows
    parsed = parse_completion_ts("date")
    empty = F.col("date").isNull() | (F.col("date") == "")
    return (
        rows.select("path", "date", parsed.alias("_ts"))
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_where(empty, "empty"),
            count_where(F.col("_ts").isNotNull(), "parsed"),
            count_where(~empty & F.col("_ts").isNull(), "unparsable"),
            F.min("_ts").alias("earliest"),
            F.max("_ts").alias("latest"),
        )
    )


def split_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of copies within one export file, and the rows beyond each group's first.

    Copies are rows of one file equal in every export column (NULL equal to
    NULL). Only a hash of each row's content is shuffled at first; whole rows
    go on where another row has the same hash, and are then compared exactly.
    An aggregate over them picks each group's first row (smallest ``row_no``,
    then its place in the stored Parquet table, so exact copies are told
    apart), and every row but each group's first is kept through an anti-join
    on that unique place. A group holding a large share of all rows is
    combined map-side and split by adaptive skew-join handling, never
    gathered in one task. ``rows`` must be read straight from Parquet files.
    """
    folder = run_folder(rows.sparkSession, "split_copies")
    content = ["path", *EXPORT_CONTENT]
    digest = F.xxhash64(*content).alias("_digest")
    shared = rows.groupBy(digest).agg(F.count(F.lit(1)).alias("_rows")).where("_rows >= 2").select("_digest")
    shared = stored(shared, f"{folder}/digests")  # its size is known before the whole rows are joined
    whole = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"), digest)
    placed = stored(whole.join(shared, "_digest", "left_semi").drop("_digest"), f"{folder}/rows")
    repeated = (
        placed.groupBy(*content)
        .agg(F.min(F.struct("row_no", "_file", "_index")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    repeated = stored(repeated, f"{folder}/groups")
    keys = repeated.select(*[F.col(c).alias(f"_g_{c}") for c in content])
    same = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in content]
    in_groups = placed.join(keys, reduce(operator.and_, same), "left_semi")
    firsts = repeated.select(F.col("_first._file").alias("_file"), F.col("_first._index").alias("_index"))
    repeats = in_groups.join(firsts, ["_file", "_index"], "left_anti").drop("_file", "_index")
    report = repeated.select("path", F.col("_first.row_no").alias("first_row_no"), "record", "copies")
    return report, repeats


def duplicate_export_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows repeated within one export file; the repeats beyond the first go to quarantine."""
    report, repeats = split_copies(tables(spark, sf_dir).export_rows)
    sinks.write_quarantine(repeats, run_folder(spark, "duplicate_export_rows") + "/quarantine")
    return report


def late_export_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files that arrived after a file of the same folder and feed with a later name date."""
    return files.late_files(tables(spark, sf_dir).export_files)


def export_file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per folder, feed and name date: files, their rows, bytes and newest modification."""
    t = tables(spark, sf_dir)
    per_path = t.export_rows.groupBy("path").agg(F.count(F.lit(1)).alias("_rows"))
    cat = files.export_catalogue(t.export_files).join(per_path, "path", "left")
    return cat.groupBy("folder", "feed", "name_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.sum("length").cast("long").alias("total_length"),
        F.max("modification_time").alias("newest_modification"),
    )


def duplicate_sample_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample-sheet IDs listed more than once per feed."""
    sheet = tables(spark, sf_dir).sample_sheet
    return (
        sheet.groupBy("feed", "ID")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("PPRespID").alias("panel_ids"),
            F.count_distinct("SampleSource").alias("sources"),
        )
        .where(F.col("rows") >= 2)
    )


def online_export_ids(export_rows: DataFrame) -> DataFrame:
    """Distinct IDs (``id_temp`` or ``ID``) seen on any online export row."""
    online = export_rows.where(F.col("feed") == "online")
    ids = online.select(F.explode(F.array("id_temp", "ID")).alias("seen_id"))
    return ids.where(F.col("seen_id").isNotNull()).distinct()


def invited_never_started(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invited respondents of the current wave never seen in an online export."""
    t = tables(spark, sf_dir)
    invited = t.invite_list.where(F.col("wave") == settings.CURRENT_WAVE)
    seen = online_export_ids(t.export_rows)
    never = invited.join(seen, F.col("respondent_id") == F.col("seen_id"), "left_anti")
    return never.groupBy("respondent_id").agg(F.count(F.lit(1)).alias("listed"))


def wave_ledger_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ledger rows breaking the invariants the update's own writes keep."""
    ledger = tables(spark, sf_dir).wave_ledger
    per_key = ledger.groupBy("wave", "respondent_id").agg(F.count(F.lit(1)).alias("_key_rows"))
    checked = ledger.join(per_key, ["wave", "respondent_id"])
    day = F.to_date("completed_at")
    date_mismatch = (
        (F.col("completed_on").isNull() != F.col("completed_at").isNull())
        | (F.col("completed_on") != day)
    )
    problems = F.array(
        F.when(F.col("_key_rows") > 1, F.lit("repeated_key")),
        F.when(F.col("part_code").isNotNull() & (F.col("part_code") != 1), F.lit("bad_part_code")),
        F.when(F.coalesce(date_mismatch, F.lit(False)), F.lit("date_mismatch")),
        F.when(F.col("status").isNull() | ~F.col("status").between(1, 4), F.lit("bad_status")),
    )
    return (
        checked.withColumn("problems", F.array_sort(F.array_distinct(F.array_compact(problems))))
        .where(F.size("problems") > 0)
        .select("wave", "respondent_id", "updated_at", "problems")
    )


def panel_join_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the panel report's inner join loses or multiplies."""
    t = tables(spark, sf_dir)
    surveys, members = t.panel_surveys, t.panel_members

    def unmatched(left: DataFrame, right: DataFrame, kind: str) -> DataFrame:
        keys = right.select(F.col("ID").alias("_other")).where(F.col("_other").isNotNull()).distinct()
        lost = left.join(keys, F.col("ID") == F.col("_other"), "left_anti")
        return lost.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ID").alias("ids")).select(
            F.lit(kind).alias("kind"), "rows", "ids"
        )

    def repeated(df: DataFrame, kind: str) -> DataFrame:
        per_id = df.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("_n"))
        many = per_id.where(F.col("_n") > 1)
        return many.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).alias("ids")
        ).select(F.lit(kind).alias("kind"), "rows", "ids")

    return (
        unmatched(surveys, members, "survey_without_member")
        .unionByName(unmatched(members, surveys, "member_without_survey"))
        .unionByName(repeated(members, "repeated_member"))
        .unionByName(repeated(surveys, "repeated_survey"))
    )


def unclassified_panel_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Joined panel rows that fall into no report channel, by segment and survey type."""
    t = tables(spark, sf_dir)
    classified = reports.join_segments(t.panel_surveys, t.panel_members)
    return (
        classified.where(F.col("channel").isNull())
        .groupBy("SegmentName", "SurveyType")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def label_key(label: str) -> F.Column:
    """Case-folded label with surrounding spaces removed."""
    return F.lower(F.trim(F.col(label)))


def sample_source_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample-source labels that differ only by case or surrounding spaces."""
    t = tables(spark, sf_dir)
    labels = (
        t.wave_ledger.select(F.col("sample_source").alias("label"), F.lit("ledger").alias("_src"))
        .unionByName(t.sample_sheet.select(F.col("SampleSource").alias("label"), F.lit("sheet").alias("_src")))
        .where(F.col("label").isNotNull())
    )
    return (
        labels.groupBy(label_key("label").alias("key"))
        .agg(
            F.array_sort(F.collect_set("label")).alias("variants"),
            F.count_if(F.col("_src") == "ledger").cast("long").alias("ledger_rows"),
            F.count_if(F.col("_src") == "sheet").cast("long").alias("sheet_rows"),
        )
        .where(F.size("variants") >= 2)
    )


def respondent_wave_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Returning respondents' outcomes in the previous and the current wave."""
    ledger = tables(spark, sf_dir).wave_ledger
    before = ledger.where(F.col("wave") == settings.PREVIOUS_WAVE).select(
        "respondent_id", F.col("status").alias("status_before"), F.col("sample_source").alias("source_before")
    )
    now = ledger.where(F.col("wave") == settings.CURRENT_WAVE).select(
        "respondent_id", F.col("status").alias("status_now"), F.col("sample_source").alias("source_now")
    )
    return before.join(now, "respondent_id").select(
        "respondent_id",
        "status_before",
        "source_before",
        "status_now",
        "source_now",
        (F.col("source_before") == F.col("source_now")).alias("same_source"),
    )


def invite_response_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per invitation wave: invited, started, reached the ledger, completed."""
    t = tables(spark, sf_dir)
    invited = t.invite_list.select("wave", "respondent_id").distinct()
    seen = online_export_ids(t.export_rows).withColumn("_started", F.lit(True))
    stored = t.wave_ledger.select("wave", "respondent_id", F.col("status").alias("_status"), F.lit(True).alias("_in"))
    joined = invited.join(seen, F.col("respondent_id") == F.col("seen_id"), "left").join(
        stored, ["wave", "respondent_id"], "left"
    )
    counted = joined.groupBy("wave").agg(
        F.count(F.lit(1)).alias("invited"),
        count_where(F.col("_started"), "started"),
        count_where(F.col("_in"), "in_ledger"),
        count_where(F.col("_status") == settings.STATUS_COMPLETED, "completed"),
    )
    return counted.withColumn("completion_rate", F.col("completed") / F.col("invited"))


def vendor_totals_by_wave(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vendor totals of every wave side by side, each wave with its own ``Total``."""
    ledger = tables(spark, sf_dir).wave_ledger
    counts = ledger.groupBy("wave", F.col("sample_source").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"), *vendor_status_counts()
    )
    cols = ["rows", *reports.COUNT_COLUMNS]
    totals = counts.groupBy("wave").agg(*[F.sum(c).cast("long").alias(c) for c in cols])
    return counts.unionByName(totals.withColumn("label", F.lit(reports.TOTAL_LABEL))).select("wave", "label", *cols)


def vendor_totals_collated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vendor totals grouping sample sources case- and trailing-space-insensitively."""
    ledger = reports.filter_wave(tables(spark, sf_dir).wave_ledger, settings.CURRENT_WAVE)
    counts = ledger.groupBy(F.lower(F.rtrim(F.col("sample_source"))).alias("label_key")).agg(
        *vendor_status_counts(), F.count_distinct("sample_source").alias("variants")
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in reports.COUNT_COLUMNS]
    total = counts.agg(*sums).select(
        F.lit(reports.TOTAL_LABEL).alias("label_key"), *reports.COUNT_COLUMNS, F.lit(None).cast("long").alias("variants")
    )
    return counts.unionByName(total)


def status_summary_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four fieldwork status reports in mail order."""
    t = tables(spark, sf_dir)
    return reports.status_report(t.wave_ledger, t.panel_surveys, t.panel_members)
