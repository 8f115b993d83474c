"""Fieldwork status reports: counts per channel or sample source.

All counts are conditional counts in one aggregate, so each report is one
partial/final hash aggregation. Totals are summed from the grouped counts,
not from a second scan of the input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import clock_time, count_where, vendor_status_counts

COUNT_COLUMNS = ("completed", "disqualified", "over_quota", "in_progress", "part_one_only")
TOTAL_LABEL = "Total"

# Panel report channels, first match wins: (segment, survey type or None, label).
PANEL_CHANNELS = (
    ("DAM", None, "Online DAM"),
    ("ES", "Online", "online - inhouse"),
    ("External", None, "Offline - street intercept"),
    ("ES", "Offline", "Offline - F2F"),
)


def filter_wave(ledger: DataFrame, wave: str = settings.CURRENT_WAVE) -> DataFrame:
    """Ledger rows of one wave."""
    return ledger.where(F.col("wave") == wave)


def updated_after(df: DataFrame, cutoff: dt.datetime = settings.PANEL_CUTOFF, col: str = "LastUpdateDate") -> DataFrame:
    """Rows updated strictly after ``cutoff``; a NULL time is dropped."""
    return df.where(F.col(col) > clock_time(cutoff))


def classify_channel(segment: Column | str = "SegmentName", survey_type: Column | str = "SurveyType") -> Column:
    """Report channel of a panel row, or NULL when no rule matches (exact text)."""
    seg = F.col(segment) if isinstance(segment, str) else segment
    typ = F.col(survey_type) if isinstance(survey_type, str) else survey_type
    expr = None
    for want_seg, want_type, label in PANEL_CHANNELS:
        cond = seg == want_seg
        if want_type is not None:
            cond = cond & (typ == want_type)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def join_segments(
    status: DataFrame, segments: DataFrame, cutoff: dt.datetime = settings.PANEL_CUTOFF
) -> DataFrame:
    """Panel surveys joined to member segments and classified into channels.

    Inner join on equal non-NULL ``ID`` (repeats multiply), then the cutoff
    filter and the channel label.
    """
    joined = updated_after(status, cutoff).join(segments, "ID")
    return joined.withColumn("channel", classify_channel())


def panel_status_counts(status: Column | str = "SurveyStatus") -> list[Column]:
    """Panel counts; the panel has no part-one column."""
    s = F.col(status) if isinstance(status, str) else status
    return [
        count_where(s == "COMPLETED", "completed"),
        count_where(s == "DISQUALIFIED", "disqualified"),
        count_where(s == "OVERQUOTA", "over_quota"),
        count_where(s == "ACTIVE", "in_progress"),
        F.lit(None).cast("long").alias("part_one_only"),
    ]


def append_total_row(counts: DataFrame, label: str = "label", total_label: str = TOTAL_LABEL) -> DataFrame:
    """Append a ``Total`` row of summed counts; empty input still gets one row of zeros.

    An ungrouped aggregate always returns a row, unlike ``rollup``; a NULL
    label stays its own group beside the total.
    """
    count_cols = [c for c in counts.columns if c != label]
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in count_cols]
    total = counts.agg(*sums).select(F.lit(total_label).alias(label), *count_cols)
    return counts.unionByName(total)


def vendor_counts(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    """The five vendor counts per group of ``by``."""
    return ledger.groupBy(*by).agg(*vendor_status_counts())


def vendor_totals(ledger: DataFrame, wave: str = settings.CURRENT_WAVE) -> DataFrame:
    """Counts per sample source of one wave, plus a ``Total`` row."""
    counts = vendor_counts(filter_wave(ledger, wave), ["sample_source"]).withColumnRenamed("sample_source", "label")
    return append_total_row(counts)


def vendor_daily_counts(ledger: DataFrame, wave: str = settings.CURRENT_WAVE) -> DataFrame:
    """Counts per sample source and completion date of one wave."""
    return (
        vendor_counts(filter_wave(ledger, wave), ["sample_source", "completed_on"])
        .withColumnRenamed("sample_source", "label")
        .withColumnRenamed("completed_on", "day")
    )


def panel_totals(classified: DataFrame) -> DataFrame:
    """Panel counts per channel, plus a ``Total`` row."""
    counts = classified.groupBy(F.col("channel").alias("label")).agg(*panel_status_counts())
    total = append_total_row(counts)
    return total.withColumn("part_one_only", F.lit(None).cast("long"))


def panel_daily_counts(classified: DataFrame) -> DataFrame:
    """Panel counts per channel and completion date."""
    return classified.groupBy(
        F.col("channel").alias("label"), F.col("CompletionDate").alias("day")
    ).agg(*panel_status_counts())


def report_position(label: str = "label", day: str | None = "day", by: Sequence[str] = ()) -> Column:
    """Mail order: lower-cased label (NULL first), label, day descending (NULL last), ``Total`` last.

    The window runs over report rows, one per label and day.
    """
    order = [
        (F.col(label) == TOTAL_LABEL).asc_nulls_first(),
        F.lower(F.col(label)).asc_nulls_first(),
        F.col(label).asc_nulls_first(),
    ]
    if day is not None:
        order.append(F.col(day).desc_nulls_last())
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return F.row_number().over(w).cast("int")


def order_report(df: DataFrame, label: str = "label", day: str | None = "day") -> DataFrame:
    """Report rows with their mail-order ``position``."""
    return df.withColumn("position", report_position(label, day))


def totals_and_days(rows: DataFrame, label: str, day: str, counts: Sequence[Column], name: str) -> DataFrame:
    """The sections ``{name}_totals`` and ``{name}_daily`` from one pass over ``rows``.

    Grouping sets count per label and day, per label, and in all. They have no
    row for the whole of an empty input, so the counts of no rows are added to it.
    """
    keyed = rows.withColumns({"label": F.col(label), "day": F.col(day)})
    sets = keyed.groupingSets([["label", "day"], ["label"], []], "label", "day").agg(F.grouping_id().alias("level"), *counts)
    nothing = rows.limit(0).agg(*counts)
    none = [F.lit(None).cast(sets.schema[c].dataType).alias(c) for c in ("label", "day")]
    complete = sets.unionByName(nothing.select(*none, F.lit(3).cast("bigint").alias("level"), *COUNT_COLUMNS))
    summed = complete.groupBy("level", "label", "day").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    return summed.select(
        F.when(F.col("level") == 0, f"{name}_daily").otherwise(f"{name}_totals").alias("section"),
        F.when(F.col("level") == 3, TOTAL_LABEL).otherwise(F.col("label")).alias("label"),
        "day",
        *COUNT_COLUMNS,
    )


def status_report(
    ledger: DataFrame,
    status: DataFrame,
    segments: DataFrame,
    wave: str = settings.CURRENT_WAVE,
    cutoff: dt.datetime = settings.PANEL_CUTOFF,
) -> DataFrame:
    """The four reports in mail order: panel totals, vendor totals, panel daily, vendor daily."""
    panel = totals_and_days(join_segments(status, segments, cutoff), "channel", "CompletionDate", panel_status_counts(), "panel")
    vendor = totals_and_days(filter_wave(ledger, wave), "sample_source", "completed_on", vendor_status_counts(), "vendor")
    return panel.unionByName(vendor).select(
        "section", report_position("label", "day", by=["section"]).alias("position"), "label", "day", *COUNT_COLUMNS
    )
