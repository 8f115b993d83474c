"""Scheduled-task run log: run states, daily outcomes, prerequisite gates, holidays.

The run log is an append-only event table. A run opens with a start event
under a new log ID; later events of that ID replace its status and message.
Every fold here is an aggregate per log ID (``min_by``/``max_by`` combine
map-side), and gates are evaluated for all dates at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork import settings

RUN_STATE_COLUMNS = ("log_id", "task_id", "started_at", "status", "message", "last_logged_at", "events")


def is_start_event() -> Column:
    return (F.col("status") == settings.RUN_STATUS_STARTED) & (F.col("message") == settings.RUN_START_MESSAGE)


def run_log_state(events: DataFrame) -> DataFrame:
    """One current state row per log ID.

    task ID from the earliest event (by arrival) that has one; start time the
    earliest start event's time; status, message and last time from the event
    that arrived last, whatever its logged time; and the event count.
    """
    last = F.max_by(F.struct("status", "message", "logged_at"), F.col("event_no"))
    folded = events.groupBy("log_id").agg(
        F.min_by("task_id", F.when(F.col("task_id").isNotNull(), F.col("event_no"))).alias("task_id"),
        F.min(F.when(is_start_event(), F.col("logged_at"))).alias("started_at"),
        last.alias("_last"),
        F.count(F.lit(1)).alias("events"),
    )
    return folded.select(
        "log_id",
        "task_id",
        "started_at",
        F.col("_last.status").alias("status"),
        F.col("_last.message").alias("message"),
        F.col("_last.logged_at").alias("last_logged_at"),
        "events",
    )


def started_runs(runs: DataFrame) -> DataFrame:
    """Runs with a start event and a task, with the start date as ``day``."""
    return runs.where(F.col("started_at").isNotNull() & F.col("task_id").isNotNull()).withColumn(
        "day", F.to_date("started_at")
    )


def daily_outcomes(runs: DataFrame) -> DataFrame:
    """Per task and start day: runs, and how many ended succeeded, failed, open or other."""
    s = F.col("status")
    return started_runs(runs).groupBy("task_id", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s == settings.RUN_STATUS_SUCCEEDED).cast("long").alias("succeeded"),
        F.count_if(s == settings.RUN_STATUS_FAILED).cast("long").alias("failed"),
        F.count_if(s == settings.RUN_STATUS_STARTED).cast("long").alias("open"),
        F.count_if(~F.coalesce(s.isin(1, 2, 3), F.lit(False))).cast("long").alias("other"),
    )


def day_range(first: dt.date, last: dt.date) -> Column:
    """Every day from ``first`` to ``last`` as an array column (a fixed calendar)."""
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))


def latest_task_status(
    runs: DataFrame,
    tasks: DataFrame,
    first_day: dt.date = settings.GATE_FIRST_DAY,
    last_day: dt.date = settings.GATE_LAST_DAY,
) -> DataFrame:
    """Per task and day: the status of the latest run started that day, or -1.

    The latest run is the one with the greatest start time, ties to the
    greatest log ID. ``tasks`` holds the task IDs to report on; each gets
    every day of the calendar, expanded from the task list itself.
    """
    per_day = (
        runs.where(F.col("started_at").isNotNull() & F.col("task_id").isNotNull())
        .withColumn("day", F.to_date("started_at"))
        .groupBy("task_id", "day")
        .agg(
            F.max_by(F.struct("status", "log_id"), F.struct("started_at", "log_id")).alias("_latest"),
            F.count(F.lit(1)).alias("runs"),
        )
    )
    grid = tasks.select("task_id").distinct().withColumn("day", F.explode(day_range(first_day, last_day)))
    return grid.join(per_day, ["task_id", "day"], "left").select(
        "task_id",
        "day",
        F.coalesce(F.col("_latest.status"), F.lit(settings.RUN_STATUS_NONE)).cast("int").alias("latest_status"),
        F.col("_latest.log_id").alias("log_id"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
    )


def invalid_statuses(allowed: Column | str = "allowed") -> Column:
    """Sorted distinct allowed statuses outside -1, 1, 2, 3."""
    a = F.col(allowed) if isinstance(allowed, str) else allowed
    valid = F.array(*[F.lit(v) for v in settings.VALID_RUN_STATUSES])
    return F.array_sort(F.array_distinct(F.array_except(a, valid)))


def validate_rules(rules: DataFrame, events: DataFrame) -> DataFrame:
    """Per gate: rule count, repeated rows, invalid statuses, empty rules, unknown tasks."""
    logged_tasks = events.where(F.col("task_id").isNotNull()).select(F.col("task_id").alias("_seen")).distinct()
    rows = rules.join(logged_tasks, F.col("task_id") == F.col("_seen"), "left")
    distinct_rows = rules.select("gate", "rule", "task_id", "allowed").distinct().groupBy("gate").agg(
        F.count(F.lit(1)).alias("_distinct_rows")
    )
    per_gate = rows.groupBy("gate").agg(
        F.count_distinct("rule").alias("rules"),
        F.count(F.lit(1)).alias("_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(invalid_statuses())))).alias("invalid_statuses"),
        F.count_distinct(F.when(F.size("allowed") == 0, F.col("rule"))).alias("empty_rules"),
        F.array_sort(F.collect_set(F.when(F.col("_seen").isNull(), F.col("task_id")))).alias("unknown_tasks"),
    )
    return per_gate.join(distinct_rows, "gate").select(
        "gate",
        "rules",
        (F.col("_rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        F.col("invalid_statuses").cast("array<int>").alias("invalid_statuses"),
        "empty_rules",
        F.col("unknown_tasks").cast("array<int>").alias("unknown_tasks"),
        (F.size("invalid_statuses") == 0).alias("valid"),
    )


def prerequisite_gate(
    runs: DataFrame,
    rules: DataFrame,
    first_day: dt.date = settings.GATE_FIRST_DAY,
    last_day: dt.date = settings.GATE_LAST_DAY,
) -> tuple[DataFrame, DataFrame]:
    """Per valid gate and day: does every rule's task status that day pass?

    Returns ``(gates, rejected)``: the gate results, and the gates rejected
    for listing a status outside -1, 1, 2, 3 (with those statuses). A rule
    passes when its task's latest status that day (-1 when it did not run) is
    in its allowed list; repeated rule rows count once.
    """
    distinct_rules = rules.select("gate", "rule", "task_id", "allowed").distinct()
    gate_check = distinct_rules.groupBy("gate").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(invalid_statuses())))).alias("invalid_statuses")
    )
    rejected = gate_check.where(F.size("invalid_statuses") > 0)
    valid_rules = distinct_rules.join(rejected.select("gate"), "gate", "left_anti")
    status = latest_task_status(runs, valid_rules.select("task_id"), first_day, last_day)
    by_day = valid_rules.withColumn("day", F.explode(day_range(first_day, last_day))).join(
        status.select("task_id", "day", "latest_status"), ["task_id", "day"], "left"
    )
    passes = F.coalesce(F.array_contains("allowed", F.col("latest_status")), F.lit(False))
    gates = (
        by_day.withColumn("_pass", passes)
        .groupBy("gate", "day")
        .agg(
            F.bool_and("_pass").alias("passed"),
            F.array_sort(F.collect_set(F.when(~F.col("_pass"), F.col("rule")))).alias("failing_rules"),
        )
    )
    return gates, rejected


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates (a date listed twice is one date)."""
    return holidays.select("holiday").where(F.col("holiday").isNotNull()).distinct()


def is_weekend(day: Column | str) -> Column:
    """Saturday or Sunday."""
    d = F.col(day) if isinstance(day, str) else day
    return F.dayofweek(d).isin(1, 7)


def flag_holidays(df: DataFrame, date_col: str, holidays: DataFrame, include_weekend: int) -> DataFrame:
    """Add ``is_day_off``: the date is a holiday, or (option 1) a weekend day.

    ``include_weekend`` must be 0 or 1. The holiday calendar is a fixed,
    small table (one row per closure day), so it is broadcast.
    """
    if include_weekend not in (0, 1):
        raise ValueError(f"include_weekend must be 0 or 1, not {include_weekend!r}")
    hol = F.broadcast(holiday_dates(holidays).withColumn("_holiday", F.lit(True)))
    flagged = df.join(hol, F.col(date_col) == F.col("holiday"), "left").drop("holiday")
    off = F.coalesce(F.col("_holiday"), F.lit(False))
    if include_weekend == 1:
        off = off | is_weekend(date_col)
    return flagged.withColumn("is_day_off", off).drop("_holiday")
