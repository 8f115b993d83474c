"""Jobs over the scheduled-task run log, gates and the holiday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import clock_seconds
from fieldwork.operators import runs
from fieldwork.plans.common import tables
from fieldwork.session import run_folder


def run_log_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One current state row per run."""
    return runs.run_log_state(tables(spark, sf_dir).task_log)


def clock_skew_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events logged before the start of their own run."""
    events = tables(spark, sf_dir).task_log
    starts = events.where(runs.is_start_event()).groupBy("log_id").agg(F.min("logged_at").alias("started_at"))
    return (
        events.join(starts, "log_id")
        .where(F.col("logged_at") < F.col("started_at"))
        .select("event_no", "log_id", "status", "logged_at", "started_at")
    )


def duplicate_task_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run-log events recorded more than once (event number ignored)."""
    events = tables(spark, sf_dir).task_log
    return (
        events.groupBy("log_id", "task_id", "status", "message", "logged_at")
        .agg(F.min("event_no").alias("first_event_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_event_no", "log_id", "status", "logged_at", "copies")
    )


def open_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Started runs whose last event still says running."""
    events = tables(spark, sf_dir).task_log
    state = runs.run_log_state(events)
    return state.where(
        (F.col("status") == settings.RUN_STATUS_STARTED) & F.col("started_at").isNotNull()
    ).select("log_id", "task_id", "started_at", "last_logged_at", "events")


def task_daily_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per task and start day: runs and their final outcomes."""
    return runs.daily_outcomes(runs.run_log_state(tables(spark, sf_dir).task_log))


def task_run_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per task: closed runs, their mean and longest duration, and the failure share."""
    state = runs.started_runs(runs.run_log_state(tables(spark, sf_dir).task_log))
    closed = state.where(F.col("status").isin(settings.RUN_STATUS_SUCCEEDED, settings.RUN_STATUS_FAILED))
    seconds = clock_seconds("last_logged_at") - clock_seconds("started_at")
    return closed.withColumn("_seconds", seconds).groupBy("task_id").agg(
        F.count(F.lit(1)).alias("closed_runs"),
        F.avg("_seconds").alias("mean_seconds"),
        F.max("_seconds").cast("double").alias("max_seconds"),
        (F.count_if(F.col("status") == settings.RUN_STATUS_FAILED) / F.count(F.lit(1))).alias("failure_share"),
    )


def latest_task_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per rule task and day: the latest run's status, or -1."""
    t = tables(spark, sf_dir)
    return runs.latest_task_status(runs.run_log_state(t.task_log), t.task_rules.select("task_id"))


def prerequisite_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per valid gate and day: passed, and the failing rules.

    Gates listing a status outside -1, 1, 2, 3 are rejected and written to a
    report table beside the run.
    """
    t = tables(spark, sf_dir)
    gates, rejected = runs.prerequisite_gate(runs.run_log_state(t.task_log), t.task_rules)
    rejected.write.mode("overwrite").parquet(run_folder(spark, "prerequisite_gate") + "/rejected_gates")
    return gates.select("gate", "day", "passed", "failing_rules")


def gate_rule_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checks of the prerequisite rule set, one row per gate."""
    t = tables(spark, sf_dir)
    return runs.validate_rules(t.task_rules, t.task_log)


def holiday_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each run-log date flagged as holiday or weekend, with both day-off options."""
    t = tables(spark, sf_dir)
    days = t.task_log.select(F.to_date("logged_at").alias("day")).distinct()
    with_weekend = runs.flag_holidays(days, "day", t.holiday_calendar, 1).withColumnRenamed(
        "is_day_off", "skip_with_weekend"
    )
    both = runs.flag_holidays(with_weekend, "day", t.holiday_calendar, 0).withColumnRenamed(
        "is_day_off", "skip_without_weekend"
    )
    return both.select(
        "day",
        F.col("skip_without_weekend").alias("is_holiday"),
        runs.is_weekend("day").alias("is_weekend"),
        "skip_with_weekend",
        "skip_without_weekend",
    )


def business_day_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """On days off a gated job is skipped; otherwise the prerequisite gate decides."""
    t = tables(spark, sf_dir)
    gates, _ = runs.prerequisite_gate(runs.run_log_state(t.task_log), t.task_rules)
    flagged = runs.flag_holidays(gates, "day", t.holiday_calendar, 1)
    passed = F.when(~F.col("is_day_off"), F.col("passed"))
    return flagged.select(
        "gate",
        "day",
        F.col("is_day_off").alias("skipped"),
        passed.alias("passed"),
        F.coalesce(passed, F.lit(False)).alias("run"),
    )
