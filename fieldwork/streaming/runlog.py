"""Run-log state and daily task outcomes maintained as events stream in.

Spark's own streaming aggregation keeps the state of every run in its state
store. In update mode a micro-batch returns the runs that it touched, and only
those are written. Every event counts: there is no watermark, because a late
event (or one logged before its run's start) still changes its run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import runs
from fieldwork.streaming import state

STATE_SCHEMA = (
    "log_id string, task_id int, started_at timestamp_ntz, status int, message string, last_logged_at timestamp_ntz, events bigint"
)


def run_states(events: DataFrame) -> DataFrame:
    """One state for each run, by aggregates that a stream can carry on from micro-batch to micro-batch."""
    folded = events.groupBy("log_id").agg(
        F.min_by("task_id", F.when(F.col("task_id").isNotNull(), F.col("event_no"))).alias("task_id"),
        F.min(F.when(runs.is_start_event(), F.col("logged_at"))).alias("started_at"),
        F.max_by(F.struct("status", "message", "logged_at"), F.col("event_no")).alias("_last"),
        F.count(F.lit(1)).alias("events"),
    )
    last = [F.col("_last.status").alias("status"), F.col("_last.message").alias("message"), F.col("_last.logged_at").alias("last_logged_at")]
    return folded.select("log_id", "task_id", "started_at", *last, "events")


def current_states(spark: SparkSession, state_root: str) -> DataFrame:
    """The state of every run so far."""
    return state.read_changes(spark, state_root, "log_id", STATE_SCHEMA).select(*runs.RUN_STATE_COLUMNS)


def _follow(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, files: int | None, then: Callable[[int], None] = lambda batch_id: None
) -> None:
    """Write the runs that each micro-batch touches, and call ``then`` after each."""

    def handle(touched: DataFrame, batch_id: int) -> None:
        state.write_changes(touched, state_root, batch_id)
        then(batch_id)

    state.run_available(run_states(state.file_stream(spark, source, files)), handle, checkpoint, mode="update")


def stream_run_log_state(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the run-log stream over everything available; return the current run states."""
    _follow(spark, source, state_root, checkpoint, max_files_per_trigger)
    return current_states(spark, state_root)


def stream_task_daily_outcomes(
    spark: SparkSession,
    source: str,
    state_root: str,
    outcome_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep run states and the per-task, per-day outcomes current as events arrive.

    After each micro-batch the outcomes (a row for each task and day) are
    derived from the run states and published as a new version.
    """
    outcomes = state.VersionedState(spark, outcome_root)

    def publish(batch_id: int) -> None:
        outcomes.write(runs.daily_outcomes(current_states(spark, state_root)), batch_id)

    _follow(spark, source, state_root, checkpoint, max_files_per_trigger, publish)
    current = outcomes.current()
    return current if current is not None else runs.daily_outcomes(current_states(spark, state_root))
