"""Clock times stay what they are, whatever zone the session reads files in."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldwork.operators import ledger, reports
from fieldwork.plans import runs as run_plans
from fieldwork.sources import sinks
from tests.test_ledger import BATCH_SCHEMA, LEDGER_SCHEMA, RUN, batch_row


@pytest.fixture(params=["Asia/Singapore", "America/New_York"])
def other_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_run_time_and_cutoff(spark, other_zone, tmp_path):
    batch = spark.createDataFrame([batch_row(0, "a", 1, "web", 3, None, 2)], BATCH_SCHEMA)
    new = ledger.upsert_status(spark.createDataFrame([], LEDGER_SCHEMA), batch, "Wave 8", RUN)
    assert new.first().updated_at == RUN

    times = [dt.datetime(2023, 12, 12), dt.datetime(2023, 12, 12, 0, 0, 1)]
    surveys = spark.createDataFrame([(t,) for t in times], "LastUpdateDate timestamp_ntz")
    assert [r[0] for r in reports.updated_after(surveys).collect()] == times[1:]

    sinks.archive_snapshot(batch, str(tmp_path / "archive"), RUN)
    assert spark.read.parquet(str(tmp_path / "archive")).first().archived_at == RUN


def test_durations_over_a_clock_change(spark, other_zone, tmp_path):
    start = dt.datetime(2024, 3, 10, 1, 30)  # New York's clocks go forward at two
    events = [
        (1, "A", 7, 2, "task has started", start),
        (2, "A", 7, 1, "done", start + dt.timedelta(hours=2, seconds=0.5)),
    ]
    spark.createDataFrame(events, "event_no bigint, log_id string, task_id int, status int, message string, logged_at timestamp_ntz").write.parquet(
        str(tmp_path / "task_log.parquet")
    )
    assert run_plans.task_run_durations(spark, str(tmp_path)).first().max_seconds == 7200.5
