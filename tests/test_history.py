"""The set-based replay equals applying every day's batch one day at a time."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.operators import files, history
from fieldwork.plans.common import replay_batches
from fieldwork.sources.tables import SCHEMAS, Tables
from tests.ledger_model import apply_rows

COLS = ["seq", "respondent_id", "panel_id", "sample_source", "status", "part_code", "completed_at", "completed_on", "name_date", "run_time"]


def day_by_day(spark, folder):
    """Replay with a Python loop over days, each day applied row by row."""
    t = Tables(spark, folder)
    daily = files.daily_files(t.export_files)
    batches = history.replay_batches(daily, t.export_rows, t.sample_sheet, t.invite_list, settings.CURRENT_WAVE)
    rows = [dict(zip(COLS, r)) for r in batches.select(*COLS).collect()]
    days = sorted({r["name_date"] for r in rows})
    state: dict = {}
    reports = {}
    for d in days:
        todays = sorted((r for r in rows if r["name_date"] == d), key=lambda r: r["seq"])
        state = apply_rows(state, todays, "refresh", None)
        counts: dict = {}
        for v in state.values():
            c = counts.setdefault(v["sample_source"], Counter())
            s, p = v["status"], v["part_code"]
            c["completed"] += s == 3
            c["disqualified"] += s == 1
            c["over_quota"] += s == 2
            c["in_progress"] += s == 4 and p is None
            c["part_one_only"] += s == 4 and p == 1
        reports[d] = counts
    return t, state, reports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_day_by_day(spark, folder):
    from tests.conftest import data_dir

    t, state, _ = day_by_day(spark, data_dir(folder))
    batches = history.replay_batches(
        files.daily_files(t.export_files), t.export_rows, t.sample_sheet, t.invite_list, settings.CURRENT_WAVE
    )
    out = history.replay(t.wave_ledger, batches, settings.CURRENT_WAVE, bucket_rows=5)
    got = {r["respondent_id"]: r.asDict() for r in out.where("wave = 'Wave 8'").collect()}
    assert got.keys() == state.keys()
    for rid, expected in state.items():
        assert {k: got[rid][k] for k in expected} == expected, rid
    others = out.where("wave <> 'Wave 8'").count()
    assert others == t.wave_ledger.where("wave <> 'Wave 8'").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_history_equals_day_by_day(spark, folder):
    from tests.conftest import data_dir

    t, _, reports = day_by_day(spark, data_dir(folder))
    daily = files.daily_files(t.export_files)
    batches = history.replay_batches(daily, t.export_rows, t.sample_sheet, t.invite_list, settings.CURRENT_WAVE)
    out = history.cumulative_report(history.report_history(batches, bucket_rows=5), history.name_dates(daily))
    names = ["completed", "disqualified", "over_quota", "in_progress", "part_one_only"]
    got = {(r["name_date"], r["label"]): tuple(r[n] for n in names) for r in out.collect()}
    expected = {}
    for d in {r["name_date"] for r in daily.select("name_date").collect()}:
        counts = reports.get(d, {})
        total = Counter()
        for label, c in counts.items():
            expected[(d, label)] = tuple(c[n] for n in names)
            total.update(c)
        expected[(d, "Total")] = tuple(total[n] for n in names)
    assert got == expected


def test_report_history_keeps_only_rows_that_move(spark):
    # Made up for the test: 20 respondents in 30 daily exports, complete from the tenth day on.
    batches = spark.range(600).selectExpr(
        "cast(id % 20 AS string) AS respondent_id", "id AS seq", "'a' AS sample_source", "if(id < 200, 4, 3) AS status",
        "cast(NULL AS int) AS part_code", "date_add(DATE'2024-01-01', cast(id div 20 AS int)) AS name_date",
    )
    moves = history.report_history(batches)
    assert spark.read.parquet(*moves.inputFiles()).count() == 40
    got = {(r.name_date.day, r.completed, r.in_progress) for r in moves.collect()}
    assert got == {(1, 0, 20), (11, 20, -20)}


def test_replayed_batches_keep_the_order_of_rows_with_gaps(spark):
    # Made up for the test: two days, both feeds, row numbers with gaps, and a sheet that lists an ID twice.
    paths = {f"u/{feed}_status_{day}.xlsx": feed for day in (20240102, 20240101) for feed in ("online", "offline")}
    rows = [(path, feed, n, n, "u", None, None, i, 4, None, None) for path, feed in paths.items() for n, i in ((1, "a"), (2, "b"), (900, "a"), (10**12, "b"))]
    t = Tables(spark, "")
    t._read = {
        "export_files": spark.createDataFrame([(p, f, dt.datetime(2024, 1, 3), 1) for p, f in paths.items()], SCHEMAS["export_files"]),
        "export_rows": spark.createDataFrame(rows, SCHEMAS["export_rows"]),
        "sample_sheet": spark.createDataFrame([(f, n, i, f"{f}{n}", "1", 0) for f in ("online", "offline") for n, i in ((7, "a"), (5, "a"), (6, "b"))], SCHEMAS["sample_sheet"]),
        "invite_list": spark.createDataFrame([("a", "Wave 8"), ("b", "Wave 8")], SCHEMAS["invite_list"]),
    }
    day = [("a", 5), ("a", 7), ("b", 6), ("a", 5), ("a", 7), ("b", 6)]
    want = [(d, i, f"{feed}{n}") for d in (1, 2) for feed in ("offline", "online") for i, n in day]
    ordered = replay_batches(t).orderBy("seq").collect()
    assert [(r.name_date.day, r.respondent_id, r.sample_source) for r in ordered] == want
    assert len({r.seq for r in ordered}) == len(want)
    assert 0 <= ordered[0].seq.place and ordered[-1].seq.place < len(rows)

    first = replay_batches(t, until=F.lit(dt.date(2024, 1, 1)))
    assert spark.read.parquet(*first.inputFiles()).count() == len(want) / 2  # later days are not even written
    assert replay_batches(t, until=F.lit(None).cast("date")).count() == 0
