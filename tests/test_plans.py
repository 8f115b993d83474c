"""Physical plans: Python only where no Spark reader exists; filters reach the scans."""

from __future__ import annotations

import re

import pytest

from fieldwork import settings
from fieldwork.operators import ledger, reports
from fieldwork.plans import audits, daily, history, runs
from fieldwork.plans.common import status_batch
from fieldwork.sources.tables import Tables

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        daily.prepare_status_batch,
        daily.collapse_duplicates,
        daily.ledger_change_summary,
        audits.status_summary_report,
        audits.missing_id_audit,
        audits.late_export_files,
        history.fieldwork_progress_history,
        history.respondent_timeline,
        history.daily_report_history,
        runs.prerequisite_gate,
    ],
)
def test_no_python_in_relational_jobs(spark, sf001, job):
    assert not PYTHON_NODES.search(plan_of(job(spark, sf001)))


def test_wave_filter_and_columns_reach_the_ledger_scan(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_of(reports.vendor_totals(t.wave_ledger, settings.CURRENT_WAVE))
    assert "PushedFilters: [IsNotNull(wave), EqualTo(wave,Wave 8)]" in plan
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "respondent_id" not in scan and "updated_at" not in scan


def test_export_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(audits.missing_id_audit(spark, sf001))
    assert re.search(r"ReadSchema: struct<path:string,id_temp:string,ID:string>", plan)


def test_few_and_many_files_are_read_by_one_plan(spark, sf001):
    from fieldwork.operators import files

    t = Tables(spark, sf001)
    for chosen in (files.latest_snapshot(t.export_files), files.daily_files(t.export_files)):
        plan = plan_of(files.rows_of_files(chosen, t.export_rows))
        assert "In(path" not in plan and re.search(r"Join.*path", plan)


def test_upsert_shuffles_are_bounded(spark, sf001):
    t = Tables(spark, sf001)
    new = ledger.upsert_status(t.wave_ledger, status_batch(t), settings.CURRENT_WAVE, settings.RUN_TS)
    plan = plan_of(new)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 6
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
