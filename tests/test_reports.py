"""The status report joins the panel tables once and keeps its totals."""

from __future__ import annotations

from fieldwork.operators import reports
from fieldwork.sources.tables import Tables


def test_one_join_for_all_panel_reports(spark, sf001):
    t = Tables(spark, sf001)
    report = reports.status_report(t.wave_ledger, t.panel_surveys, t.panel_members)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1


def test_totals_of_nothing(spark, sf001):
    t = Tables(spark, sf001)
    rows = reports.status_report(t.wave_ledger.limit(0), t.panel_surveys.limit(0), t.panel_members).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("panel_totals", 1, "Total", None, 0, 0, 0, 0, None),
        ("vendor_totals", 1, "Total", None, 0, 0, 0, 0, 0),
    ]
