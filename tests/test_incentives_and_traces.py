"""Incentives are paid once a person, and every export row's way to the ledger is explained."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldwork.operators import people
from fieldwork.plans import daily
from fieldwork.plans import people as people_jobs
from fieldwork.plans.common import newest_export_rows, status_batch
from fieldwork.sources.tables import Tables
from tests.conftest import data_dir

LEDGER = "respondent_id string, panel_id long, sample_source string, status int, completed_at timestamp_ntz"


def test_one_incentive_a_person(spark):
    day = [dt.datetime(2024, 3, d) for d in range(1, 9)]
    new = [
        ("a1", 1, "web", 3, day[4]), ("a2", 2, "web", 3, day[2]), ("a3", 3, "web", 3, None), ("b1", 4, "web", 3, day[1]),
        ("b2", 5, "web", 3, day[2]), ("c1", 6, "web", 4, day[1]), ("d2", 7, None, 3, None), ("d1", None, "street", 3, None),
    ]  # made up for the test
    before = [("b2", 5, "web", 3, day[0]), ("a1", 1, "web", None, None)]
    who = spark.createDataFrame([(r[0], r[0][0]) for r in new], "respondent_id string, person_id string")
    got = people.incentives(spark.createDataFrame(new, LEDGER), spark.createDataFrame(before, LEDGER), who).collect()
    assert sorted(map(tuple, got)) == [("a", "a2", 2, "web", day[2], 3), ("d", "d1", None, "street", None, 2)]


def test_single_ids_are_paid_as_they_are_mailed(spark, sf001):
    paid = {r.respondent_id for r in people_jobs.pay_incentives_once(spark, sf001).collect()}
    single = {r[0] for r in people_jobs.link_respondent_ids(spark, sf001).where("ids = 1").select("respondent_id").collect()}
    mailed = {r[0] for r in people_jobs.respondent_mailing_list(spark, sf001).where("reason = 'incentive'").select("respondent_id").collect()}
    assert paid & single == mailed & single and paid <= mailed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_row_is_explained(spark, folder):
    root = data_dir(folder)
    t = Tables(spark, root)
    traced = daily.trace_export_rows(spark, root).persist()
    rows = newest_export_rows(t).select("path", "row_no").distinct()
    assert rows.join(traced, ["path", "row_no"], "left_anti").count() == 0
    in_batch = traced.where(F.col("fate").isin("skipped", "overwritten", "applied"))
    assert in_batch.count() == status_batch(t).count()
    applied = [r[0] for r in traced.where("fate = 'applied'").select("respondent_id").collect()]
    changed = [r[0] for r in daily.ledger_row_changes(spark, root).select("respondent_id").collect()]
    assert sorted(applied) == sorted(changed) and len(set(applied)) == len(applied)
