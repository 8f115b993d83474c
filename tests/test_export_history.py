"""A history in folders by feed and name date gives the same rows from fewer reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldwork.functions import export_feed
from fieldwork.operators import files
from fieldwork.plans.common import repaired_newest
from fieldwork.sources import sinks
from fieldwork.sources.tables import Tables, table_path
from tests.compare import multiset


def scans(node):
    """The file scans of a plan that has run, through its finished stages."""
    if "Scan parquet" in node.nodeName():
        yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        below = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        below = [node.plan()]
    else:
        below = [node.children().apply(i) for i in range(node.children().size())]
    for child in below:
        yield from scans(child)


def test_daily_repair_reads_the_newest_days_only(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    for name in ("export_files", "sample_sheet"):
        getattr(t, name).write.parquet(table_path(str(tmp_path), name))
    undated = t.export_rows.limit(3).withColumn("path", F.lit("other/online_status_latest.xlsx"))  # made up for the test
    rows = t.export_rows.unionByName(undated).withColumns({"feed": export_feed("path"), "name_date": files.history_day()})
    sinks.publish_by_name_date(rows, table_path(str(tmp_path), "export_rows"))

    stored = Tables(spark, str(tmp_path))
    assert "name_date" in stored.export_rows.columns
    want, repaired = repaired_newest(t), repaired_newest(stored)
    assert multiset(repaired.select(want.columns).collect()) == multiset(want.collect())
    plan = repaired._jdf.queryExecution().executedPlan()
    assert "dynamicpruning" in plan.toString()

    found = files.rows_of_files(files.latest_snapshot(t.export_files), stored.export_rows)
    found.collect()
    read = [s.metrics().apply("numOutputRows").value() for s in scans(found._jdf.queryExecution().executedPlan()) if "row_no#" in s.toString()]
    days = files.latest_snapshot(t.export_files).select("feed", files.history_day().alias("name_date")).distinct()
    assert read == [rows.join(days, ["feed", "name_date"], "left_semi").count()]
    assert read[0] < rows.count() / 20

    late = spark.createDataFrame([("other/online_status_latest.xlsx", "online")], "path string, feed string")
    assert files.rows_of_files(late, stored.export_rows).count() == 3
