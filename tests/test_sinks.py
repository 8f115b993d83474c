"""Sinks replace what a rerun replaces and keep what must stay."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from fieldwork.plans import landing
from fieldwork.sources import sinks, workbooks


def test_same_day_publish_replaces_and_other_days_stay(spark):
    root = tempfile.mkdtemp(prefix="publish-") + "/t"
    day1, day2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    sinks.publish_snapshot(spark.createDataFrame([("online", 1)], "feed string, v int"), root, day1)
    sinks.publish_snapshot(spark.createDataFrame([("online", 2)], "feed string, v int"), root, day2)
    sinks.publish_snapshot(spark.createDataFrame([("online", 3), ("offline", 4)], "feed string, v int"), root, day2)
    rows = sorted((r["snapshot_date"], r["feed"], r["v"]) for r in spark.read.parquet(root).collect())
    assert rows == [(day1, "online", 1), (day2, "offline", 4), (day2, "online", 3)]


def test_archive_retry_does_not_duplicate(spark):
    root = tempfile.mkdtemp(prefix="archive-") + "/a"
    df = spark.createDataFrame([(1,), (2,)], "v int")
    first, second = dt.datetime(2024, 3, 1, 6), dt.datetime(2024, 3, 2, 6)
    sinks.archive_snapshot(df, root, first)
    sinks.archive_snapshot(df, root, second)
    sinks.archive_snapshot(df, root, second)
    assert spark.read.parquet(root).count() == 4


def test_compacted_months_have_few_files(spark, tmp_path):
    root = str(tmp_path / "archive")
    for day in range(1, 7):
        rows = spark.createDataFrame([(day, i) for i in range(50)], "day int, v int").repartition(3)
        sinks.archive_snapshot(rows, root, dt.datetime(2024, 2 + day // 5, day, 6))
    before = sinks.read_archive(spark, root)
    want, columns = sorted(map(tuple, before.collect())), before.columns
    assert len(before.inputFiles()) == 18
    assert sinks.compact_archive(spark, root, "202402") == 1
    after = sinks.read_archive(spark, root)
    assert (after.columns, sorted(map(tuple, after.collect()))) == (columns, want)
    opened = after.where("day < 5").select("v")
    assert len([f for f in opened.inputFiles() if "archive_month" in f]) == 1
    sinks.archive_snapshot(spark.createDataFrame([(9, 9)], "day int, v int"), root, dt.datetime(2024, 4, 1))
    assert sinks.read_archive(spark, root).count() == len(want) + 1
    assert sinks.compact_archive(spark, root, "202403", file_bytes=1000) > 1


def test_ledger_versions_are_new_folders(spark):
    root = tempfile.mkdtemp(prefix="ledger-") + "/l"
    df = spark.createDataFrame([("a", "Wave 8")], "respondent_id string, wave string")
    p1 = sinks.write_ledger(df, root)
    p2 = sinks.write_ledger(df.union(df), root)
    assert p1 != p2 and sinks.list_versions(spark, root) == [1, 2]
    assert sinks.read_latest(spark, root).count() == 2
    assert spark.read.parquet(p1).count() == 1


def test_restaging_replaces_files(spark, sf001):
    out = tempfile.mkdtemp(prefix="stage-")
    named = spark.createDataFrame([("u/online_status_20240302.xlsx", b"one")], "name string, content binary")
    workbooks.write_files(named, out).collect()
    again = spark.createDataFrame([("u/online_status_20240302.xlsx", b"two")], "name string, content binary")
    workbooks.write_files(again, out).collect()
    folder = os.path.join(out, "u")
    assert sorted(os.listdir(folder)) == ["online_status_20240302.xlsx"]
    with open(os.path.join(folder, "online_status_20240302.xlsx"), "rb") as fh:
        assert fh.read() == b"two"


def test_stage_landing_exports_one_file_per_folder_and_feed(spark, sf001):
    staged = landing.stage_landing_exports(spark, sf001).collect()
    assert sorted((r["feed"], r["staged_name"]) for r in staged) == [
        ("offline", "offline_status_20240302.xlsx"),
        ("online", "online_status_20240302.xlsx"),
    ]
    assert all(r["length"] == len(r["content"]) for r in staged)


def test_quarantine_keeps_one_row_per_group_of_copies(spark):
    # Made-up export rows: a large group of exact copies (same row_no), near
    # copies differing only in row_no, a NULL-valued pair, and a singleton,
    # spread over several Parquet files.
    from collections import Counter

    from fieldwork.plans import audits
    from fieldwork.sources.tables import SCHEMAS

    base = ("f/online_status_20240301.xlsx", "online")
    rows = [(*base, 5, 1, "u1", "3/1/2024 6:00", "a", "A", 1, 1, "m")] * 300
    rows += [(*base, n, 2, "u2", None, None, None, 2, None, None) for n in (9, 4, 7)]
    rows += [(*base, 11, None, None, None, None, None, None, None, None)] * 2
    rows += [(*base, 3, 3, "u3", None, "b", "B", 3, 2, "q")]
    rows += [("f/online_status_20240302.xlsx", "online", 5, 1, "u1", "3/1/2024 6:00", "a", "A", 1, 1, "m")]
    root = tempfile.mkdtemp(prefix="copies-") + "/export_rows"
    spark.createDataFrame(rows, SCHEMAS["export_rows"]).repartition(4).write.parquet(root)
    report, repeats = audits.split_copies(spark.read.schema(SCHEMAS["export_rows"]).parquet(root))

    got = sorted((r["path"][-13:-5], r["first_row_no"], r["record"], r["copies"]) for r in report.collect())
    assert got == [("20240301", 4, 2, 3), ("20240301", 5, 1, 300), ("20240301", 11, None, 2)]
    expected = Counter(rows)
    for r in [rows[0], rows[301], rows[303]]:
        expected[r] -= 1
    expected -= Counter({rows[-1]: 1, rows[-2]: 1})
    assert Counter(tuple(r) for r in repeats.select(*spark.read.parquet(root).columns).collect()) == +expected


def test_a_rerun_replaces_what_was_published(spark, sf001):
    from fieldwork.plans import daily, landing
    from fieldwork.session import publish_folder

    for job, name in ((daily.repair_exports, "repair_exports"), (landing.stage_landing_exports, "stage_landing_exports")):
        counts = [job(spark, sf001).count() for _ in range(2)]
        folder = publish_folder(spark, name, sf001).removeprefix("file://")
        books = [f for _, _, names in os.walk(folder) for f in names if f.endswith(".xlsx")]
        paths = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".xlsx")]
        assert counts[0] == counts[1] and len(books) == len(set(paths)) > 0
        if name == "repair_exports":
            assert spark.read.parquet(f"{folder}/repaired").count() == counts[0]
        else:
            assert len(books) == counts[0]


def test_rows_without_copies_are_left_out_of_the_comparison(spark, tmp_path):
    from fieldwork.plans import audits
    from fieldwork.sources.tables import SCHEMAS

    columns = dict.fromkeys(audits.EXPORT_CONTENT, "'x'") | {"record": "id % 4990", "status": "3", "EndPartCode": "1"}
    # Made up for the test.
    made = spark.range(5000).selectExpr("'a.xlsx' AS path", "'online' AS feed", "id AS row_no", *[f"{v} AS {c}" for c, v in columns.items()])
    made.write.parquet(str(tmp_path / "rows"))
    report, repeats = audits.split_copies(spark.read.schema(SCHEMAS["export_rows"]).parquet(str(tmp_path / "rows")))
    assert report.count() == repeats.count() == 10
    read = {file.rsplit("/", 1)[0] for file in repeats.inputFiles()}
    assert max(spark.read.parquet(folder).count() for folder in read) == 20


def test_days_of_a_week_are_published_by_one_task(spark, tmp_path):
    """A respondent's rows of neighbouring days move together, and every day still has its own folder."""
    first = dt.date(2024, 3, 4)  # a Monday
    rows = [(feed, first + dt.timedelta(d), d) for feed in ("offline", "online") for d in range(14)]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        sinks.publish_by_name_date(spark.createDataFrame(rows, "feed string, name_date date, v int"), str(tmp_path / "t"))
    finally:
        spark.conf.unset(key)
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert sorted((r.feed, r.name_date, r.v) for r in stored.collect()) == rows
    tasks: dict[tuple[str, int], set[str]] = {}
    for file in (tmp_path / "t").glob("*/*/*.parquet"):
        day = dt.date.fromisoformat(file.parent.name.removeprefix("name_date="))
        tasks.setdefault((file.parent.parent.name, (day - first).days // 7), set()).add(file.name[:10])
    assert [len(parts) for parts in tasks.values()] == [1] * 4
