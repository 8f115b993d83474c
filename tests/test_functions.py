"""Edge cases of the column functions and small operators."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldwork import functions as fx
from fieldwork.operators import cleaning, files, reports, runs
from fieldwork.sources import workbooks


def one_col(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_completion_time(spark):
    cases = {
        "03/01/2024 06:05": dt.datetime(2024, 3, 1, 6, 5),
        "3/1/2024 6:5": dt.datetime(2024, 3, 1, 6, 5),
        "03/01/2024  06:05": dt.datetime(2024, 3, 1, 6, 5),
        "03/01/2024 06:05:00": None,
        "2024-03-01 06:05": None,
        "02/30/2024 10:00": None,
        "1/1/2024 24:00": None,
        "1/1/24 10:00": None,
        " 03/01/2024 06:05": None,
        "03/01/2024 06:05 ": None,
        "03/01/2024 06:05\n": None,
        "03/01/2024\t06:05": None,
        "": None,
        "bad": None,
        None: None,
    }
    got = one_col(spark, list(cases), fx.parse_completion_ts(F.col("x")))
    assert dict(zip(cases, got)) == cases


def test_panel_id_normalisation(spark):
    values = [None, "0", "12.0", "12.9", " 7 ", "N/A", "nan", "-3.5"]
    assert one_col(spark, values, fx.normalize_panel_id("x")) == [None, None, 12, 12, 7, None, None, -3]


def test_panel_id_text_is_an_error(spark):
    with pytest.raises(Exception, match="not a number"):
        one_col(spark, ["abc"], fx.normalize_panel_id("x"))


def test_backfill_and_part_code(spark):
    df = spark.createDataFrame([("a", "b", 1), (None, "b", 2), (None, None, None)], "t string, i string, p int")
    rows = df.select(fx.backfill_id("t", "i"), fx.normalize_part_code("p")).collect()
    assert [tuple(r) for r in rows] == [("a", 1), ("b", None), (None, None)]


def test_export_name_parsing(spark):
    paths = ["f/u1/online_status_20240301.xlsx", "f/u1/offline_status_20240229 (1).xlsx", "f/u1/Online_status_20240301.xlsx",
             "f/u1/online_status_x.xlsx", "f/u1/online_status_20240301.xlsx.lock", "f/u1/online_status_20240301.xlsx\n"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [tuple(r) for r in df.select(fx.folder_of("p"), fx.export_feed("p"), fx.export_name_date("p")).collect()]
    assert got == [("f/u1", "online", dt.date(2024, 3, 1)), ("f/u1", "offline", dt.date(2024, 2, 29)),
                   ("f/u1", None, None), ("f/u1", "online", None), ("f/u1", None, None), ("f/u1", None, None)]


def test_sample_join_edges(spark):
    export = spark.createDataFrame(
        [("p", "online", 1, "A"), ("p", "online", 2, "B"), ("p", "online", 3, None), ("p", "offline", 4, "A")],
        "path string, feed string, row_no bigint, ID string",
    )
    sheet = spark.createDataFrame(
        [("online", 10, "B", "s", "1", 0), ("online", 11, "B", "s", "2", 0), ("online", 12, None, "t", "3", 1)],
        "feed string, row_no bigint, ID string, SampleSource string, PPRespID string, IsTest int",
    )
    got = sorted((r["row_no"], r["sheet_row_no"]) for r in cleaning.enrich_with_sample(export, sheet, salt_buckets=4).collect())
    assert got == [(2, 10), (2, 11), (3, 12)]


def test_latest_snapshot_prefers_modification_time_and_needs_both_feeds(spark):
    schema = "path string, feed string, modification_time timestamp, length bigint"
    t = dt.datetime
    cat = spark.createDataFrame(
        [("u/online_status_20240302.xlsx", "online", t(2024, 3, 2), 1), ("u/online_status_20240301.xlsx", "online", t(2024, 3, 3), 1),
         ("u/offline_status_20240301.xlsx", "offline", t(2024, 3, 1), 1)],
        schema,
    )
    got = {r["feed"]: r["path"] for r in files.latest_snapshot(cat).collect()}
    assert got == {"online": "u/online_status_20240301.xlsx", "offline": "u/offline_status_20240301.xlsx"}
    with pytest.raises(ValueError, match="offline"):
        files.latest_snapshot(cat.where("feed = 'online'"))


def test_total_row_on_empty_report_and_null_label(spark):
    empty = spark.createDataFrame([], "label string, completed bigint")
    assert [tuple(r) for r in reports.append_total_row(empty).collect()] == [("Total", 0)]
    some = spark.createDataFrame([(None, 2), ("a", 1)], "label string, completed bigint")
    assert sorted(map(tuple, reports.append_total_row(some).collect()), key=str) == sorted([(None, 2), ("a", 1), ("Total", 3)], key=str)


def test_channel_rules_and_report_order(spark):
    df = spark.createDataFrame([("DAM", None), ("ES", "Online"), ("Other", "Online"), ("ES", None), ("ES", "Offline")], "s string, t string")
    assert one_col(spark, [], F.lit(1)) == []
    got = [r[0] for r in df.select(reports.classify_channel("s", "t")).collect()]
    assert got == ["Online DAM", "online - inhouse", None, None, "Offline - F2F"]
    labels = spark.createDataFrame([("Online DAM",), ("online - inhouse",), (None,), ("Total",)], "label string")
    ordered = [r["label"] for r in reports.order_report(labels, day=None).orderBy("position").collect()]
    assert ordered == [None, "online - inhouse", "Online DAM", "Total"]


def test_updated_after_cutoff(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2023, 12, 12),), (t(2023, 12, 12, 0, 1),), (None,)], "LastUpdateDate timestamp_ntz")
    assert reports.updated_after(df).count() == 1


def test_holiday_option_must_be_zero_or_one(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 13),)], "day date")
    hol = spark.createDataFrame([(dt.date(2024, 1, 1), "x")], "holiday date, name string")
    assert runs.flag_holidays(days, "day", hol, 1).first()["is_day_off"] is True
    assert runs.flag_holidays(days, "day", hol, 0).first()["is_day_off"] is False
    with pytest.raises(ValueError):
        runs.flag_holidays(days, "day", hol, 2)


def test_gate_rules(spark):
    t = dt.datetime
    events = spark.createDataFrame([(1, "L1", 5, 2, "task has started", t(2024, 1, 2, 8)), (2, "L1", 5, 1, "done", t(2024, 1, 2, 9))],
                                   "event_no bigint, log_id string, task_id int, status int, message string, logged_at timestamp_ntz")
    rules = spark.createDataFrame([("g", "absent ok", 99, [-1]), ("g", "ran", 5, [1]), ("bad", "zero", 5, [0, 1]), ("g", "ran", 5, [1])],
                                  "gate string, rule string, task_id int, allowed array<int>")
    gates, rejected = runs.prerequisite_gate(runs.run_log_state(events), rules, dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    got = {(r["gate"], r["day"]): (r["passed"], list(r["failing_rules"])) for r in gates.collect()}
    assert got == {("g", dt.date(2024, 1, 2)): (True, []), ("g", dt.date(2024, 1, 3)): (False, ["ran"])}
    assert [r["gate"] for r in rejected.collect()] == ["bad"]


def make_workbook(rows: list[list]) -> bytes:
    import pandas as pd

    return workbooks.encode_workbook(pd.DataFrame(rows[1:], columns=rows[0]))


def zipped(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_archives_and_workbooks(spark):
    header = ["record", "uuid", "date", "id_temp", "ID", "status", "EndPartCode", "markers", "extra"]
    good = make_workbook([header, [1, "u1", "03/01/2024 06:05", "N/A", "X ", 3, None, "a,b", "z"], [2.0, "u2", None, "p", "p", "4", 1, "", None]])
    missing = make_workbook([["record", "uuid"], [1, "u"]])
    landing = spark.createDataFrame(
        [("l/a.zip", zipped({"a.xlsx": good, "notes.txt": b"x"})), ("l/b.zip", zipped({"b.xlsx": missing})), ("l/c.txt", b"x")],
        "path string, content binary",
    )
    unzipped = workbooks.unzip_exports(landing)
    members = {r["path"]: (r["member"], r["member_count"]) for r in unzipped.collect()}
    assert members == {"l/a.zip": ("a.xlsx", 2), "l/b.zip": ("b.xlsx", 1)}
    rows = [r.asDict() for r in workbooks.read_workbooks(unzipped).orderBy("row_no").collect()]
    assert [(r["path"], r["row_no"], r["record"], r["id_temp"], r["ID"], r["status"], r["EndPartCode"], r["markers"]) for r in rows] == [
        ("l/a.zip", 1, 1, None, "X ", 3, None, "a,b"),
        ("l/a.zip", 2, 2, "p", "p", 4, 1, None),
    ]
    report = {r["path"]: (list(r["missing_columns"]), list(r["extra_columns"]), r["valid"], r["data_rows"])
              for r in workbooks.validate_workbooks(unzipped).collect()}
    assert report["l/a.zip"] == ([], ["extra"], True, 2)
    assert report["l/b.zip"][2] is False and "status" in report["l/b.zip"][0]


def test_broken_archive_is_an_error(spark):
    landing = spark.createDataFrame([("l/x.zip", b"not a zip")], "path string, content binary")
    with pytest.raises(Exception, match="cannot open archive"):
        workbooks.unzip_exports(landing).collect()


def test_shared_string_workbook_and_sparse_cells(spark):
    # A hand-built workbook whose text cells point into a shared-string table.
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    shared = f'<sst {ns}><si><t>record</t></si><si><t>uuid</t></si><si><t>date</t></si><si><t>id_temp</t></si>' \
             f'<si><t>ID</t></si><si><t>status</t></si><si><t>EndPartCode</t></si><si><t>markers</t></si>' \
             f'<si><r><t>ab</t></r><r><t>c</t></r></si><si><t> NA</t></si></sst>'
    header = "".join(f'<c r="{col}1" t="s"><v>{i}</v></c>' for i, col in enumerate("ABCDEFGH"))
    row2 = '<c r="A2"><v>7</v></c><c r="B2" t="s"><v>8</v></c><c r="D2" t="s"><v>9</v></c><c r="F2" t="str"><v>3</v></c>'
    sheet = f'<worksheet {ns}><sheetData><row r="1">{header}</row><row r="2">{row2}</row><row r="3"></row></sheetData></worksheet>'
    book = zipped({"xl/sharedStrings.xml": shared.encode(), "xl/worksheets/sheet1.xml": sheet.encode()})
    landing = spark.createDataFrame([("l/s.zip", zipped({"s.xlsx": book}))], "path string, content binary")
    rows = workbooks.read_workbooks(workbooks.unzip_exports(landing)).collect()
    assert [(r["row_no"], r["record"], r["uuid"], r["date"], r["id_temp"], r["status"]) for r in rows] == [(1, 7, "abc", None, " NA", 3)]


def completion_time_model(text):
    """The completion-time rule written plainly in Python, one value at a time."""
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})", re.sub(" {2,}", " ", text))
    if not m:
        return None
    month, day, year, hour, minute = (int(g) for g in m.groups())
    try:
        return dt.datetime(year, month, day, hour, minute)
    except ValueError:
        return None


_two = st.integers(0, 99).flatmap(lambda n: st.sampled_from([str(n), f"{n:02d}"]))
_pad = st.sampled_from(["", " ", "  ", "\t", "\n"])
_shaped = st.builds(
    lambda a, m, d, y, b, h, mi, c, tail: f"{a}{m}/{d}/{y}{b}{h}:{mi}{c}{tail}",
    _pad,
    _two,
    _two,
    st.integers(0, 12000).map(str),
    st.sampled_from([" ", "  ", "   ", "\t", "", "T"]),
    _two,
    _two,
    _pad,
    st.sampled_from(["", "", ":00", "x"]),
)
_noise = st.text(alphabet="0123456789/: \t\nAPM-", max_size=20)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(_shaped, _noise, st.none()), min_size=1, max_size=300))
def test_completion_time_matches_plain_model(spark, texts):
    got = one_col(spark, texts, fx.parse_completion_ts(F.col("x")))
    assert got == [completion_time_model(t) for t in texts]


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_late_files_match_pair_count(spark, seed):
    # A made-up catalogue: one hot folder, few distinct times and dates so ties
    # are common, times before 1970, a NULL time and names without a date.
    import random

    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(400):
        folder = "hot" if rnd.random() < 0.7 else f"f{rnd.randrange(4)}"
        feed = rnd.choice(["online", "offline"])
        day = rnd.randrange(12)
        name = f"{feed}_status_{(base + dt.timedelta(days=day)):%Y%m%d} ({i}).xlsx" if i % 50 else f"{feed}_status_x{i}.xlsx"
        when = None if i == 7 else base + dt.timedelta(minutes=rnd.randrange(40) * 37, days=rnd.choice([0, 0, 0, -20000]))
        rows.append((f"r/{folder}/{name}", when, 10))
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length long")
    got = {r["path"]: r["overtaken"] for r in files.late_files(df).collect()}

    parsed = [(p, p.rsplit("/", 1)[0], feed_and_name_date(p), m) for p, m, _ in rows]
    expected = {}
    for p, folder, (feed, day), m in parsed:
        if day is None or m is None:
            continue
        n = sum(
            1
            for q, f2, (feed2, day2), m2 in parsed
            if f2 == folder and feed2 == feed and day2 is not None and m2 is not None and day2 > day and m2 < m
        )
        if n:
            expected[p] = n
    assert expected and got == expected


def feed_and_name_date(path):
    m = re.fullmatch(r"(offline|online)_status_([0-9]{8})?.*\.xlsx", path.rsplit("/", 1)[1])
    if not m:
        return None, None
    return m.group(1), (dt.datetime.strptime(m.group(2), "%Y%m%d").date() if m.group(2) else None)


def test_late_files_of_an_empty_catalogue(spark):
    df = spark.createDataFrame([("r/f/notes.txt", dt.datetime(2024, 3, 1), 1)], "path string, modification_time timestamp, length long")
    out = files.late_files(df)
    assert out.columns == ["path", "folder", "feed", "name_date", "modification_time", "overtaken"]
    assert out.collect() == []


def test_workbooks_keep_long_numbers_and_any_character():
    """The texts are made up for the test."""
    rows = [["n", "t"], [12345678901234567, "a\x01b_x0041_ <&>"], [-3, "\x0b"]]
    cells = [list(c.values()) for _, c in workbooks.iter_sheet_rows(make_workbook(rows))]
    assert cells == rows
