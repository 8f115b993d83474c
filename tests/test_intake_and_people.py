"""Intake workbooks, the archive update, linked respondent IDs and the mailing list."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd
import pytest

from fieldwork import settings
from fieldwork.operators import people
from fieldwork.operators.ordering import number_rows
from fieldwork.plans import intake
from fieldwork.plans import people as people_jobs
from fieldwork.sources import workbooks
from tests.conftest import data_dir

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def office_workbook(sheets: dict[str, str]) -> bytes:
    """A workbook made up for the test: sheet name to its rows' XML, dates in cell style 1 and 2."""
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {name: f"sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)}
    names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(parts, 1))
    links = "".join(f'<Relationship Id="r{i}" Target="worksheets/{p}"/>' for i, p in enumerate(parts.values(), 1))
    files = {
        "xl/workbook.xml": f'<workbook {_NS} xmlns:r="{rel}"><sheets>{names}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>',
        "xl/styles.xml": f'<styleSheet {_NS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
    }
    files |= {f"xl/worksheets/{parts[n]}": f"<worksheet {_NS}><sheetData>{x}</sheetData></worksheet>" for n, x in sheets.items()}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as book:
        for name, text in files.items():
            book.writestr(name, text)
    return buf.getvalue()


def text_cells(*values: str) -> str:
    return "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in values)


def test_date_cells_and_named_sheets():
    book = office_workbook({
        "Notes": f"<row>{text_cells('a note')}</row>",
        "Online": '<row><c s="1"><v>45269.85277777778</v></c><c s="2"><v>45269.5</v></c><c s="3"><v>2.5</v></c><c><v>7</v></c></row>',
    })
    assert list(workbooks.iter_sheet_rows(book)) == [(1, {0: "a note"})]
    [(_, cells)] = workbooks.iter_sheet_rows(book, "Online")
    assert cells[0].time() == dt.datetime(2023, 12, 9, 20, 28)
    assert cells[1].time() == dt.datetime(2023, 12, 9, 12)
    assert not isinstance(cells[2], workbooks.DateCell) and cells[3] == 7
    with pytest.raises(ValueError, match="no sheet Offline"):
        list(workbooks.iter_sheet_rows(book, "Offline"))


def test_workbooks_reject_more_rows_than_a_sheet_holds():
    workbooks.check_sheet_rows("fits.xlsx", 1_048_575)
    with pytest.raises(ValueError, match="long.xlsx: 1048576 rows"):
        workbooks.check_sheet_rows("long.xlsx", 1_048_576)


def test_archives_report_what_they_cannot_read(spark):
    header = f"<row>{text_cells(*settings.EXPORT_COLUMNS)}</row>"
    row = '<row><c><v>1</v></c><c r="C2" s="1"><v>45269.5</v></c><c r="D2" t="inlineStr"><is><t>R1</t></is></c><c r="F2"><v>3</v></c></row>'

    def zipped(book: bytes) -> bytes:
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as archive:
            archive.writestr("x.xlsx", book)
        return buf.getvalue()

    good = zipped(office_workbook({"A": header + row}))
    # The second and third archive are damaged on purpose.
    listing = spark.createDataFrame(
        [("a.zip", good), ("b.zip", good[: len(good) // 2]), ("c.zip", zipped(office_workbook({"A": f"<row>{text_cells('record')}</row>"})))],
        "path string, content binary",
    )
    decoded = workbooks.read_archives(listing).cache()
    [got] = workbooks.sound_rows(decoded).collect()
    assert (got.path, got.row_no, got.record, got.id_temp, got.ID, got.status) == ("a.zip", 1, 1, "R1", None, 3)
    assert got.date_time == "2023-12-09 12:00:00"
    problems = {r.path: r for r in workbooks.archive_problems(decoded).collect()}
    assert set(problems) == {"b.zip", "c.zip"}
    assert problems["b.zip"].problem.startswith("broken") and "status" in problems["c.zip"].missing_columns


def test_numbers_follow_the_order_over_all_tasks(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 as a", "case when id % 3 > 0 then 'hot' end as b")
    got = number_rows(rows.repartition(5), ["b", "a", "id"]).toPandas().sort_values("seq")
    want = rows.orderBy("b", "a", "id").toPandas()
    assert got["seq"].tolist() == list(range(5000)) and got["id"].tolist() == want["id"].tolist()
    assert number_rows(rows.where("id < 0"), ["id"]).count() == 0


def test_archive_update_reaches_the_ledger(spark, sf001):
    new = intake.ingest_archives_to_ledger(spark, sf001).toPandas()
    old = spark.read.parquet(f"{sf001}/wave_ledger.parquet").toPandas()
    assert not new.duplicated(["wave", "respondent_id"]).any()
    assert (new["wave"] != settings.CURRENT_WAVE).sum() == (old["wave"] != settings.CURRENT_WAVE).sum()
    updated = new[new["updated_at"] == pd.Timestamp(settings.RUN_TS)]
    assert len(updated) and updated["completed_at"].notna().mean() > 0.5


def test_linked_ids_match_a_search_over_all_links(spark):
    pairs = [("a", "b"), ("b", "c"), (None, "d"), ("e", None), ("é", "a "), ("f", "f"), (None, None), ("a", "b")]
    pairs += [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)]
    panel = [("c", 5), ("z", 5), ("e", None), ("q", 5), ("alone", 8)]
    got = {
        r.respondent_id: (r.person_id, r.ids)
        for r in people.link_ids(
            spark.createDataFrame(pairs, "x string, y string"), spark.createDataFrame(panel, "respondent_id string, panel_id long")
        ).collect()
    }
    links = [(a, b) for a, b in pairs if a and b] + [("c", "z"), ("z", "q")]
    ids = {i for p in pairs for i in p if i} | {i for i, _ in panel}
    want = {}
    for start in ids:
        seen, todo = {start}, [start]
        while todo:
            at = todo.pop()
            near = {b if a == at else a for a, b in links if at in (a, b)} - seen
            seen |= near
            todo += near
        want[start] = (min(seen), len(seen))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_id_is_one_person(spark, folder):
    got = people_jobs.link_respondent_ids(spark, data_dir(folder)).toPandas()
    assert got["respondent_id"].is_unique and got.groupby("person_id").size().eq(got.groupby("person_id")["ids"].first()).all()


def test_mailing_list_reasons(spark):
    schema = "respondent_id string, panel_id long, sample_source string, status int, part_code int, completed_at timestamp_ntz"
    new = spark.createDataFrame(
        [("new complete", 1, "s", 3, None, None), ("paid", 2, "s", 3, None, None), ("was open", 3, "s", 3, None, None),
         ("half", 4, "s", 4, 1, None), ("open", 5, "s", 4, None, None), ("out", 6, "s", 1, None, None), ("unknown", 7, "s", None, None, None)],
        schema,
    )
    before = spark.createDataFrame([("paid", 2, "s", 3, None, None), ("was open", 3, "s", None, None, None)], schema)
    silent = spark.createDataFrame([("silent",), ("paid",), ("silent",)], "respondent_id string")
    got = {(r.respondent_id, r.reason) for r in people.mailing_list(new, before, silent).collect()}
    assert got == {
        ("new complete", "incentive"), ("was open", "incentive"), ("half", "part_two"), ("open", "unfinished"), ("silent", "not_started"),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_frame_covers_both_feeds(spark, folder):
    got = intake.read_sample_workbooks(spark, data_dir(folder)).toPandas()
    assert set(got["feed"]) == {"online", "offline"} and not got.duplicated(["path", "feed", "row_no"]).any()


def test_numbering_shuffles_rows_once(spark):
    """Only the ranges' starts are sent to the numbered rows, however many these are."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = number_rows(spark.range(100).repartition(5), ["id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_exported_ids_are_made_distinct_by_hashing(spark):
    ids = spark.range(10).selectExpr("cast(id AS string) AS respondent_id")
    ledger = ids.selectExpr("respondent_id", "3 AS status", "1 AS part_code", "'a' AS sample_source").limit(2)
    sheet = ids.selectExpr("respondent_id AS ID", "1L AS row_no", "'a' AS SampleSource")
    found = people.dispositions(ledger, sheet, ids, ids.union(ids))
    assert "HashAggregate(keys=[respondent_id" in found._jdf.queryExecution().executedPlan().toString()
    assert found.groupBy("disposition").count().orderBy("disposition").collect() == [("completed", 2), ("not_recorded", 8)]
