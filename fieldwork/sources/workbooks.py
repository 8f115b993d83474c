"""Zip archives and spreadsheet workbooks as Spark jobs.

Spark has no workbook source, so archives and workbooks are decoded inside
``mapInPandas`` with the standard library (``zipfile`` and an incremental XML
parser). A workbook cannot be split, so parallelism is one file per task; a
sheet holds at most 1,048,576 rows and rows leave the task in chunks.
The output schemas are declared here and never inferred per file.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import file_name
from fieldwork.session import qualified, ship_package

UNZIPPED_SCHEMA = "path string, member string, content binary, member_count int"
EXPORT_ROW_SCHEMA = (
    "path string, row_no bigint, record bigint, uuid string, date string, id_temp string, "
    "ID string, status int, EndPartCode int, markers string"
)
VALIDATION_SCHEMA = (
    "path string, member string, missing_columns array<string>, extra_columns array<string>, "
    "valid boolean, data_rows bigint"
)
ARCHIVE_ROW_SCHEMA = EXPORT_ROW_SCHEMA + ", date_time string, missing_columns array<string>, problem string"
SAMPLE_ROW_SCHEMA = (
    "path string, feed string, row_no bigint, ID string, SampleSource string, PPRespID string, IsTest int"
)
INTEGER_COLUMNS = ("record", "status", "EndPartCode", "IsTest")
# Sheets of a sample workbook and the feed each one describes.
SAMPLE_SHEETS = {"Online": "online", "Offline": "offline"}
SAMPLE_COLUMNS = ("ID", "SampleSource", "PPRespID", "IsTest")
SHEET_ROWS = 1_048_576
_CHUNK_ROWS = 20_000
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_WHOLE = re.compile(r"^-?\d+$")
# Characters that XML forbids stand in workbooks as _xHHHH_, and so does the first of a text that looks like it.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_FORBIDDEN = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
# Built-in number formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a custom number format that stand for themselves: quoted, escaped, padding, colours and conditions.
_FORMAT_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
# What reading a file that broke off or lacks a part raises.
_BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, KeyError, ET.ParseError)


class DateCell(float):
    """The number of a cell that its format shows as a date or a time."""

    day_zero = dt.datetime(1899, 12, 30)

    def time(self) -> dt.datetime:
        """The date and time shown, rounded to the second."""
        return self.day_zero + dt.timedelta(seconds=round(self * 86400))


class DateCell1904(DateCell):
    """The same in a workbook that counts its days from 1904."""

    day_zero = dt.datetime(1904, 1, 1)


class MissingColumns(ValueError):
    """A sheet's header lacks the required columns ``names``."""

    def __init__(self, names: list[str]):
        super().__init__(f"missing columns: {', '.join(names)}")
        self.names = names


def first_member(content: bytes) -> tuple[str, bytes, int]:
    """Name and bytes of an archive's first entry, and its entry count."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        entries = archive.infolist()
        if not entries:
            raise zipfile.BadZipFile("archive has no entries")
        return entries[0].filename, archive.read(entries[0]), len(entries)


def unzip_exports(landing: DataFrame) -> DataFrame:
    """The first member of every ``.zip`` file (exact case) in a binary file listing.

    An archive that cannot be opened fails the job.
    """

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in _files(batches):
            try:
                name, data, count = first_member(content)
            except (zipfile.BadZipFile, ValueError) as err:
                raise ValueError(f"cannot open archive {path}: {err}") from err
            yield pd.DataFrame({"path": [path], "member": [name], "content": [data], "member_count": [count]})

    ship_package(landing.sparkSession)
    return _dealt(zip_files(landing)).mapInPandas(unzip, UNZIPPED_SCHEMA)


def zip_files(listing: DataFrame) -> DataFrame:
    return listing.where(F.col("path").endswith(".zip"))


def _dealt(listing: DataFrame) -> DataFrame:
    """Paths and contents, spread so that a task holds about one partition size of file bytes."""
    return listing.select("path", "content").hint("rebalance")


def _files(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    for pdf in batches:
        yield from zip(pdf["path"], pdf["content"])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(book: zipfile.ZipFile, name: str | None) -> str:
    """The part that holds the sheet ``name``, or the first sheet."""
    if "xl/workbook.xml" not in book.namelist() and name is None:
        return "xl/worksheets/sheet1.xml"
    sheets = ET.fromstring(book.read("xl/workbook.xml")).findall(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = next((s.get(f"{_REL}id") for s in sheets if name in (None, s.get("name"))), None)
    if rid is None:
        raise ValueError(f"workbook has no sheet {name or ''}")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall(f"{_PKG_REL}Relationship") if r.get("Id") == rid)
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _date_styles(book: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show dates or times."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ET.fromstring(book.read("xl/styles.xml"))
    dates = _DATE_FORMATS | {
        int(f.get("numFmtId"))
        for f in styles.findall(f"{_MAIN}numFmts/{_MAIN}numFmt")
        if re.search("[dmyhs]", _FORMAT_LITERAL.sub("", f.get("formatCode")), re.IGNORECASE)
    }
    cells = styles.findall(f"{_MAIN}cellXfs/{_MAIN}xf")
    return {str(i) for i, xf in enumerate(cells) if int(xf.get("numFmtId") or 0) in dates}


def _date_kind(book: zipfile.ZipFile) -> type[DateCell]:
    if "xl/workbook.xml" not in book.namelist():
        return DateCell
    properties = ET.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    since_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    return DateCell1904 if since_1904 else DateCell


def _text(item: ET.Element) -> str:
    """A text item's own text or that of its formatted runs, without reading aids."""
    runs = item.findall(f"{_MAIN}t") + item.findall(f"{_MAIN}r/{_MAIN}t")
    return _unescaped("".join(t.text or "" for t in runs))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        data = book.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text(si) for si in root.findall(f"{_MAIN}si")]


def iter_sheet_rows(content: bytes, name: str | None = None) -> Iterator[tuple[int, dict[int, object]]]:
    """(sheet row number, {column index: value}) of the rows with a cell in the sheet ``name``, or the first sheet.

    Text cells give ``str``, numeric cells ``int`` or ``float``, those shown as
    a date or time :class:`DateCell`, booleans ``bool``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        dates = _date_styles(book)
        date_kind = _date_kind(book)
        with book.open(_sheet_part(book, name)) as sheet:
            row_no = 0
            for _, elem in ET.iterparse(sheet, events=("end",)):
                if elem.tag != f"{_MAIN}row":
                    continue
                row_no = int(elem.get("r") or row_no + 1)
                cells: dict[int, object] = {}
                col = -1
                for c in elem.findall(f"{_MAIN}c"):
                    ref = c.get("r")
                    m = _CELL_REF.match(ref) if ref else None
                    col = _column_index(m.group(1)) if m else col + 1
                    kind = c.get("t")
                    v = c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        inline = c.find(f"{_MAIN}is")
                        value: object = "" if inline is None else _text(inline)
                    elif v is None or v.text is None:
                        continue
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind in ("str", "e"):
                        value = v.text
                    elif kind == "b":
                        value = v.text == "1"
                    elif c.get("s") in dates:
                        value = date_kind(v.text)
                    else:
                        value = int(v.text) if _WHOLE.match(v.text) else float(v.text)
                    cells[col] = value
                elem.clear()
                if cells:
                    yield row_no, cells


def _as_text(value: object) -> str | None:
    if isinstance(value, float):
        if math.isfinite(value) and value == int(value):
            return str(int(value))
        return repr(value)
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    text = str(value)
    return None if text in settings.MISSING_TOKENS else text


def _as_int(value: object, where: str) -> int | None:
    if isinstance(value, str):
        if value in settings.MISSING_TOKENS:
            return None
        try:
            number = float(value)
        except ValueError as err:
            raise ValueError(f"{where}: not a number: {value!r}") from err
    elif isinstance(value, int):
        return int(value)
    else:
        number = float(value)
    if not math.isfinite(number) or number != int(number):
        raise ValueError(f"{where}: not a whole number: {value!r}")
    return int(number)


def _header(cells: dict[int, object]) -> dict[str, int]:
    names: dict[str, int] = {}
    for col in sorted(cells):
        text = _as_text(cells[col]) if not isinstance(cells[col], str) else cells[col]
        if text is not None and text not in names:
            names[text] = col
    return names


def _sheet_chunks(
    path: str, content: bytes, required: tuple[str, ...], sheet: str | None = None
) -> Iterator[pd.DataFrame]:
    """A sheet's ``required`` columns as typed rows, in frames of bounded size.

    Row 1 is the header, matched exactly; other columns are ignored. Empty
    cells and missing tokens are NULL. ``date_time`` is the time of a ``date``
    cell that is formatted as one. Raises :class:`MissingColumns`.
    """
    rows = iter_sheet_rows(content, sheet)
    row_no, cells = next(rows, (0, {}))
    header = _header(cells) if row_no == 1 else {}
    missing = sorted(set(required) - set(header))
    if missing:
        raise MissingColumns(missing)
    out: dict[str, list] = {c: [] for c in ("path", "row_no", *required, "date_time")}
    for row_no, cells in rows:
        out["path"].append(path)
        out["row_no"].append(row_no - 1)
        for name in required:
            value = cells.get(header[name])
            if value is not None:
                value = _as_int(value, f"{path} row {row_no} {name}") if name in INTEGER_COLUMNS else _as_text(value)
            out[name].append(value)
        date = cells.get(header["date"]) if "date" in header else None
        out["date_time"].append(str(date.time()) if isinstance(date, DateCell) else None)
        if len(out["path"]) >= _CHUNK_ROWS:
            yield _typed(out)
            out = {c: [] for c in out}
    if out["path"]:
        yield _typed(out)


def read_workbooks(unzipped: DataFrame) -> DataFrame:
    """Typed export rows of each workbook's first sheet.

    A workbook that lacks a required column yields no rows (see
    :func:`validate_workbooks`).
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in _files(batches):
            try:
                for chunk in _sheet_chunks(path, content, settings.EXPORT_COLUMNS):
                    yield chunk.drop(columns="date_time")
            except MissingColumns:
                continue

    ship_package(unzipped.sparkSession)
    return unzipped.select("path", "content").mapInPandas(decode, EXPORT_ROW_SCHEMA)


def read_archives(listing: DataFrame) -> DataFrame:
    """Export rows and problems of every ``.zip`` file of a binary file listing, in one pass.

    Rows are those of the first member's first sheet, with ``date_time``. An
    archive that is broken or lacks required columns has a row with
    ``problem`` (and ``missing_columns``) instead; a sheet that breaks off may
    have rows beside it, which :func:`sound_rows` leaves out.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in _files(batches):
            empty = {c: [None] for c in ("row_no", *settings.EXPORT_COLUMNS, "date_time")}
            try:
                for chunk in _sheet_chunks(path, first_member(content)[1], settings.EXPORT_COLUMNS):
                    yield chunk.assign(missing_columns=None, problem=None)
            except MissingColumns as err:
                yield _typed({"path": [path], **empty}).assign(missing_columns=[err.names], problem=str(err))
            except _BROKEN as err:
                yield _typed({"path": [path], **empty}).assign(missing_columns=None, problem=f"broken: {err}")

    ship_package(listing.sparkSession)
    return _dealt(zip_files(listing)).mapInPandas(decode, ARCHIVE_ROW_SCHEMA)


def archive_problems(decoded: DataFrame) -> DataFrame:
    """The archives that :func:`read_archives` could not use, and why."""
    return decoded.where(F.col("problem").isNotNull()).select("path", "missing_columns", "problem")


def sound_rows(decoded: DataFrame) -> DataFrame:
    """The export rows of archives without a problem."""
    rows = decoded.where(F.col("problem").isNull()).drop("missing_columns", "problem")
    return rows.join(archive_problems(decoded).select("path"), "path", "left_anti")


def read_sample_workbooks(listing: DataFrame) -> DataFrame:
    """The sample frame of every ``sample_frame.xlsx`` in a binary file listing.

    Each feed has its own sheet, found by name. A missing sheet or column is
    an error, since a repair without its sample would lose respondents.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in _files(batches):
            for sheet, feed in SAMPLE_SHEETS.items():
                for chunk in _sheet_chunks(path, content, SAMPLE_COLUMNS, sheet):
                    yield chunk.drop(columns="date_time").assign(feed=feed)

    ship_package(listing.sparkSession)
    books = listing.where(file_name("path") == "sample_frame.xlsx")
    return _dealt(books).mapInPandas(decode, SAMPLE_ROW_SCHEMA)


def _typed(out: dict[str, list]) -> pd.DataFrame:
    kinds = {"row_no": "Int64", "record": "Int64", "status": "Int32", "EndPartCode": "Int32", "IsTest": "Int32"}
    return pd.DataFrame(out).astype({c: kind for c, kind in kinds.items() if c in out})


def validate_workbooks(unzipped: DataFrame) -> DataFrame:
    """Per archive: required columns missing from the header, extra columns, data rows."""
    required = set(settings.EXPORT_COLUMNS)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {k: [] for k in ("path", "member", "missing_columns", "extra_columns", "valid", "data_rows")}
            for path, member, content in zip(pdf["path"], pdf["member"], pdf["content"]):
                header: dict[str, int] = {}
                data_rows = 0
                for row_no, cells in iter_sheet_rows(content):
                    if row_no == 1:
                        header = _header(cells)
                    else:
                        data_rows += 1
                missing = sorted(required - set(header))
                out["path"].append(path)
                out["member"].append(member)
                out["missing_columns"].append(missing)
                out["extra_columns"].append(sorted(set(header) - required))
                out["valid"].append(not missing)
                out["data_rows"].append(data_rows)
            yield pd.DataFrame(out)

    ship_package(unzipped.sparkSession)
    return unzipped.select("path", "member", "content").mapInPandas(check, VALIDATION_SCHEMA)


def _cell_ref(col: int, row: int) -> str:
    letters = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row}"


def _unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _xml_text(text: str) -> str:
    return (
        _FORBIDDEN.sub(lambda m: f"_x{ord(m[0]):04X}_", text)
        .replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")
    )


def encode_workbook(pdf: pd.DataFrame) -> bytes:
    """A one-sheet workbook of ``pdf`` with a header row and no index."""
    parts = ['<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
             '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']

    def cell(ref: str, value: object) -> str:
        if value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NA:
            return ""
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return f'<c r="{ref}"><v>{value}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_xml_text(str(value))}</t></is></c>'

    header = "".join(cell(_cell_ref(i, 1), name) for i, name in enumerate(pdf.columns))
    parts.append(f'<row r="1">{header}</row>')
    for r, values in enumerate(pdf.itertuples(index=False, name=None), start=2):
        body = "".join(cell(_cell_ref(i, r), v) for i, v in enumerate(values))
        parts.append(f'<row r="{r}">{body}</row>')
    parts.append("</sheetData></worksheet>")
    files = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>"
        ),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>"
        ),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            "</Relationships>"
        ),
        "xl/worksheets/sheet1.xml": "".join(parts),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in files.items():
            book.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def write_bytes(path: str, data: bytes) -> None:
    """Write one file from a task, replacing an earlier file of that name.

    The bytes go to a temporary name first and are moved into place, so a
    reader never sees half a file.
    """
    from pyarrow import fs as pafs

    filesystem, target = pafs.FileSystem.from_uri(quote(path if "://" in path else "file://" + path, safe=":/@"))
    parent = posixpath.dirname(target)
    filesystem.create_dir(parent, recursive=True)
    partial = f"{parent}/.{posixpath.basename(target)}.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(partial) as stream:
        stream.write(data)
    filesystem.move(partial, target)


def write_files(named: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``root/name``; returns the names and sizes written.

    Runs on executors, one file per row, and is lazy until the result is used.
    """
    base = qualified(named.sparkSession, root.rstrip("/"))

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["name"], pdf["content"]):
                write_bytes(f"{base}/{name}", content)
            yield pd.DataFrame({"name": pdf["name"], "length": [len(c) for c in pdf["content"]]})

    ship_package(named.sparkSession)
    return named.select("name", "content").mapInPandas(put, "name string, length bigint")


def check_sheet_rows(name: str, rows: int) -> None:
    """Fail when a sheet cannot hold a header and ``rows`` rows."""
    if rows >= SHEET_ROWS:
        raise ValueError(f"{name}: {rows} rows do not fit a sheet of {SHEET_ROWS} rows with its header")


def write_workbooks(df: DataFrame, root: str, by: tuple[str, ...], name: Column, columns: tuple[str, ...], order_by: tuple[str, ...]) -> DataFrame:
    """Write one workbook per group of ``by``, rows in ``order_by`` order.

    Each group becomes one file named by ``name`` (evaluated per row, equal
    within a group) under ``root``. A group with more rows than a sheet can
    hold is an error. Returns the written names and sizes.
    """
    base = qualified(df.sparkSession, root.rstrip("/"))
    cols = list(columns)

    def encode(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order_by), kind="mergesort")
        target = pdf["_name"].iloc[0]
        check_sheet_rows(target, len(pdf))
        data = encode_workbook(pdf[cols].astype(object).where(pdf[cols].notna(), None))
        write_bytes(f"{base}/{target}", data)
        return pd.DataFrame({"name": [target], "length": [len(data)]})

    ship_package(df.sparkSession)
    staged = df.withColumn("_name", name)
    return staged.groupBy(*by).applyInPandas(encode, "name string, length bigint")
