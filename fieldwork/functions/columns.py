"""Column expressions used by the fieldwork jobs.

Every function here returns a ``Column`` built from Spark's own functions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldwork import settings

# month/day/year hour:minute, one or two digits per field, four for the year.
# \z anchors at the very end: Java's $ would also accept a trailing newline.
_COMPLETION_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} +[0-9]{1,2}:[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def backfill_id(id_temp: Column | str, id_: Column | str) -> Column:
    """Respondent ID, taken from ``ID`` when ``id_temp`` is missing."""
    return F.coalesce(_col(id_temp), _col(id_))


def parse_completion_ts(text: Column | str, native: Column | str | None = None) -> Column:
    """Parse an export's completion time as a zone-less timestamp.

    The text must read month/day/year hour:minute once inner runs of spaces are
    collapsed; blank, padded, seconds, ISO and impossible dates give NULL. A
    cell that a reader already decoded as a date-time (``native``) is kept.
    """
    t = _col(text)
    day, time = F.substring_index(t, " ", 1), F.substring_index(t, " ", -1)

    def part(of: Column, mark: str, i: int) -> Column:
        return F.split_part(of, F.lit(mark), F.lit(i)).cast("int")

    parsed = F.when(
        t.rlike(_COMPLETION_TIME),
        F.try_make_timestamp_ntz(
            years=part(day, "/", 3),
            months=part(day, "/", 1),
            days=part(day, "/", 2),
            hours=part(time, ":", 1),
            mins=part(time, ":", 2),
            secs=F.lit(0),
        ),
    )
    if native is None:
        return parsed
    return F.coalesce(_col(native).cast("timestamp_ntz"), parsed)


def completion_date(ts: Column | str) -> Column:
    """Calendar date of a completion time; NULL stays NULL."""
    return F.to_date(_col(ts))


def normalize_panel_id(text: Column | str) -> Column:
    """Panel ID as a whole number, truncated toward zero.

    Missing tokens and zero give NULL; any other text that is not a number
    stops the job, since a silent NULL would hide a broken sample sheet.
    """
    x = _col(text)
    trimmed = F.trim(x)
    missing = x.isNull() | trimmed.isin(*settings.PANEL_ID_MISSING_TOKENS)
    number = trimmed.try_cast("decimal(38,10)")
    value = F.nullif(number.cast("long"), F.lit(0).cast("long"))
    return (
        F.when(missing, F.lit(None).cast("long"))
        .when(number.isNull(), F.raise_error(F.concat(F.lit("panel ID is not a number: "), x)).cast("long"))
        .otherwise(value)
    )


def normalize_part_code(code: Column | str) -> Column:
    """Part code as the ledger stores it: 1 stays 1, anything else is NULL."""
    return F.when(_col(code) == 1, F.lit(1))


def clock_time(value: dt.datetime) -> Column:
    """A wall-clock time as a zone-less literal, whatever zones this process and the session are in."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def clock_seconds(ts: Column | str) -> Column:
    """Seconds of a zone-less time since 1970 on the same clock, so that differences ignore the session's zone."""
    x = _col(ts)
    return F.unix_date(F.to_date(x)) * 86400.0 + F.hour(x) * 3600 + F.minute(x) * 60 + F.date_part(F.lit("SECOND"), x)


def snapshot_name(prefix: Column | str, ts: Column | str, archived: bool = False) -> Column:
    """Dated file name of a snapshot.

    Daily snapshots are ``prefix + yyyyMMdd + .xlsx``; archived copies are
    ``prefix + _yyyy-MM-dd HH-mm-ss + .xlsx``.
    """
    pattern = "_yyyy-MM-dd HH-mm-ss" if archived else "yyyyMMdd"
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(p, F.date_format(_col(ts), pattern), F.lit(".xlsx"))


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path: Column | str) -> Column:
    """Text before the last '/' of a path ('' when there is none)."""
    return F.regexp_extract(_col(path), r"^(.*)/", 1)


def export_feed(path: Column | str) -> Column:
    """Feed named by an export workbook's file name, or NULL.

    A name matches feed F when it starts with ``F_status_`` and ends with
    ``.xlsx``, exact case.
    """
    name = file_name(path)
    return F.nullif(F.regexp_extract(name, r"(?s)^(offline|online)_status_.*\.xlsx\z", 1), F.lit(""))


def export_name_date(path: Column | str) -> Column:
    """The yyyyMMdd date right after an export name's feed prefix, or NULL."""
    name = file_name(path)
    digits = F.regexp_extract(name, r"(?s)^(?:offline|online)_status_(\d{8}).*\.xlsx\z", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def count_where(cond: Column, name: str) -> Column:
    """Rows for which ``cond`` is true, as a BIGINT (0 on no rows)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(name)


def vendor_status_counts(status: Column | str = "status", part_code: Column | str = "part_code") -> list[Column]:
    """The five vendor report counts of a stored ledger.

    completed 3, disqualified 1, over quota 2, in progress 4 with no part code,
    part one only 4 with part code 1. Other statuses count nowhere.
    """
    s, p = _col(status), _col(part_code)
    return [
        count_where(s == settings.STATUS_COMPLETED, "completed"),
        count_where(s == settings.STATUS_DISQUALIFIED, "disqualified"),
        count_where(s == settings.STATUS_OVER_QUOTA, "over_quota"),
        count_where((s == settings.STATUS_PARTIAL) & p.isNull(), "in_progress"),
        count_where((s == settings.STATUS_PARTIAL) & (p == 1), "part_one_only"),
    ]


def snapshot_status_counts(status: Column | str = "status", part_code: Column | str = "EndPartCode") -> list[Column]:
    """Status counts of raw export rows, which add up to the row count.

    Part code is raw here, so status 4 with a code other than 1 is in
    progress; a NULL or unknown status is ``other``.
    """
    s, p = _col(status), _col(part_code)
    known = s.isin(1, 2, 3, 4)
    return [
        count_where(s == settings.STATUS_COMPLETED, "completed"),
        count_where(s == settings.STATUS_DISQUALIFIED, "disqualified"),
        count_where(s == settings.STATUS_OVER_QUOTA, "over_quota"),
        count_where((s == settings.STATUS_PARTIAL) & (p == 1), "part_one_only"),
        count_where((s == settings.STATUS_PARTIAL) & (p.isNull() | (p != 1)), "in_progress"),
        count_where(s.isNull() | ~known, "other"),
    ]
