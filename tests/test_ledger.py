"""The ledger upsert: a worked example, a row-by-row model, skewed keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fieldwork.operators import ledger, reports
from tests.ledger_model import apply_rows

RUN = dt.datetime(2024, 3, 2, 6, 0)
LEDGER_SCHEMA = (
    "respondent_id string, panel_id bigint, sample_source string, status int, part_code int, "
    "completed_at timestamp_ntz, completed_on date, updated_at timestamp_ntz, wave string"
)
BATCH_SCHEMA = (
    "seq bigint, respondent_id string, panel_id bigint, sample_source string, status int, part_code int, "
    "completed_at timestamp_ntz, completed_on date"
)


def day(n):
    return None if n is None else dt.datetime(2024, 3, n, 12, 0)


def stored_row(rid, panel, source, status, part, d, wave="Wave 8"):
    ts = day(d)
    return (rid, panel, source, status, part, ts, ts.date() if ts else None, dt.datetime(2024, 3, 1, 7, 0), wave)


def batch_row(seq, rid, panel, source, status, part, d):
    ts = day(d)
    return (seq, rid, panel, source, status, part, ts, ts.date() if ts else None)


@pytest.fixture()
def golden(spark):
    stored = spark.createDataFrame(
        [
            stored_row("a", 10, "web", 4, 1, 1),
            stored_row("b", 20, "web", 4, None, 1),
            stored_row("c", 30, "street", 4, 1, 1),
            stored_row("d", 40, "street", 1, None, 1),
        ],
        LEDGER_SCHEMA,
    )
    # Panel ID 0 is already NULL here: the batch builder turns 0 into NULL.
    batch = spark.createDataFrame(
        [
            batch_row(0, "a", 10, "web", 4, 1, 2),
            batch_row(1, "b", 20, "web", 4, None, 2),
            batch_row(2, "c", 99, "web", 3, 2, None),
            batch_row(3, "e", None, "street", 4, 2, 2),
            batch_row(4, "e", 50, "web", 4, 1, 3),
            batch_row(5, "e", 51, "web", 4, 1, 4),
        ],
        BATCH_SCHEMA,
    )
    return stored, batch


def by_id(df):
    return {r["respondent_id"]: r.asDict() for r in df.collect()}


def test_golden_refresh(spark, golden):
    stored, batch = golden
    out = by_id(ledger.upsert_status(stored, batch, "Wave 8", RUN, mode="refresh", bucket_rows=2))
    assert (out["a"]["status"], out["a"]["completed_on"], out["a"]["updated_at"]) == (4, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 7))
    assert (out["b"]["completed_on"], out["b"]["updated_at"]) == (dt.date(2024, 3, 2), RUN)
    assert (out["c"]["panel_id"], out["c"]["sample_source"], out["c"]["status"], out["c"]["part_code"], out["c"]["completed_at"]) == (
        30, "street", 3, None, None)
    assert out["d"]["updated_at"] == dt.datetime(2024, 3, 1, 7)
    assert (out["e"]["panel_id"], out["e"]["sample_source"], out["e"]["status"], out["e"]["part_code"], out["e"]["completed_on"]) == (
        None, "street", 4, 1, dt.date(2024, 3, 3))


def test_golden_on_change_keeps_unchanged_row(spark, golden):
    stored, batch = golden
    out = by_id(ledger.upsert_status(stored, batch, "Wave 8", RUN, mode="on_change"))
    assert out["b"]["completed_on"] == dt.date(2024, 3, 1)
    assert out["b"]["updated_at"] == dt.datetime(2024, 3, 1, 7)


def test_golden_vendor_totals(spark, golden):
    stored, batch = golden
    new = ledger.upsert_status(stored, batch, "Wave 8", RUN)
    rows = {r["label"]: tuple(r)[1:] for r in reports.vendor_totals(new, "Wave 8").collect()}
    assert rows == {"street": (1, 1, 0, 0, 1), "web": (0, 0, 0, 1, 1), "Total": (1, 1, 0, 1, 2)}


def test_other_wave_untouched_and_new_row_added(spark):
    stored = spark.createDataFrame([stored_row("a", 1, "web", 3, None, 1, wave="Wave 7")], LEDGER_SCHEMA)
    batch = spark.createDataFrame([batch_row(0, "a", 2, "street", 4, 1, 2)], BATCH_SCHEMA)
    out = ledger.upsert_status(stored, batch, "Wave 8", RUN).collect()
    assert sorted((r["wave"], r["status"], r["panel_id"]) for r in out) == [("Wave 7", 3, 1), ("Wave 8", 4, 2)]


def random_case(seed: int, rows: int = 300):
    rng = random.Random(seed)
    ids = [f"r{i}" for i in range(25)]
    stored = []
    for rid in rng.sample(ids, 12):
        stored.append(stored_row(rid, rng.choice([None, 1, 2]), rng.choice([None, "web", "Web "]),
                                 rng.choice([None, 1, 2, 3, 4]), rng.choice([None, 1]), rng.choice([None, 1, 2])))
    seqs = rng.sample(range(0, rows * 7), rows)
    batch = []
    for seq in seqs:
        # One respondent carries about a third of the rows, as a shared placeholder ID would.
        rid = "hot" if rng.random() < 0.35 else rng.choice(ids)
        batch.append(batch_row(seq, rid, rng.choice([None, 5, 6]), rng.choice([None, "web", "street"]),
                               rng.choice([None, 1, 2, 3, 4, 4, 4, 5]), rng.choice([None, 1, 1, 2]), rng.choice([None, 3, 4, 5])))
    return stored, batch


def model_ledger(stored, batch, mode):
    state = {r[0]: dict(zip(["panel_id", "sample_source", "status", "part_code", "completed_at", "completed_on", "updated_at"], r[1:8]))
             for r in stored}
    cols = ["seq", "respondent_id", "panel_id", "sample_source", "status", "part_code", "completed_at", "completed_on"]
    rows = [dict(zip(cols, r)) for r in sorted(batch)]
    return apply_rows(state, rows, mode, RUN)


@pytest.mark.parametrize("mode", ["refresh", "on_change"])
@pytest.mark.parametrize("seed,bucket_rows", [(1, 1), (2, 7), (3, 64), (4, 1 << 20)])
def test_fold_matches_row_by_row_model(spark, mode, seed, bucket_rows):
    stored, batch = random_case(seed)
    expected = model_ledger(stored, batch, mode)
    out = ledger.upsert_status(
        spark.createDataFrame(stored, LEDGER_SCHEMA),
        spark.createDataFrame(batch, BATCH_SCHEMA).repartition(5),
        "Wave 8",
        RUN,
        mode=mode,
        bucket_rows=bucket_rows,
    )
    got = {r["respondent_id"]: {k: r[k] for k in expected.get(r["respondent_id"], {})} for r in out.collect()}
    assert got == expected


def test_applying_twice_keeps_values_on_change(spark):
    """A second application leaves every value as it was.

    Only the update time of a respondent with differing batch rows moves:
    replaying rows A then B rewrites A and then B again.
    """
    stored, batch = random_case(9)
    s = spark.createDataFrame(stored, LEDGER_SCHEMA)
    b = spark.createDataFrame(batch, BATCH_SCHEMA)
    once = ledger.upsert_status(s, b, "Wave 8", RUN, mode="on_change")
    later = dt.datetime(2024, 3, 3, 6, 0)
    twice = ledger.upsert_status(once, b, "Wave 8", later, mode="on_change")

    def values(df):
        return sorted(tuple(r[c] for c in ledger.LEDGER_COLUMNS if c != "updated_at") for r in df.collect())

    assert values(once) == values(twice)
    single = {r[1] for r in batch} - {r[1] for r in batch if sum(1 for x in batch if x[1] == r[1]) > 1}
    first = {r["respondent_id"]: r["updated_at"] for r in once.collect() if r["respondent_id"] in single}
    again = {r["respondent_id"]: r["updated_at"] for r in twice.collect() if r["respondent_id"] in single}
    assert first == again


def test_collapse_counts_skips(spark):
    batch = spark.createDataFrame(
        [batch_row(0, "x", 1, "web", 4, 1, 1), batch_row(1, "x", 2, "web", 4, 1, 2), batch_row(2, "x", 3, "web", 3, None, 3)],
        BATCH_SCHEMA,
    )
    (row,) = ledger.collapse_duplicates(batch, bucket_rows=1).collect()
    assert (row["first_seq"], row["panel_id"], row["status"], row["rows"], row["skipped"]) == (0, 1, 3, 3, 1)
