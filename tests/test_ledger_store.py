"""The ledger store writes what changes, loses no writer's rows and joins its buckets in place."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldwork import settings
from fieldwork.operators import ledger
from fieldwork.plans import daily
from fieldwork.plans.common import status_batch
from fieldwork.sources import ledger_store
from fieldwork.sources.ledger_store import LedgerStore
from fieldwork.sources.tables import Tables, table_path
from tests.compare import diff, multiset
from tests.test_ledger import BATCH_SCHEMA, LEDGER_SCHEMA, RUN, batch_row, model_ledger, random_case, stored_row


@pytest.mark.parametrize("mode", ["refresh", "on_change"])
@pytest.mark.parametrize("seed,bucket_rows", [(1, 3), (2, 1 << 20)])
def test_changes_give_the_ledger_of_the_row_by_row_model(spark, mode, seed, bucket_rows):
    stored, batch = random_case(seed)
    expected = model_ledger(stored, batch, mode)
    before = {r[0]: r for r in stored}
    halves = [spark.createDataFrame(rows, LEDGER_SCHEMA) for rows in (stored[:5], stored)]
    rows = spark.createDataFrame(batch, BATCH_SCHEMA).repartition(3)
    got = ledger.row_changes(halves, rows, "Wave 8", RUN, mode, bucket_rows).collect()
    assert len({r.respondent_id for r in got}) == len(got)
    for row in got:
        assert row.change == ("update" if row.respondent_id in before else "insert")
        assert {k: row[k] for k in expected[row.respondent_id]} == expected[row.respondent_id]
    unchanged = set(expected) - {r.respondent_id for r in got}
    assert all(expected[i]["updated_at"] == before[i][7] != RUN for i in unchanged)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changed_rows_give_the_updated_ledger(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    store = LedgerStore(spark, str(tmp_path / "store"))
    store.adopt(table_path(root, "wave_ledger"))
    batch = status_batch(t)
    whole = ledger.upsert_status(t.wave_ledger, batch).select(*ledger.LEDGER_COLUMNS).distinct()
    for _ in range(2):  # a second time changes nothing
        store.update(settings.CURRENT_WAVE, lambda stored: ledger.row_changes(stored, batch))
        want, got = multiset(whole.collect()), multiset(store.read().distinct().collect())
        assert want == got, diff(want, got)


def test_job_returns_the_changes(spark, sf001):
    changes = daily.ledger_row_changes(spark, sf001)
    assert changes.columns == ["change", *ledger.LEDGER_COLUMNS]
    known = Tables(spark, sf001).wave_ledger.where("wave = 'Wave 8'")
    assert changes.where("change = 'update'").join(known, "respondent_id", "left_anti").count() == 0
    assert changes.where("change = 'insert'").join(known, "respondent_id", "left_semi").count() == 0
    assert changes.where("change = 'insert'").count() > 0


def one_row(spark, respondent, status, wave="Wave 8"):
    """Changes that set one respondent's status, whatever is stored."""
    row = stored_row(respondent, 1, "web", status, None, 2, wave)
    return lambda stored: spark.createDataFrame([row], LEDGER_SCHEMA)


def states(store):
    return {(r.wave, r.respondent_id): r.status for r in store.read().collect()}


def test_two_writers_lose_nothing(spark, tmp_path):
    store, other = (LedgerStore(spark, str(tmp_path / "store")) for _ in range(2))
    store.update("Wave 8", one_row(spark, "a", 4))
    seen = []

    def meanwhile(wave, respondent):
        def changes(stored):
            if not seen:
                other.update(wave, one_row(spark, respondent, 1, wave))
            seen.append(sum(layer.count() for layer in stored))
            return one_row(spark, "b", 3)(stored)

        return changes

    store.update("Wave 8", meanwhile("Wave 8", "c"))
    assert seen == [1, 2]  # derived again from what the other writer published
    seen.clear()
    store.update("Wave 8", meanwhile("Wave 7", "d"))
    assert len(seen) == 1  # another wave is in nobody's way
    assert states(store) == {("Wave 8", "a"): 4, ("Wave 8", "b"): 3, ("Wave 8", "c"): 1, ("Wave 7", "d"): 1}
    assert store.versions() == [1, 2, 3, 4, 5]


def test_a_number_is_taken_once(spark, tmp_path):
    path = f"file://{tmp_path}/one"
    assert ledger_store.create_once(spark, path, "first") and not ledger_store.create_once(spark, path, "second")
    assert [p.read_text() for p in tmp_path.glob("one*")] == ["first"]


def test_a_failed_update_publishes_nothing(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "store"))
    store.update("Wave 8", one_row(spark, "a", 4))
    with pytest.raises(ZeroDivisionError):
        store.update("Wave 8", lambda stored: 1 / 0)
    assert store.versions() == [1] and states(store) == {("Wave 8", "a"): 4}


def test_folding_keeps_rows_and_carries_other_waves(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "store"))
    store.update("Wave 7", one_row(spark, "a", 2, "Wave 7"))
    old = store.version().waves["Wave 7"]
    for status in (4, 4, 3):
        store.update("Wave 8", one_row(spark, "a", status), fold_after=3)
    files = store.version().waves
    assert files["Wave 7"] == old and files["Wave 8"].buckets == 8 and not files["Wave 8"].changes
    store.update("Wave 8", one_row(spark, "b", 1))
    assert states(store) == {("Wave 7", "a"): 2, ("Wave 8", "a"): 3, ("Wave 8", "b"): 1}
    assert len(store.unused_folders(keep=1)) == 3
    assert store.read(store.version(1)).count() == 1


def scans(node, exchanged=False):
    """Every scan of a physical plan as text, and whether an exchange lies above it."""
    children = node.children()
    here = exchanged or "Exchange" in node.nodeName()
    if not children.size():
        yield node.toString(), exchanged
    for i in range(children.size()):
        yield from scans(children.apply(i), here)


def test_an_update_does_not_shuffle_the_stored_ledger(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "store"))
    stored, batch = random_case(3)
    store.update("Wave 8", lambda _: spark.createDataFrame(stored, LEDGER_SCHEMA))
    store.fold("Wave 8")
    later = spark.createDataFrame([batch_row(0, "new", 1, "web", 3, None, 2)], BATCH_SCHEMA)
    store.update("Wave 8", lambda layers: ledger.row_changes(layers, later, "Wave 8", RUN + dt.timedelta(days=1)))
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        changes = ledger.row_changes(store.layers("Wave 8"), spark.createDataFrame(batch, BATCH_SCHEMA), "Wave 8", RUN)
        found = [moved for text, moved in scans(changes._jdf.queryExecution().executedPlan()) if "Bucketed: true" in text]
        assert found == [False]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
