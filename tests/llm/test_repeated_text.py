"""Repeated passages against a plain look-up of every window."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from fieldwork.llm import repeated_text

DOCS = "doc_id bigint, text string, start string"


def plain(rows: list[tuple], length: int) -> dict:
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    least: dict[bytes, int] = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - length + 1):
            least.setdefault(texts[doc][i : i + length], doc)
    out = {}
    for doc, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if least[text[i : i + length]] < doc:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((np.diff(np.concatenate(([False], gone)).astype(int)) == 1).sum())
        out[doc] = (len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return out


def prose(rng, words: int) -> str:
    parts = ["th", "er", "on", "é", "ing", "a", " ", " ", "of", "ß", "\n"]
    return "".join(rng.choice(parts, words))


@pytest.mark.parametrize("length", [32, 50])
def test_matches_plain_windows(spark, length):
    rng = np.random.default_rng(length)
    shared = [prose(rng, 40) for _ in range(6)]
    rows = [(0, "abc" * 60, None), (1, None, None), (2, "", "x"), (3, "short", None), (4, "cabca" * 50, None)]
    for doc in range(5, 90):
        text = "".join(prose(rng, 15) + str(shared[rng.integers(6)])[rng.integers(3) :] for _ in range(rng.integers(1, 6)))
        rows.append((doc, text, "clash"))
    rows += [(doc + 100, rows[doc][1], None) for doc in range(0, 90, 3)]
    rows += [(300 + i, shared[0] + shared[1] + prose(rng, 3), None) for i in range(30)]
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(5), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain(rows, length)


@pytest.mark.parametrize("crowd", [0, 3, 300, repeated_text.CROWD])
def test_a_line_in_thousands_of_surroundings(spark, crowd):
    rng = np.random.default_rng(crowd)
    line = "a line that very many documents have, whatever stands around it; it says nothing new"
    rows = [(doc, prose(rng, 12) + line[: 30 + doc % 60] + prose(rng, 12), None) for doc in range(3000)]
    rows += [(4000 + i, rows[i * 7][1] + line, None) for i in range(100)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = repeated_text.remove_repeats(docs, crowd=crowd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain(rows, 50)


def test_order_of_equal_windows():
    text = np.frombuffer(b"banana bandana banana", np.uint8)
    order, parted = repeated_text.equal_windows(text, 3)
    heads = [text[i : i + 3].tobytes() for i in order]
    assert heads == sorted(heads)
    assert [bool(p) for p in parted[1:]] == [a != b for a, b in zip(heads, heads[1:])]


def test_odd_rows(spark):
    same = "a passage that is well over fifty bytes long, for certain"
    rows = [(None, same, None), (7, same, None), (7, same, None), (8, same, None), (None, None, None)]
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (0, 0), (7, 0), (7, 0), (8, len(same))]
    assert repeated_text.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_cut_texts_keep_their_rows(spark):
    same = "é passage that is well over fifty bytes long, for certain"
    rows = [(1, same, "a"), (2, "x" + same + "ü", None), (3, None, "c"), (None, same, "d"), (4, same, "e")]
    docs = spark.createDataFrame(rows, DOCS)
    cleaned = repeated_text.without_repeats(docs)
    assert cleaned.columns == docs.columns
    assert sorted(map(tuple, cleaned.collect()), key=str) == sorted([(1, same, "a"), (2, "xü", None), (3, None, "c"), (None, same, "d"), (4, "", "e")], key=str)


def test_anchors_of_few_documents_at_a_time():
    rng = np.random.default_rng(1)
    ids = np.arange(2 * repeated_text._ROWS + 100)
    docs = pa.RecordBatch.from_arrays([pa.array(ids), pa.array([prose(rng, 60) for _ in ids])], ["doc_id", "text"])
    found = [set(part["doc_id"].to_pylist()) for part in repeated_text._emit_anchors(iter([docs]), 50)]
    assert len(found) == 3 and max(map(len, found)) <= repeated_text._ROWS


def python_steps(plan) -> int:
    """The most Python steps that one task of a physical plan runs at the same time."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return python_steps(plan.initialPlan())
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    below = max((python_steps(child) for child in children), default=0)
    if "Exchange" in plan.nodeName():
        assert below <= 1
        return 0
    return below + ("InArrow" in plan.nodeName())


@pytest.mark.parametrize("job", [repeated_text.remove_repeats, repeated_text.without_repeats])
def test_a_task_needs_one_python_worker(spark, tmp_path, job):
    spark.createDataFrame([(1, "text", None), (None, "text", None)], DOCS).write.parquet(str(tmp_path / "docs"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        plan = job(spark.read.parquet(str(tmp_path / "docs")))._jdf.queryExecution().executedPlan()
        assert python_steps(plan) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
