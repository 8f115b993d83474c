"""Token counts, item search and the filter audit against plain versions."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from fieldwork.llm import filter_audit, item_search, queries, token_counts
from tests.conftest import data_dir

DOCS = "doc_id bigint, text string, source string, row string, score string, good string"
#: Made up for the test.
TEXTS = [
    "It's a test, isn't it? ", None, "", "  two  spaces\n\n and\tlines ", "Übergröße 12345 漢字 \U0001f600", "a<|endoftext|>b", "<|endoftext|>",
    "word " * 3000, "x\x00y\x1fz", "      ", "a" * 5000, "THE the The tHe", "It's a test, isn't it? ", "don't we'll HE'S ²½ Ⅷ 一二", "test",
]


def corpus(spark):
    rows = [(i, t, [None, "", "web", "web", "books"][i % 5], "x", "x", "x") for i, t in enumerate(TEXTS * 3)]
    rows += [(7, TEXTS[7], "web", None, None, None), (None, "the test", "web", None, None, None)]
    return rows, spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_are_the_librarys(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    rows, docs = corpus(spark)
    want = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)
    assert Counter(map(tuple, token_counts.count_tokens(docs, tokenizer).collect())) == want
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_counts_when_memory_is_short(monkeypatch, tokenizer):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "_MEMORY", 500)
    monkeypatch.setattr(token_counts, "_WORDS", 40)
    with open(tokenizer, "rb") as file:
        count = token_counts.TokenCounter(file.read())
    library = Tokenizer.from_file(tokenizer)
    for text in TEXTS:
        assert count([text or ""] * 2) == 2 * [len(library.encode(text or "", add_special_tokens=False).ids)]


def test_document_token_counts(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()
    for row in queries.document_token_counts(spark, data_dir("sf0.001")).collect():
        text = next(d.text for d in docs if d.doc_id == row.doc_id) or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 1024)


def best_by_hand(docs: list[tuple], items: list[tuple], count: int) -> list[tuple]:
    """Every document scored for every item with regular expressions."""
    words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: words.findall((text or "").translate(lower))
    counts = [(i, Counter(split(t))) for i, t in docs]
    n, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counts:
            damping = 10 + 90 * sum(c.values()) * n // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * damping))
                for w in set(split(text))
            )
            if score > 0:
                found.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(found)[:count], 1)]
    return out


def test_best_documents(spark, monkeypatch):
    monkeypatch.setattr(item_search, "BLOCK_WORDS", 6)
    monkeypatch.setattr(item_search, "_TEXTS", 3)
    rows, docs = corpus(spark)
    items = [(1, "A TEST"), (2, None), (3, ""), (4, "größe übergröße 漢字 and 漢字"), (5, "unseen words only"), (6, "it s a two word the lines"), (6, "the")]
    found = item_search.best_documents(docs, spark.createDataFrame(items, "item_id int, text string"), 4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(best_by_hand([r[:2] for r in rows], items, 4))
    assert item_search.best_documents(docs.limit(0), spark.createDataFrame(items, "item_id int, text string"), 4).count() == 0
    assert item_search.best_documents(docs, spark.createDataFrame([], "item_id int, text string"), 4).count() == 0


def test_benchmark_matches(spark):
    folder = data_dir("sf0.001")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, queries.benchmark_matches(spark, folder).collect())) == sorted(best_by_hand(docs, items, 10))


def audit_by_hand(docs: list[tuple], labels: dict) -> dict:
    """The five filters applied in every order, document by document."""
    seen: dict[str, int] = {}
    for doc, text, _ in docs:
        if doc is not None:
            seen[text or ""] = min(doc, seen.get(text or "", doc))
    failing = []
    for doc, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc is not None and seen[text] < doc,
        }
        failing.append({f for f, fails in tests.items() if fails})
    out: dict = defaultdict(lambda: [0] * 7)
    shapley: Counter = Counter()
    for (doc, _, source), fails in zip(docs, failing):
        good, toxic = labels.get(doc, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                row = out[source or "", order, step]
                removed = name in fails and not gone
                row[1] += removed
                row[2] += name in fails and gone
                row[3] += fails == {name}
                row[4] += removed and good == 1
                row[5] += removed and toxic == 1
                shapley[source or "", name] += removed
                gone |= removed
                row[0] += not gone
    for (part, order, step), row in out.items():
        row[6] = shapley[part, order[step - 1]]
    return dict(out)


def as_table(rows) -> dict:
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    out = {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in rows}
    assert len(out) == len(rows)
    return out


def test_filter_interactions(spark, tmp_path):
    rows, docs = corpus(spark)
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(40)] + [(3, 1, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    known = {i: (i % 2, int(i % 3 == 0)) for i in range(40)}
    got = filter_audit.interactions(docs, labels, "source", queries.quality_filters(), "E", str(tmp_path / "some")).collect()
    assert as_table(got) == audit_by_hand([r[:3] for r in rows], known)
    assert filter_audit.interactions(docs.limit(0), labels, "source", queries.quality_filters(), "E", str(tmp_path / "none")).count() == 0


def test_filter_interactions_of_the_tables(spark):
    folder = data_dir("sf0.001")
    docs = [(d.doc_id, d.text, d.source) for d in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert as_table(queries.filter_interactions(spark, folder).collect()) == audit_by_hand(docs, labels)


def test_the_audit_never_broadcasts_its_sets_of_documents(spark, tmp_path):
    docs = spark.range(20000).selectExpr("id AS doc_id", "'a' AS source", "concat('text ', id % 15000) AS text")  # made up for the test
    labels = docs.selectExpr("doc_id", "0 AS quality", "1 AS toxic")
    conditions = {"A": F.lit(True), "B": F.col("doc_id") % 2 == 0}
    found = filter_audit.interactions(docs, labels, "source", conditions, "C", str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [row#") == 2 and "BroadcastHashJoin [row#" not in plan
    assert {(r.removed, r.redundant) for r in found.where("filter_order = 'ABC' AND step = 2").collect()} == {(0, 10000)}
