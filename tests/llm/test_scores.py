"""Language and toxicity models on invented texts, with rows they did not learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fieldwork.llm import language_id, toxicity

DOCS = "doc_id bigint, text string, lang string, score string"
PARTS = {"aa": ["ka", "ru", "mi", "to", "shi"], "bb": ["str", "ung", "ein", "ö", "cht"], "cc": ["ция", "ов", "при", "ст", "е"]}


def text(rng, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(PARTS[lang], 3)) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(5)
    rows = [(i, text(rng, lang, int(rng.integers(1, 60))), lang, None) for i, lang in enumerate(list(PARTS) * 60)]
    rows += [(900, None, "aa", None), (901, "", "aa", None), (902, "12 ?!", "bb", None), (903, text(rng, "bb", 40_000), None, "x"), (904, "KARU mito", None, "x")]
    found = language_id.identify_languages(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 5 == 0)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows[:180] if i % 5 == 0]) > 0.98
    assert [got[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "bb", "aa"]


def test_letter_models_are_distributions():
    code, _, _ = language_id.strings(["karumito shi", "ka ru"])
    models = language_id.fit({"aa": np.unique(code, return_counts=True)})
    letters = np.append(np.unique(code & np.uint64(0xFFFF)), np.uint64(0xFFFE))  # the last was never seen
    for context in (0, int(code[5]) & 0xFFFF_FFFF_FFFF, 63):
        assert abs(np.exp2(-models.costs(letters + np.uint64(context << 16))).sum() - 1) < 1e-4


def test_languages_with_thousands_of_letters(spark):
    """Made-up languages: of the same 4,000 characters, each has its own pairs."""
    rng = np.random.default_rng(8)
    letters = np.array([chr(0x4E00 + i) for i in range(4000)])
    follow = {lang: rng.permutation(4000) for lang in ("aa", "bb")}
    rows = []
    for doc in range(400):
        lang = ("aa", "bb")[doc % 2]
        first = rng.integers(4000, size=100)
        rows.append((doc, "".join(letters[i] + letters[follow[lang][i]] for i in first), lang, None))
    got = language_id.identify_languages(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 5 == 0).where("held_out").collect()
    assert np.mean([r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in got]) == 1


def test_no_languages_to_learn(spark):
    rows = spark.createDataFrame([(1, "some text", None, None)], DOCS)
    assert language_id.identify_languages(rows, F.lit(False)).first().lang_pred == "und"
    assert language_id.identify_languages(rows.limit(0), F.lit(False)).count() == 0


def test_toxicity_of_held_out_texts(spark):
    """The insults are made up for the test."""
    rng = np.random.default_rng(6)
    rows, labels = [], []
    for doc in range(600):
        words = text(rng, "aa", int(rng.integers(5, 80))).split()
        toxic = doc % 4 == 0
        if toxic:
            words[int(rng.integers(len(words)))] = str(rng.choice(["zounderkite", "Gobermouch!"]))
        rows.append((doc, " ".join(words), None, "clash"))
        labels.append((doc, int(toxic), 1))
    rows += [(900, None, None, None), (901, "", None, None), (902, text(rng, "aa", 30_000) + " zounderkite", None, None)]
    labels += [(None, 1, 0), (901, None, 0)]
    docs, known = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, toxic int, text int")
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, known, F.col("doc_id") % 5 == 0).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in range(0, 600, 5)]) > 0.97
    assert got[900] == got[901] < 0.5 < got[902]


def test_words_are_told_apart_and_contexts_counted_in_full(spark):
    """The texts are made up for the test; the hashes of tokinemiyoto and of the insult begin with the same 21 bits."""
    rng = np.random.default_rng(7)
    rows = [(i, text(rng, "aa", 30) + " zounderkite" * (i % 4 == 0), None, None) for i in range(400)]
    rows += [(900, text(rng, "aa", 30) + " tokinemiyoto", None, None), (901, text(rng, "aa", 30) + " zounderkite", None, None)]
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.train(docs, known)
    got = {r.doc_id: r.toxicity for r in toxicity.score(docs, model).where("doc_id >= 900").collect()}
    assert got[900] < 0.5 < got[901]
    kept = toxicity.without_toxic(docs.withColumn("toxicity", F.lit("clash")), model)
    assert kept.columns == [*docs.columns, "toxicity"]
    assert [r.doc_id for r in kept.where("doc_id >= 900").collect()] == [900]

    _, (word, *_), _ = next(toxicity.words(pa.array(["mito"])))
    texts = [(i, " ".join(f"{chr(97 + k // 26)}{chr(97 + k % 26)} mito" for k in range(i, i + 200)), None, None) for i in (0, 100, 300)]
    hashes = np.array([word, np.iinfo(np.int64).max])
    assert toxicity.count_contexts(spark.createDataFrame(texts, DOCS), hashes).tolist() == [500, 0]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], DOCS)
    known = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(docs, known, F.lit(False)).first().toxicity == 0.5
