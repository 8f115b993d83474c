"""The documents that match each item's words best, found by scanning the texts.

All words of the items go into one Aho-Corasick automaton, each between two
guards. Folding a text to lower case with guards for everything between words
then makes one pass of the automaton count every item word in it, so nothing is
indexed or stored of the documents. The items are the small side: they are
taken in blocks of a bounded size, and each block costs two scans, one for the
statistics and one for the scores.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fieldwork.session import ship_package

#: A block of items ends at so many items or words in all; an item with more words is a block of its own.
BLOCK_ITEMS = 1000
BLOCK_WORDS = 50_000
#: How much the length of a document counts, in hundredths.
LENGTH = 90
_GUARD = 32
#: Documents scored at a time.
_TEXTS = 250
_LAST = np.iinfo(np.int64).max

#: Letters, digits and all bytes of other characters stay, A-Z in lower case; the rest become guards.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else _GUARD for b in range(256))


def folded(text: str | None) -> bytes:
    """The text's words in lower case, with a guard on either side of each."""
    return b" %b " % (text or "").encode("utf-8", "replace").translate(_FOLD)


class Block:
    """Some items' words, and which items have each."""

    def __init__(self, items: list[set[bytes]]):
        self.words = sorted(set().union(*items))
        numbers = {w: i for i, w in enumerate(self.words)}
        held = sorted((numbers[w], item) for item, words in enumerate(items) for w in words)
        self.items = len(items)
        self.owners = np.array([item for _, item in held], np.int64)
        self.edges = np.searchsorted([word for word, _ in held], np.arange(len(numbers) + 1))

    @functools.cached_property
    def automaton(self):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for number, word in enumerate(self.words):
            automaton.add_word(f" {word.decode('latin-1')} ", number)
        automaton.make_automaton()
        return automaton

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words in each text; and for each item word in a text: the text's place, the word and how often it occurs."""
        sizes = np.zeros(len(texts), np.int64)
        found = []
        for place, text in enumerate(texts):
            text = folded(text)
            kept = np.frombuffer(text, np.uint8) != _GUARD
            sizes[place] = np.count_nonzero(kept[1:] & ~kept[:-1])
            found.append(Counter(map(itemgetter(1), self.automaton.iter(text.decode("latin-1")))))
        places = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        words, times = (np.fromiter(chain.from_iterable(side), np.int64, len(places)) for side in (found, (f.values() for f in found)))
        return sizes, places, words, times


def weight(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _statistics(docs: DataFrame, block) -> tuple[int, int, np.ndarray]:
    """How many documents have words, how many words these have, and how many documents hold each item word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(block.value.words) + 2, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                sizes, _, words, _ = block.value.counts(batch["text"].slice(at, _TEXTS).to_pylist())
                totals[:-2] += np.bincount(words, minlength=len(totals) - 2)
                totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["number", "total"])

    totals = np.zeros(len(block.value.words) + 2, np.int64)
    sums = docs.select("text").mapInArrow(run, "number bigint, total bigint").groupBy("number").agg(F.sum("total"))
    for number, total in sums.collect():  # at most one row for each word of the block
        totals[number] = total
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _best(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of each item's ``count`` highest scores, ties to the smaller document."""
    order = np.lexsort((docs, -scores, items))
    starts = np.searchsorted(items[order], items[order])
    return order[np.arange(len(order)) - starts < count]


def _scored(docs: DataFrame, block, count: int) -> DataFrame:
    """Each item's best documents within every task: ``item``, ``doc_id`` and ``score``."""
    documents, length, holding = _statistics(docs, block)
    weights = np.array([weight(documents, int(n)) for n in holding], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = block.value
        best = np.zeros((3, 0), np.int64)
        least = np.ones(own.items, np.int64)  # a lower score cannot be among the best any more
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                ids = part["doc_id"].to_numpy(zero_copy_only=False)
                sizes, places, words, times = own.counts(part["text"].to_pylist())
                damping = np.array([100 - LENGTH + LENGTH * n * documents // max(length, 1) for n in sizes.tolist()], np.int64)
                value = weights[words] * (1_000_000_000 * times // (1000 * times + 8 * damping[places]))
                # Every word's value goes to all items that have it.
                spread = own.edges[words + 1] - own.edges[words]
                offsets = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread)
                owners = own.owners[np.repeat(own.edges[words], spread) + offsets]
                scores = np.zeros((len(ids), own.items), np.int64)
                np.add.at(scores.reshape(-1), np.repeat(places * own.items, spread) + owners, np.repeat(value, spread))
                doc, item = np.nonzero(scores >= least)
                best = np.concatenate([best, [item, ids[doc], scores[doc, item]]], axis=1)
                best = best[:, _best(*best, count)]
                full = np.flatnonzero(np.bincount(best[0], minlength=own.items) == count)
                least[full] = best[2, np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["item", "doc_id", "score"])

    return docs.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[set[bytes]]]]:
    """The items' ids and words, in blocks; one partition of the items is fetched at a time."""
    ids, words = [], []
    for item, text in items.select("item_id", "text").toLocalIterator():
        own = set(folded(text).split())
        if ids and (len(ids) == BLOCK_ITEMS or sum(map(len, words)) + len(own) > BLOCK_WORDS):
            yield ids, words
            ids, words = [], []
        ids.append(item)
        words.append(own)
    if ids:
        yield ids, words


def best_documents(docs: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """The ``count`` best documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A word is a run of letters, digits and characters beyond ASCII. A document
    scores for each different word of the item, more for rare words, for
    repeated ones (less each time) and in short documents; only scores above 0
    count, and ties go to the smaller ``doc_id``. Items and documents without
    words match nothing. Repeated rows stand for themselves, and documents
    without ``doc_id`` come after others with the same score. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(_LAST))).alias("doc_id"), "text")
    item_id = items.schema["item_id"].dataType.simpleString()
    empty = spark.createDataFrame([], f"item_id {item_id}, rank int, doc_id bigint, score bigint")
    found = []
    for ids, words in _blocks(items):
        if not any(words):
            continue
        scored = _scored(texts, spark.sparkContext.broadcast(Block(words)), count)
        # First within a share of the documents, so that no task ranks the finds of all tasks.
        for keys in (["item", F.pmod("doc_id", F.lit(64))], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            scored = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        names = spark.createDataFrame([Row(item=i, item_id=x) for i, x in enumerate(ids)], f"item bigint, item_id {item_id}")
        found.append(scored.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(int(_LAST))).alias("doc_id"), "score"))
    return functools.reduce(DataFrame.unionAll, found, empty)
