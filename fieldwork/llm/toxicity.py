"""Toxicity scores from class-conditional Kneser-Ney word models.

One model is learned from texts labelled toxic and one from ordinary texts.
Both discount their word counts and give what they take off to the same
shared counts: in how many contexts each word stands in the whole corpus. So
a word that is rare in the labelled texts is about as likely in either, and
says little. A text is judged by two length-normalised log-likelihood ratios,
that of the whole text and that of its most toxic passage, which a long
harmless text cannot dilute; a logistic fit turns them into a probability.

Words are told apart by 64-bit hashes. The models hold every word of the
labelled texts; all others are equally unknown to both classes and share one
ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldwork.session import free_spare_memory, run_folder, ship_package, stored

#: Labelled texts of each class that the models and the fit learn from, at most.
LABELLED = 20_000
#: The fit judges each of so many parts of them by models learned from the other parts.
FOLDS = 4
#: Words of a passage.
PASSAGE = 1
DISCOUNT = 0.9
#: Weight of a uniform distribution in the shared one: a single occurrence is weak evidence.
UNIFORM = 0.99
#: The uniform distribution gives a word the chance of one in so many.
WORDS = 1 << 21
#: Bytes of text taken apart at a time; the arrays for it take about 70 times as much.
_SLICE = 1 << 17
#: Texts put in lower case at a time.
_TEXTS = 500
#: Pairs of words that a task packs at a time.
_HELD = 1 << 20
#: Stored bytes of text whose pairs are counted together, and the most shards, for inputs of unknown size.
_SHARD = 2 << 20
_SHARDS = 1 << 20

_POWERS = np.cumprod(np.array([1] + [0x9E3779B97F4A7C15] * 1023, np.uint64))
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some texts at a time: the first one's number, the words' hashes, and where each text's begin and end.

    Words are runs of letters in lower case, and of any characters beyond ASCII.
    """
    for row in range(0, len(texts), _TEXTS):
        for at, hashed, bounds in _words(texts.slice(row, _TEXTS)):
            yield row + at, hashed, bounds


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")).cast(pa.large_binary())
    if not len(lower):
        return
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(lower):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE, side="right")) - 1)
        part, bounds = data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        letter = np.concatenate((_LETTER[part], [False]))
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        first[bounds[:-1]] = letter[bounds[:-1]]
        starts = np.flatnonzero(first)
        if len(starts):
            place = np.zeros(len(part), np.int64)  # of each byte since the last word began
            place[starts[0] :] = np.arange(starts[0], len(part)) - np.repeat(starts, np.diff(starts, append=len(part)))
            value = np.where(letter[:-1], (part.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 1023], np.uint64(0))
            hashed = np.add.reduceat(value, starts)
            hashed ^= hashed >> np.uint64(31)
            hashed *= np.uint64(0xBF58476D1CE4E5B9)
        else:
            hashed = np.zeros(0, np.uint64)
        yield at, hashed.view(np.int64), np.searchsorted(starts, bounds)
        at = to


def places(known: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Where each word stands among the ``known`` ones, whose last place is for all others."""
    at = np.searchsorted(known, word)
    at[known[at] != word] = len(known) - 1
    return at


@dataclass
class Model:
    """Log-likelihood ratio of every known word, and the logistic weights of the two ratios and the constant."""

    known: np.ndarray  # sorted hashes; the last place is for all other words
    ratio: np.ndarray
    weights: np.ndarray
    passage: int = PASSAGE

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text the mean ratio of its words and that of its most toxic passage; 0 without words."""
        out = np.zeros((len(texts), 2))
        for at, word, bounds in words(texts):
            if not len(word):
                continue
            sums = np.concatenate(([0.0], np.cumsum(self.ratio[places(self.known, word)], dtype=np.float64)))
            begins, ends = bounds[:-1], bounds[1:]
            size = ends - begins
            some = size > 0
            rows = at + np.flatnonzero(some)
            out[rows, 0] = out[rows, 1] = ((sums[ends] - sums[begins]) / np.maximum(size, 1))[some]
            long = size >= self.passage
            if long.any():
                passages = np.append((sums[self.passage :] - sums[: -self.passage]) / self.passage, -np.inf)
                edges = np.stack((begins[long], ends[long] - self.passage + 1), axis=1).ravel()
                out[at + np.flatnonzero(long), 1] = np.maximum.reduceat(passages, edges)[::2]
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _logistic(self.features(texts), self.weights)


def _logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -500, 500)))


def fit_logistic(features: np.ndarray, toxic: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights and constant by Newton's method."""
    x = np.column_stack((features, np.ones(len(features))))
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        chance = _logistic(features, weights)
        slope = x.T @ (toxic - chance) - penalty * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def ratios(toxic: np.ndarray, ordinary: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Each known word's log-likelihood ratio, from both classes' counts and the shared numbers of contexts."""
    shared = (1 - UNIFORM) * contexts / max(contexts.sum(), 1) + UNIFORM / WORDS

    def smoothed(count: np.ndarray) -> np.ndarray:
        total = count.sum()
        if not total:
            return shared
        return (np.maximum(count - DISCOUNT, 0) + np.minimum(count, DISCOUNT).sum() * shared) / total

    return np.log(smoothed(toxic) / smoothed(ordinary)).astype(np.float32)


class Pairs:
    """Pairs of a known word's place and the word before it as single numbers, packed for a shuffle.

    A pair is the place and a hash of the word before in 56 bits, multiplied
    by an odd number, which spreads the pairs of a common word and loses
    nothing. Sorted numbers are close to each other, so of their differences,
    laid out byte by byte, the upper bytes are all zero and compress away.
    """

    BITS = 56  # some 36 are left for the hash, which confuses one word in a thousand after 10^8 others
    _MASK = np.uint64((1 << BITS) - 1)
    _SPREAD = 0x9E3779B97F4A7C15

    def __init__(self, known: int, shards: int):
        self.hash_bits = np.uint64(self.BITS - known.bit_length())
        self.edges = np.array([(i << self.BITS) // shards for i in range(shards + 1)], np.uint64)

    def numbers(self, place: np.ndarray, before: np.ndarray) -> np.ndarray:
        hashed = before.view(np.uint64) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64) - self.hash_bits
        return (place.astype(np.uint64) << self.hash_bits | hashed) * np.uint64(self._SPREAD) & self._MASK

    def places(self, numbers: np.ndarray) -> np.ndarray:
        back = np.uint64(pow(self._SPREAD, -1, 1 << 64))
        return ((numbers * back & self._MASK) >> self.hash_bits).astype(np.int64)

    def packed(self, numbers: np.ndarray) -> pa.RecordBatch:
        """The different numbers, a row for each range of them that a task will count."""
        numbers = np.unique(numbers)
        cuts = np.searchsorted(numbers, self.edges)
        shards = np.flatnonzero(np.diff(cuts))
        parts = (np.diff(numbers[cuts[i] : cuts[i + 1]], prepend=self.edges[i]) for i in shards)
        data = [np.ascontiguousarray(part.view(np.uint8).reshape(-1, 8).T).tobytes() for part in parts]
        return pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(data, pa.binary())], ["shard", "pairs"])

    def unpacked(self, shard: int, data: bytes) -> np.ndarray:
        steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
        return self.edges[shard] + np.cumsum(steps, dtype=np.uint64)


def count_contexts(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """After how many different words each ``known`` word stands in the texts; a text's beginning counts as one.

    Different pairs of words are counted in shards that all words share
    evenly, as many as the size of the texts asks for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    size = int(str(docs.select("text")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    pairs = Pairs(len(known), min(max(1, size // _SHARD), _SHARDS))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for _, word, bounds in words(batch["text"]):
                place = places(shared.value, word)
                before = np.roll(word, 1)
                before[bounds[:-1][bounds[:-1] < len(word)]] = 0
                some = place < len(shared.value) - 1
                held.append(pairs.numbers(place[some], before[some]))
                count += len(held[-1])
                if count >= _HELD:
                    held, count = [np.concatenate(held)], 0
                    yield pairs.packed(held.pop())
                    free_spare_memory()
        if count:
            yield pairs.packed(np.concatenate(held))
        del held
        free_spare_memory()

    def counted(table: pa.Table) -> pa.Table:
        rows = zip(table["shard"].to_pylist(), table["pairs"].to_pylist())
        place, n = np.unique(pairs.places(np.unique(np.concatenate([pairs.unpacked(*row) for row in rows]))), return_counts=True)
        return pa.table({"place": place, "n": n})

    shards = docs.select("text").mapInArrow(met, "shard bigint, pairs binary").groupBy("shard")
    sums = shards.applyInArrow(counted, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    table = sums.toArrow()  # one row a known word
    out = np.zeros(len(known))
    out[table["place"].to_numpy()] = table["n"].to_numpy()
    return out


def train(docs: DataFrame, labels: DataFrame, passage: int = PASSAGE) -> Model:
    """Learn from the ``labels`` (``doc_id``, ``toxic``) of ``docs`` and from the words of all ``docs``.

    At most ``LABELLED`` labels of each class are used, those with the
    smallest hashes; the shared counts take in every text. Without labels of
    both classes every text scores a half.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("_id"), "toxic").distinct()
    some = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("_id"), "_id").limit(LABELLED) for t in (0, 1)]
    sample = F.broadcast(some[0].unionByName(some[1]))  # bounded by LABELLED
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    texts = stored(
        docs.select("doc_id", "text")
        .join(sample, F.col("doc_id") == F.col("_id"))
        .select(fold.alias("fold"), F.col("toxic").cast("int").alias("toxic"), "text"),
        f"{run_folder(docs.sparkSession, 'toxicity')}/labelled",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch["fold"].to_numpy() * 2 + batch["toxic"].to_numpy()
            for at, word, bounds in words(batch["text"]):
                owner = np.repeat(kind[at : at + len(bounds) - 1], np.diff(bounds))
                for k in np.unique(owner):
                    found, times = np.unique(word[owner == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), k)), pa.array(found), pa.array(times)], ["kind", "word", "n"])

    counts = texts.mapInArrow(count, "kind int, word bigint, n bigint").groupBy("kind", "word").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # bounded by LABELLED
    known = np.append(np.unique(table["word"].to_numpy()), np.iinfo(np.int64).max)
    sums = np.zeros((FOLDS * 2, len(known)))
    sums[table["kind"].to_numpy(), places(known, table["word"].to_numpy())] = table["n"].to_numpy()
    sums = sums.reshape(FOLDS, 2, len(known))
    ordinary, toxic = sums.sum(axis=0)
    contexts = count_contexts(docs, known)
    folds = [Model(known, ratios(toxic - t, ordinary - o, contexts), np.zeros(3), passage) for o, t in sums]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(FOLDS):
                own = batch.filter(pc.equal(batch["fold"], part))
                mean, most = folds[part].features(own["text"]).T
                yield pa.RecordBatch.from_arrays([pa.array(mean), pa.array(most), own["toxic"]], ["mean", "most", "toxic"])

    points = texts.mapInArrow(measure, "mean double, most double, toxic int").toPandas()  # bounded by LABELLED
    model = Model(known, ratios(toxic, ordinary, contexts), np.zeros(3), passage)
    if points["toxic"].nunique() == 2:
        model.weights = fit_logistic(points[["mean", "most"]].to_numpy(), points["toxic"].to_numpy())
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic; a NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(shared.value.scores(batch["text"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "toxicity"])
            free_spare_memory()

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def without_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is toxic with a probability below ``limit``; whatever columns they have."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch["text"]) < limit))
            free_spare_memory()

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out`` and ``toxicity`` of every document.

    Labels of documents that are ``held_out`` (a column of ``doc_id``) are not learned from.
    """
    model = train(docs, labels.where(~held_out))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "toxicity")
