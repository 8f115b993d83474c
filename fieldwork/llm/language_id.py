"""Language identification with character models smoothed after Kneser and Ney.

Each language has a model of four-letter strings: how likely a letter follows
the three before it. A string is a 64-bit number with 16 bits for each letter,
whatever its script. The numbers seen in any language lie in one sorted array
with a column of likelihoods per language; what is not in it backs off to the
sorted array of shorter strings. The models grow with the different strings of
the training texts.

A text gets the language with the lowest cross-entropy per letter. It is
``rejected`` when that exceeds what nearly all training texts of the language
stay below.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fieldwork.session import run_folder, ship_package, stored

UNKNOWN = "und"
DISCOUNT = 0.75
#: Part of the training texts of a language that are accepted.
ACCEPTED = 0.995
#: Letters from which on more text no longer makes the score surer.
SURE_LETTERS = 30
_ORDER = 4
_BITS = np.uint64(16)
_SLICE = 1 << 20


@functools.cache
def _letter_numbers() -> np.ndarray:
    """A number from 1 to 65535 for every code point that is a letter, and 0 for the others.

    Only letters beyond the basic plane share theirs with another.
    """
    numbers = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        if chr(point).isalpha():
            numbers[point] = point % 0xFFFF + 1
    return numbers


def strings(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The four-letter strings of the texts as numbers, each one's text, and letters per text.

    Upper case is folded, runs of other characters count as one, and what
    lies before a text is no letter.
    """
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    classes = _letter_numbers()[np.frombuffer(joined, np.uint32)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    letters = np.bincount(owner[classes > 0], minlength=len(texts))
    keep = classes > 0
    keep[1:] |= classes[:-1] > 0
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    keep[starts] = classes[starts] > 0
    classes, owner = classes[keep].astype(np.uint64), owner[keep]
    code = classes.copy()
    for back in range(1, _ORDER):
        before = np.zeros_like(classes)
        before[back:] = classes[:-back] * (owner[back:] == owner[:-back])
        code |= before << _BITS * np.uint64(back)
    return code, owner, letters


def _ending(code: np.ndarray, letters: int) -> np.ndarray:
    """The last letters of the strings."""
    return code & np.uint64((1 << 16 * letters) - 1)


def _places(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted numbers hold the wanted ones, and which of them they hold."""
    at = np.minimum(np.searchsorted(ordered, wanted), max(len(ordered) - 1, 0))
    return at, ordered[at] == wanted if len(ordered) else np.zeros(len(wanted), bool)


@dataclass
class Strings:
    """What is known of strings of one length, columns in the order of the languages."""

    known: np.ndarray  # sorted strings
    chance: np.ndarray  # likelihood of their last letter after the others
    contexts: np.ndarray  # sorted strings without their last letter
    rest: np.ndarray  # what these leave to shorter strings


@dataclass
class Models:
    """Character models of several languages."""

    languages: list[str]
    unseen: float  # likelihood of a letter before anything is known of it
    lengths: list[Strings]

    def chances(self, code: np.ndarray, length: int = _ORDER) -> np.ndarray:
        """Likelihood of the last letter of each string in each language, going by its last ``length`` letters."""
        if not length:
            return np.full((len(code), len(self.languages)), self.unseen, np.float32)
        level, code = self.lengths[length - 1], _ending(code, length)
        at, found = _places(level.known, code)
        out = np.empty((len(code), len(self.languages)), np.float32)
        out[found] = level.chance[at[found]]
        other = code[~found]
        out[~found] = _rest(level.contexts, level.rest, other) * self.chances(other, length - 1)
        return out

    def costs(self, code: np.ndarray) -> np.ndarray:
        """Bits that each language's model spends on the last letter of each string."""
        return -np.log2(self.chances(code))


def _rest(contexts: np.ndarray, rest: np.ndarray, code: np.ndarray) -> np.ndarray:
    """What each string's context leaves to shorter strings: everything, if it was never seen."""
    at, found = _places(contexts, code >> _BITS)
    out = np.ones((len(code), rest.shape[1]), np.float32)
    out[found] = rest[at[found]]
    return out


def fit(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Models:
    """Interpolated models from each language's distinct strings and their counts.

    Shorter strings are counted by how many different letters stand before them.
    """
    languages = sorted(counts)
    by_length = [[counts[x] for x in languages]]
    for length in range(_ORDER - 1, 0, -1):
        longer = [np.unique(_ending(code, length + 1)) for code, _ in by_length[0]]
        by_length.insert(0, [np.unique(_ending(code, length), return_counts=True) for code in longer])
    none = np.zeros(0, np.uint64)
    letters = np.unique(np.concatenate([code for code, _ in by_length[0]] or [none]))
    models = Models(languages, 1 / (len(letters) + 1), [])
    for length, grams in enumerate(by_length, 1):
        known = np.unique(np.concatenate([code for code, _ in grams] or [none]))
        contexts = np.unique(known >> _BITS)
        seen = np.zeros((len(known), len(languages)), np.float32)
        rest = np.ones((len(contexts), len(languages)), np.float32)
        for column, (code, count) in enumerate(grams):
            own, at = np.unique(code >> _BITS, return_inverse=True)
            total = np.bincount(at, count, len(own))
            seen[np.searchsorted(known, code), column] = (count - DISCOUNT) / total[at]
            rest[np.searchsorted(contexts, own), column] = DISCOUNT * np.bincount(at, minlength=len(own)) / total
        chance = seen + _rest(contexts, rest, known) * models.chances(known, length - 1)
        models.lengths.append(Strings(known, chance, contexts, rest))
    return models


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Some texts at a time, in lower case, with the number of the first."""
    held, size, first = [], 0, 0
    for number, text in enumerate(texts):
        held.append((text or "").lower())
        size += len(held[-1])
        if size > _SLICE:
            yield first, held
            held, size, first = [], 0, number + 1
    if held:
        yield first, held


def train(docs: DataFrame) -> Models:
    """Models of every ``lang`` of ``docs``, from their whole texts; rows without one don't count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch["lang"], lang))["text"].to_pylist()
                found = [np.unique(strings(part)[0], return_counts=True) for _, part in _slices(texts)]
                code, times = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(code), pa.string()), pa.array(code.view(np.int64)), pa.array(times)], ["lang", "code", "n"]
                )

    ship_package(docs.sparkSession)
    learned = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = learned.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # a row for each different string of a language
    models = {}
    for lang in table["lang"].unique().to_pylist():
        own = table.filter(pa.compute.equal(table["lang"], lang))
        models[lang] = own["code"].to_numpy().view(np.uint64), own["n"].to_numpy()
    return fit(models)


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred``, ``score`` and ``bits``.

    ``bits`` is the cross-entropy per character in the predicted language and
    ``score`` that language's likelihood against the others, for a text of at
    most ``SURE_LETTERS`` letters. A text that is NULL or has no letter is
    ``und`` with score 0, and so is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    others = docs.drop("text").schema
    names = [*others.names, "lang_pred", "score", "bits"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        languages = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            best, score, bits = [], [], []
            for _, texts in _slices(batch["text"].to_pylist()):
                code, owner, letters = strings(texts)
                size = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
                cost = known.costs(code)
                mean = np.stack([np.bincount(owner, c, len(texts)) / size for c in cost.T] or [np.zeros(len(texts))], axis=1)
                least = mean.min(axis=1)
                odds = np.exp2((least[:, None] - mean) * np.minimum(letters, SURE_LETTERS)[:, None]).sum(axis=1)
                none = (letters == 0) | (not known.languages)
                best.append(np.where(none, len(known.languages), mean.argmin(axis=1)))
                score.append(np.where(none, 0.0, 1 / odds))
                bits.append(np.where(none, np.nan, least))
            columns = batch.columns[:-1]
            if best:
                columns += [pa.array(languages[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))]
                columns += [pa.array(np.concatenate(bits), from_pandas=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("bits", DoubleType())]
    return docs.select(*others.names, "text").mapInArrow(predict, StructType([*others.fields, *added]))


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """The language of every document, learned from those that are not ``held_out``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are
    ignored. Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score``,
    ``bits`` and ``rejected``: true for a text that its language's model
    finds odder than all but a few of its training texts, and for ``und``.
    """
    rows = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    models = train(rows.where(~F.col("held_out")))
    found = stored(identify(rows, models), f"{run_folder(docs.sparkSession, 'languages')}/scored")
    right = found.where(~F.col("held_out") & (F.col("lang") == F.col("lang_pred")))
    most = right.groupBy(F.col("lang_pred").alias("_lang")).agg(F.percentile_approx("bits", F.lit(ACCEPTED), F.lit(10_000)).alias("_most"))
    # One row for each language learned.
    judged = found.join(F.broadcast(most), F.col("lang_pred") == F.col("_lang"), "left")
    return judged.select(
        "doc_id", "held_out", "lang_pred", "score", "bits", F.coalesce(F.col("bits") > F.col("_most"), F.lit(True)).alias("rejected")
    )
