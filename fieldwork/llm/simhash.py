"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it. Two documents are linked when their fingerprints
differ in at most four bits, and linked documents form groups.

To find close fingerprints without comparing all of them, the 64 bits are cut
into six parts. Each plan (see ``PLANS``) takes two parts as they are, ignores
two, and decodes the other two, 20 to 22 bits, with the binary Golay code of
length 23: the keys are the indices of all codewords within distance four, one
or six of them. Two words that differ in at most two bits always share such a
codeword. However four differing bits fall on the parts, some plan has none
of them in its exact parts and at most two in its decoded ones, so every close
pair shares a key; the pairs that do are verified by their distance.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.components import connected_components
from fieldwork.session import run_folder, ship_package, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Bits of each part of a fingerprint, from the lowest.
PART_BITS = (11, 11, 11, 11, 10, 10)
#: What each plan does with the six parts: E exact, W decoded window, F free to differ.
PLANS = (
    "WFWFEE", "FFWEWE", "WFWEEF", "FWEWFE", "WFEFEW", "WWEEFF", "FEWWFE", "FEWFEW",
    "FEFEWW", "WEEWFF", "EWFWFE", "EFFWEW", "EFFEWW", "EWEFFW", "EEWWFF",
)
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101
#: Distinct fingerprints with one key that are compared within one task.
BLOCK = 4096
_ROWS = 1 << 19
_PLACES = np.arange(0, 8 * 256, 256, dtype=np.int16)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)

LINKS = "key bigint, a bigint, b bigint"


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 for a text without words.

    Words are separated by ASCII white space and compared with A-Z in lower
    case; a text of fewer words than a shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    digest = xxhash.xxh64_intdigest
    stops = (ends[words - 1 :] - 1).tolist() or [len(line)]
    hashes = np.array([digest(line[i:j], HASH_SEED) for i, j in zip(starts, stops)], np.uint64)
    # Count each byte value at each place of the hashes, then the bits of those values.
    values = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _PLACES
    counts = np.bincount(values.ravel(), minlength=8 * 256).reshape(8, 256)
    ones = (counts @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@functools.cache
def _decoder() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and the high 11 bits, and each syndrome's error patterns.

    Row s has the patterns of weight four or less whose syndrome is s, padded
    with the first one.
    """

    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << (bit - 11)
        return word

    single = [syndrome(1 << i) for i in range(23)]

    def table(bits: list[int]) -> np.ndarray:
        out = np.zeros(1, np.int64)
        for s in bits:
            out = np.concatenate((out, out ^ s))
        return out

    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in itertools.combinations(range(23), weight):
            s = functools.reduce(lambda x, i: x ^ single[i], places, 0)
            found[s].append(sum(1 << i for i in places))
    most = max(map(len, found))
    patterns = np.array([x + x[:1] * (most - len(x)) for x in found], np.int64)
    return table(single[:12]), table(single[12:]), patterns


def codewords(window: np.ndarray) -> np.ndarray:
    """Indices of the Golay codewords within distance four of each 23-bit word, a row each.

    A word with a single such codeword has it repeated.
    """
    low, high, patterns = _decoder()
    near = patterns[low[window & 0xFFF] ^ high[window >> 12]]
    return (window[:, None] ^ near) >> 11


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints, and the position of the fingerprint that each belongs to."""
    shifts = np.concatenate(([0], np.cumsum(PART_BITS)[:-1]))
    parts = [(prints >> np.uint64(s)).astype(np.int64) & ((1 << b) - 1) for s, b in zip(shifts, PART_BITS)]
    found, owner = [], []
    at = np.arange(len(prints))
    for number, plan in enumerate(PLANS):
        exact, window = np.full(len(prints), number), np.zeros(len(prints), np.int64)
        for part, bits, use in zip(parts, PART_BITS, plan):
            if use == "E":
                exact = exact << bits | part
            elif use == "W":
                window = window << bits | part
        index = codewords(window)
        fresh = np.ones(index.shape, bool)
        fresh[:, 1:] = index[:, 1:] != index[:, :1]
        found.append((exact[:, None] << 12 | index)[fresh])
        owner.append(np.broadcast_to(at[:, None], index.shape)[fresh])
    return np.concatenate(found), np.concatenate(owner)


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, group's smallest) that connect what the links (a, b) connect."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(left):
        x, y = root[left], root[right]
        apart = x != y
        left, right, x, y = left[apart], right[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root = up
    own = root != np.arange(len(nodes))
    return nodes[own], nodes[root[own]]


def _close_pairs(key: np.ndarray, value: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of the values that share a key and differ in few bits; rows are sorted by key."""
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(key)])))
    left = np.repeat(sizes, sizes) - (np.arange(len(key)) - np.repeat(starts, sizes)) - 1  # rows after it with its key
    at = np.flatnonzero(left)
    none = np.zeros(0, np.int64)
    a, b, held = [none], [none], 0
    step = 1
    while len(at):
        x, y = value[at], value[at + step]
        near = np.bitwise_count((x ^ y).view(np.uint64)) <= bits
        a.append(x[near])
        b.append(y[near])
        held += int(near.sum())
        if held > _ROWS:
            x, y = _spanning(np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
        step += 1
        at = at[left[at] >= step]
    return _spanning(np.concatenate(a), np.concatenate(b))


def _links(key: np.ndarray | None, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
    empty = pa.nulls(len(a), pa.int64())
    return pa.RecordBatch.from_arrays(
        [empty if key is None else pa.array(key), pa.array(a), empty if b is None else pa.array(b)], ["key", "a", "b"]
    )


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["print"].to_numpy(zero_copy_only=False)
        key, owner = keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[owner])], ["key", "print"])


def _link_sorted(batches: Iterator[pa.RecordBatch], bits: int, block: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by key. The rows of a key with over ``block`` of them are passed on instead."""

    def settle(key: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.concatenate((starts, [len(key)])))
        large = np.repeat((sizes > block) | (key[starts] == passed), sizes)
        if large.any():
            yield _links(key[large], value[large], None)
        yield _links(None, *_close_pairs(key[~large], value[~large], bits))

    held: list[tuple[np.ndarray, np.ndarray]] = []
    rows, passed = 0, None
    for batch in batches:
        held.append(tuple(batch[c].to_numpy(zero_copy_only=False) for c in ("key", "print")))
        rows += batch.num_rows
        if rows < _ROWS:
            continue
        key, value = (np.concatenate(x) for x in zip(*held))
        cut = int(np.searchsorted(key, key[-1]))  # the last key may go on
        if len(key) - cut > block:
            cut = len(key)
        yield from settle(key[:cut], value[:cut])
        if cut == len(key):
            passed = key[-1]
        held, rows = [(key[cut:], value[cut:])], len(key) - cut
    if rows:
        yield from settle(*(np.concatenate(x) for x in zip(*held)))


def _link_blocks(group: pa.Table, bits: int) -> pa.Table:
    """Links within the rows of one pair of blocks."""
    value = np.unique(group["a"].to_numpy())
    return pa.Table.from_batches([_links(None, *_close_pairs(np.zeros(len(value), np.int64), value, bits))])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit number, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), words) for x in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, print bigint")


def link_prints(prints: DataFrame, folder: str, bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect every two of the distinct fingerprints at most ``bits`` apart.

    A key that very many fingerprints share is not left to one task: its
    rows are dealt to blocks, and each pair of blocks is compared on its own.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs that differ in up to {MAX_BITS} bits")

    def link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _link_sorted(batches, bits, block)

    def link_blocks(group: pa.Table) -> pa.Table:
        return _link_blocks(group, bits)

    ship_package(prints.sparkSession)
    keyed = prints.mapInArrow(_emit_keys, "key bigint, print bigint")
    found = stored(
        keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link_sorted, LINKS),
        f"{folder}/links",
    )
    wide = found.where("key is not null").select("key", "a")
    blocks = wide.groupBy("key").agg(F.ceil(F.count("*") / F.lit(block)).alias("blocks"))
    own = F.pmod(F.xxhash64("a"), F.col("blocks"))
    dealt = (
        wide.join(blocks, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "a", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    among = dealt.groupBy("key", "i", "j").applyInArrow(link_blocks, LINKS)
    return found.where("key is null").unionByName(among).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Group the documents whose fingerprints are linked at ``bits`` or fewer differing bits.

    Returns ``doc_id``, ``print`` and ``component_id`` for every row:
    the smallest ``doc_id`` that links lead to, its own included. Texts that
    are NULL, empty or blank have the fingerprint 0 and are linked like any
    other; repeated rows give repeated rows; a row without ``doc_id`` links
    others but is never the smallest. Other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    printed = stored(fingerprints(docs, words), f"{folder}/prints")
    classes = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first")), f"{folder}/classes")
    links = link_prints(classes.select("print"), folder, bits)
    joined = classes.join(connected_components(links).withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = stored(joined.join(least, "component").select("print", "component_id"), f"{folder}/groups")
    return printed.join(groups, "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """The documents without those near-duplicates of a document with a smaller ``doc_id``.

    One ``doc_id`` of each group stays, with all its rows if it is repeated.
    Rows without ``doc_id`` stay only where no other row of their group has one.
    """
    groups = near_duplicates(docs, words, bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
