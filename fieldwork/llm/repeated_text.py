"""Removal of long passages that an earlier document has already.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller ``doc_id``. All such strings (windows) are found, and
found exactly, in three steps:

1. Every window is named by its anchor, the smallest hash of the 16-byte
   strings in it. Neighbouring windows mostly share an anchor, so a document
   is cut into a few stretches per hundred bytes, and equal windows always
   have equal anchors. Hashes of the stretches meet by anchor. Of equal
   stretches all but that of the smallest document are covered; one whose
   anchor no other document has is done with.
2. What remains are different stretches with one anchor, which may share some
   of their windows. Each task joins its stretches to one text, sorts its
   suffixes and expands the intervals of the Burrows-Wheeler transform
   breadth first, one more byte in front each time, which gives the common
   prefixes of neighbouring suffixes in increasing order. It stops at
   ``length``: what is still together then are equal windows, and the smallest
   document among them decides.
3. The covered stretches return to their documents.

An anchor with over ``CROWD`` different stretches, as of a line that very many
documents have in different surroundings, would make step 2 one task's work.
Its stretches are cut down to single windows, which are equal as a whole or
not at all, so that they spread over all tasks by their hashes.

Before each shuffle a task settles the equal stretches and windows of its own
documents, so that of a passage in very many documents few rows meet.
"""

from __future__ import annotations

import functools
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from fieldwork.session import free_spare_memory, ship_package

LENGTH = 50
#: Bytes of an anchor string.
ANCHOR = 16
#: Bytes worked on at a time: a document's text, or stretches of whole anchors. The arrays take about 100 times as much.
_SLICE = 1 << 18
_INDEX = 1 << 18
#: Documents whose stretches are settled together before they are shuffled.
_ROWS = 2000
#: Different stretches that one anchor may have before they are cut to windows.
CROWD = 2048

_SEEN = "anchor bigint, content bigint, doc_id bigint, covered boolean"
_WANTED = "doc_id bigint, content bigint, fate int"
#: What happens to a stretch.
_FATES = ("covered", "compared", "cut")
_STRETCHES = "anchor bigint, window bigint, content binary, doc_id bigint, start bigint, stop bigint"
_SPANS = "doc_id bigint, start bigint, stop bigint"


def _table(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [x.split()[0] for x in schema.split(", ")])


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the anchor string that starts at each byte."""
    word = data.astype(np.uint64)
    for width in (1, 2, 4):
        word = word[:-width] << np.uint64(8 * width) | word[width:]
    left = word * np.uint64(0x9E3779B97F4A7C15)
    left ^= left >> np.uint64(29)
    hashes = left[:-8] * np.uint64(0xBF58476D1CE4E5B9) + word[8:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(31)


@functools.lru_cache(maxsize=2)
def _powers(size: int, inverse: bool) -> np.ndarray:
    """Powers of an odd number, or of its inverse, modulo 2^64."""
    base = 0xD6E8FEB86659FD93
    return np.cumprod(np.full(size, pow(base, -1, 1 << 64) if inverse else base, np.uint64))


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in texts that lie end to end at ``bounds``.

    Returns each run's anchor, a hash of its bytes, first window, end (the
    first window after it) and text number. Texts shorter than a window have none.
    """
    starts, ends = bounds[:-1], bounds[1:] - length + 1
    texts = np.flatnonzero(ends > starts)
    if not len(texts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = _string_hashes(data)
    anchors, width, want = hashes, 1, length - ANCHOR + 1
    while width < want:
        step = min(width, want - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width += step
    first = np.ones(len(anchors), bool)
    first[1:] = anchors[1:] != anchors[:-1]
    first[starts[texts]] = True
    at = np.flatnonzero(first)
    owner = np.searchsorted(starts[texts], at, side="right") - 1
    inside = (owner >= 0) & (at < ends[texts][owner])
    follow = np.concatenate((at[1:], [len(anchors)]))[inside]
    at, owner = at[inside], owner[inside]
    stop = np.minimum(follow, ends[texts][owner])
    # Sums of the strings' hashes times powers, made independent of the place.
    room = 1 << max(len(hashes) - 1, _SLICE).bit_length()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(room, False)[: len(hashes)])))
    content = (sums[stop + length - ANCHOR] - sums[at]) * _powers(room, True)[at]
    content ^= content >> np.uint64(32)
    return anchors[at].view(np.int64), content.view(np.int64), at, stop, texts[owner]


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, bytes and bounds of some texts of the batch at a time."""
    if "text" in batch.schema.names:
        texts = pc.fill_null(batch["text"].cast(pa.large_string()).cast(pa.large_binary()), b"")
    else:
        texts = pa.array([_text(t) for t in batch["packed"]], pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE, side="right")) - 1)
        yield np.arange(at, to), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end."""
    return np.concatenate((np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))), [len(values)]))


def _emit_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
        batch = batch.sort_by("doc_id")
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        found = []
        for rows, data, bounds in _slices(batch):
            anchor, content, _, _, text = stretches(data, bounds, length)
            found.append((anchor, content, ids[rows[text]]))
        anchor, content, doc = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), np.int64)
        if not len(anchor):
            continue
        order = np.argsort(content, kind="stable")  # documents stay in order
        anchor, content, doc = anchor[order], content[order], doc[order]
        fresh = np.ones(len(anchor), bool)
        fresh[1:] = (content[1:] != content[:-1]) | (doc[1:] != doc[:-1])
        anchor, content, doc = anchor[fresh], content[fresh], doc[fresh]
        covered = np.zeros(len(anchor), bool)
        covered[1:] = content[1:] == content[:-1]
        order = np.argsort(doc, kind="stable")  # neighbours compress better
        yield _table(_SEEN, anchor[order], content[order], doc[order], covered[order])


def _meet(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, content and document, what happens to which stretches.

    Held are the different stretches of one anchor, and of a crowded one only the last.
    """
    held = np.zeros((3, 0), np.int64)
    crowded = None

    def fate(name: str, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1]:
            yield _table(_WANTED, rows[2], rows[1], np.full(rows.shape[1], _FATES.index(name), np.int32))

    def settle(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        edges = _runs(rows[0])
        sizes, starts = np.diff(edges), edges[:-1]
        cut = (sizes > crowd) | (rows[0, starts] == crowded if crowded is not None else False)
        apart = np.maximum.reduceat(rows[2], starts) != np.minimum.reduceat(rows[2], starts)
        yield from fate("cut", rows[:, np.repeat(cut, sizes)])
        yield from fate("compared", rows[:, np.repeat(apart & ~cut, sizes)])

    for batch in batches:
        *columns, covered = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        rows = np.stack(columns)
        yield from fate("covered", rows[:, covered])
        rows = np.concatenate((held, rows[:, ~covered]), axis=1)
        if not rows.shape[1]:
            continue
        fresh = np.ones(rows.shape[1], bool)
        fresh[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        first = rows[:, fresh]  # each stretch in its smallest document
        yield from fate("covered", rows[:, rows[2] != first[2, np.cumsum(fresh) - 1]])
        last = _runs(first[0])[-2]
        yield from settle(first[:, :last])
        held = first[:, last:]
        if held.shape[1] > crowd or held[0, 0] == crowded:
            crowded = held[0, 0]
            yield from fate("cut", held[:, :-1])
            held = held[:, -1:]
    yield from settle(held)


def _window_hashes(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """A hash of the window that starts at each place."""
    strings = _string_hashes(data)
    out = np.zeros(len(places), np.uint64)
    for at in (*range(0, length - ANCHOR, ANCHOR), length - ANCHOR):
        out = (out ^ out >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) + strings[places + at]
    return out.view(np.int64)


def _joined(doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of windows; windows that follow one another make one span."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    end = np.append(fresh[1:], True)[: len(doc)]
    return doc[fresh], start[fresh], start[end] + length


def _later_windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows (anchor, window, doc, start) in order, which begin a window, and which have a smaller document before them."""
    fresh = np.ones(rows.shape[1], bool)
    fresh[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    return fresh, rows[2] != rows[2, np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]


def _emit_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of stretches to be compared, the windows of those to be cut, and the spans of covered ones."""
    types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    names = [x.split()[0] for x in _STRETCHES.split(", ")]

    def table(*columns) -> pa.RecordBatch:
        size = max(len(c) for c in columns if c is not None)
        return pa.RecordBatch.from_arrays([pa.nulls(size, t) if c is None else pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        batch = batch.filter(batch["covered"].is_valid())
        ids, covered, compared, cut = batch["doc_id"].to_pylist(), *(batch[name] for name in _FATES)
        windows = [np.zeros((4, 0), np.int64)]
        for rows, data, bounds in _slices(batch):
            anchor, content, start, stop, text = stretches(data, bounds, length)
            out: list[list] = [[], [], [], [], []]
            single = np.zeros(len(text), bool)
            edges = np.searchsorted(text, np.arange(len(rows) + 1))
            for row, base, a, b in zip(rows.tolist(), bounds.tolist(), edges, edges[1:]):
                first, end = start[a:b] - base, stop[a:b] - base + length - 1
                gone = np.isin(content[a:b], covered[row].values.to_numpy())
                if gone.any():
                    first_gone, end_gone = first[gone], end[gone]
                    fresh = np.flatnonzero(np.concatenate(([True], first_gone[1:] > end_gone[:-1])))
                    last = np.concatenate((fresh[1:], [len(end_gone)])) - 1
                    spans = (len(fresh) * [None], len(fresh) * [None], len(fresh) * [ids[row]], first_gone[fresh].tolist(), end_gone[last].tolist())
                    for column, values in zip(out, spans):
                        column += values
                open_ = np.isin(content[a:b], compared[row].values.to_numpy())
                places = first[open_].tolist(), end[open_].tolist()
                pieces = [data[base + i : base + j].tobytes() for i, j in zip(*places)]
                for column, values in zip(out, (anchor[a:b][open_].tolist(), pieces, len(pieces) * [ids[row]], *places)):
                    column += values
                if len(cut[row].values):
                    single[a:b] = np.isin(content[a:b], cut[row].values.to_numpy())
            yield table(out[0], None, *out[1:])
            if single.any():
                sizes = (stop - start)[single]
                places = np.arange(sizes.sum()) + np.repeat(start[single] - np.cumsum(sizes) + sizes, sizes)
                own = np.repeat(text[single], sizes)
                doc = np.array(ids, np.int64)[rows[own]]
                windows.append(np.stack((np.repeat(anchor[single], sizes), _window_hashes(data, places, length), doc, places - bounds[own])))
        found = np.concatenate(windows, axis=1)
        if found.shape[1]:
            found = found[:, np.lexsort((found[2], found[1], found[0]))]
            fresh, later = _later_windows(found)
            yield table(None, None, None, *_joined(*found[2:, later], length))
            anchor, window, doc, start = found[:, fresh]
            yield table(anchor, window, None, doc, start, start + length)


def equal_windows(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The text's suffixes in order, and where in that order a new first ``length`` bytes begins.

    Breadth-first expansion on the Burrows-Wheeler transform: the suffixes
    that begin with one string are an interval of the order; putting a byte in
    front of all strings of one length gives those of the next. Two neighbours
    part at the length at which what follows their first byte has parted.
    Suffixes shorter than ``length`` are ended by zeros.
    """
    size = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    for width in (1, 2, 4):
        padded = padded[:-width] << np.uint64(8 * width) | padded[width:]
    keys, width = padded[:size], 8
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        if width >= length or rank[order[-1]] == size:
            break
        later = np.zeros(size, np.int64)
        later[:-width] = rank[width:]
        keys = rank << 32 | later
        width *= 2
    place = np.empty(size + 1, np.int32)  # of each suffix in the order; the empty one is last
    place[order] = np.arange(size, dtype=np.int32)
    place[size] = size
    behind = place[order + 1]  # where the suffix goes that lacks the first byte
    head = text[order]
    parted = np.ones(size + 1, bool)
    parted[1:size] = head[1:] != head[:-1]
    together = np.flatnonzero(~parted)
    low, high = behind[together - 1], behind[together]
    beside = high == low + 1  # then one place tells whether they have parted
    near, near_high = together[beside], high[beside]
    wide, low, high = together[~beside], low[~beside], high[~beside]
    for _ in range(length - 1):
        interval = np.cumsum(parted, dtype=np.int32)
        near_apart, wide_apart = parted[near_high], interval[low] != interval[high]
        if not near_apart.any() and not wide_apart.any():
            break
        parted[near[near_apart]] = True
        parted[wide[wide_apart]] = True
        near, near_high = near[~near_apart], near_high[~near_apart]
        wide, low, high = wide[~wide_apart], low[~wide_apart], high[~wide_apart]
    return order, parted[:size]


def _covered(rows: list[tuple[bytes, int, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """Spans (doc, start, stop) of stretches (content, doc, start) that smaller documents have too."""
    text = np.frombuffer(b"\xff".join(r[0] for r in rows) + b"\xff", np.uint8)
    sizes = np.fromiter((len(r[0]) + 1 for r in rows), np.int64, len(rows))
    begins = np.cumsum(sizes) - sizes
    docs = np.fromiter((r[1] for r in rows), np.int64, len(rows))
    order, parted = equal_windows(text, length)
    owner = np.repeat(np.arange(len(rows)), sizes)
    doc = docs[owner[order]]
    starts = np.flatnonzero(parted)
    least = np.repeat(np.minimum.reduceat(doc, starts), np.diff(np.concatenate((starts, [len(doc)]))))
    taken = np.zeros(len(text) + 1, bool)
    taken[order] = least < doc
    taken[:-1] &= np.arange(len(text)) <= (begins + sizes - 1 - length)[owner]  # windows within one stretch
    edges = np.flatnonzero(np.diff(np.concatenate(([False], taken)).astype(np.int8)))
    for i, j in zip(edges[::2].tolist(), edges[1::2].tolist()):
        row = owner[i]
        at = rows[row][2] + i - int(begins[row])
        yield rows[row][1], at, at + j - i + length - 1


def _index_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Covered spans of stretches and windows that are sorted by anchor, window and document; spans already known pass."""
    held: list[tuple[bytes, int, int]] = []
    size, last = 0, None
    before = np.zeros((4, 0), np.int64)  # the window last seen, in its smallest document

    def settle() -> pa.RecordBatch:
        spans = np.array(list(_covered(held, length)), np.int64).reshape(-1, 3)
        return _table(_SPANS, *(np.ascontiguousarray(c) for c in spans.T))

    for batch in batches:
        known = batch.filter(batch["anchor"].is_null())
        if known.num_rows:
            yield known.select(["doc_id", "start", "stop"])
        single = batch.filter(batch["window"].is_valid())
        if single.num_rows:
            rows = np.stack([single[c].to_numpy() for c in ("anchor", "window", "doc_id", "start")])
            rows = np.concatenate((before, rows), axis=1)
            fresh, later = _later_windows(rows)
            yield _table(_SPANS, *_joined(*rows[2:, later], length))
            before = rows[:, [np.flatnonzero(fresh)[-1]]]
        rest = batch.filter(batch["content"].is_valid())
        for anchor, *row in zip(*(rest[c].to_pylist() for c in ("anchor", "content", "doc_id", "start"))):
            if size > _INDEX and anchor != last:
                yield settle()
                held, size = [], 0
            held.append(tuple(row))
            size += len(row[0])
            last = anchor
    if held:
        yield settle()


def repeated_spans(docs: DataFrame, packed: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Byte spans ``doc_id``, ``start``, ``stop`` that smaller documents have too; they may overlap.

    ``packed`` are ``docs`` with compressed texts, which are shuffled; anchors come from the plain ones.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"passages must have at least {2 * ANCHOR} bytes")

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _emit_anchors(batches, length)
        free_spare_memory()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _meet(batches, crowd)
        free_spare_memory()

    def emit_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _emit_stretches(batches, length)
        free_spare_memory()

    def index_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _index_stretches(batches, length)
        free_spare_memory()

    # Stretches known to be covered need not meet, so that a common passage's rows spread.
    key = F.when(F.col("covered"), F.xxhash64("content", "doc_id")).otherwise(F.col("anchor"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    seen = texts.mapInArrow(emit_anchors, _SEEN).repartition(key).sortWithinPartitions("anchor", "content", "doc_id")
    fates = (F.collect_list(F.when(F.col("fate") == i, F.col("content"))).alias(name) for i, name in enumerate(_FATES))
    wanted = seen.mapInArrow(meet, _WANTED).groupBy("doc_id").agg(*fates)
    found = packed.join(wanted, "doc_id", "left").mapInArrow(emit_stretches, _STRETCHES)
    place = F.when(F.col("anchor").isNull(), F.xxhash64("doc_id", "start")).otherwise(F.xxhash64("anchor", "window"))
    dealt = found.repartition(place).sortWithinPartitions("anchor", "window", "doc_id")
    return dealt.mapInArrow(index_stretches, _SPANS)


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text as compressed UTF-8, which makes its shuffle smaller, and the ``other`` columns."""
    others = [F.col(c) for c in docs.columns if c != "text"]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("_id"), F.struct(*others).alias("other"), "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else zlib.compress(t.encode(), 1) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["_id"], batch["other"], pa.array(texts, pa.binary())], ["doc_id", "other", "packed"])

    kind = StructField("other", rows.schema["other"].dataType)
    return rows.mapInArrow(pack, StructType([StructField("doc_id", LongType()), kind, StructField("packed", BinaryType())]))


def _cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """What is left of the text without the spans, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    end = -1
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if start > end:
            runs += 1
            kept.append(text[at:start])
        end = at = max(end, stop)
    kept.append(text[at:])
    return b"".join(kept), runs


def _with_spans(docs: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """The packed documents that have a ``doc_id``, with the ``spans`` to cut out of them."""
    ship_package(docs.sparkSession)
    named = docs.where("doc_id is not null")
    packed = _packed(named)
    spans = repeated_spans(named, packed, length, crowd).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return packed.join(spans, "doc_id", "left")


def _text(packed: pa.Scalar) -> bytes:
    return zlib.decompress(packed.as_py()) if packed.is_valid else b""


def remove_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Each document without the passages that documents with a smaller ``doc_id`` have too.

    Returns ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` for
    every row. Texts are taken as UTF-8 bytes, so a cut may fall within a
    character. A NULL text counts as empty. ``doc_id`` names a text: repeated
    rows give repeated results and don't remove each other's text. Rows
    without ``doc_id`` are left as they are. Other columns are ignored.
    ``crowd`` bounds a task's memory and doesn't change the result.
    """
    out = "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_text(t) for t in batch["packed"]]
            left = [_cut(t, s.as_py()) for t, s in zip(texts, batch["spans"])]
            yield _table(
                out,
                batch["doc_id"],
                [k for k, _ in left],
                np.array([len(t) for t in texts], np.int64),
                np.array([len(t) - len(k) for t, (k, _) in zip(texts, left)], np.int64),
                np.array([n for _, n in left], np.int64),
                [hashlib.sha256(k).hexdigest() for k, _ in left],
            )

    named = _with_spans(docs.select("doc_id", "text"), length, crowd).mapInArrow(cut, out)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    none = F.lit(0).cast("bigint")
    size = F.octet_length(text).cast("bigint")
    nameless = docs.where("doc_id is null").select(F.col("doc_id").cast("bigint"), text, size, none, none, F.sha2(text, 256))
    return named.union(nameless)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with each ``text`` cut as by :func:`remove_repeats`; half characters at a cut go too.

    All rows and other columns stay. A text that is repeated as a whole becomes empty, a NULL one stays.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["packed"], batch["spans"])
            texts = [_cut(_text(t), s.as_py())[0].decode("utf-8", "ignore") if t.is_valid else None for t, s in rows]
            yield pa.RecordBatch.from_arrays([batch["other"], pa.array(texts, pa.string())], ["other", "text"])

    joined = _with_spans(docs, length)
    cleaned = joined.mapInArrow(cut, StructType([joined.schema["other"], StructField("text", StringType())]))
    named = cleaned.select(*(F.col("text") if c == "text" else F.col(f"other.`{c}`") for c in docs.columns))
    return named.union(docs.where("doc_id is null"))
