"""Token ids in Arrow files of equal-length sequences.

The documents' ids are laid end to end in the order of ``doc_id`` and cut into
sequences of one length. Each file is in Arrow's random-access format: batches
of a fixed-size-list column of ids and one of masks (true for an id, false for the
filling of a file's last sequence), so any sequence can be mapped into memory
without copying or decoding. Beside each file lies an index with the place of
every document, which are a range of ``doc_id``.
"""

from __future__ import annotations

import functools
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.session import qualified, ship_package

SEQUENCE = 2048
BATCH = 64
_FILES = "path string, first_id bigint, last_id bigint, documents bigint, tokens bigint"
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
_MEMORY = 1 << 20
#: Texts encoded at a time.
_TEXTS = 500

#: How the vocabulary's pre-tokenizer splits a text; no merge crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Splitter:
    """Splits texts into the words that no merge crosses.

    The standard library's patterns are over twice as fast as those with named
    character classes, so the classes are written out for the characters below
    2^16, and only texts with others take the named ones.
    """

    def __init__(self):
        import regex

        characters = "".join(map(chr, range(1 << 16)))
        ranges = {}
        for name in (r"\p{L}", r"\p{N}", r"\s"):
            runs = (m.group() for m in regex.finditer(f"{name}+", characters))
            ranges[name] = "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
        pattern = SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{''.join(ranges.values())}]").replace(r"\S", f"[^{ranges[r'\s']}]")
        for name, characters in ranges.items():
            pattern = pattern.replace(name, f"[{characters}]")
        self.narrow, self.wide = re.compile(pattern), regex.compile(SPLIT)

    def _pattern(self, text: str):
        return self.narrow if len(text.encode("utf-16-le")) == 2 * len(text) else self.wide

    def __call__(self, text: str) -> list[str]:
        return self._pattern(text).findall(text)

    def one_by_one(self, text: str) -> Iterator[str]:
        return (m.group() for m in self._pattern(text).finditer(text))


class Encoder:
    """Encodes texts with a tokenizer file of the tokenizers library, each distinct word once."""

    def __init__(self, data: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(data)
        self.split = Splitter()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of the whole texts, as the library gives them."""
        split = [self.split(t) for t in texts]
        if len(self.known) > _MEMORY:
            self.known.clear()
        new = list(set(itertools.chain.from_iterable(split)).difference(self.known))
        if new:
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            edges = np.searchsorted(np.array(found.word_ids), np.arange(len(new) + 1)) * 4
            ids = np.array(found.ids, "<u4").tobytes()
            self.known.update(zip(new, (ids[i:j] for i, j in zip(edges.tolist(), edges[1:].tolist()))))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in split]
        for number, text in enumerate(texts):
            if any(token in text for token in self.special):  # these are found before a text is split
                out[number] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return out


@functools.lru_cache(maxsize=1)
def _encoder(data: bytes) -> Encoder:
    return Encoder(data)


class SequenceWriter:
    """Writes ids as a file of equal-length sequences with masks."""

    def __init__(self, sink, length: int, kind: pa.DataType):
        self.length = length
        self.schema = pa.schema([("input_ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.size = 0

    def write(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= BATCH * self.length:
            ids = np.concatenate(self.held)
            whole = len(ids) // (BATCH * self.length) * BATCH * self.length
            for at in range(0, whole, BATCH * self.length):
                self._batch(ids[at : at + BATCH * self.length], BATCH * self.length)
            self.held, self.size = [ids[whole:]], len(ids) - whole

    def _batch(self, ids: np.ndarray, used: int) -> None:
        columns = zip((ids, np.arange(len(ids)) < used), self.schema)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x, f.type.value_type), type=f.type) for x, f in columns]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.held)
            self._batch(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()


class SequenceFile:
    """Random access to the sequences and ids of one file; a local file is mapped, not read."""

    def __init__(self, path: str):
        filesystem, inner = pafs.FileSystem.from_uri(path)
        local = isinstance(filesystem, pafs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(inner) if local else filesystem.open_input_file(inner))
        self.length = self.file.schema.field("input_ids").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids, a view of the file, and mask of one sequence."""
        batch = self.file.get_batch(number // BATCH)
        at = number % BATCH * self.length
        ids, mask = (batch[c].values.slice(at, self.length) for c in ("input_ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file on; a view unless they span batches."""
        size = BATCH * self.length
        parts = []
        for number in range(start // size, -(-(start + count) // size)):
            values = self.file.get_batch(number)["input_ids"].values.to_numpy()
            parts.append(values[max(0, start - number * size) : start + count - number * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, root: str, tokenizer: str, end_id: int, length: int = SEQUENCE) -> DataFrame:
    """Encode every text and write the ids, each document's followed by ``end_id``.

    ``tokenizer`` is the path of a byte-level tokenizer file that this process
    can read. Returns a row for each file: ``path``, first and last
    ``doc_id``, ``documents`` and ``tokens``. A NULL text counts as empty.
    Rows without ``doc_id`` come first; repeated rows are written repeatedly.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, "rb") as file:
        data = spark.sparkContext.broadcast(file.read())
    base = qualified(spark, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = sink = None
        rows: list[tuple] = []
        place = 0
        for batch in batches:
            encode = _encoder(data.value)
            if batch.num_rows and writer is None:
                filesystem, folder = pafs.FileSystem.from_uri(base)
                filesystem.create_dir(folder, recursive=True)
                partial = f"{folder}/.{uuid.uuid4().hex}.partial"  # a task may run twice at a time
                sink = filesystem.open_output_stream(partial)
                short = max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
                writer = SequenceWriter(sink, length, pa.uint16() if short else pa.uint32())
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                for doc, ids in zip(part["doc_id"].to_pylist(), encode([t or "" for t in part["text"].to_pylist()])):
                    ids = np.append(ids, np.uint32(end_id))
                    writer.write(ids)
                    rows.append((doc, place, len(ids)))
                    place += len(ids)
        if writer is None:
            return
        writer.close()
        sink.close()
        name = f"tokens-{TaskContext.get().partitionId():06d}.arrow"
        index = pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX)], schema=_INDEX)
        with filesystem.open_output_stream(f"{partial}-index") as stream, pa.ipc.new_file(stream, _INDEX) as file:
            file.write_table(index)
        filesystem.move(f"{partial}-index", f"{folder}/{name}.index")
        filesystem.move(partial, f"{folder}/{name}")
        ids = [doc for doc, _, _ in rows]
        yield pa.RecordBatch.from_pylist(
            [{"path": f"{base}/{name}", "first_id": ids[0], "last_id": ids[-1], "documents": len(ids), "tokens": place}],
            schema=pa.schema([("path", pa.string()), *((c, pa.int64()) for c in ("first_id", "last_id", "documents", "tokens"))]),
        )

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, _FILES)


def read_documents(files: DataFrame) -> DataFrame:
    """Every document's ids, read back from the ``files`` that were written.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as little-endian
    32-bit numbers.
    """
    spark = files.sparkSession
    listed = sorted(files.collect(), key=lambda f: f.path)  # one row a file
    starts = np.cumsum([0] + [f.tokens for f in listed]).tolist()
    places = spark.createDataFrame([(f.path, s) for f, s in zip(listed, starts)], "path string, before bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(c.to_pylist() for c in batch.columns)):
                file = SequenceFile(path)
                filesystem, inner = pafs.FileSystem.from_uri(f"{path}.index")
                with filesystem.open_input_file(inner) as stream:
                    index = pa.ipc.open_file(stream).read_all()
                sums = [zlib.crc32(file.ids(*at).astype("<u4")) for at in zip(index["start"].to_pylist(), index["n_tokens"].to_pylist())]
                table = pa.table(
                    [index["doc_id"], pa.compute.add(index["start"], before), index["n_tokens"], pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )
                yield from table.to_batches()

    ship_package(spark)
    dealt = places.repartition(max(1, len(listed)), "path")
    return dealt.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
