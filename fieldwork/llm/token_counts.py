"""Token counts of texts, without their ids.

A byte-level vocabulary splits a text into words and merges adjacent symbols
within each, lowest rank first. Every merge makes one symbol of two, so a
word's tokens are its bytes less its merges. The merges run over a linked list
of symbols with a heap of adjacent pairs, which takes n log n steps for a word
of n bytes.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.token_files import Splitter
from fieldwork.session import ship_package

#: Memory for the counts of words seen before, in bytes a worker.
_MEMORY = 96 << 20
#: What a remembered word takes beside its characters.
_ENTRY = 150
#: Texts counted at a time, and words of a long text.
_TEXTS = 250
_WORDS = 1 << 17
_BITS = 32  # of a symbol's place in a heap entry, and of the second symbol in a pair
_PLACE = (1 << _BITS) - 1


class TokenCounter:
    """Counts the tokens of texts by the merges of a byte-level tokenizer file."""

    def __init__(self, data: bytes):
        rules = json.loads(data)
        model, before = rules["model"], rules["pre_tokenizer"]
        plain = not (rules["normalizer"] or rules["truncation"] or rules["padding"] or model.get("dropout") or model.get("ignore_merges"))
        if not plain or model["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"] or not before.get("use_regex", True):
            raise ValueError("only plain byte-level vocabularies are supported")
        added = rules["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens must match as they are written")
        ids = model["vocab"]
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        letters = _byte_letters()
        self.symbols = [ids[c] for c in letters]
        self.merged = [ids[a + b] for a, b in pairs]
        #: Ranks of pairs of symbols, and of pairs of bytes to begin with; both leave room for the place.
        self.ranks = {ids[a] << _BITS | ids[b]: rank << _BITS for rank, (a, b) in enumerate(pairs)}
        numbers = {c: b for b, c in enumerate(letters)}
        self.first = {(numbers[a], numbers[b]): rank << _BITS for rank, (a, b) in enumerate(pairs) if a in numbers and b in numbers}
        self.split = Splitter()
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, contents))) if contents else None
        self.known: dict[str, int] = {}
        self.room = _MEMORY

    def count_word(self, word: bytes) -> int:
        """Tokens of one word: its bytes less the merges."""
        heap = [rank | at for at, rank in enumerate(map(self.first.get, zip(word, word[1:]))) if rank is not None]
        heapify(heap)
        size = len(word)
        # -1 stands after the last symbol and, at place -1, before the first; it is in no pair.
        symbols = [*map(self.symbols.__getitem__, word), -1]
        after, before = list(range(1, size + 2)), list(range(-1, size))
        rank_of, merges = self.ranks.get, 0
        while heap:
            best = heappop(heap)
            left = best & _PLACE
            right = after[left]
            if rank_of(symbols[left] << _BITS | symbols[right]) != best - left:
                continue  # one of the two has been merged since
            merges += 1
            whole = symbols[left] = self.merged[best >> _BITS]
            symbols[right] = -1
            following = after[left] = after[right]
            before[following] = left
            previous = before[left]
            rank = rank_of(symbols[previous] << _BITS | whole)
            if rank is not None:
                heappush(heap, rank | previous)
            rank = rank_of(whole << _BITS | symbols[following])
            if rank is not None:
                heappush(heap, rank | left)
        return size - merges

    def _count(self, lists: list[list[str]]) -> list[int]:
        """Tokens of each list of words; a word is merged once while it is remembered."""
        if self.room < 0:
            self.known.clear()
            self.room = _MEMORY
        for word in set(itertools.chain.from_iterable(lists)).difference(self.known):
            self.known[word] = self.count_word(word.encode())
            self.room -= _ENTRY + len(word)
        return [sum(map(self.known.__getitem__, words)) for words in lists]

    def _count_long(self, text: str) -> int:
        words = self.split.one_by_one(text)
        return sum(self._count([part])[0] for part in iter(lambda: list(itertools.islice(words, _WORDS)), []))

    def __call__(self, texts: list[str]) -> list[int]:
        """Tokens of each text; an added token in a text is one token and parts what is around it."""
        totals = [0] * len(texts)
        owners, short = [], []
        for number, text in enumerate(texts):
            parts = self.added.split(text) if self.added else [text]
            totals[number] = len(parts) - 1
            for part in parts:
                if len(part) > _WORDS:
                    totals[number] += self._count_long(part)
                else:
                    owners.append(number)
                    short.append(self.split(part))
        for number, count in zip(owners, self._count(short)):
            totals[number] += count
        return totals


def _byte_letters() -> list[str]:
    """The letter that a byte-level vocabulary writes for each byte: its own if that prints, else one from 256 on."""
    spare = itertools.count(256)
    return [chr(b if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else next(spare)) for b in range(256)]


@functools.lru_cache(maxsize=1)
def _counter(data: bytes) -> TokenCounter:
    return TokenCounter(data)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``tokenizer`` is the path of a byte-level tokenizer file that this process
    can read. A NULL text counts as empty, with no tokens. Repeated rows and
    rows without ``doc_id`` are counted each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = _counter(data.value)
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                counts = pa.array(count(part["text"].to_pylist()), pa.int64())
                sizes = pc.binary_length(part["text"]).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
