"""SentencePiece encoding and decoding with a forward pass that words share.

No piece reaches over the mark that stands for a space, and most models never
join a letter and a sign, so a text's pieces are those of its marked words, cut
where no piece joins their characters. Each distinct word is segmented once. The
distinct words are sorted, which lays them out as a trie, and the trie is
walked depth first: the forward pass keeps one state per character, and the
next word starts from the states of what it has in common with the last.

A state is the best way to end a piece there. In a unigram model that is the
highest score (Viterbi). A byte-pair model has no such sums: there the last
piece of a prefix is the one that the merges would leave beside the last piece
before it, of which there is exactly one, so the same forward pass gives the
merges' result.
"""

from __future__ import annotations

import functools
import itertools
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.session import free_spare_memory, ship_package

MARK = "▁"
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6  # piece types of the model format
_UNIGRAM, _BPE = 1, 2  # model types
#: An unknown character scores this much less than the worst piece.
_UNKNOWN_PENALTY = 10.0
_NONE = float("-inf")  # score of what is no piece
#: Memory for words seen before and for pieces that stay beside each other, in bytes a worker.
_MEMORY = 96 << 20
_BESIDE_MEMORY = 48 << 20
#: What an entry takes beside its characters.
_ENTRY = 200
#: Texts whose words are sorted together.
_TEXTS = 250


def _words(pieces: Iterable[str]) -> re.Pattern:
    """Matches a text's words: marks, and characters that ``pieces`` join, directly or through others."""
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        first, *others = piece.lstrip(MARK) or MARK
        for char in others:
            own, other = groups.setdefault(first, {first}), groups.setdefault(char, {char})
            if own is not other:
                own, other = sorted((own, other), key=len, reverse=True)
                own |= other
                groups.update(dict.fromkeys(other, own))
    joined = sorted({id(g): g for g in groups.values()}.values(), key=len, reverse=True)
    runs = [f"[{re.escape(''.join(sorted(g)))}]+" for g in joined]
    return re.compile(f"{MARK}*(?:{'|'.join([*runs, f'[^{MARK}]'])})|{MARK}+")


class Pieces:
    """A SentencePiece model that leaves texts as they are but for marked spaces."""

    def __init__(self, data: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(data)
        rules = model.normalizer_spec
        self.merges = model.trainer_spec.model_type == _BPE
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep the text and mark its start are supported")
        if model.trainer_spec.model_type not in (_UNIGRAM, _BPE) or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only unigram and byte-pair models with marks before words are supported")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == _NORMAL}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("pieces must not reach over a space")
        self.words = _words(self.ids).findall
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        # Lengths of the pieces that end in each two characters, longest first.
        ends: dict[str, set[int]] = {}
        for piece in self.ids:
            ends.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {end: sorted(sizes, reverse=True) for end, sizes in ends.items()}
        self.worst = min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.beside: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.room = _MEMORY

    def merged(self, text: str) -> list[str]:
        """The pieces that merging the best pair, the first of equals, leaves at last."""
        parts, score = list(text), self.scores.get
        while True:
            pairs = [score(a + b, _NONE) for a, b in zip(parts, parts[1:])]
            best = max(pairs, default=_NONE)
            if best == _NONE:
                return parts
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        found = self.beside[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return found

    def _follow_merges(self, word: str, lasts: list[str], numbers: list[tuple[int, ...]]) -> None:
        """Add the last piece of each further prefix, as the merges leave it beside the last piece before it, and all ids."""
        known, lengths, ids = self.beside.get, self.lengths.get, self.ids.get
        for end in range(len(lasts), len(word) + 1):
            for size in lengths(word[end - 2 : end] if end > 1 else word[:1], ()):
                if size > end:
                    continue
                piece = word[end - size : end]
                number = ids(piece)
                if number is not None:
                    left = lasts[end - size]
                    apart = known((left, piece))
                    if apart or apart is None and self._stay_apart(left, piece):
                        numbers.append((*numbers[end - size], number))
                        break
            else:
                piece = word[end - 1]
                numbers.append((*numbers[end - 1], *self._numbers(piece)))
            lasts.append(piece)

    def _follow_scores(self, word: str, best: list[float], numbers: list[tuple[int, ...]]) -> None:
        """Add the score and the ids of each further prefix's best pieces."""
        for end in range(len(best), len(word) + 1):
            found = best[end - 1] + self.worst, word[end - 1]
            for size in (*self.lengths.get(word[max(0, end - 2) : end], ()), 1):
                piece = word[end - size : end]
                if size <= end and piece in self.ids:
                    found = max(found, (best[end - size] + self.scores[piece], piece), key=lambda f: f[0])
            best.append(found[0])
            numbers.append((*numbers[end - len(found[1])], *self._numbers(found[1])))

    def _numbers(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown]

    def segment(self, words: list[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Each word's ids; the words must be sorted."""
        previous, lasts, best, numbers = "", [""], [0.0], [()]
        for word in words:
            if self.merges and word.startswith(2 * MARK):  # pieces of spaces all score the same, so the place decides
                yield word, tuple(i for p in self.merged(word) for i in self._numbers(p))
                continue
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del numbers[shared + 1 :]
            if self.merges:
                del lasts[shared + 1 :]
                self._follow_merges(word, lasts, numbers)
            else:
                del best[shared + 1 :]
                self._follow_scores(word, best, numbers)
            previous = word
            yield word, numbers[-1]

    def forget_words(self) -> None:
        self.known.clear()
        self.room = _MEMORY

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The texts' ids."""
        split = [self.words(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if self.room < 0:
            self.forget_words()
        if len(self.beside) > _BESIDE_MEMORY // _ENTRY:
            self.beside.clear()
        for word, found in self.segment(sorted(set(itertools.chain.from_iterable(split)).difference(self.known))):
            self.known[word] = array("i", found).tobytes()
            self.room -= _ENTRY + len(word) + 4 * len(found)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]


class Surfaces:
    """What each piece reads as; all that decoding needs of a model."""

    def __init__(self, data: bytes):
        from sentencepiece import sentencepiece_model_pb2

        self.surface = [self._surface(p.piece, p.type) for p in sentencepiece_model_pb2.ModelProto.FromString(data).pieces]

    @staticmethod
    def _surface(piece: str, kind: int) -> bytes:
        if kind == _BYTE:
            return bytes([int(piece[3:5], 16)])
        return piece.replace(MARK, " ").encode() if kind == _NORMAL else " ⁇ ".encode() if kind == _UNKNOWN else b""

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 give replacement characters."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


@functools.lru_cache(maxsize=1)
def _pieces(data: bytes) -> Pieces:
    return Pieces(data)


@functools.lru_cache(maxsize=1)
def _surfaces(data: bytes) -> Surfaces:
    return Surfaces(data)


def _shared(df: DataFrame, model: str):
    ship_package(df.sparkSession)
    with open(model, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS):
            part = batch.slice(at, _TEXTS)
            found = _pieces(model).encode([t or "" for t in part["text"].to_pylist()])
            bounds = np.cumsum([0] + [len(x) for x in found], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "pieces"])
    _pieces(model).forget_words()  # the worker lives on and serves other steps
    free_spare_memory()


def _decoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = _surfaces(model)
        for at in range(0, batch.num_rows, _TEXTS):
            part = batch.slice(at, _TEXTS)
            texts = [own.decode(x.values.to_numpy() if x.is_valid else np.zeros(0, int)) for x in part["pieces"]]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``pieces``, the whole text's ids, of every row.

    ``model`` is the path of a SentencePiece model that this process can read.
    A NULL or empty text has no pieces. Other columns are ignored.
    """
    data = _shared(docs, model)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(lambda batches: _encoded(batches, data.value), "doc_id bigint, pieces array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``pieces``; NULL pieces give an empty text."""
    data = _shared(encoded, model)
    ids = encoded.select("doc_id", "pieces")
    return ids.mapInArrow(lambda batches: _decoded(batches, data.value), "doc_id bigint, pieces array<int>, decoded string")


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """What :func:`decode` makes of :func:`encode`, in one pass, so that no second set of workers starts."""
    data = _shared(docs, model)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    both = lambda batches: _decoded(_encoded(batches, data.value), data.value)
    return texts.mapInArrow(both, "doc_id bigint, pieces array<int>, decoded string")
