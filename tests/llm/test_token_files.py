"""Token files and pieces against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from fieldwork.llm import pieces, token_files

DOCS = "doc_id bigint, text string, start string"
TEXTS = ["It's a test, isn't it? ", None, "", "  two  spaces\n\n and\tlines ", "Übergröße 12345 漢字 \U0001f600", "a<|endoftext|>b", "▁mark ▁▁", "word " * 3000, "x\x00y", "      "]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_files_hold_the_librarys_ids(spark, tmp_path, folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(i * 3, t, "clash") for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    files = token_files.write_token_files(docs, str(tmp_path), path, end_id=2, length=64).persist()
    got = {r.doc_id: r for r in token_files.read_documents(files).collect()}
    start = 0
    for doc, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    for file in files.collect():
        opened = token_files.SequenceFile(file.path)
        ids, mask = zip(*(opened.sequence(i) for i in range(-(-file.tokens // 64))))
        assert np.concatenate(mask).sum() == file.tokens
        assert np.array_equal(np.concatenate(ids)[: file.tokens], opened.ids(0, file.tokens))


def test_pieces_are_the_librarys(spark, folder):
    import sentencepiece

    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    rows = pieces.decode(pieces.encode(docs, path), path).collect()
    assert rows == pieces.encode_and_decode(docs, path).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.pieces == library.encode(text)
        assert row.decoded == text.replace("▁", " ")


def test_words_are_cut_where_no_piece_joins_them(folder):
    """Signs and line ends beside a word do not make it another word to segment."""
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        own = pieces.Pieces(file.read())
    own.encode(["the end, the end. the end\nthe end"])
    assert set(own.known) == {"▁the", "the", "▁end", ",", ".", "\n"}


def test_unigram_pieces_have_the_best_score(folder):
    """The same pieces read as a unigram model, against all ways to cut short words."""
    from sentencepiece import sentencepiece_model_pb2

    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    own = pieces.Pieces(model.SerializeToString())

    def best(text: str) -> float:
        cuts = [own.scores[text[:i]] + (best(text[i:]) if text[i:] else 0) for i in range(1, len(text) + 1) if text[:i] in own.scores]
        return max(cuts, default=-1e9)

    names = {i: piece for piece, i in own.ids.items()}
    for word, found in own.segment(sorted(["▁the", "▁therein", "▁thing", "▁things", "▁a", "▁banana", "tion"])):
        assert sum(own.scores[names[i]] for i in found) == best(word)
