"""Ready-made jobs over the corpus tables: ``job(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import (
    cover_tree,
    filter_audit,
    item_search,
    language_id,
    mixing,
    multi_index,
    pieces,
    repeated_text,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from fieldwork.session import run_folder, stored
from fieldwork.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def _remainder(column: str, divisor: int):
    """Remainder of the CRC-32 of a whole number's text, which deals rows to folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from training."""
    docs = read_table(spark, root, "documents")
    return language_id.identify_languages(docs, _remainder("doc_id", 4) == 2)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out from training."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = toxicity.score_toxicity(docs, labels, _remainder("doc_id", 5) == 0)
    return scored.select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability to be in the sample with evened-out sources, languages and topics, and the draw."""
    docs = read_table(spark, root, "documents").withColumn("topic", mixing.topic(F.col("text")))
    rows = mixing.measured(docs).select("doc_id", *mixing.MIXED, "_tokens", "_draw")
    mixed = mixing.mixing_probabilities(stored(rows, f"{run_folder(spark, 'measured')}/documents"))
    return mixed.select(
        "doc_id", "source", "lang", "topic", F.col("_tokens").alias("tokens"), F.col("_probability").alias("probability"), F.col("_kept").alias("kept")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when passages of 50 bytes that an earlier one has are removed."""
    return repeated_text.remove_repeats(read_table(spark, root, "documents")).drop("kept")


def text_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, and a digest of what they decode to."""
    docs = read_table(spark, root, "documents")
    return encoded_pieces(docs)


def encoded_pieces(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``pieces``, ``n_pieces`` and the CRC-32 of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = pieces.encode_and_decode(docs, model)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"))


def largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector, exactly."""
    return cover_tree.top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the twenty nearest neighbours of every twentieth vector."""
    return multi_index.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as files, and return what the files hold of each."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents")
    return token_files.read_documents(token_files.write_token_files(docs, run_folder(spark, "token-files"), tokenizer, end_id=2))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, and whether they exceed a context of 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return item_search.best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), 10)


def quality_filters() -> dict[str, Column]:
    """When a document fails: A under 200 words, B under half of them different, C over 2 % capitals, D markup characters."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What the quality filters and the removal of copies do in every order, for each source."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return filter_audit.interactions(docs, labels, "source", quality_filters(), "E", run_folder(spark, "filter-audit"))
