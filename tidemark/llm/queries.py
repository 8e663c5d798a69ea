"""Ready-made corpus queries: functions of (spark, data_dir) over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import benchmark_leaks as leaks
from tidemark.llm import byte_tokens, clustering, licence_texts, near_duplicates, page_text, piece_tokens, quality_rules
from tidemark.llm import repeated_lines, secret_scan, web_archives, whitening
from tidemark.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def read_piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return piece_tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.quality_verdicts(docs, read_table(spark, data_dir, "labels")).drop("mark")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, their number, and the text decoded from them."""
    return piece_tokens.encode_and_decode(read_table(spark, data_dir, "documents"), read_piece_model())


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near-duplicates, named by its least doc_id."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, word for word or edited."""
    return leaks.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages that repeat earlier ones deleted, and the number of lines deleted."""
    return repeated_lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document: counts per kind and all spans."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that every document is, if any, and the licence notices among its lines."""
    return licence_texts.find_licences(read_table(spark, data_dir, "documents"), licence_texts.known_licences(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back: size, digest, record type and reference."""
    return web_archives.archive_pages(read_table(spark, data_dir, "pages"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the four leading components, scaled to variance one."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of eight, its distance from the centroid, and how tight the clusters are."""
    return clustering.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest of the bytes decoded from them."""
    ranks = piece_tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_RANKS))
    tokens = byte_tokens.encode_and_decode(read_table(spark, data_dir, "documents"), ranks)
    return tokens.select("doc_id", "n_tokens", F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
