"""Prepare the documents of a data folder for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.benchmark_leaks import benchmark_leaks
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.piece_tokens import encode_and_decode
from tidemark.llm.quality_rules import keep_good_documents
from tidemark.llm.queries import read_piece_model
from tidemark.llm.repeated_lines import drop_repeated_lines
from tidemark.llm.tables import written
from tidemark.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that repeat earlier ones; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs).drop("deleted_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return docs.join(doc_ids.select(F.col("doc_id").alias("dropped_id")).distinct().hint("merge"), F.col("doc_id") == F.col("dropped_id"), "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least doc_id of each near-duplicate class."""
    return _without(docs, near_duplicates(docs).where("doc_id <> class_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, benchmark_leaks(docs, read_table(spark, data_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining documents, and the text decoded from them."""
    return encode_and_decode(docs, read_piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_quality),
    ("line deduplication", drop_repeats),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
