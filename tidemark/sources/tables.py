"""Read the named tables of a data folder with their declared schemas.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``. Declaring the
schema skips inference, and selecting columns afterwards lets Spark prune the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Batch read of one table; tables without a declared schema are read as stored.

    ``spread=True`` suits tables whose rows are costly to process (raw JSON and text): see
    spread_partitions.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return spread_partitions(df) if spread else df


def query_tables(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# Inputs of more splits than this, about 1 GB at the usual split size, are never shuffled just to spread them.
SPREAD_SPLITS = 8


def spread_partitions(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Make sure CPU-heavy per-row work can use every core.

    A small input stored as a single row group scans as one partition, which would run all
    decoding and scoring in one task. When ``df`` has at most SPREAD_SPLITS partitions and
    fewer than ``min_partitions`` (default: the session's default parallelism) it is spread
    round-robin over that many; larger inputs are left alone, however many cores there are.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input's own partitioning.
        return df
    if partitions < target and partitions <= SPREAD_SPLITS:
        return df.repartition(target)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table as they appear.

    The source is the table's folder entry: a directory of Parquet files, or a single file
    in ``data_dir`` matched by name. New files are picked up by later micro-batches.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or ("://" in path and not path.startswith("file:")):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
