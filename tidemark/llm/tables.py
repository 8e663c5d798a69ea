"""Written intermediate tables and per-slice Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then restart from files when executors are lost, and a table that several
    steps read is computed once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch; it may yield any number of batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(run, schema)


class Rounds:
    """The table of an iterative job: each round's version takes the place of the one before.

    All versions lie in one new folder under the shared checkpoint folder. A version is deleted
    only after the next is complete, so a lost executor costs no more than its own tasks.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.last = spark, new_run_dir(spark, label), 0

    def replace(self, df: DataFrame) -> DataFrame:
        """Write the next version, delete the one it was made from, and read the new one back."""
        self.last += 1
        df.write.parquet(f"{self.folder}/{self.last}")
        if self.last > 1:
            context = self.spark.sparkContext
            old = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.last - 1}")
            old.getFileSystem(context._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.last}")
