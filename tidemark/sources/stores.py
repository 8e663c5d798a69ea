"""Keyed stores on plain Parquet folders.

Parquet has no MERGE. Writers here therefore either replace a whole folder they own, or
write each micro-batch into its own ``batch_id=<n>`` folder with overwrite, so a retried batch
replaces exactly its own output. Readers resolve keys with a newest-row rule.

Tables that jobs rewrite keep a log of commits. A job writes its rows to a new folder under
``data`` and then adds one small file to ``log`` that makes the folder part of the table.
Readers go by the log, so they see a complete table throughout, and a job killed at any point
leaves the old one; what it had written is never read, nor in the way of the next run. Keyed tables
are dealt to buckets, of which a merge rewrites only those with a changed key. One job at a time
may write a table. Folders that the log no longer names are left for the operator of the store to expire.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_BUCKETS = 64


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to ``<table>/batch_id=<batch_id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(table, f"batch_id={int(batch_id)}"))


def upsert_summary(sums: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's partial sums per concept and window; a replay of the batch
    replaces them, and readers add partial sums up per concept and window."""
    write_batch(sums, table, batch_id)


def append_valid_rows(rows: DataFrame, table: str, rejects: str, valid: str = "valid") -> int:
    """Append rows whose ``valid`` column is true to ``table`` and the others to ``rejects``,
    without the flag; an empty side writes nothing. Returns the number of valid rows."""
    rows = rows.persist()
    try:
        good = rows.where(F.col(valid)).drop(valid)
        bad = rows.where(~F.col(valid)).drop(valid)
        n_good = good.count()
        if n_good:
            append_table(good, table)
        if not bad.isEmpty():
            append_table(bad, rejects)
        return n_good
    finally:
        rows.unpersist()


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """All batches written by write_batch, with their ``batch_id`` column; None if none yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table)
    except AnalysisException:
        return None


# Rows of a table's commit log: which folder holds a bucket since a version; null for a bucket left empty.
# A version that writes the whole table ends what earlier ones say.
COMMIT = "version long, whole boolean, bucket int, path string, schema string"
NOT_DEALT = -1


def _commit(spark: SparkSession, table: str, schema: StructType, folders: dict[int, str | None], whole: bool) -> None:
    """Make ``folders`` part of the table, in one step: the log gets one more file, which is there whole or not at all."""
    version = table_version(spark, table) + 1
    rows = [(version, whole, bucket, path, schema.json()) for bucket, path in folders.items()]
    spark.createDataFrame(rows, COMMIT).coalesce(1).write.mode("append").parquet(os.path.join(table, "log"))


def _log(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT).parquet(os.path.join(table, "log"))
    except AnalysisException:
        return spark.createDataFrame([], COMMIT)


def _current_folders(spark: SparkSession, table: str) -> tuple[StructType, dict[int, str | None]] | None:
    """The table's schema and the folder of each bucket; None before the first commit.

    At most one row per bucket reaches the driver.
    """
    log = _log(spark, table)
    whole = log.where("whole").agg(F.coalesce(F.max("version"), F.lit(0)).alias("since"))
    rows = (log.join(F.broadcast(whole), F.col("version") >= F.col("since")).groupBy("bucket")
            .agg(F.max(F.struct("version", "path", "schema")).alias("last")).select("bucket", "last.*").collect())
    if not rows:
        return None
    newest = max(rows, key=lambda r: r["version"])
    return StructType.fromJson(json.loads(newest["schema"])), {r["bucket"]: r["path"] for r in rows}


def _read_folders(spark: SparkSession, schema: StructType, folders: Iterable[str | None]) -> DataFrame:
    paths = sorted({path for path in folders if path is not None})
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _new_folder(table: str) -> str:
    return os.path.join(table, "data", uuid.uuid4().hex)


def write_snapshot(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the content of ``table``, in place of all earlier content, and return it as read back."""
    spark, folder = df.sparkSession, _new_folder(table)
    df.write.parquet(folder)
    _commit(spark, table, df.schema, {NOT_DEALT: folder}, whole=True)
    return spark.read.schema(df.schema).parquet(folder)


def read_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """The current content of a table written by write_snapshot or merge_by_key; None if there is none yet."""
    current = _current_folders(spark, table)
    return None if current is None else _read_folders(spark, current[0], current[1].values())


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket that a row's key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def open_by_key(table: str, key: str, start: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The content of a table whose rows are dealt to ``buckets`` by ``key``.

    A table without content first takes the rows of ``start``; one written by write_snapshot is dealt out.
    Choose ``buckets`` so that one holds about a gigabyte, and keep the number for the table's life.
    """
    spark = start.sparkSession
    current = _current_folders(spark, table)
    if current is None or NOT_DEALT in current[1]:
        rows = start if current is None else _read_folders(spark, current[0], current[1].values())
        _write_buckets(rows, table, key, range(buckets), buckets, whole=True)
    return read_snapshot(spark, table)


def merge_by_key(changes: DataFrame, table: str, key: str, resolve: Callable[[DataFrame, DataFrame], DataFrame],
                 start: DataFrame | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``changes`` into a table opened by open_by_key; return the table as read back.

    ``resolve(stored, changes)`` gives the new rows of the buckets that hold a changed key; the
    files of all other buckets stay as they are.
    """
    spark = changes.sparkSession
    open_by_key(table, key, resolve(changes.limit(0), changes.limit(0)) if start is None else start, buckets)
    schema, folders = _current_folders(spark, table)
    touched = [r[0] for r in changes.select(bucket_of(key, buckets)).distinct().collect()]
    if touched:
        stored = _read_folders(spark, schema, (folders.get(b) for b in touched))
        _write_buckets(resolve(stored, changes), table, key, touched, buckets)
    return read_snapshot(spark, table)


def table_version(spark: SparkSession, table: str) -> int:
    """How many commits the table has had."""
    return _log(spark, table).agg(F.max("version")).first()[0] or 0


def _write_buckets(rows: DataFrame, table: str, key: str, written: Iterable[int], buckets: int, whole: bool = False) -> None:
    """Write ``rows``, which make up the buckets ``written``, and commit them together."""
    spark, folder, written = rows.sparkSession, _new_folder(table), list(written)
    dealt = rows.withColumn("_bucket", bucket_of(key, buckets))
    dealt.repartition(len(written), "_bucket").write.partitionBy("_bucket").parquet(folder)
    filled = {r[0] for r in spark.read.schema("_bucket int").parquet(folder).distinct().collect()}
    _commit(spark, table, rows.schema, {b: f"{folder}/_bucket={b}" if b in filled else None for b in written}, whole)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the folder ``path`` with ``df`` and return it as read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet folder ``path``."""
    df.write.mode("append").parquet(path)

