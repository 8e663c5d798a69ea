"""The utilization stream: store every received host sample and recompute the utilization
report over the trailing retention window after each micro-batch.

Samples are stored per batch and per day of sample time; the report reads only the days
that can hold retained samples, so the recomputation does not grow with the history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_date, utc_instant
from tidemark.operators import telemetry as tm
from tidemark.schemas import METRIC_COLUMNS, UTILIZATION
from tidemark.sources.stores import read_batches, write_batch
from tidemark.streaming.common import run_to_end, start_batches


def _clock(as_of: datetime | str | None) -> Column:
    return utc_instant(as_of)


def stored_recent_samples(spark: SparkSession, out: str, as_of: datetime | str | None, minutes: int) -> DataFrame | None:
    """Stored samples that can fall in the retention window, pruned by day folder."""
    rows = read_batches(spark, f"{out}/samples")
    if rows is None:
        return None
    since = _clock(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return rows.where(F.col("sample_day") >= utc_date(since)).select(*METRIC_COLUMNS)


def run_utilization_stream(samples: DataFrame, out: str, checkpoint: str, as_of: datetime | str | None = None,
                           minutes: int = 30, trigger: dict | None = None, wait: bool = True):
    """Start the stream; after each batch the report in ``<out>/report`` is replaced."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.select(*METRIC_COLUMNS).withColumn("sample_day", utc_date(F.col("time"))),
                    f"{out}/samples", batch_id, partition_by=["sample_day"])
        stored = stored_recent_samples(spark, out, as_of, minutes)
        if stored is None:
            # Nothing stored yet: the first files had no rows.
            stored = batch.select(*METRIC_COLUMNS).limit(0)
        report = tm.utilization_rollup(stored, as_of, minutes)
        report.write.mode("overwrite").parquet(f"{out}/report")

    query = start_batches(samples, handle, checkpoint, trigger)
    if wait:
        run_to_end(query)
    return query


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The latest utilization report written by the stream; empty before the first batch."""
    try:
        return spark.read.schema(UTILIZATION).parquet(f"{out}/report")
    except AnalysisException:
        return spark.createDataFrame([], UTILIZATION)
