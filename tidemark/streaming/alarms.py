"""Silent-host alarms: watch the hosts while their samples stream in.

Under ``out``, ``runs`` is a keyed table of every node's runs of samples, and ``notices`` holds what each
micro-batch had to tell: an alarm when a host falls silent, an all-clear when it is back, and corrections where late samples
show something else. Merging the same samples again changes no run, and a repeated batch replaces
its own notices, so each is sent once, also across a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.silences import RUNS, merge_runs, notices_due, sample_runs, silences
from tidemark.sources.stores import merge_by_key, read_batches, read_snapshot, write_batch
from tidemark.streaming.common import paths, run_to_end, start_batches

NOTICES = "node string, last_seen timestamp, alarm_at timestamp, back_at timestamp, notice string, batch_id long"
# A node has one row per silence, so few buckets hold very many nodes.
BUCKETS = 8


def run_alarm_stream(samples: DataFrame, out: str, checkpoint: str, minutes: int = 15, trigger: dict | None = None, wait: bool = True):
    """Start the stream over host samples (``node``, ``time``)."""
    runs_path, notices_path = paths(out, "runs", "notices")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        runs = merge_by_key(sample_runs(batch, minutes), runs_path, "node", lambda stored, new: merge_runs(stored.unionByName(new), minutes), buckets=BUCKETS)
        sent = read_batches(spark, notices_path, NOTICES)
        sent = spark.createDataFrame([], NOTICES) if sent is None else sent.where(f"batch_id < {int(batch_id)}")
        write_batch(notices_due(silences(runs, minutes), sent), notices_path, batch_id)

    query = start_batches(samples, handle, checkpoint, trigger)
    if wait:
        run_to_end(query)
    return query


def read_silences(spark: SparkSession, out: str, minutes: int = 15) -> DataFrame:
    """All silences so far, those that last included."""
    runs = read_snapshot(spark, f"{out}/runs")
    return silences(spark.createDataFrame([], RUNS) if runs is None else runs, minutes)
