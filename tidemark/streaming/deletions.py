"""Running concept totals free of deleted posts, whichever of post and delete notice comes first.

Every micro-batch stores, each in a folder of its own under ``out``:

* ``notices``: ids of the posts that its delete notices name;
* ``scores``: concept, window and score of its posts, a few numbers each;
* ``changes``: what the batch changes in the totals. Posts count unless a notice, old or new,
  names them; posts of earlier batches that are named for the first time are taken out again.

Totals are the sums of all changes. A repeated batch replaces its own folders and compares itself
only with earlier ones, so it comes to the same changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import concepts as cc
from tidemark.operators import ingest
from tidemark.operators.sentiment import Lexicon, score_posts
from tidemark.sources.stores import read_batches, write_batch
from tidemark.sources.tables import spread_partitions
from tidemark.streaming.common import paths, run_to_end, snapshot, start_batches

SCORES = "id long, concept string, window_start timestamp, sentiment int, batch_id long"
NOTICES = "id long, batch_id long"
TOTALS = "concept string, window_start timestamp, window_end timestamp, sentiment long"


def _earlier(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    rows = read_batches(spark, table, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.where(F.col("batch_id") < batch_id)


def _sums(scores: DataFrame, sign: int) -> DataFrame:
    return scores.groupBy("concept", "window_start").agg((sign * F.count(F.lit(1))).alias("posts"), (sign * F.sum("sentiment")).cast("long").alias("sentiment"))


def total_changes(posts: DataFrame, notices: DataFrame, old_posts: DataFrame, old_notices: DataFrame) -> DataFrame:
    """Changes of post number and sentiment per concept and window when ``posts`` and ``notices`` join the earlier ones."""
    first_named = notices.join(old_notices, "id", "left_anti")
    counted = posts.join(notices.select("id").unionByName(old_notices.select("id")), "id", "left_anti")
    # Post ids grow with time, so files of posts outside the range of the named ids are skipped.
    bounds = first_named.agg(F.min("id"), F.max("id")).first()
    taken_out = old_posts.where(F.col("id").between(*bounds)).join(first_named, "id", "left_semi")
    changes = _sums(counted, 1).unionByName(_sums(taken_out, -1))
    return changes.groupBy("concept", "window_start").agg(F.sum("posts").alias("posts"), F.sum("sentiment").alias("sentiment"))


def run_deletion_aware_stream(feed: DataFrame, concepts: DataFrame, lexicon: DataFrame, out: str, checkpoint: str, langs=("en",),
                              window: str = "60 seconds", trigger: dict | None = None, wait: bool = True):
    """Start the stream over a raw feed stream (``msg_offset``, ``arrival_time``, ``value``)."""
    concept_index, words = cc.ConceptIndex(snapshot(concepts, f"{out}/_snapshots")), Lexicon(lexicon)
    notices_path, scores_path, changes_path = paths(out, "notices", "scores", "changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = spread_partitions(batch).persist()
        try:
            write_batch(ingest.deleted_post_ids(batch), notices_path, batch_id)
            tagged = cc.assign_concept(ingest.require_hashtags(ingest.ingest_feed(batch, langs)), concept_index)
            scored = score_posts(tagged.where("concept IS NOT NULL AND event_time IS NOT NULL"), words)
            write_batch(scored.select("id", "concept", F.window("event_time", window).getField("start").alias("window_start"), "sentiment"),
                        scores_path, batch_id)
        finally:
            batch.unpersist()
        new = [spark.read.schema(schema.replace(", batch_id long", "")).parquet(f"{path}/batch_id={batch_id}")
               for path, schema in ((scores_path, SCORES), (notices_path, NOTICES))]
        write_batch(total_changes(*new, _earlier(spark, scores_path, SCORES, batch_id), _earlier(spark, notices_path, NOTICES, batch_id)),
                    changes_path, batch_id)

    query = start_batches(feed, handle, checkpoint, trigger)
    if wait:
        run_to_end(query)
    return query


def read_remaining_totals(spark: SparkSession, out: str, window: str = "60 seconds") -> DataFrame:
    """Total sentiment per concept and window of the posts that no notice names; windows without such posts are left out."""
    changes = read_batches(spark, f"{out}/changes")
    if changes is None:
        return spark.createDataFrame([], TOTALS)
    return (changes.groupBy("concept", "window_start").agg(F.sum("posts").alias("posts"), F.sum("sentiment").cast("long").alias("sentiment"))
            .where("posts > 0").select("concept", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {window}")).alias("window_end"), "sentiment"))
