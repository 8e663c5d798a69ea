"""The whole service as connected streams: raw feed in, totals per concept and window out.

* ``ingest`` reads the feed once and publishes kept posts and rejected messages to their topics;
* ``archive`` keeps every published value with its arrival time;
* ``sentiment`` scores published posts and stores detail rows and partial sums.

The last two read what the first one publishes. Each stream has a checkpoint of its own, so any
of them can stop and start again while the others go on. Under ``out`` the topics are in
``topics``, the archive in ``archive`` and the tables of the sentiment stream in ``sentiment``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.ingest import route_feed
from tidemark.operators.tables import summary_totals
from tidemark.sources.messages import archive_posts, publish_messages, read_messages
from tidemark.streaming.common import paths, run_to_end, start_batches
from tidemark.streaming.sentiment import run_sentiment_stream, stream_summary

ALL_AVAILABLE = {"availableNow": True}
WINDOW_SECONDS = 60


def start_ingest(feed: DataFrame, out: str, langs=("en",), trigger: dict | None = None) -> StreamingQuery:
    """Publish the posts and rejects of a raw feed stream to the topics under ``out``."""
    topics, checkpoint = paths(out, "topics", "_checkpoints/ingest")
    return publish_messages(route_feed(feed, langs), "value", "parquet", path=topics, checkpoint=checkpoint, trigger=trigger or ALL_AVAILABLE)


def published_messages(spark: SparkSession, out: str, topic: str = "posts", stream: bool = True) -> DataFrame:
    """What start_ingest has published to ``topic``: offset and arrival time of the feed message, and the published value."""
    return read_messages(spark, "parquet", path=f"{out}/topics", stream=stream, topic=topic)


def start_archive(messages: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every published value and its arrival time in the archive under ``out``."""
    archive, checkpoint = paths(out, "archive", "_checkpoints/archive")
    return start_batches(messages, lambda batch, batch_id: archive_posts(batch, archive, batch_id, "value"), checkpoint, trigger)


def start_sentiment(messages: DataFrame, concepts: DataFrame, lexicon: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Score published posts and store their detail rows and partial sums under ``out``."""
    tables, checkpoint = paths(out, "sentiment", "_checkpoints/sentiment")
    return run_sentiment_stream(messages, concepts, lexicon, tables, checkpoint, trigger, wait=False)


def run_service(feed: DataFrame, concepts: DataFrame, lexicon: DataFrame, out: str, langs=("en",),
                trigger: dict | None = None) -> list[StreamingQuery]:
    """Start or resume all streams.

    By default they process what the feed holds and stop, each after the one it reads from. With a
    ``trigger`` such as ``{"processingTime": "60 seconds"}`` they run side by side until stopped.
    """
    spark = feed.sparkSession
    ingest = start_ingest(feed, out, langs, trigger)
    if trigger is None:
        run_to_end(ingest)
    readers = [start_archive(published_messages(spark, out), out, trigger),
               start_sentiment(published_messages(spark, out), concepts, lexicon, out, trigger)]
    if trigger is None:
        for query in readers:
            run_to_end(query)
    return [ingest, *readers]


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """Total sentiment per concept and window over all posts that the sentiment stream has stored."""
    sums = stream_summary(spark, f"{out}/sentiment")
    if sums is None:
        return spark.createDataFrame([], "concept string, window_start timestamp, window_end timestamp, sentiment long")
    return summary_totals(sums).select("concept", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("window_end"),
                                       "sentiment")
