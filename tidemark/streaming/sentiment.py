"""The sentiment stream: score tagged posts of a topic as they arrive, upsert per-post detail
rows and write per-concept partial sums per 60-second event-time window and micro-batch.

Outputs under ``out``:

* ``detail/batch_id=<n>``: detail rows of batch n, stamped with the batch's processing time;
* ``summary/batch_id=<n>``: partial sums per concept and window written by batch n;
* ``hashtags/batch_id=<n>``: distinct (tweet_id, hashtag) pairs of batch n;
* ``rejects/batch_id=<n>``: messages of batch n that do not decode.

Readers resolve the detail table with a newest-row-per-tweet_id rule and add partial sums up
per concept and window, so late posts landing in later batches are kept, and a replayed
batch, which overwrites its own folders, changes nothing. The stateful alternative keeps
running window totals in the state store with a watermark and drops posts older than it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import wall_clock_utc
from tidemark.operators import aggregates as agg
from tidemark.operators import concepts as cc
from tidemark.operators import ingest
from tidemark.operators import tables as tb
from tidemark.operators.sentiment import Lexicon, score_posts
from tidemark.schemas import CONCEPT_SUMMARY, DETAIL_COLUMNS, SENTIMENT_DETAIL
from tidemark.sources.stores import read_batches, upsert_summary, write_batch
from tidemark.sources.tables import spread_partitions
from tidemark.streaming.common import paths, run_to_end, snapshot, start_batches


def _scored_batch(batch: DataFrame, concepts: cc.ConceptIndex, lexicon: Lexicon) -> DataFrame:
    tagged = ingest.require_hashtags(ingest.decoded_posts(batch))
    return score_posts(cc.assign_concept(tagged, concepts), lexicon)


def _scored_or_rejected(batch: DataFrame, concepts: cc.ConceptIndex, lexicon: Lexicon) -> DataFrame:
    """Tagged posts, scored, and messages that don't decode, told apart by ``status``: all that a
    batch writes, from one parse. Only the latter keep their raw ``value``."""
    rejected = F.col("status") == ingest.STATUS_REJECT
    rows = (ingest.decode_messages(batch).where(rejected | (F.size("hashtags") > 0))
            .withColumn("value", F.when(rejected, F.col("value")))
            .withColumn("event_time", wall_clock_utc(F.col("timestamp"))))
    return score_posts(cc.assign_concept(rows, concepts), lexicon)


def sentiment_batch_handler(concepts: DataFrame | cc.ConceptIndex, lexicon: Lexicon, out: str,
                            window: str = "60 seconds"):
    """The foreachBatch function of the sentiment stream, writing under ``out``."""
    if not isinstance(concepts, cc.ConceptIndex):
        concepts = cc.ConceptIndex(concepts)
    detail_path, summary_path, rejects_path, hashtags_path = paths(out, "detail", "summary", "rejects", "hashtags")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = _scored_or_rejected(spread_partitions(batch), concepts, lexicon).persist()
        try:
            write_batch(decoded.where(F.col("status") == ingest.STATUS_REJECT).select(*batch.columns), rejects_path, batch_id)
            scored = decoded.where(F.col("status") == ingest.STATUS_OK)
            write_batch(tb.to_sentiment_rows(scored, F.current_timestamp()), detail_path, batch_id)
            write_batch(tb.explode_hashtags(scored), hashtags_path, batch_id)
            sums = agg.concept_sentiment(scored, "event_time", window).select("concept", "window_start", "sentiment")
            upsert_summary(tb.stamp_summary(sums), summary_path, batch_id)
        finally:
            decoded.unpersist()

    return handle


def run_sentiment_stream(messages: DataFrame, concepts: DataFrame, lexicon: DataFrame, out: str,
                         checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Start the sentiment stream over a message stream (``msg_offset``, ``arrival_time``,
    ``value``). Concepts and lexicon are snapshotted when the query starts; edits need a
    restart. Returns the StreamingQuery (finished when ``wait``)."""
    concepts_now = cc.ConceptIndex(snapshot(concepts, f"{out}/_snapshots"))
    handler = sentiment_batch_handler(concepts_now, Lexicon(lexicon), out)
    query = start_batches(messages, handler, checkpoint, trigger)
    if wait:
        run_to_end(query)
    return query


def stream_detail(spark, out: str, stored: DataFrame | None = None) -> DataFrame:
    """The detail table after the stream: per tweet_id a row from the stream beats the
    stored rows; among stream rows the latest batch and then the highest offset wins, among
    stored rows the newest."""
    batches = read_batches(spark, f"{out}/detail")
    parts = []
    if stored is not None:
        parts.append(stored.select(*DETAIL_COLUMNS, F.lit(-1).cast("long").alias("_batch"),
                                   F.lit(None).cast("long").alias("_pos")))
    if batches is not None:
        parts.append(batches.select(*DETAIL_COLUMNS, F.col("batch_id").cast("long").alias("_batch"),
                                    F.col("msg_offset").alias("_pos")))
    if not parts:
        return spark.createDataFrame([], SENTIMENT_DETAIL)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return tb.latest_rows(rows, ["tweet_id"], ["_batch", "insertion_time", "_pos"]).select(*DETAIL_COLUMNS)


def compact_stream_detail(spark, out: str, target: str, stored: DataFrame | None = None) -> DataFrame:
    """Write the resolved detail table (stored rows upserted with every batch so far) to the
    new folder ``target`` and return it as read back.

    Run periodically, this bounds the cost of reading the detail table: readers use the
    compacted folder as the stored table plus the batches written after it.
    """
    resolved = stream_detail(spark, out, stored)
    resolved.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def stream_hashtags(spark, out: str) -> DataFrame | None:
    """The hashtag table written by the stream: distinct (tweet_id, hashtag) pairs over all
    batches, so replays and redeliveries add nothing."""
    batches = read_batches(spark, f"{out}/hashtags")
    return None if batches is None else batches.select("tweet_id", "hashtag").distinct()


def stream_summary(spark, out: str) -> DataFrame | None:
    """Partial sums written by the stream, in the stored concept_summary layout."""
    batches = read_batches(spark, f"{out}/summary")
    if batches is None:
        return None
    return batches.select(*[F.col(f.name).cast(f.dataType) for f in CONCEPT_SUMMARY.fields])


def watermarked_totals(messages: DataFrame, concepts: cc.ConceptIndex, lexicon: Lexicon,
                       watermark: str = "10 minutes", window: str = "60 seconds") -> DataFrame:
    """Running per-concept window totals as streaming state, dropping posts that arrive after
    the watermark has passed their window."""
    scored = _scored_batch(messages, concepts, lexicon).where(F.col("concept").isNotNull()
                                                              & F.col("event_time").isNotNull())
    return (scored.withWatermark("event_time", watermark)
            .groupBy(F.window("event_time", window).alias("_w"), "concept")
            .agg(F.sum("sentiment").cast("long").alias("sentiment"))
            .select("concept", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "sentiment"))


def run_watermarked_stream(messages: DataFrame, concepts: DataFrame, lexicon: DataFrame, out: str,
                           checkpoint: str, watermark: str = "10 minutes", trigger: dict | None = None,
                           wait: bool = True):
    """Keep running totals in update mode; each batch writes the windows it changed."""
    concepts_now = cc.ConceptIndex(snapshot(concepts, f"{out}/_snapshots"))
    totals = watermarked_totals(messages, concepts_now, Lexicon(lexicon), watermark)
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out}/totals", batch_id))
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    query = writer.start()
    if wait:
        run_to_end(query)
    return query


def read_watermarked_totals(spark, out: str) -> DataFrame:
    """Current totals: per concept and window the row of the latest batch."""
    rows = read_batches(spark, f"{out}/totals")
    if rows is None:
        return spark.createDataFrame([], "concept string, window_start timestamp, window_end timestamp, sentiment long")
    latest = tb.latest_rows(rows.select("concept", "window_start", "window_end", "sentiment", "batch_id"),
                            ["concept", "window_start"], ["batch_id"])
    return latest.select("concept", "window_start", "window_end", "sentiment")
