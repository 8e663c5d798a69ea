"""Aggregations over posts and messages: windowed concept sums, word and hashtag counts,
per-author activity, redelivery, ingest outcomes, map cells and approximate summaries.

Every aggregate is a ``groupBy`` whose partial (map-side) aggregation collapses each task's
rows before the shuffle, so hot keys — a bot author, a trending tag, a busy concept — cost no
more than their number of distinct groups per task. Only word counts of short windows, which hardly
collapse, are shuffled first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.text import lower_words, split_on_spaces, strip_non_ascii
from tidemark.functions.timefmt import utc_date


def _window_columns(w: str = "_w") -> list:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def tumbling(df: DataFrame, time_column: str, duration: str, watermark: str | None = None,
             alias: str = "window") -> DataFrame:
    """Add the tumbling window (``start``, ``end``), aligned to the epoch, that holds each
    row's ``time_column``. On a stream, ``watermark`` bounds how late rows may arrive and
    lets Spark drop state for closed windows."""
    if watermark:
        df = df.withWatermark(time_column, watermark)
    return df.withColumn(alias, F.window(time_column, duration))


def concept_sentiment(scored: DataFrame, time_column: str = "event_time", duration: str = "60 seconds",
                      concept: str = "concept", score: str = "sentiment") -> DataFrame:
    """Sum (not mean) of post scores per concept and tumbling window aligned to the epoch.

    Rows without a concept or a time are left out; a concept without posts has no row.
    Every input row counts, so a post delivered twice is summed twice.
    """
    return (scored.where(F.col(concept).isNotNull() & F.col(time_column).isNotNull())
            .groupBy(F.window(time_column, duration).alias("_w"), F.col(concept).alias("concept"))
            .agg(F.sum(score).cast("long").alias("sentiment"))
            .select("concept", *_window_columns(), "sentiment"))


def sliding_concept_sentiment(scored: DataFrame, window_minutes: int = 10, slide_minutes: int = 1,
                              time_column: str = "event_time") -> DataFrame:
    """Sum of post scores per concept over windows of ``window_minutes`` sliding every
    ``slide_minutes``, aligned to the epoch; each post counts in window/slide windows.

    Scores are first summed per concept and slide-sized bucket; only those sums are copied
    into the windows covering them, so the fan-out does not multiply the posts.
    """
    if window_minutes % slide_minutes:
        raise ValueError("window_minutes must be a multiple of slide_minutes")
    fan_out = window_minutes // slide_minutes
    buckets = concept_sentiment(scored, time_column, f"{slide_minutes} minutes").select(
        "concept", F.col("window_start").alias("bucket"), "sentiment")
    starts = F.transform(F.sequence(F.lit(0), F.lit(fan_out - 1)),
                         lambda j: F.col("bucket") - F.make_dt_interval(mins=j * slide_minutes))
    return (buckets.withColumn("window_start", F.explode(starts))
            .groupBy("concept", "window_start").agg(F.sum("sentiment").cast("long").alias("sentiment"))
            .select("concept", "window_start",
                    (F.col("window_start") + F.make_dt_interval(mins=F.lit(window_minutes))).alias("window_end"),
                    "sentiment"))


def word_counts(messages: DataFrame, column: str = "value", time_column: str = "arrival_time",
                duration: str = "2 seconds") -> DataFrame:
    """Occurrences of each space-separated token of the raw text per tumbling window.

    Tokens compare exactly; empty tokens from repeated, leading or trailing spaces count.
    Null payloads give nothing.
    """
    words = (messages.where(F.col(column).isNotNull())
             .select(F.window(time_column, duration).alias("_w"), F.explode(split_on_spaces(F.col(column))).alias("word"))
             .select(F.col("_w.start").alias("window_start"), "word"))
    return add_up_words(words, F.count(F.lit(1)))


def add_up_words(rows: DataFrame, count: Column) -> DataFrame:
    """``count`` per window_start and word of ``rows``.

    Rows are dealt by key before they are counted. Few words repeat within a short window, so counting
    before the shuffle would hardly shrink it, while each task held almost every word of its split in memory.
    """
    return rows.repartition("window_start", "word").groupBy("window_start", "word").agg(count.alias("count"))


def message_counts(messages: DataFrame, column: str = "value", time_column: str = "arrival_time",
                   duration: str = "15 seconds") -> DataFrame:
    """Non-empty messages per tumbling window (windows with messages only)."""
    return (messages.where(F.length(column) > 0)
            .groupBy(F.window(time_column, duration).alias("_w")).agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("_w.start").alias("window_start"), "count"))


def fill_window_gaps(spark: SparkSession, counts: DataFrame, seconds: int, partitions: int | None = None) -> DataFrame:
    """Add zero-count rows for empty windows between the first and last window of ``counts``.

    The window spine is generated with ``spark.range`` over many partitions, so a long time
    span never lands in one task; only the two end points reach the driver.
    """
    bounds = counts.agg(F.unix_seconds(F.min("window_start")).alias("lo"), F.unix_seconds(F.max("window_start")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return counts.withColumn("count", F.col("count").cast("long"))
    lo = bounds["lo"]
    n = (bounds["hi"] - lo) // seconds + 1
    parts = partitions or max(1, min(n // 100_000 + 1, _parallelism(spark) * 4))
    spine = spark.range(0, n, 1, parts).select(
        F.timestamp_seconds(F.lit(lo) + F.col("id") * seconds).alias("window_start"))
    return (spine.join(counts, "window_start", "left")
            .select("window_start", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _parallelism(spark: SparkSession) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def with_caption(counts: DataFrame, seconds: int = 15) -> DataFrame:
    """Add the printable caption of each window's message count."""
    return counts.withColumn("caption", F.format_string(
        f"Total number of tweets in this {seconds}-second batch: %d", F.col("count")))


def top_words(posts: DataFrame, text: str = "text", time_column: str = "event_time",
              duration: str = "1 hour", k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased words of ASCII text per tumbling window.

    Ranked by count descending, ties by word in binary order; ranks have no gaps. The rank
    filter lets Spark keep only each task's top rows per window before the final sort.
    """
    counts = (posts.where(F.col(time_column).isNotNull())
              .select(F.window(time_column, duration).getField("start").alias("window_start"),
                      F.explode(lower_words(strip_non_ascii(F.col(text)))).alias("word"))
              .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count")))
    order = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "word", "count"))


def hashtag_counts(posts: DataFrame, time_column: str = "event_time", duration: str = "1 hour") -> DataFrame:
    """Distinct posts per hashtag and tumbling window; repeats and redeliveries count once."""
    pairs = (posts.where(F.col(time_column).isNotNull())
             .select(F.window(time_column, duration).getField("start").alias("window_start"),
                     F.explode(F.array_distinct("hashtags")).alias("hashtag"), "id")
             .where(F.col("hashtag").isNotNull())
             .dropDuplicates(["window_start", "hashtag", "id"]))
    return pairs.groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def first_delivery(posts: DataFrame, columns: list[str], key: str = "id", order: str = "msg_offset") -> DataFrame:
    """One row per ``key``: the given columns of the delivery with the lowest ``order``."""
    return (posts.groupBy(key).agg(F.min_by(F.struct(*columns), order).alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns]))


def author_activity(scored: DataFrame) -> DataFrame:
    """Per author: distinct posts, tagged posts and total score of tagged posts.

    ``scored`` has one row per delivery with ``id``, ``msg_offset``, ``user_id``, ``tagged``
    and ``sentiment``; the lowest offset of an id counts. Only these narrow columns are
    shuffled, never the texts.
    """
    firsts = first_delivery(scored.where(F.col("user_id").isNotNull()),
                            ["user_id", "tagged", "sentiment"])
    return (firsts.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("tagged"), 1)).alias("tagged_posts"),
                 F.coalesce(F.sum(F.when(F.col("tagged"), F.col("sentiment"))), F.lit(0)).cast("long")
                 .alias("sentiment")))


def redelivery_report(posts: DataFrame, value: str = "value") -> DataFrame:
    """Posts delivered more than once: deliveries, first and last offset, identical payloads.

    Payloads are compared by their SHA-256 digests, so only 32 bytes per delivery are
    shuffled however long the texts are.
    """
    digest = F.unhex(F.sha2(F.col(value), 256))
    return (posts.select("id", "msg_offset", digest.alias("_d"))
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("msg_offset").alias("first_offset"),
                 F.max("msg_offset").alias("last_offset"),
                 (F.min("_d").eqNullSafe(F.max("_d"))).alias("identical"))
            .where(F.col("deliveries") >= 2))


def ingest_outcomes(classified: DataFrame, time_column: str = "arrival_time", duration: str = "1 hour") -> DataFrame:
    """Counts of each ingest class per tumbling window of arrival; the five add up to total."""
    cls = F.col("ingest_class")
    counts = [F.count(F.when(cls == c, 1)).alias(c) for c in ("empty", "deleted", "rejected", "foreign", "kept")]
    return (classified.groupBy(F.window(time_column, duration).getField("start").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("total"), *counts))


def geo_cells(scored: DataFrame) -> DataFrame:
    """Posts and score sum per one-degree latitude/longitude cell; geo must hold two numbers."""
    geo = F.col("geo")
    return (scored.where(F.size(geo) == 2)
            .select(F.floor(F.element_at(geo, 1)).cast("int").alias("lat_cell"),
                    F.floor(F.element_at(geo, 2)).cast("int").alias("lon_cell"), "sentiment")
            .where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())
            .groupBy("lat_cell", "lon_cell")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum("sentiment").cast("long").alias("sentiment")))


def approx_distinct_authors(assigned: DataFrame, time_column: str = "event_time", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per concept and UTC day, by HyperLogLog++ sketches."""
    return (assigned.where(F.col("concept").isNotNull() & F.col(time_column).isNotNull())
            .groupBy("concept", utc_date(F.col(time_column)).alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("authors")))


def approx_top_hashtags(posts: DataFrame, k: int = 20, max_items_tracked: int = 10_000) -> DataFrame:
    """The ``k`` most used hashtags, counted once per message, from one mergeable
    frequent-items sketch per task; no shuffle by tag."""
    tags = posts.select(F.explode(F.array_distinct("hashtags")).alias("hashtag")).where(F.col("hashtag").isNotNull())
    top = tags.agg(F.expr(f"approx_top_k(hashtag, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return (top.select(F.posexplode("top").alias("pos", "item"))
            .select((F.col("pos") + 1).cast("int").alias("rank"), F.col("item.item").alias("hashtag"),
                    F.col("item.count").cast("long").alias("posts")))


def arrival_lateness(posts: DataFrame, watermark_seconds: int = 600, accuracy: int = 10_000) -> DataFrame:
    """How late posts arrive, per UTC day of event time: posts, approximate median and 99th
    percentile of the delay from event to arrival (seconds), the largest delay, and the posts
    arriving later than ``watermark_seconds`` — those a watermarked stream would drop.

    Percentiles come from mergeable sketches, so no day's delays are gathered in one task.
    """
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1e6
    return (posts.where(F.col("event_time").isNotNull())
            .select(utc_date(F.col("event_time")).alias("day"), delay.alias("delay_s"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.percentile_approx("delay_s", [0.5, 0.99], accuracy).alias("_p"),
                 F.max("delay_s").alias("max_delay_s"),
                 F.count(F.when(F.col("delay_s") > watermark_seconds, 1)).alias("late_posts"))
            .select("day", "posts", F.col("_p")[0].alias("p50_delay_s"), F.col("_p")[1].alias("p99_delay_s"),
                    "max_delay_s", "late_posts"))
