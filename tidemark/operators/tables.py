"""Stored tables: per-post detail rows, the hashtag table, partial concept sums, and reads of
them that resolve replays and upserts.

Plain Parquet has no MERGE, so keyed tables are written as appended batches and read back
with a newest-row-per-key rule. All resolution is a ``groupBy`` on the key with ``max_by``,
which aggregates partially before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_instant
from tidemark.schemas import DETAIL_COLUMNS, SENTIMENT_DETAIL


def _as_of(as_of: datetime | str | Column | None) -> Column:
    return utc_instant(as_of)


def to_sentiment_rows(scored: DataFrame, as_of: datetime | str | Column | None = None,
                      keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """The nine-column detail row of every scored post, real values written by name.

    ``tweet_id`` and ``user_id`` are decimal text, ``hashtags`` the tags joined by ``", "``,
    ``geo`` the JSON text of the coordinates; ``insertion_time`` is ``as_of`` (default: now).
    """
    return scored.select(
        *keep,
        F.col("id").cast("string").alias("tweet_id"),
        F.array_join("hashtags", ", ").alias("hashtags"),
        F.col("text").alias("tweet"),
        F.to_json("geo").alias("geo"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("timestamp").alias("tweet_time"),
        F.col("screen_name"),
        F.col("sentiment").cast("int").alias("sentiment"),
        _as_of(as_of).alias("insertion_time"),
    )


def to_concept_scores(assigned: DataFrame) -> DataFrame:
    """Concept and score of every scored post that has a concept; redeliveries stay."""
    return assigned.where(F.col("concept").isNotNull()).select("msg_offset", "concept", "sentiment")


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """The hashtag table: one row per distinct (tweet_id, hashtag); null tags left out."""
    return (posts.select(F.col("id").cast("string").alias("tweet_id"),
                         F.explode(F.array_distinct("hashtags")).alias("hashtag"))
            .where(F.col("hashtag").isNotNull())
            .distinct())


def latest_rows(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One whole row per ``key``: the one greatest in ``order`` (compared left to right).

    Rows tied in ``order`` are told apart by their remaining columns (nulls lowest), so the
    choice among them is the same on every run and partitioning.
    """
    other = [c for c in df.columns if c not in key]
    ranked = F.struct(*order, *[c for c in other if c not in order])
    return (df.groupBy(*key)
            .agg(F.max(ranked).alias("_row"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in other]))


def latest_scored_posts(detail: DataFrame) -> DataFrame:
    """The current detail table: per tweet_id (exact text) the row written last."""
    return latest_rows(detail.select(*DETAIL_COLUMNS), ["tweet_id"], ["insertion_time"])


def upsert_scored_posts(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new detail rows into the stored ones, newest row per tweet_id winning.

    A new row replaces the stored rows of its id whatever their insertion times; among new
    rows of one id the highest ``msg_offset`` wins, among stored rows the newest. Applying the
    same batch twice gives the same table.
    """
    fresh = new_rows.select(*DETAIL_COLUMNS, F.lit(1).alias("_src"), F.col("msg_offset").alias("_pos"))
    old = stored.select(*DETAIL_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("long").alias("_pos"))
    merged = latest_rows(fresh.unionByName(old), ["tweet_id"], ["_src", "insertion_time", "_pos"])
    return merged.select(*DETAIL_COLUMNS)


def replace_rows(stored: DataFrame, new_rows: DataFrame, key: str | list[str] = "tweet_id") -> DataFrame:
    """``stored`` with the rows of changed keys replaced by ``new_rows``."""
    return stored.join(new_rows.select(key), key, "left_anti").select(*stored.columns).unionByName(new_rows.select(*stored.columns))


# What an older job wrote in place of a post's real values.
PLACEHOLDERS = {
    "hashtags": "TEST_HASHTAGS",
    "geo": "TEST_GEO",
    "user_id": "TEST_USERID",
    "tweet_time": "TEST_TIMESTAMP",
    "screen_name": "TEST_SCREEN_NAME",
}


def repair_detail(detail: DataFrame, posts: DataFrame) -> DataFrame:
    """The newest detail row per tweet_id, with placeholders replaced by the post's own values.

    Values come from the post's delivery with the highest ``msg_offset``; without such a post, or
    where it has none, they are null. Both sides are reduced per tweet_id, so the join reuses
    their partitioning.
    """
    rows = to_sentiment_rows(posts.withColumn("sentiment", F.lit(None)))
    known = latest_rows(rows.select("tweet_id", "msg_offset", *PLACEHOLDERS), ["tweet_id"], ["msg_offset"])
    known = known.select("tweet_id", F.struct(*PLACEHOLDERS).alias("_post"))
    repaired = {c: F.when(F.col(c) == text, F.col(f"_post.{c}")).otherwise(F.col(c)) for c, text in PLACEHOLDERS.items()}
    return latest_scored_posts(detail).join(known, "tweet_id", "left").withColumns(repaired).select(*DETAIL_COLUMNS)


def stored_hashtags(detail: DataFrame) -> DataFrame:
    """The hashtag table of stored detail rows: one row per distinct (tweet_id, hashtag); empty pieces left out."""
    pieces = F.array_distinct(F.split("hashtags", ", "))
    return detail.select("tweet_id", F.explode(pieces).alias("hashtag")).where(F.length("hashtag") > 0).distinct()


def hashtag_report(hashtags: DataFrame, detail: DataFrame) -> DataFrame:
    """Per hashtag its posts, their different known authors and the sum of their scores."""
    return (hashtags.join(detail.select("tweet_id", "user_id", "sentiment"), "tweet_id").groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors"), F.sum("sentiment").cast("long").alias("sentiment")))


def stamp_summary(sums: DataFrame, as_of: datetime | str | Column | None = None) -> DataFrame:
    """Add the insertion time (default: now) to per-concept sums before they are stored."""
    return sums.withColumn("insertion_time", _as_of(as_of))


def summary_totals(summary: DataFrame) -> DataFrame:
    """Sentiment total per concept and window from stored partial sums.

    Rows sharing concept, window and batch are writes of one batch's partial sum; only the
    latest counts, so a replayed batch counts once. ``batches`` counts distinct batch ids.
    """
    per_batch = (summary.groupBy("concept", "window_start", "batch_id")
                 .agg(F.max_by("sentiment", "insertion_time").alias("sentiment")))
    return (per_batch.groupBy("concept", "window_start")
            .agg(F.sum("sentiment").cast("long").alias("sentiment"), F.count(F.lit(1)).alias("batches")))


def concept_series(totals: DataFrame, concept: str, start: datetime | str, end: datetime | str) -> DataFrame:
    """One concept's totals with ``start <= window_start < end``, in time order."""
    return (totals.where((F.col("concept") == concept)
                         & (F.col("window_start") >= utc_instant(start))
                         & (F.col("window_start") < utc_instant(end)))
            .select("window_start", "sentiment").orderBy("window_start"))


# Detail columns that must be non-null for a row to be appended.
REQUIRED_DETAIL_COLUMNS = ["tweet_id", "tweet", "sentiment"]


def typed_detail_rows(rows: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Cast rows to the detail schema and add ``valid``: all required columns non-null."""
    typed = rows.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SENTIMENT_DETAIL.fields])
    valid = F.lit(True)
    for c in REQUIRED_DETAIL_COLUMNS:
        valid = valid & F.col(c).isNotNull()
    return typed.withColumn("valid", valid)


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove every row equal (nulls equal) to the first row in ascending order of all
    columns, nulls first. Kept for old data that carried a header row; no job uses it."""
    cols = df.columns
    first = (df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(1)
             .select(*[F.col(c).alias(f"_first_{i}") for i, c in enumerate(cols)]))
    cond = None
    for i, c in enumerate(cols):
        part = F.col(c).eqNullSafe(F.col(f"_first_{i}"))
        cond = part if cond is None else cond & part
    # The first row is a single row, so broadcasting it is always safe.
    return df.join(F.broadcast(first), cond, "left_anti")
