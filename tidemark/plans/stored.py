"""Queries over the stored tables: current detail rows, upserts, summary totals, concept
edits, typed appends and ad hoc SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_instant
from tidemark.operators import concepts as cc
from tidemark.operators import tables as tb
from tidemark.operators import trends
from tidemark.operators.sentiment import score_posts
from tidemark.plans import posts
from tidemark.plans.feed import ingested_posts
from tidemark.schemas import DETAIL_COLUMNS
from tidemark.session import new_run_dir, table_dir
from tidemark.sources.stores import append_valid_rows, merge_by_key, open_by_key, read_batches, read_snapshot, replace_table, table_version
from tidemark.sources.stores import write_batch, write_snapshot
from tidemark.sources.tables import query_tables, read_table

# Parameters of the charted concept series.
SERIES_CONCEPT = "Breaking News"
SERIES_START = "2026-05-05 00:00:00"
SERIES_END = "2026-05-06 00:00:00"


def sentiment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-post detail table."""
    return read_table(spark, data_dir, "sentiment_detail")


def concept_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored partial sums per concept, window and micro-batch."""
    return read_table(spark, data_dir, "concept_summary")


def latest_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current detail table: the row written last for each tweet_id."""
    return tb.latest_scored_posts(sentiment_detail(spark, data_dir))


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment totals per concept and window from stored partial sums, replays once."""
    return tb.summary_totals(concept_summary(spark, data_dir))


def concept_series(spark: SparkSession, data_dir: str, concept: str = SERIES_CONCEPT,
                   start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """One concept's totals over a time range in time order. The concept and range filters
    are applied to the stored rows before any aggregation."""
    summary = concept_summary(spark, data_dir).where(
        (F.col("concept") == concept) & (F.col("window_start") >= utc_instant(start))
        & (F.col("window_start") < utc_instant(end)))
    return tb.concept_series(tb.summary_totals(summary), concept, start, end)


def upsert_scored_posts(spark: SparkSession, data_dir: str, out: str | None = None,
                        as_of: str = posts.DEFAULT_AS_OF) -> DataFrame:
    """Merge newly scored topic posts by tweet_id into the detail table ``out``, rewriting only the
    key buckets they touch. A new table starts from the stored rows of the data folder."""
    new_rows = posts.to_sentiment_rows(spark, data_dir, as_of)
    return merge_by_key(new_rows, out or table_dir(spark, "detail", data_dir), "tweet_id", tb.upsert_scored_posts,
                        latest_scored_posts(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str, detail: str | None = None, hashtags: str | None = None,
                      as_of: str = posts.DEFAULT_AS_OF) -> DataFrame:
    """Repair the detail table, merge the topic's scored posts into it, renew the hashtag table from
    it, and report posts, authors and sentiment per hashtag from the two written tables.

    The ad hoc views show the same tables from then on.
    """
    detail = detail or table_dir(spark, "dashboard-detail", data_dir)
    repaired = tb.repair_detail(sentiment_detail(spark, data_dir), posts.topic_posts(spark, data_dir))
    current = merge_by_key(posts.to_sentiment_rows(spark, data_dir, as_of), detail, "tweet_id", tb.upsert_scored_posts, repaired)
    tags = write_snapshot(tb.stored_hashtags(current), hashtags or table_dir(spark, "dashboard-hashtags", data_dir))
    return tb.hashtag_report(tags, current)


def rescore_stored_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score all stored posts anew with the current lexicon and write those whose score changed to the detail table
    ``out``; returns their old and new scores. A new table starts from the stored rows of the data folder."""
    out = out or new_run_dir(spark, "rescored")
    detail = os.path.join(out, "detail")
    current = open_by_key(detail, "tweet_id", latest_scored_posts(spark, data_dir))
    rescored = score_posts(current, posts.lexicon(spark, data_dir), "tweet", alias="new_sentiment")
    changed = write_snapshot(rescored.where(~F.col("sentiment").eqNullSafe(F.col("new_sentiment"))), os.path.join(out, "changes"))
    new_rows = changed.withColumn("sentiment", F.col("new_sentiment")).withColumn("insertion_time", F.current_timestamp())
    merge_by_key(new_rows.select(*DETAIL_COLUMNS), detail, "tweet_id", tb.replace_rows)
    return changed.select("tweet_id", F.col("sentiment").alias("old_sentiment"), "new_sentiment")


def recover_missed_posts(spark: SparkSession, data_dir: str, out: str | None = None, as_of: str = posts.DEFAULT_AS_OF) -> DataFrame:
    """Score the tagged topic posts that the detail table lacks, add their sums to the stored totals and
    store their detail rows; returns the totals that changed.

    Under ``out`` are the tables ``detail``, which starts from the stored rows of the data folder, and
    ``summary``, whose sums read_recovered_summary adds to the stored ones. The detail rows are
    committed last. A run killed before that is repeated as the same batch, which replaces its
    sums; after it, the posts are no longer missing.
    """
    out = out or new_run_dir(spark, "recovered")
    detail, summary = os.path.join(out, "detail"), os.path.join(out, "summary")
    stored = open_by_key(detail, "tweet_id", latest_scored_posts(spark, data_dir))
    batch_id = table_version(spark, detail)
    tagged = posts.tagged_posts(spark, data_dir).withColumn("tweet_id", F.col("id").cast("string"))
    missing = tb.latest_rows(tagged.join(stored.select("tweet_id"), "tweet_id", "left_anti"), ["tweet_id"], ["msg_offset"])
    scored = score_posts(cc.assign_concept(missing, posts.concepts(spark, data_dir)), posts.lexicon(spark, data_dir))
    scored = write_snapshot(scored, os.path.join(out, "missed"))
    counted = scored.where("concept IS NOT NULL AND event_time IS NOT NULL")
    sums = (counted.groupBy("concept", F.window("event_time", "60 seconds").getField("start").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("missed"), F.sum("sentiment").cast("long").alias("added")))
    before = tb.summary_totals(read_recovered_summary(spark, data_dir, out, before=batch_id)).select("concept", "window_start", F.col("sentiment").alias("stored"))
    report = (sums.join(before, ["concept", "window_start"], "left")
              .withColumn("total", F.coalesce("stored", F.lit(0)) + F.col("added"))
              .select("concept", "window_start", "missed", "added", "stored", "total"))
    report = write_snapshot(report, os.path.join(out, "report"))
    write_batch(tb.stamp_summary(report.select("concept", "window_start", F.col("added").alias("sentiment")), as_of), summary, batch_id)
    merge_by_key(tb.to_sentiment_rows(scored, as_of), detail, "tweet_id", tb.upsert_scored_posts)
    return report


def read_recovered_summary(spark: SparkSession, data_dir: str, out: str, before: int | None = None) -> DataFrame:
    """Stored partial sums with those of recovered posts, of the recoveries ``before`` one if given."""
    stored, recovered = concept_summary(spark, data_dir), read_batches(spark, os.path.join(out, "summary"))
    if recovered is None:
        return stored
    if before is not None:
        recovered = recovered.where(F.col("batch_id") < before)
    # Negative ids keep recoveries apart from the micro-batches of the streams.
    return stored.unionByName(recovered.withColumn("batch_id", -F.col("batch_id").cast("long")).select(*stored.columns))


def concept_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply concept edits and write the merged concept table to ``out``."""
    merged = cc.upsert_concepts(read_table(spark, data_dir, "concepts"), read_table(spark, data_dir, "concept_updates"))
    return replace_table(merged, out or new_run_dir(spark, "concepts"))


def concept_edit_backfill(spark: SparkSession, data_dir: str, out: str | None = None, updates: DataFrame | None = None) -> DataFrame:
    """Bring stored per-minute totals up to date after concept edits; returns the windows that the edits change.

    The totals under ``out`` start with the unedited concepts. Every run, with whatever edits and posts there are by
    then, replaces those windows whose stored total is no longer right and removes those left without a post; read_concept_totals gives the result.
    """
    out = out or new_run_dir(spark, "concept-totals")
    edited = cc.upsert_concepts(posts.concepts(spark, data_dir), read_table(spark, data_dir, "concept_updates") if updates is None else updates)
    totals = write_snapshot(trends.totals_before_and_after(
        posts.tagged_posts(spark, data_dir), posts.concepts(spark, data_dir), edited, posts.lexicon(spark, data_dir)), os.path.join(out, "compared"))
    window = ["concept", "window_start"]
    before = totals.where("old_sentiment IS NOT NULL").select(*window, F.col("old_sentiment").alias("sentiment"))
    stored = open_by_key(os.path.join(out, "totals"), "window_start", before)
    right = totals.where("new_sentiment IS NOT NULL").select(*window, F.col("new_sentiment").alias("right"))
    wrong = stored.join(right, window, "full").where(~F.col("sentiment").eqNullSafe(F.col("right"))).select(*window, F.col("right").alias("sentiment"))
    merge_by_key(write_snapshot(wrong, os.path.join(out, "changes")), os.path.join(out, "totals"), "window_start",
                 lambda kept, changed: tb.replace_rows(kept, changed, window).where("sentiment IS NOT NULL"))
    return totals.where(~F.col("old_sentiment").eqNullSafe(F.col("new_sentiment")))


def read_concept_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current totals of a table that concept_edit_backfill maintains."""
    return read_snapshot(spark, os.path.join(out, "totals"))


def repair_detail_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Compact the detail table to one row per post, put real values in place of placeholders,
    and write the result to ``out``, where readers find it complete or not at all."""
    repaired = tb.repair_detail(sentiment_detail(spark, data_dir), posts.topic_posts(spark, data_dir))
    return write_snapshot(repaired, out or table_dir(spark, "repaired-detail", data_dir))


def typed_sentiment_append(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append valid detail rows of the scored topic posts to a detail table; invalid rows
    (missing tweet_id, tweet or sentiment) go to a rejects table. An empty batch writes
    nothing. Returns the appended rows as read back."""
    out = out or new_run_dir(spark, "typed-append")
    typed = tb.typed_detail_rows(posts.to_sentiment_rows(spark, data_dir))
    detail_path, rejects_path = os.path.join(out, "detail"), os.path.join(out, "rejects")
    if append_valid_rows(typed, detail_path, rejects_path):
        return spark.read.parquet(detail_path).select("msg_offset", *DETAIL_COLUMNS)
    return typed.where(F.lit(False)).select("msg_offset", *DETAIL_COLUMNS)


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail table without any copy of its first row in sort order."""
    return tb.drop_header_rows(sentiment_detail(spark, data_dir).select(*DETAIL_COLUMNS))


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the stored tables as temporary views for ad hoc SQL: ``sentiment`` (current
    detail rows), ``hashtag``, ``summary`` (totals), ``tweets`` (the archive) and
    ``concepts``. Returns the view names."""
    views = _stored_views(spark, data_dir)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def written_table(spark: SparkSession, data_dir: str, *names: str) -> DataFrame | None:
    """The first of the tables that a job has written for this data folder."""
    for name in names:
        table = read_snapshot(spark, table_dir(spark, name, data_dir))
        if table is not None:
            return table
    return None


def _stored_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored tables as the upkeep jobs left them, or as the data folder has them where no job ran."""
    detail = written_table(spark, data_dir, "dashboard-detail", "detail", "repaired-detail")
    hashtags = written_table(spark, data_dir, "dashboard-hashtags", "hashtags")
    archive = written_table(spark, data_dir, "archive")
    archive = ingested_posts(spark, data_dir) if archive is None else archive
    return {
        "sentiment": latest_scored_posts(spark, data_dir) if detail is None else detail,
        "hashtag": posts.explode_hashtags(spark, data_dir) if hashtags is None else hashtags,
        "summary": summary_totals(spark, data_dir),
        "tweets": archive.select(F.col("published").alias("tweet"), F.col("arrival_time").alias("insertion_time")),
        "concepts": read_table(spark, data_dir, "concepts"),
    }


# A dashboard overview: the registered tables and their row counts.
TABLE_OVERVIEW_SQL = """
SELECT 'sentiment' AS table_name, count(*) AS row_count FROM sentiment
UNION ALL SELECT 'hashtag', count(*) FROM hashtag
UNION ALL SELECT 'summary', count(*) FROM summary
UNION ALL SELECT 'tweets', count(*) FROM tweets
UNION ALL SELECT 'concepts', count(*) FROM concepts
"""


def ad_hoc_table_sql(spark: SparkSession, data_dir: str, sql: str = TABLE_OVERVIEW_SQL) -> DataFrame:
    """Register the stored tables and run ``sql`` over them with Spark SQL."""
    return query_tables(spark, _stored_views(spark, data_dir), sql)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables, for tests. Rows tied on the newest
# insertion time are told apart by their other columns, as the Spark queries do.
# ---------------------------------------------------------------------------------------

LATEST_SCORED_POSTS_SQL = """
SELECT tweet_id, hashtags, tweet, geo, user_id, tweet_time, screen_name, sentiment, insertion_time FROM (
  SELECT *, row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY insertion_time DESC, hashtags DESC NULLS LAST, tweet DESC NULLS LAST, geo DESC NULLS LAST,
             user_id DESC NULLS LAST, tweet_time DESC NULLS LAST, screen_name DESC NULLS LAST,
             sentiment DESC NULLS LAST) AS rn
  FROM sentiment_detail)
WHERE rn = 1
"""
SUMMARY_TOTALS_SQL = """
WITH per_batch AS (
  SELECT concept, window_start, batch_id, arg_max(sentiment, insertion_time) AS sentiment
  FROM concept_summary GROUP BY concept, window_start, batch_id)
SELECT concept, window_start, CAST(sum(sentiment) AS BIGINT) AS sentiment, count(*) AS batches
FROM per_batch GROUP BY concept, window_start
"""
CONCEPT_SERIES_SQL = f"""
SELECT window_start, sentiment FROM ({SUMMARY_TOTALS_SQL})
WHERE concept = '{SERIES_CONCEPT}' AND window_start >= TIMESTAMPTZ '{SERIES_START}+00'
  AND window_start < TIMESTAMPTZ '{SERIES_END}+00'
"""
CONCEPT_UPSERT_SQL = """
WITH latest AS (
  SELECT concept, hashtag_list, priority FROM (
    SELECT *, row_number() OVER (PARTITION BY concept ORDER BY updated_at DESC) AS rn FROM concept_updates)
  WHERE rn = 1)
SELECT concept, hashtag_list, priority FROM concepts WHERE concept NOT IN (SELECT concept FROM latest)
UNION ALL
SELECT concept, hashtag_list, priority FROM latest
"""
DROP_HEADER_ROWS_SQL = """
WITH first_row AS (
  SELECT * FROM sentiment_detail
  ORDER BY tweet_id NULLS FIRST, hashtags NULLS FIRST, tweet NULLS FIRST, geo NULLS FIRST, user_id NULLS FIRST,
           tweet_time NULLS FIRST, screen_name NULLS FIRST, sentiment NULLS FIRST, insertion_time NULLS FIRST
  LIMIT 1)
SELECT d.* FROM sentiment_detail d
WHERE NOT EXISTS (
  SELECT 1 FROM first_row f
  WHERE d.tweet_id IS NOT DISTINCT FROM f.tweet_id AND d.hashtags IS NOT DISTINCT FROM f.hashtags
    AND d.tweet IS NOT DISTINCT FROM f.tweet AND d.geo IS NOT DISTINCT FROM f.geo
    AND d.user_id IS NOT DISTINCT FROM f.user_id AND d.tweet_time IS NOT DISTINCT FROM f.tweet_time
    AND d.screen_name IS NOT DISTINCT FROM f.screen_name AND d.sentiment IS NOT DISTINCT FROM f.sentiment
    AND d.insertion_time IS NOT DISTINCT FROM f.insertion_time)
"""
UPSERT_SCORED_POSTS_SQL = f"""
WITH new_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY msg_offset DESC) AS rn
    FROM ({posts.TO_SENTIMENT_ROWS_SQL})) WHERE rn = 1),
stored AS ({LATEST_SCORED_POSTS_SQL})
SELECT tweet_id, hashtags, tweet, geo, user_id, tweet_time, screen_name, sentiment, insertion_time FROM new_rows
UNION ALL
SELECT * FROM stored WHERE tweet_id NOT IN (SELECT tweet_id FROM new_rows)
"""
TYPED_SENTIMENT_APPEND_SQL = f"""
SELECT * FROM ({posts.TO_SENTIMENT_ROWS_SQL})
WHERE tweet_id IS NOT NULL AND tweet IS NOT NULL AND sentiment IS NOT NULL
"""
CONCEPT_EDIT_BACKFILL_SQL = f"""
WITH edited AS (
  WITH concepts AS ({CONCEPT_UPSERT_SQL.replace("FROM concepts", "FROM main.concepts")})
  SELECT * FROM ({posts.CONCEPT_SENTIMENT_PER_MINUTE_SQL})),
stored AS ({posts.CONCEPT_SENTIMENT_PER_MINUTE_SQL})
SELECT coalesce(s.concept, e.concept) AS concept, coalesce(s.window_start, e.window_start) AS window_start,
       s.sentiment AS old_sentiment, e.sentiment AS new_sentiment
FROM stored s FULL JOIN edited e ON s.concept = e.concept AND s.window_start = e.window_start
WHERE s.sentiment IS DISTINCT FROM e.sentiment
"""
REPAIR_DETAIL_STORE_SQL = f"""
WITH {posts.POST_STEPS_SQL},
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS rn FROM posts) WHERE rn = 1)
SELECT d.tweet_id,
       CASE WHEN d.hashtags = 'TEST_HASHTAGS' THEN array_to_string(p.hashtags, ', ') ELSE d.hashtags END AS hashtags, d.tweet,
       CASE WHEN d.geo = 'TEST_GEO' THEN CAST(to_json(p.geo) AS VARCHAR) ELSE d.geo END AS geo,
       CASE WHEN d.user_id = 'TEST_USERID' THEN CAST(p.user_id AS VARCHAR) ELSE d.user_id END AS user_id,
       CASE WHEN d.tweet_time = 'TEST_TIMESTAMP' THEN p."timestamp" ELSE d.tweet_time END AS tweet_time,
       CASE WHEN d.screen_name = 'TEST_SCREEN_NAME' THEN p.screen_name ELSE d.screen_name END AS screen_name,
       d.sentiment, d.insertion_time
FROM ({LATEST_SCORED_POSTS_SQL}) d LEFT JOIN newest p ON d.tweet_id = CAST(p.id AS VARCHAR)
"""
DASHBOARD_REFRESH_SQL = f"""
WITH new_rows AS (
  SELECT * EXCLUDE (rn, msg_offset) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY msg_offset DESC) AS rn
    FROM ({posts.TO_SENTIMENT_ROWS_SQL})) WHERE rn = 1),
detail AS (
  SELECT tweet_id, hashtags, user_id, sentiment FROM new_rows
  UNION ALL
  SELECT tweet_id, hashtags, user_id, sentiment FROM ({REPAIR_DETAIL_STORE_SQL}) WHERE tweet_id NOT IN (SELECT tweet_id FROM new_rows)),
tags AS (SELECT DISTINCT tweet_id, user_id, sentiment, unnest(string_split(hashtags, ', ')) AS hashtag FROM detail)
SELECT hashtag, count(*) AS posts, count(DISTINCT user_id) AS authors, CAST(sum(sentiment) AS BIGINT) AS sentiment
FROM tags WHERE length(hashtag) > 0 GROUP BY hashtag
"""
RECOVER_MISSED_POSTS_SQL = f"""
WITH {posts.POST_STEPS_SQL},
newest AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS rn FROM assigned a
    WHERE CAST(id AS VARCHAR) NOT IN (SELECT tweet_id FROM sentiment_detail)) WHERE rn = 1),
sums AS (
  SELECT n.concept, to_timestamp(floor(epoch(n.event_time) / 60) * 60) AS window_start, count(*) AS missed,
         CAST(sum(s.sentiment) AS BIGINT) AS added
  FROM newest n JOIN scores s ON n.msg_offset = s.msg_offset
  WHERE n.concept IS NOT NULL AND n.event_time IS NOT NULL GROUP BY 1, 2)
SELECT sums.concept, sums.window_start, missed, added, t.sentiment AS stored, coalesce(t.sentiment, 0) + added AS total
FROM sums LEFT JOIN ({SUMMARY_TOTALS_SQL}) t ON t.concept = sums.concept AND t.window_start = sums.window_start
"""
RESCORE_STORED_POSTS_SQL = f"""
WITH posts AS (
  SELECT tweet_id AS msg_offset, tweet_id AS id, tweet AS text, CAST([] AS VARCHAR[]) AS hashtags, sentiment AS old_sentiment
  FROM ({LATEST_SCORED_POSTS_SQL})),
{posts.SCORING_STEPS_SQL}
SELECT p.id AS tweet_id, p.old_sentiment, s.sentiment AS new_sentiment
FROM posts p JOIN scores s ON p.msg_offset = s.msg_offset WHERE p.old_sentiment IS DISTINCT FROM s.sentiment
"""
