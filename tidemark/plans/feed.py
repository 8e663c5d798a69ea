"""Queries over the raw provider feed: message filters, normalization, sampling, tracking,
ingest outcomes and the flagship totals computed straight from raw posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates as agg
from tidemark.operators import concepts as cc
from tidemark.operators import ingest
from tidemark.operators.sentiment import score_posts
from tidemark.plans.posts import SCORING_STEPS_SQL, concepts, lexicon
from tidemark.session import table_dir
from tidemark.sources.stores import write_snapshot
from tidemark.sources.tables import read_table

MESSAGE_COLUMNS = ["msg_offset", "arrival_time", "value"]
NORMALIZED_COLUMNS = ["msg_offset", "id", "user_id", "screen_name", "text", "geo", "hashtags", "timestamp",
                      "event_time"]


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw provider feed, spread over all cores when it arrives as few splits."""
    return read_table(spark, data_dir, "feed_messages", spread=True)


def drop_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages whose payload has at least one character."""
    return ingest.drop_empty_messages(read_table(spark, data_dir, "feed_messages")).select(*MESSAGE_COLUMNS)


def drop_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages whose raw text does not contain ``delete`` (case-sensitive)."""
    return ingest.drop_delete_notices(read_table(spark, data_dir, "feed_messages"), mode="substring").select(*MESSAGE_COLUMNS)


def drop_delete_notices_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages except JSON objects with a top-level ``delete`` key."""
    return ingest.drop_delete_notices(read_table(spark, data_dir, "feed_messages"), mode="key").select(*MESSAGE_COLUMNS)


def filter_language(spark: SparkSession, data_dir: str, langs: tuple[str, ...] = ("en",)) -> DataFrame:
    """Feed messages that are JSON objects whose ``lang`` is one of ``langs``."""
    return ingest.filter_language(read_table(spark, data_dir, "feed_messages"), langs).select(*MESSAGE_COLUMNS)


def normalized_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed posts normalized to the post fields, with all input columns kept."""
    return ingest.normalize_posts(feed_messages(spark, data_dir))


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed posts projected to the seven post fields plus their true event time."""
    return normalized_posts(spark, data_dir).select(*NORMALIZED_COLUMNS)


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time of each feed post: text, zone-less wall clock and true instant."""
    return ingest.parse_created_at(feed_messages(spark, data_dir))


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A stable sample of feed posts by id, the same on every run and partitioning."""
    return ingest.sample_posts(normalized_posts(spark, data_dir), fraction).select("msg_offset", "id")


def filter_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed posts mentioning any term tracked by the concept table."""
    terms = cc.track_terms(concepts(spark, data_dir))
    return cc.filter_tracked(normalized_posts(spark, data_dir), terms).select("msg_offset", "id")


def ingest_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: raw messages that were empty, deleted, rejected, foreign or kept."""
    return agg.ingest_outcomes(ingest.classify_feed_messages(feed_messages(spark, data_dir)))


def ingested_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept feed messages as normalized posts with their published form."""
    return ingest.ingest_feed(feed_messages(spark, data_dir))


def purge_deleted_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The archive of ingested posts without those that delete notices name, written as the new
    state of the table ``out``. Notices count whether they came before or after the post."""
    archive = ingested_posts(spark, data_dir).select("msg_offset", "arrival_time", "id", "text", "published")
    return write_snapshot(ingest.purge_deleted(archive, feed_messages(spark, data_dir)), out or table_dir(spark, "archive", data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages quarantined by ingest, with offset, arrival time and raw value."""
    return ingest.feed_rejects(feed_messages(spark, data_dir)).select(*MESSAGE_COLUMNS)


def raw_feed_concept_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship totals from the raw feed: English tagged posts, last-tag concept, scored,
    summed per concept and 60-second window of the true event time."""
    posts = ingest.require_hashtags(ingest.ingest_feed(feed_messages(spark, data_dir)))
    assigned = cc.assign_concept(posts, concepts(spark, data_dir)).where(F.col("concept").isNotNull())
    return agg.concept_sentiment(score_posts(assigned, lexicon(spark, data_dir)))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables, for tests.
# ---------------------------------------------------------------------------------------

# Raw feed messages parsed as JSON objects, with the fields the feed queries read.
_FEED_FIELDS_SQL = r"""
parsed AS (
  SELECT msg_offset, arrival_time, value,
         coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS is_object
  FROM feed_messages),
objects AS (SELECT *, CASE WHEN is_object THEN value END AS obj FROM parsed),
fields AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(obj, '$.id') AS BIGINT) END AS id,
    CASE WHEN is_object AND json_type(obj, '$.lang') = 'VARCHAR' THEN json_extract_string(obj, '$.lang') END AS lang,
    CASE WHEN is_object THEN json_extract_string(obj, '$.created_at') END AS created_at
  FROM objects),
created AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_at, '[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
         THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END AS event_time
  FROM fields),
normalized AS (
  SELECT msg_offset, arrival_time, value, obj, lang, created_at, id,
    CASE WHEN json_type(obj, '$.user.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(obj, '$.user.id') AS BIGINT) END AS user_id,
    json_extract_string(obj, '$.user.screen_name') AS screen_name,
    json_extract_string(obj, '$.text') AS text,
    CASE WHEN json_type(obj, '$.geo.coordinates') = 'ARRAY'
         THEN from_json(json_extract(obj, '$.geo.coordinates'), '["DOUBLE"]') END AS geo,
    CASE WHEN json_type(obj, '$.entities.hashtags') = 'ARRAY'
         THEN list_transform(from_json(json_extract(obj, '$.entities.hashtags'), '[{"text": "VARCHAR"}]'),
                             lambda x: x.text)
         ELSE CAST([] AS VARCHAR[]) END AS hashtags,
    CASE WHEN event_time IS NOT NULL
         THEN strftime(strptime(substr(created_at, 5, 15) || ' ' || substr(created_at, 27, 4), '%b %d %H:%M:%S %Y'),
                       '%Y-%m-%dT%H:%M:%S') END AS "timestamp",
    event_time
  FROM created WHERE id IS NOT NULL)"""

DROP_EMPTY_MESSAGES_SQL = "SELECT msg_offset, arrival_time, value FROM feed_messages WHERE length(value) > 0"
DROP_DELETE_NOTICES_SQL = ("SELECT msg_offset, arrival_time, value FROM feed_messages "
                           "WHERE value IS NOT NULL AND position('delete' IN value) = 0")
DROP_DELETE_NOTICES_BY_KEY_SQL = rf"""
WITH {_FEED_FIELDS_SQL}
SELECT msg_offset, arrival_time, value FROM objects
WHERE NOT (is_object AND list_contains(json_keys(obj), 'delete'))
"""
FILTER_LANGUAGE_SQL = rf"WITH {_FEED_FIELDS_SQL} SELECT msg_offset, arrival_time, value FROM fields WHERE lang = 'en'"
NORMALIZE_POSTS_SQL = rf"""
WITH {_FEED_FIELDS_SQL}
SELECT msg_offset, id, user_id, screen_name, text, geo, hashtags, "timestamp", event_time FROM normalized
"""
PARSE_CREATED_AT_SQL = rf'WITH {_FEED_FIELDS_SQL} SELECT msg_offset, created_at, "timestamp", event_time FROM normalized'
SAMPLE_POSTS_SQL = rf"""
WITH {_FEED_FIELDS_SQL}
SELECT msg_offset, id FROM normalized
WHERE CAST(('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.1
"""
FILTER_TRACKED_SQL = rf"""
WITH {_FEED_FIELDS_SQL},
terms AS (
  SELECT regexp_replace(term, '^\s+|\s+$', '', 'g') AS term
  FROM (SELECT unnest(hashtag_list) AS term FROM concepts)),
wanted AS (SELECT DISTINCT term FROM terms WHERE length(term) > 0),
tag_terms AS (
  SELECT list(DISTINCT CASE WHEN term LIKE '#%' THEN lower(substr(term, 2)) ELSE lower(term) END) AS l FROM wanted),
word_terms AS (SELECT list(DISTINCT lower(term)) AS l FROM wanted WHERE term NOT LIKE '#%')
SELECT n.msg_offset, n.id FROM normalized n, tag_terms t, word_terms w
WHERE list_has_any(list_transform(n.hashtags, lambda x: lower(x)), t.l)
   OR list_has_any(regexp_extract_all(lower(n.text), '[\pL\p{{Nd}}_'']+'), coalesce(w.l, []))
"""
INGEST_REJECT_RATES_SQL = rf"""
WITH {_FEED_FIELDS_SQL},
classified AS (
  SELECT arrival_time,
    CASE WHEN value IS NULL OR length(value) = 0 THEN 'empty'
         WHEN position('delete' IN value) > 0 THEN 'deleted'
         WHEN is_object AND coalesce(lang <> 'en', true) THEN 'foreign'
         WHEN NOT is_object OR id IS NULL THEN 'rejected'
         ELSE 'kept' END AS c
  FROM fields)
SELECT to_timestamp(floor(epoch(arrival_time) / 3600) * 3600) AS window_start, count(*) AS total,
       count(*) FILTER (WHERE c = 'empty') AS empty, count(*) FILTER (WHERE c = 'deleted') AS deleted,
       count(*) FILTER (WHERE c = 'rejected') AS rejected, count(*) FILTER (WHERE c = 'foreign') AS "foreign",
       count(*) FILTER (WHERE c = 'kept') AS kept
FROM classified GROUP BY 1
"""

# Kept feed posts: no null, empty or ``delete`` payload, English, with an integer id.
FEED_POSTS_SQL = rf"{_FEED_FIELDS_SQL}, posts AS (SELECT * FROM normalized)"
_KEPT_FEED_POSTS_SQL = rf"""{_FEED_FIELDS_SQL},
posts AS (
  SELECT * FROM normalized
  WHERE length(value) > 0 AND position('delete' IN value) = 0 AND lang = 'en')"""

INGESTED_POSTS_SQL = rf"""
WITH {_KEPT_FEED_POSTS_SQL}
SELECT msg_offset, id, user_id, screen_name, text, geo, hashtags, "timestamp", event_time, arrival_time FROM posts
"""
RAW_FEED_CONCEPT_SENTIMENT_SQL = rf"""
WITH {_KEPT_FEED_POSTS_SQL}, {SCORING_STEPS_SQL}
SELECT a.concept, to_timestamp(floor(epoch(a.event_time) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(a.event_time) / 60) * 60 + 60) AS window_end,
       CAST(sum(s.sentiment) AS BIGINT) AS sentiment
FROM assigned a JOIN scores s ON a.msg_offset = s.msg_offset
WHERE a.concept IS NOT NULL AND a.event_time IS NOT NULL
GROUP BY 1, 2, 3
"""
