"""Queries over the published-post topic: decoding, scoring, concepts and per-window totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import split_on_spaces
from tidemark.functions.text import strip_non_ascii as ascii_only
from tidemark.operators import aggregates as agg
from tidemark.operators import concepts as cc
from tidemark.operators import ingest
from tidemark.operators import tables as tb
from tidemark.operators.sentiment import Lexicon, annotate_sentences, score_posts
from tidemark.session import new_run_dir, table_dir
from tidemark.sources.stores import write_snapshot
from tidemark.sources.tables import read_table

# Clock used by queries that stamp rows with an insertion time.
DEFAULT_AS_OF = "2026-05-11 00:00:00"


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published-post topic, spread over all cores when it arrives as few splits."""
    return read_table(spark, data_dir, "topic_messages", spread=True)


def topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded posts of the topic (``ok`` rows), with their UTC ``event_time``."""
    return ingest.decoded_posts(topic_messages(spark, data_dir))


def tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded topic posts with at least one hashtag: the posts that are scored."""
    return ingest.require_hashtags(topic_posts(spark, data_dir))


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The word lexicon of the data folder, ready for scoring."""
    return Lexicon(read_table(spark, data_dir, "lexicon"))


def concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The concept table of the data folder."""
    return read_table(spark, data_dir, "concepts")


def concept_scores(spark: SparkSession, data_dir: str, match: str = "exact") -> DataFrame:
    """Tagged posts with a concept (last hashtag) and a score.

    Concepts are assigned before scoring, so posts without a concept are never scored.
    """
    assigned = cc.assign_concept(tagged_posts(spark, data_dir), concepts(spark, data_dir), match=match)
    return score_posts(assigned.where(F.col("concept").isNotNull()), lexicon(spark, data_dir))


def _concept_totals(spark, data_dir, duration="60 seconds", time_column="event_time", match="exact"):
    return agg.concept_sentiment(concept_scores(spark, data_dir, match), time_column, duration)


def concept_sentiment_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sentiment per concept per 60-second event-time window: the flagship result."""
    return _concept_totals(spark, data_dir)


def concept_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sentiment per concept per UTC day."""
    return _concept_totals(spark, data_dir, duration="1 day")


def concept_sentiment_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sentiment per concept per 60-second window of arrival time, as batches grouped it."""
    return _concept_totals(spark, data_dir, time_column="arrival_time")


def concept_sentiment_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute totals with tags compared lower-cased and without a leading ``#``."""
    return _concept_totals(spark, data_dir, match="normalized")


def concept_sentiment_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-concept sentiment over 10-minute event-time windows sliding every minute: the
    per-minute series smoothed for dashboards."""
    return agg.sliding_concept_sentiment(concept_scores(spark, data_dir), 10, 1)


def concept_sentiment_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute totals crediting a post to every distinct concept of any of its hashtags.

    Each post is scored once, before it is credited to its concepts.
    """
    tagged, concept_table = tagged_posts(spark, data_dir), concepts(spark, data_dir)
    sets = cc.concept_sets(tagged, concept_table)
    if sets is None:
        scored = score_posts(cc.assign_concept_any(tagged, concept_table), lexicon(spark, data_dir))
    else:
        scored = (score_posts(sets.where(F.size("concepts") > 0), lexicon(spark, data_dir))
                  .withColumn("concept", F.explode("concepts")))
    return agg.concept_sentiment(scored)


def decode_messages(spark: SparkSession, data_dir: str, rejects: str | None = None, out: str | None = None) -> DataFrame:
    """Every topic message with its decode status and post fields, written to the table ``out``.

    Messages that don't decode are also written, with offset and raw value, to the table ``rejects``. Both come from one
    parse; read_snapshot reads them.
    """
    decoded = ingest.decode_messages(topic_messages(spark, data_dir))
    # Only rejects keep their raw text.
    decoded = decoded.withColumn("value", F.when(F.col("status") == ingest.STATUS_REJECT, F.col("value")))
    decoded = write_snapshot(decoded, out or table_dir(spark, "decoded-topic", data_dir))
    rejected = decoded.where(F.col("status") == ingest.STATUS_REJECT).select("msg_offset", "arrival_time", "value")
    write_snapshot(rejected, rejects or table_dir(spark, "topic-rejects", data_dir))
    return decoded.select("msg_offset", "status", "id", "geo", "text", "user_id", "hashtags", "timestamp", "screen_name")


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that do not decode to a post, with offset and raw value."""
    return ingest.rejected_messages(topic_messages(spark, data_dir))


def require_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets, ids and hashtags of the decoded posts that carry a hashtag."""
    return tagged_posts(spark, data_dir).select("msg_offset", "id", "hashtags")


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with every non-ASCII character removed, as scored."""
    return topic_posts(spark, data_dir).select("msg_offset", "id", ascii_only(F.col("text")).alias("clean_text"))


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII post text split at every single space, empty tokens kept."""
    return topic_posts(spark, data_dir).select(
        "msg_offset", "id", split_on_spaces(ascii_only(F.col("text"))).alias("tokens"))


def annotate_sentences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sentence of every decoded post: index, words, class and label."""
    return annotate_sentences(topic_posts(spark, data_dir), lexicon(spark, data_dir))


def score_posts_query(spark: SparkSession, data_dir: str, scale: str = "labelled") -> DataFrame:
    """Score of every tagged post: the sum of its signed sentence classes."""
    scored = score_posts(tagged_posts(spark, data_dir), lexicon(spark, data_dir), scale=scale)
    return scored.select("msg_offset", "id", "sentiment")


def score_posts_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every tagged post with sentence classes centered on neutral."""
    return score_posts_query(spark, data_dir, scale="centered")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded post in its published form: JSON encoded twice."""
    return ingest.encode_messages(topic_posts(spark, data_dir)).select("msg_offset", "published")


def concept_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag-to-concept lookup: each distinct tag and the one concept it maps to."""
    return cc.concept_index(concepts(spark, data_dir))


def track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag of every concept list: the terms the feed is tracked by."""
    return cc.track_terms(concepts(spark, data_dir))


def _assign(spark, data_dir, match):
    assigned = cc.assign_concept(tagged_posts(spark, data_dir), concepts(spark, data_dir), match=match)
    return assigned.select("msg_offset", "id", "last_tag", "concept")


def assign_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept of each tagged post, decided by its last hashtag matched exactly."""
    return _assign(spark, data_dir, "exact")


def assign_concept_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept of each tagged post by its last hashtag, ignoring case and a leading ``#``."""
    return _assign(spark, data_dir, "normalized")


def assign_concept_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct concept any hashtag of a tagged post belongs to."""
    assigned = cc.assign_concept_any(tagged_posts(spark, data_dir), concepts(spark, data_dir))
    return assigned.select("msg_offset", "id", "concept")


def scored_tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged posts with their scores, all columns kept."""
    return score_posts(tagged_posts(spark, data_dir), lexicon(spark, data_dir))


def to_sentiment_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The nine-column detail row of every scored post, stamped with ``as_of``."""
    return tb.to_sentiment_rows(scored_tagged_posts(spark, data_dir), as_of)


def to_concept_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept and score of every scored post that has a concept."""
    return tb.to_concept_scores(concept_scores(spark, data_dir))


def explode_hashtags(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The hashtag table: distinct (tweet_id, hashtag) pairs of tagged posts, written to the
    table ``out``; a repeated run adds nothing to it."""
    return write_snapshot(tb.explode_hashtags(tagged_posts(spark, data_dir)), out or table_dir(spark, "hashtags", data_dir))


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent words of tagged post text per hour of event time."""
    return agg.top_words(tagged_posts(spark, data_dir))


def hashtag_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per hashtag and hour of event time."""
    return agg.hashtag_counts(tagged_posts(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, tagged posts and total sentiment per author, first delivery of each id counting."""
    posts = topic_posts(spark, data_dir).withColumn("tagged", F.size("hashtags") > 0)
    scored = score_posts(posts, lexicon(spark, data_dir))
    return agg.author_activity(scored.withColumn("sentiment", F.when(F.col("tagged"), F.col("sentiment"))))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts delivered more than once: how often, first and last offset, same payload."""
    return agg.redelivery_report(topic_posts(spark, data_dir))


def geo_cell_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and total score per one-degree map cell of geo-tagged scored posts."""
    return agg.geo_cells(scored_tagged_posts(spark, data_dir))


def approx_distinct_authors_per_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per concept and UTC day."""
    assigned = cc.assign_concept(tagged_posts(spark, data_dir), concepts(spark, data_dir))
    return agg.approx_distinct_authors(assigned)


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most used hashtags, from one-pass frequency sketches."""
    return agg.approx_top_hashtags(tagged_posts(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str, watermark_seconds: int = 600) -> DataFrame:
    """Arrival delay of topic posts per event day, to choose a streaming watermark."""
    return agg.arrival_lateness(topic_posts(spark, data_dir), watermark_seconds)


def sentence_scores_with_model(spark: SparkSession, data_dir: str, model_factory=None) -> DataFrame:
    """Score tagged posts with a sentence model run inside the tasks; by default a model
    built from the lexicon table, so results can be checked against score_posts."""
    from tidemark.operators.model import annotate_with_model, lexicon_model_factory
    factory = model_factory or lexicon_model_factory(read_table(spark, data_dir, "lexicon"))
    return annotate_with_model(tagged_posts(spark, data_dir), factory)


def train_sentence_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train the five-class sentence model on the topic's sentences, save it at ``out``, and classify
    every sentence with it, those of the held-out posts included.

    Pass ``trained_model_factory(out)`` to sentence_scores_with_model to score posts with it.
    """
    from tidemark.operators.sentence_model import is_held_out, predict_classes, train_sentence_model as train
    annotated = annotate_sentences_query(spark, data_dir).select("msg_offset", "sentence_index", "words", "value", is_held_out(F.col("id")).alias("held_out"))
    # Both training and prediction read the sentences; decoding and splitting the posts takes longer than either.
    sentences = write_snapshot(annotated, new_run_dir(spark, "labelled-sentences"))
    model = train(sentences.where(~F.col("held_out")), out or new_run_dir(spark, "sentence-model"))
    return predict_classes(sentences, model).select("msg_offset", "sentence_index", "held_out", F.col("value").alias("label"), "predicted")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables, registered as views under their
# names. Tests run these with DuckDB and compare them with the Spark queries above. They
# restate the rules of each query in plain SQL; they are not used by the queries.
# ---------------------------------------------------------------------------------------

# Every topic message with its decode status and post fields, plus arrival time and raw value.
_DECODED_ROWS_SQL = r"""
WITH unwrapped AS (
  SELECT msg_offset, arrival_time, value,
         CASE WHEN value IS NULL OR length(value) = 0 OR NOT json_valid(value) THEN NULL
              WHEN regexp_matches(value, '^\s*"') THEN json_extract_string(value, '$')
              ELSE value END AS body
  FROM topic_messages),
checked AS (
  SELECT *, coalesce(body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract(body, '$.id') AS BIGINT) IS NOT NULL, false) AS ok
  FROM unwrapped)
SELECT msg_offset,
       CASE WHEN value IS NULL OR length(value) = 0 THEN 'empty' WHEN ok THEN 'ok' ELSE 'reject' END AS status,
       CASE WHEN ok THEN CAST(json_extract(body, '$.id') AS BIGINT) END AS id,
       CASE WHEN ok AND json_type(body, '$.geo') = 'ARRAY'
            THEN from_json(json_extract(body, '$.geo'), '["DOUBLE"]') END AS geo,
       CASE WHEN ok THEN json_extract_string(body, '$.text') END AS text,
       CASE WHEN ok AND json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(body, '$.user_id') AS BIGINT) END AS user_id,
       CASE WHEN ok AND json_type(body, '$.hashtags') = 'ARRAY'
            THEN from_json(json_extract(body, '$.hashtags'), '["VARCHAR"]') END AS hashtags,
       CASE WHEN ok THEN json_extract_string(body, '$.timestamp') END AS "timestamp",
       CASE WHEN ok THEN json_extract_string(body, '$.screen_name') END AS screen_name,
       arrival_time, value
FROM checked
"""

# Every topic message with its decode status and post fields.
DECODE_MESSAGES_SQL = ("SELECT msg_offset, status, id, geo, text, user_id, hashtags, \"timestamp\", screen_name "
                       f"FROM ({_DECODED_ROWS_SQL})")

# Decoded topic posts with their UTC event time.
_TOPIC_POSTS_SQL = rf"""
decoded AS ({_DECODED_ROWS_SQL}),
posts AS (
  SELECT *, TRY_CAST("timestamp" || 'Z' AS TIMESTAMPTZ) AS event_time FROM decoded WHERE status = 'ok')"""

# Shared steps over a ``posts`` step: tagged posts, sentence classes, post scores, concept
# index and concept assignment.
SCORING_STEPS_SQL = r"""
tagged AS (SELECT * FROM posts WHERE len(hashtags) > 0),
sentence_lists AS (
  SELECT msg_offset, id,
         regexp_extract_all(regexp_replace(text, '[^\x00-\x7F]', '', 'g'), '[^.!?\s][^.!?]*[.!?]*') AS l
  FROM posts),
sentences AS (
  SELECT msg_offset, id, unnest(l) AS sentence, unnest(range(len(l))) AS sentence_index FROM sentence_lists),
sentence_tokens AS (
  SELECT msg_offset, id, sentence_index, regexp_extract_all(sentence, '[A-Za-z0-9'']+|[^A-Za-z0-9''\s]') AS toks
  FROM sentences),
token_rows AS (
  SELECT msg_offset, sentence_index, unnest(toks) AS token FROM sentence_tokens),
classes AS (
  SELECT t.msg_offset, t.sentence_index, 2 + greatest(-2, least(2, coalesce(sum(x.weight), 0))) AS value
  FROM token_rows t LEFT JOIN lexicon x ON lower(t.token) = x.word
  GROUP BY t.msg_offset, t.sentence_index),
scores AS (
  SELECT p.msg_offset,
         CAST(coalesce(sum(CASE WHEN c.value = 1 THEN -1 ELSE c.value END), 0) AS INTEGER) AS sentiment,
         CAST(coalesce(sum(c.value - 2), 0) AS INTEGER) AS centered
  FROM posts p LEFT JOIN classes c ON p.msg_offset = c.msg_offset
  GROUP BY p.msg_offset),
concept_tags AS (
  SELECT DISTINCT concept, priority, tag FROM (SELECT concept, priority, unnest(hashtag_list) AS tag FROM concepts)
  WHERE tag IS NOT NULL),
concept_index AS (
  SELECT tag, concept FROM (
    SELECT tag, concept, row_number() OVER (PARTITION BY tag ORDER BY priority ASC NULLS LAST, concept ASC) AS rn
    FROM concept_tags) WHERE rn = 1),
normalized_index AS (
  SELECT tag, concept FROM (
    SELECT tag, concept, row_number() OVER (PARTITION BY tag ORDER BY priority ASC NULLS LAST, concept ASC) AS rn
    FROM (SELECT DISTINCT concept, priority, regexp_replace(lower(tag), '^#', '') AS tag FROM concept_tags))
  WHERE rn = 1),
assigned AS (
  SELECT t.*, t.hashtags[-1] AS last_tag, ci.concept
  FROM tagged t LEFT JOIN concept_index ci ON t.hashtags[-1] = ci.tag),
assigned_normalized AS (
  SELECT t.*, t.hashtags[-1] AS last_tag, ni.concept
  FROM tagged t LEFT JOIN normalized_index ni ON regexp_replace(lower(t.hashtags[-1]), '^#', '') = ni.tag),
assigned_any AS (
  SELECT DISTINCT t.msg_offset, t.id, c.concept
  FROM (SELECT msg_offset, id, unnest(hashtags) AS tag FROM tagged) t
  JOIN (SELECT DISTINCT concept, tag FROM concept_tags) c ON t.tag = c.tag)
"""
# The same steps over the decoded topic.
POST_STEPS_SQL = _TOPIC_POSTS_SQL + "," + SCORING_STEPS_SQL


def _windowed_totals_sql(source: str, time_column: str, seconds: int, extra_filter: str = "") -> str:
    return rf"""
WITH {POST_STEPS_SQL}
SELECT a.concept, to_timestamp(floor(epoch(a.{time_column}) / {seconds}) * {seconds}) AS window_start,
       to_timestamp(floor(epoch(a.{time_column}) / {seconds}) * {seconds} + {seconds}) AS window_end,
       CAST(sum(s.sentiment) AS BIGINT) AS sentiment
FROM {source} a JOIN scores s ON a.msg_offset = s.msg_offset
WHERE a.concept IS NOT NULL AND a.{time_column} IS NOT NULL {extra_filter}
GROUP BY 1, 2, 3
"""


CONCEPT_SENTIMENT_PER_MINUTE_SQL = _windowed_totals_sql("assigned", "event_time", 60)
CONCEPT_SENTIMENT_DAILY_SQL = _windowed_totals_sql("assigned", "event_time", 86400)
CONCEPT_SENTIMENT_BY_ARRIVAL_SQL = _windowed_totals_sql("assigned", "arrival_time", 60)
CONCEPT_SENTIMENT_NORMALIZED_SQL = _windowed_totals_sql("assigned_normalized", "event_time", 60)
CONCEPT_SENTIMENT_SLIDING_SQL = rf"""
WITH {POST_STEPS_SQL},
per_post AS (
  SELECT a.concept, floor(epoch(a.event_time) / 60) * 60 AS minute, s.sentiment
  FROM assigned a JOIN scores s ON a.msg_offset = s.msg_offset
  WHERE a.concept IS NOT NULL AND a.event_time IS NOT NULL),
fanned AS (SELECT concept, minute - 60 * unnest(range(10)) AS start, sentiment FROM per_post)
SELECT concept, to_timestamp(start) AS window_start, to_timestamp(start + 600) AS window_end,
       CAST(sum(sentiment) AS BIGINT) AS sentiment
FROM fanned GROUP BY concept, start
"""
CONCEPT_SENTIMENT_ANY_SQL = rf"""
WITH {POST_STEPS_SQL}
SELECT a.concept, to_timestamp(floor(epoch(p.event_time) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(p.event_time) / 60) * 60 + 60) AS window_end,
       CAST(sum(s.sentiment) AS BIGINT) AS sentiment
FROM assigned_any a JOIN posts p ON a.msg_offset = p.msg_offset JOIN scores s ON a.msg_offset = s.msg_offset
WHERE p.event_time IS NOT NULL
GROUP BY 1, 2, 3
"""

REQUIRE_HASHTAGS_SQL = rf"WITH {POST_STEPS_SQL} SELECT msg_offset, id, hashtags FROM tagged"
STRIP_NON_ASCII_SQL = (rf"WITH {POST_STEPS_SQL} SELECT msg_offset, id, "
                       r"regexp_replace(text, '[^\x00-\x7F]', '', 'g') AS clean_text FROM posts")
TOKENIZE_TEXT_SQL = (rf"WITH {POST_STEPS_SQL} SELECT msg_offset, id, "
                     r"string_split(regexp_replace(text, '[^\x00-\x7F]', '', 'g'), ' ') AS tokens FROM posts")
SCORE_POSTS_SQL = (rf"WITH {POST_STEPS_SQL} SELECT t.msg_offset, t.id, s.sentiment "
                   "FROM tagged t JOIN scores s ON t.msg_offset = s.msg_offset")
SCORE_POSTS_CENTERED_SQL = (rf"WITH {POST_STEPS_SQL} SELECT t.msg_offset, t.id, s.centered AS sentiment "
                            "FROM tagged t JOIN scores s ON t.msg_offset = s.msg_offset")
ANNOTATE_SENTENCES_SQL = rf"""
WITH {POST_STEPS_SQL}
SELECT s.msg_offset, s.id, CAST(s.sentence_index AS INTEGER) AS sentence_index, array_to_string(s.toks, ' ') AS words,
       CAST(c.value AS INTEGER) AS value,
       ['Verynegative', 'Negative', 'Neutral', 'Positive', 'Verypositive'][CAST(c.value AS BIGINT) + 1] AS label
FROM sentence_tokens s JOIN classes c ON s.msg_offset = c.msg_offset AND s.sentence_index = c.sentence_index
"""
CONCEPT_INDEX_SQL = rf"WITH {POST_STEPS_SQL} SELECT tag, concept FROM concept_index"
TRACK_TERMS_SQL = "SELECT concept, unnest(hashtag_list) AS term FROM concepts"
ASSIGN_CONCEPT_SQL = rf"WITH {POST_STEPS_SQL} SELECT msg_offset, id, last_tag, concept FROM assigned"
ASSIGN_CONCEPT_NORMALIZED_SQL = (rf"WITH {POST_STEPS_SQL} "
                                 "SELECT msg_offset, id, last_tag, concept FROM assigned_normalized")
ASSIGN_CONCEPT_ANY_SQL = rf"WITH {POST_STEPS_SQL} SELECT msg_offset, id, concept FROM assigned_any"
TO_CONCEPT_SCORES_SQL = rf"""
WITH {POST_STEPS_SQL}
SELECT a.msg_offset, a.concept, s.sentiment FROM assigned a JOIN scores s ON a.msg_offset = s.msg_offset
WHERE a.concept IS NOT NULL
"""
EXPLODE_HASHTAGS_SQL = rf"""
WITH {POST_STEPS_SQL}
SELECT DISTINCT CAST(id AS VARCHAR) AS tweet_id, hashtag
FROM (SELECT id, unnest(hashtags) AS hashtag FROM tagged) WHERE hashtag IS NOT NULL
"""
TOP_WORDS_PER_WINDOW_SQL = rf"""
WITH {POST_STEPS_SQL},
words AS (
  SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
         unnest(regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '[A-Za-z0-9'']+')) AS word
  FROM tagged WHERE event_time IS NOT NULL),
counts AS (SELECT window_start, word, count(*) AS count FROM words GROUP BY 1, 2)
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word ASC) AS rank FROM counts)
WHERE rank <= 10
"""
HASHTAG_COUNTS_PER_WINDOW_SQL = rf"""
WITH {POST_STEPS_SQL}
SELECT window_start, hashtag, count(DISTINCT id) AS posts FROM (
  SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, id, unnest(hashtags) AS hashtag
  FROM tagged WHERE event_time IS NOT NULL)
WHERE hashtag IS NOT NULL GROUP BY 1, 2
"""
AUTHOR_ACTIVITY_SQL = rf"""
WITH {POST_STEPS_SQL},
firsts AS (
  SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY id ORDER BY msg_offset) AS rn
                 FROM posts p WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT f.user_id, count(*) AS posts, count(*) FILTER (WHERE len(f.hashtags) > 0) AS tagged_posts,
       CAST(coalesce(sum(s.sentiment) FILTER (WHERE len(f.hashtags) > 0), 0) AS BIGINT) AS sentiment
FROM firsts f JOIN scores s ON f.msg_offset = s.msg_offset
GROUP BY f.user_id
"""
REDELIVERY_REPORT_SQL = rf"""
WITH {POST_STEPS_SQL}
SELECT id, count(*) AS deliveries, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT value) = 1 AS identical
FROM posts GROUP BY id HAVING count(*) >= 2
"""
GEO_CELL_SENTIMENT_SQL = rf"""
WITH {POST_STEPS_SQL}
SELECT CAST(floor(t.geo[1]) AS INTEGER) AS lat_cell, CAST(floor(t.geo[2]) AS INTEGER) AS lon_cell,
       count(*) AS posts, CAST(sum(s.sentiment) AS BIGINT) AS sentiment
FROM tagged t JOIN scores s ON t.msg_offset = s.msg_offset
WHERE len(t.geo) = 2 AND t.geo[1] IS NOT NULL AND t.geo[2] IS NOT NULL
GROUP BY 1, 2
"""
TO_SENTIMENT_ROWS_SQL = rf"""
WITH {POST_STEPS_SQL}
SELECT t.msg_offset, CAST(t.id AS VARCHAR) AS tweet_id, array_to_string(t.hashtags, ', ') AS hashtags,
       t.text AS tweet, CAST(to_json(t.geo) AS VARCHAR) AS geo, CAST(t.user_id AS VARCHAR) AS user_id,
       t."timestamp" AS tweet_time, t.screen_name, s.sentiment,
       TIMESTAMPTZ '{DEFAULT_AS_OF}+00' AS insertion_time
FROM tagged t JOIN scores s ON t.msg_offset = s.msg_offset
"""
