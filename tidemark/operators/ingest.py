"""Ingest: filter raw feed messages, decode and normalize posts, encode them for publishing.

Every operator here is a narrow projection or filter: it runs inside the scan's stage with no
shuffle, and serves batch and streaming DataFrames alike.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.jsonx import (
    encode_twice, has_top_level_key, is_complete_json, is_json_object, parse_complete, parse_object, with_parsed,
)
from tidemark.functions.timefmt import created_at_instant, created_at_wall_clock, wall_clock_utc
from tidemark.schemas import POST, POST_FIELDS, RAW_POST

# Decode outcomes of a topic message.
STATUS_OK, STATUS_EMPTY, STATUS_REJECT = "ok", "empty", "reject"


def _is_empty(value: Column) -> Column:
    return value.isNull() | (F.length(value) == 0)


def drop_empty_messages(df: DataFrame, column: str = "value") -> DataFrame:
    """Drop messages whose payload is null or has no characters; white space is content."""
    return df.where(F.length(column) > 0)


def drop_delete_notices(df: DataFrame, mode: str = "substring", column: str = "value") -> DataFrame:
    """Drop delete notices.

    ``mode="substring"`` drops every payload containing the case-sensitive text ``delete``,
    so posts that say "deleted" go too, and null payloads are dropped. ``mode="key"`` drops
    only JSON objects with a top-level ``delete`` key and keeps everything else.
    """
    value = F.col(column)
    if mode == "substring":
        return df.where(~value.contains("delete"))
    if mode == "key":
        return df.where(~has_top_level_key(value, "delete"))
    raise ValueError(f"unknown mode {mode!r}")


def filter_language(df: DataFrame, langs: Iterable[str] = ("en",), column: str = "value") -> DataFrame:
    """Keep JSON objects whose top-level ``lang`` equals one of ``langs`` exactly."""
    lang = F.from_json(F.col(column), "lang string").getField("lang")
    return df.where(lang.isin(*list(langs)) & is_complete_json(F.col(column)))


def extract_hashtags(raw: Column) -> Column:
    """The text of each hashtag entity of a raw post, in order with repeats and without a
    ``#``; an empty list when the entities list is null or missing."""
    return F.coalesce(raw.getField("entities").getField("hashtags").getField("text"), F.array().cast("array<string>"))


def extract_geo(raw: Column) -> Column:
    """The coordinates of a raw post: null when ``geo`` is null, as given otherwise."""
    return raw.getField("geo").getField("coordinates")


def _raw_post_columns(raw: Column) -> list[Column]:
    created_at = raw.getField("created_at")
    return [
        raw.getField("id").alias("id"),
        raw.getField("user").getField("id").alias("user_id"),
        raw.getField("user").getField("screen_name").alias("screen_name"),
        raw.getField("text").alias("text"),
        extract_geo(raw).alias("geo"),
        extract_hashtags(raw).alias("hashtags"),
        created_at_wall_clock(created_at).alias("timestamp"),
        created_at_instant(created_at).alias("event_time"),
    ]


def normalize_posts(feed: DataFrame, column: str = "value") -> DataFrame:
    """Project raw provider posts to the seven post fields plus their true event time.

    Rows whose payload is not a JSON object with an integer ``id`` are left out; all
    languages are kept. ``timestamp`` is the printed wall clock with its offset discarded,
    ``event_time`` the instant with the offset applied.
    """
    raw = parse_complete(F.col(column), RAW_POST)
    keep = [c for c in feed.columns if c != column]
    return (with_parsed(feed.select(*keep, column), raw, "_raw")
            .where(F.col("_raw.id").isNotNull())
            .select(*keep, *_raw_post_columns(F.col("_raw"))))


def parse_created_at(feed: DataFrame, column: str = "value") -> DataFrame:
    """Creation time of each post: the text, its zone-less wall clock and its true instant."""
    raw = parse_complete(F.col(column), "id bigint, created_at string")
    return (with_parsed(feed.select("msg_offset", column), raw, "_raw")
            .where(F.col("_raw.id").isNotNull())
            .select("msg_offset", F.col("_raw.created_at").alias("created_at"))
            .select("msg_offset", "created_at",
                    created_at_wall_clock(F.col("created_at")).alias("timestamp"),
                    created_at_instant(F.col("created_at")).alias("event_time")))


def decode_messages(messages: DataFrame, column: str = "value") -> DataFrame:
    """Decode topic messages encoded once or twice into posts, one row per message.

    ``status`` is ``empty`` for null or empty payloads, ``ok`` when the decoded payload is an
    object with an integer ``id``, and ``reject`` otherwise; post columns are null unless
    ``ok``. Other input columns, the raw payload included, are kept for downstream use.
    """
    value = F.col(column)
    parsed = parse_object(value, POST)
    status = (F.when(_is_empty(value), F.lit(STATUS_EMPTY))
              .when(F.col("_post.id").isNotNull(), F.lit(STATUS_OK))
              .otherwise(F.lit(STATUS_REJECT)))
    return (with_parsed(messages, parsed, "_post")
            .withColumn("status", status)
            .select(*messages.columns, "status",
                    *[F.when(F.col("status") == STATUS_OK, F.col(f"_post.{f}")).alias(f) for f in POST_FIELDS]))


def decoded_posts(messages: DataFrame, column: str = "value") -> DataFrame:
    """The ``ok`` rows of decode_messages, with ``event_time`` read from the UTC wall clock."""
    return (decode_messages(messages, column).where(F.col("status") == STATUS_OK)
            .withColumn("event_time", wall_clock_utc(F.col("timestamp"))))


def rejected_messages(messages: DataFrame, column: str = "value") -> DataFrame:
    """Messages that are not empty yet do not decode to a post: offset, arrival and raw value."""
    decoded = decode_messages(messages, column)
    return decoded.where(F.col("status") == STATUS_REJECT).select(*messages.columns)


def require_hashtags(posts: DataFrame) -> DataFrame:
    """Keep posts with at least one hashtag; only these are scored."""
    return posts.where(F.size("hashtags") > 0)


def encode_messages(posts: DataFrame, alias: str = "published") -> DataFrame:
    """Add the published form of each post: a JSON object of the seven post fields, encoded
    again as a JSON string."""
    return posts.withColumn(alias, encode_twice([F.col(f) for f in POST_FIELDS]))


def sample_posts(posts: DataFrame, fraction: float = 0.1, key: str = "id") -> DataFrame:
    """Stable sample by post id: the first 8 hex digits of MD5 of the decimal id, read as an
    unsigned 32-bit number and divided by 2^32, must be below ``fraction``.

    Every delivery of an id is in or out together, and the choice does not depend on
    partitioning, engine or rerun.
    """
    bucket = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("double")
    return posts.where(bucket / F.lit(float(2 ** 32)) < F.lit(float(fraction)))


# Ingest classes of a raw feed message, tested in this order.
FEED_CLASSES = ["empty", "deleted", "foreign", "rejected", "kept"]


def classify_feed_messages(feed: DataFrame, langs: Iterable[str] = ("en",), column: str = "value",
                           keep_parsed: bool = False) -> DataFrame:
    """Tag each raw feed message with the first ingest class it falls in.

    empty: null or no characters; deleted: contains ``delete``; foreign: a JSON object whose
    ``lang`` is missing or not accepted (notices included); rejected: not a JSON object, or an
    accepted-language object without an integer ``id``; kept: everything else.

    Each message is parsed once. An accepted ``lang`` can only come from a JSON object, so the
    separate object test runs only for the other messages. With ``keep_parsed`` the parsed
    post is kept as ``_raw`` for normalize_parsed.
    """
    value = F.col(column)
    raw = F.col("_raw")
    accepted = F.coalesce(raw.getField("lang").isin(*list(langs)), F.lit(False))
    cls = (F.when(_is_empty(value), F.lit("empty"))
           .when(value.contains("delete"), F.lit("deleted"))
           .when(accepted & raw.getField("id").isNotNull(), F.lit("kept"))
           .when(accepted, F.lit("rejected"))
           .when(is_json_object(value), F.lit("foreign"))
           .otherwise(F.lit("rejected")))
    classified = with_parsed(feed, parse_complete(value, RAW_POST), "_raw").withColumn("ingest_class", cls)
    return classified if keep_parsed else classified.drop("_raw")


def normalize_parsed(df: DataFrame, column: str = "value") -> DataFrame:
    """normalize_posts for rows that already carry their parsed post as ``_raw``."""
    keep = [c for c in df.columns if c not in (column, "_raw", "ingest_class")]
    return df.select(*keep, *_raw_post_columns(F.col("_raw")))


def ingest_feed(feed: DataFrame, langs: Iterable[str] = ("en",), column: str = "value") -> DataFrame:
    """Kept feed messages as normalized, published posts.

    Drops null, empty and ``delete`` payloads and non-English objects, leaves out rejects, and
    adds ``published``. Redeliveries stay. Use classify_feed_messages for the rejects.
    """
    classified = classify_feed_messages(feed, langs, column, keep_parsed=True)
    return encode_messages(normalize_parsed(classified.where(F.col("ingest_class") == "kept"), column))


def route_feed(feed: DataFrame, langs: Iterable[str] = ("en",), column: str = "value") -> DataFrame:
    """Messages to publish from the raw feed, each for one ``topic``.

    Kept posts go to ``posts``, encoded twice; messages that ingest can't use go to ``rejects`` as they came.
    Every message is parsed once and keeps its offset and arrival time.
    """
    kept = F.col("ingest_class") == "kept"
    classified = classify_feed_messages(feed, langs, column, keep_parsed=True).where(kept | (F.col("ingest_class") == "rejected"))
    posts = encode_messages(classified.select(*feed.columns, "ingest_class", *_raw_post_columns(F.col("_raw"))))
    return posts.select(F.when(kept, "posts").otherwise("rejects").alias("topic"), "msg_offset", "arrival_time",
                        F.when(kept, F.col("published")).otherwise(F.col(column)).alias("value"))


def deleted_post_ids(feed: DataFrame, column: str = "value") -> DataFrame:
    """Distinct ``id`` of the posts that delete notices name: JSON objects with an integer
    ``delete.status.id``. A post that only says "delete" is no notice."""
    named = F.from_json(F.col(column), "delete struct<status: struct<id: bigint>>").getField("delete").getField("status").getField("id")
    return with_parsed(feed.select(column), named, "id").where(F.col("id").isNotNull() & is_complete_json(F.col(column))).select("id").distinct()


def purge_deleted(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """``archive`` without the posts, redeliveries included, that any delete notice of ``feed`` names."""
    return archive.join(deleted_post_ids(feed), "id", "left_anti").select(*archive.columns)


def feed_rejects(feed: DataFrame, langs: Iterable[str] = ("en",), column: str = "value") -> DataFrame:
    """Feed messages quarantined by ingest: not a JSON object, or English without an integer id."""
    return (classify_feed_messages(feed, langs, column)
            .where(F.col("ingest_class") == "rejected").drop("ingest_class"))
