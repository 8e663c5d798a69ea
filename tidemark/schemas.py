"""Declared schemas of every table, message and record the library reads or writes."""

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A message as it arrives from a topic or feed: position, arrival time, raw text.
MESSAGE = _struct(("msg_offset", LongType()), ("arrival_time", TimestampType()), ("value", StringType()))

# The fields of a raw provider post that the ingest job reads.
RAW_POST = _struct(
    ("created_at", StringType()),
    ("id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("user", _struct(("id", LongType()), ("screen_name", StringType()))),
    ("geo", _struct(("coordinates", ArrayType(DoubleType())))),
    ("entities", _struct(("hashtags", ArrayType(_struct(("text", StringType())))))),
)

# A published post: the seven fields the sentiment job reads.
POST = _struct(
    ("id", LongType()),
    ("geo", ArrayType(DoubleType())),
    ("text", StringType()),
    ("user_id", LongType()),
    ("hashtags", ArrayType(StringType())),
    ("timestamp", StringType()),
    ("screen_name", StringType()),
)
POST_FIELDS = [f.name for f in POST.fields]

# Stored per-post sentiment rows, keyed by tweet_id.
SENTIMENT_DETAIL = _struct(
    ("tweet_id", StringType()), ("hashtags", StringType()), ("tweet", StringType()),
    ("geo", StringType()), ("user_id", StringType()), ("tweet_time", StringType()),
    ("screen_name", StringType()), ("sentiment", IntegerType()), ("insertion_time", TimestampType()),
)
DETAIL_COLUMNS = [f.name for f in SENTIMENT_DETAIL.fields]

# Stored partial sums of post scores per concept, 60-second window and micro-batch.
CONCEPT_SUMMARY = _struct(
    ("concept", StringType()), ("window_start", TimestampType()), ("batch_id", LongType()),
    ("sentiment", LongType()), ("insertion_time", TimestampType()),
)

# Host monitor files as listed under the log root.
METRIC_FILES = _struct(("path", StringType()), ("body", StringType()))

CPU_COLUMNS = ["us", "sy", "ni", "id", "wa", "hi", "si", "st"]
MEMORY_COLUMNS = ["tot", "free", "used", "buff"]
METRIC_VALUE_FIELDS = ([(c, DoubleType()) for c in CPU_COLUMNS] + [(c, LongType()) for c in MEMORY_COLUMNS])
METRIC_SAMPLES = _struct(("host_group", StringType()), ("node", StringType()), ("time", TimestampType()),
                         *METRIC_VALUE_FIELDS)
METRIC_COLUMNS = [f.name for f in METRIC_SAMPLES.fields]

CONCEPTS = _struct(("concept", StringType()), ("hashtag_list", ArrayType(StringType())),
                   ("priority", IntegerType()))
CONCEPT_UPDATES = _struct(("concept", StringType()), ("hashtag_list", ArrayType(StringType())),
                          ("priority", IntegerType()), ("updated_at", TimestampType()))
LEXICON = _struct(("word", StringType()), ("weight", IntegerType()))

# The archive of every encoded post with its arrival time.
ARCHIVE = _struct(("tweet", StringType()), ("insertion_time", TimestampType()))

# Utilization report rows.
UTILIZATION = _struct(
    ("level", StringType()), ("host_group", StringType()), ("node", StringType()),
    ("cpu_pct", DoubleType()), ("mem_pct", DoubleType()), ("free_mb", DoubleType()),
    ("total_mb", DoubleType()), ("heartbeat_s", DoubleType()),
)

TABLE_SCHEMAS = {
    "feed_messages": MESSAGE,
    "topic_messages": MESSAGE,
    "sentiment_detail": SENTIMENT_DETAIL,
    "concept_summary": CONCEPT_SUMMARY,
    "metric_files": METRIC_FILES,
    "metric_samples": METRIC_SAMPLES,
    "concepts": CONCEPTS,
    "concept_updates": CONCEPT_UPDATES,
    "lexicon": LEXICON,
}

