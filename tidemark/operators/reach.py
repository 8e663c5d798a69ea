"""How many different people a concept reaches, from one small stored summary per concept and day.

A summary holds the number of posts and a HyperLogLog sketch of their authors. Sketches of several days
merge into one that counts each author once, so any range of days is answered without the posts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_date
from tidemark.operators.tables import replace_rows
from tidemark.sources.stores import merge_by_key

# Sketches of 2^14 registers err by 0.8% on average; numbers up to some hundreds are exact.
SKETCH_BITS = 14
DAY_BUCKETS = 32


def daily_reach(assigned: DataFrame, time_column: str = "event_time") -> DataFrame:
    """One summary per concept and UTC day of ``assigned(concept, user_id, <time>)``: posts and a sketch of known authors."""
    return (assigned.where(F.col("concept").isNotNull() & F.col(time_column).isNotNull())
            .groupBy("concept", utc_date(F.col(time_column)).alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("authors")))


def store_daily_reach(summaries: DataFrame, table: str) -> DataFrame:
    """Put the summaries of whole days into ``table`` in place of those days' old ones; files of other days stay."""
    return merge_by_key(summaries, table, "day", lambda stored, new: replace_rows(stored, new, "day"), buckets=DAY_BUCKETS)


def _together(groups: DataFrame, *key: str) -> DataFrame:
    return groups.groupBy(*key).agg(F.sum("posts").alias("posts"), F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"),
                                    *([F.max(F.col("day") == F.col("posted_on")).alias("posted")] if "posted_on" in groups.columns else []))


def reach_between(summaries: DataFrame, first: date | str, last: date | str) -> DataFrame:
    """Posts and different authors per concept from day ``first`` to day ``last``, both included."""
    return _together(summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), "concept")


def trailing_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For every concept and day with posts, posts and different authors of the ``days`` days that end with it."""
    spread = summaries.withColumnRenamed("day", "posted_on").withColumn("day", F.explode(F.sequence("posted_on", F.date_add("posted_on", days - 1))))
    return _together(spread, "concept", "day").where("posted").drop("posted")
