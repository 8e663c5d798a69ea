"""Queries whose results are approximate or streamed, checked against exact batch results."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidemark.plans import posts


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_top_hashtags_within_bounds(spark, folder):
    tagged = posts.tagged_posts(spark, folder).select(F.array_distinct("hashtags").alias("tags")).collect()
    exact = Counter(t for r in tagged for t in r.tags if t is not None)
    m = len(tagged)
    got = posts.approx_top_hashtags(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) == min(20, len(exact))
    for r in got:
        assert abs(r.posts - exact[r.hashtag]) <= 0.001 * m
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {t for t, c in exact.items() if c > twentieth + 0.002 * m}
    assert must <= {r.hashtag for r in got}


def test_approx_distinct_authors_within_five_percent(spark, folder):
    assigned = posts.assign_concept(spark, folder).where("concept IS NOT NULL")
    decoded = posts.topic_posts(spark, folder).select("msg_offset", "user_id", "event_time")
    rows = assigned.join(decoded, "msg_offset").where("event_time IS NOT NULL").collect()
    exact: dict = {}
    for r in rows:
        exact.setdefault((r.concept, r.event_time.date()), set())
        if r.user_id is not None:
            exact[(r.concept, r.event_time.date())].add(r.user_id)
    got = {(r.concept, r.day): r.authors for r in posts.approx_distinct_authors_per_concept(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, users in exact.items():
        assert abs(got[key] - len(users)) <= 0.05 * len(users)


def test_sentiment_stream_partial_sums_add_up_to_minute_totals(spark, folder, scratch_dir):
    from tidemark.operators.tables import summary_totals
    from tidemark.streaming import sentiment as ss
    from tidemark.sources.tables import read_table, stream_table
    out = os.path.join(scratch_dir, "stream")
    ss.run_sentiment_stream(stream_table(spark, folder, "topic_messages"), read_table(spark, folder, "concepts"),
                            read_table(spark, folder, "lexicon"), out, os.path.join(out, "_checkpoint"))
    streamed = summary_totals(ss.stream_summary(spark, out)).select("concept", "window_start", "sentiment")
    batch = posts.concept_sentiment_per_minute(spark, folder).select("concept", "window_start", "sentiment")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
