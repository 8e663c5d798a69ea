"""Physical-plan properties the queries must keep as data grows."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tests.plans import physical_plan
from tidemark.operators import aggregates as agg
from tidemark.operators import concepts as cc
from tidemark.operators import ingest
from tidemark.operators.sentiment import Lexicon, score_posts
from tidemark.plans import feed, posts, stored, telemetry
from tidemark.sources.tables import read_table

BATCH_QUERIES = [
    posts.concept_sentiment_per_minute, posts.concept_sentiment_any, posts.top_words_per_window,
    posts.hashtag_counts_per_window, posts.author_activity, posts.redelivery_report, posts.geo_cell_sentiment,
    posts.approx_top_hashtags, posts.annotate_sentences_query, feed.filter_tracked, feed.raw_feed_concept_sentiment,
    feed.ingest_reject_rates, stored.latest_scored_posts, stored.summary_totals, stored.drop_header_rows,
    telemetry.utilization_rollup, telemetry.latest_samples, telemetry.utilization_sliding, telemetry.read_metric_files,
]


def hash_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_row_at_a_time_python_and_no_pair_joins(spark, data_root, query):
    plan = physical_plan(query(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_flagship_is_one_aggregation_shuffle(spark, data_root):
    plan = physical_plan(posts.concept_sentiment_per_minute(spark, os.path.join(data_root, "sf0.001")))
    assert hash_shuffles(plan) == 1
    assert "BroadcastExchange" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_scoring_and_decoding_do_not_shuffle_by_key(spark, data_root):
    for query in (posts.score_posts_query, posts.decode_messages, feed.normalize_posts, posts.assign_concept):
        assert hash_shuffles(physical_plan(query(spark, os.path.join(data_root, "sf0.001")))) == 0


def test_retention_filter_reaches_the_scan(spark, data_root):
    plan = physical_plan(telemetry.utilization_rollup(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan


def test_totals_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    messages = read_table(spark, folder, "topic_messages")
    concepts = cc.ConceptIndex(read_table(spark, folder, "concepts"))
    lexicon = Lexicon(read_table(spark, folder, "lexicon"))

    def totals(df):
        scored = score_posts(cc.assign_concept(ingest.require_hashtags(ingest.decoded_posts(df)), concepts), lexicon)
        return sorted(map(tuple, agg.concept_sentiment(scored).collect()))

    assert totals(messages.repartition(1)) == totals(messages.repartition(7, "value")) == totals(messages)


def test_each_message_is_parsed_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for query in (posts.concept_sentiment_per_minute, feed.raw_feed_concept_sentiment, feed.normalize_posts,
                  feed.ingest_reject_rates, feed.parse_created_at):
        plan = physical_plan(query(spark, folder))
        assert plan.count("from_json(") == 1, query.__name__


def test_words_are_dealt_by_key_before_they_are_counted(spark):
    messages = spark.sql("SELECT * FROM VALUES (TIMESTAMP '2026-05-04 00:00:00', 'a  b'), (TIMESTAMP '2026-05-04 00:00:01', 'a') AS t(arrival_time, value)")
    partial = ", ".join(f"(TIMESTAMP '2026-05-04 00:00:00', '{word}', 1L)" for word in ("a", "a", "", "b"))
    batches = spark.sql(f"SELECT * FROM VALUES {partial} AS t(window_start, word, count)")
    for df in (agg.word_counts(messages), agg.add_up_words(batches, F.sum("count"))):
        plan = physical_plan(df)
        assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
        assert {r["word"]: r["count"] for r in df.collect()} == {"a": 2, "": 1, "b": 1}
