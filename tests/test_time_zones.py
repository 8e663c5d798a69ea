"""Results must not depend on the session time zone."""

import os

import pytest

from tidemark.plans import feed, posts, stored, telemetry

QUERIES = [posts.concept_sentiment_daily, posts.approx_distinct_authors_per_concept, posts.arrival_lateness,
           posts.to_sentiment_rows, feed.normalize_posts, telemetry.utilization_rollup, telemetry.heartbeat_age,
           telemetry.read_metric_files, telemetry.retain_recent, stored.concept_series]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_any_session_zone(spark, data_root, query):
    folder = os.path.join(data_root, "sf0.01")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = sorted(map(repr, query(spark, folder).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        elsewhere = sorted(map(repr, query(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # Collected timestamps are converted to local Python datetimes alike in both runs, so
    # equal instants compare equal.
    assert in_utc == elsewhere
