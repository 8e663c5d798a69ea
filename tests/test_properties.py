"""Laws the operators keep for any input."""

import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import ingest
from tidemark.plans import posts
from tidemark.schemas import MESSAGE

texts = st.one_of(st.none(), st.text(max_size=40))
ids = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)
post_values = st.fixed_dictionaries({
    "id": ids,
    "geo": st.one_of(st.none(), st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), max_size=3)),
    "text": texts,
    "user_id": st.one_of(st.none(), ids),
    "hashtags": st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=8)), max_size=4)),
    "timestamp": st.one_of(st.none(), st.just("2026-05-04T00:09:28")),
    "screen_name": texts,
})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(post_values, min_size=1, max_size=20), st.booleans())
def test_decoding_inverts_encoding(spark, batch, encode_twice):
    values = [json.dumps(json.dumps(p)) if encode_twice else json.dumps(p) for p in batch]
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], MESSAGE)
    decoded = ingest.decode_messages(df).orderBy("msg_offset").collect()
    assert all(r.status == "ok" for r in decoded)
    for row, post in zip(decoded, batch):
        for key, value in post.items():
            assert row[key] == value, key
    published = ingest.encode_messages(ingest.decoded_posts(df)).orderBy("msg_offset").collect()
    for row, post in zip(published, batch):
        assert json.loads(json.loads(row.published)) == post


def test_daily_totals_are_sums_of_minute_totals(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    minutes = posts.concept_sentiment_per_minute(spark, folder)
    by_day = (minutes.groupBy("concept", F.window("window_start", "1 day").getField("start").alias("window_start"))
              .agg(F.sum("sentiment").alias("sentiment")))
    daily = posts.concept_sentiment_daily(spark, folder).select("concept", "window_start", "sentiment")
    assert sorted(map(tuple, by_day.collect())) == sorted(map(tuple, daily.collect()))


def test_window_totals_add_up_to_scores_of_matched_posts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    total = posts.concept_sentiment_per_minute(spark, folder).agg(F.sum("sentiment")).first()[0]
    matched = (posts.concept_scores(spark, folder).where(F.col("event_time").isNotNull())
               .agg(F.sum("sentiment")).first()[0])
    assert total == matched
