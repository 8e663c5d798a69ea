"""Cut-off and overlong JSON is rejected everywhere; odd clocks and failing models harm nothing else."""

import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timefmt import epoch_millis_name
from tidemark.operators import aggregates, ingest
from tidemark.operators.model import annotate_with_model

# A made-up post; the language comes before the nested objects, where a cut is hardest to see.
POST = json.dumps({"created_at": "Mon May 04 00:06:37 +0000 2026", "id": 7, "lang": "en", "text": "hi", "user": {"id": 1, "screen_name": "a"},
                   "entities": {"hashtags": [{"text": "x"}]}})


@pytest.fixture(scope="module")
def feed(spark):
    texts = [POST, *(POST[:k] for k in range(len(POST))), POST + " tail", POST + POST, POST + "," + POST]
    return spark.createDataFrame(list(enumerate(texts)), "msg_offset long, value string").withColumn(
        "arrival_time", F.timestamp_seconds("msg_offset"))


@pytest.mark.parametrize("operator", [ingest.normalize_posts, ingest.parse_created_at, ingest.filter_language, ingest.ingest_feed])
def test_only_the_whole_post_is_kept(feed, operator):
    assert [r.msg_offset for r in operator(feed).collect()] == [0]


def test_cut_messages_are_decode_rejects(spark):
    inner = json.dumps({"id": 5, "text": "t", "hashtags": ["a"]})
    outer = json.dumps(inner)
    texts = [inner, outer, *(inner[:k] for k in range(1, len(inner))), *(outer[:k] for k in range(1, len(outer))), inner + "x"]
    decoded = ingest.decode_messages(spark.createDataFrame([(t,) for t in texts], "value string"))
    assert [r.status for r in decoded.collect()] == ["ok", "ok"] + ["reject"] * (len(texts) - 2)


def test_file_names_out_of_range_are_no_time(spark):
    names = spark.createDataFrame([("1778414400000000000",), ("1778414400000",)], "name string")
    assert [t is None for (t,) in names.select(epoch_millis_name(F.col("name"))).collect()] == [True, False]


def test_window_gaps_are_counted_in_seconds(spark):
    counts = spark.createDataFrame([(1_792_800_000, 1), (1_792_972_800, 2)], "s long, count long").select(
        F.timestamp_seconds("s").alias("window_start"), "count")
    filled = aggregates.fill_window_gaps(spark, counts, 15)
    assert filled.count() == 172_800 // 15 + 1
    assert filled.agg(F.sum("count")).first()[0] == 3


class PickyModel:
    """Fails on one made-up text and scores all others positive."""

    def classify(self, sentences):
        if any("poison" in s for s in sentences):
            raise ValueError("bad text")
        return [3] * len(sentences)


def test_one_bad_text_costs_no_other_post_its_score(spark):
    posts = spark.createDataFrame([(i, i, "poison" if i == 50 else "fine") for i in range(100)], "msg_offset long, id long, text string").coalesce(1)
    rows = annotate_with_model(posts, PickyModel).collect()
    assert [r.msg_offset for r in rows if r.score_failed] == [50]
    assert {r.sentiment for r in rows if not r.score_failed} == {3}
