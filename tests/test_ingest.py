import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ingest
from tidemark.schemas import MESSAGE

BIG_ID = 9007199254740993  # above 2**53: must survive without passing through a double

# A raw provider post, made up for the test.
RAW = {"id": BIG_ID, "text": "This is nice. #purchase", "lang": "en", "created_at": "Fri Aug 03 23:49:00 +0000 2018",
       "geo": None, "user": {"id": 7, "screen_name": "user7"}, "entities": {"hashtags": [{"text": "purchase"}]}}


def messages(spark, values):
    rows = [(i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE).withColumn("arrival_time", F.current_timestamp())


def raw(**changes):
    post = dict(RAW)
    post.update(changes)
    return json.dumps(post)


def test_normalize_post_fields(spark):
    row = ingest.normalize_posts(messages(spark, [raw()])).first()
    assert row.id == BIG_ID and row.user_id == 7 and row.screen_name == "user7"
    assert row.hashtags == ["purchase"] and row.geo is None
    assert row.timestamp == "2018-08-03T23:49:00"
    assert row.event_time.isoformat() == "2018-08-03T23:49:00"


def test_offset_is_dropped_from_wall_clock_but_applied_to_instant(spark):
    row = ingest.normalize_posts(messages(spark, [raw(created_at="Fri Aug 03 23:49:00 +0200 2018")])).first()
    assert row.timestamp == "2018-08-03T23:49:00"
    assert row.event_time.isoformat() == "2018-08-03T21:49:00"


def test_geo_hashtags_and_bad_created_at(spark):
    values = [raw(geo={"coordinates": [54.7, 25.3]}), raw(entities={"hashtags": None}), raw(entities={}),
              raw(created_at="not a date"), raw(created_at=None)]
    rows = ingest.normalize_posts(messages(spark, values)).orderBy("msg_offset").collect()
    assert rows[0].geo == [54.7, 25.3]
    assert rows[1].hashtags == [] and rows[2].hashtags == []
    assert rows[3].timestamp is None and rows[3].event_time is None and rows[4].timestamp is None


def test_delete_filter_modes(spark):
    # Notices and posts below are made up for the test.
    values = [raw(text="I deleted it"), json.dumps({"delete": {"status": {"id": 1}}}), None, "", raw(),
              raw(text="Delete me")]
    df = messages(spark, values)
    substring = {r.msg_offset for r in ingest.drop_delete_notices(df, "substring").collect()}
    by_key = {r.msg_offset for r in ingest.drop_delete_notices(df, "key").collect()}
    assert substring == {3, 4, 5}
    assert by_key == {0, 2, 3, 4, 5}


def test_language_filter_is_exact(spark):
    values = [raw(lang="en"), raw(lang="EN"), raw(lang="fr"), raw(lang=None), json.dumps({"id": 1}), "[1]", "{bad"]
    kept = [r.msg_offset for r in ingest.filter_language(messages(spark, values)).collect()]
    assert kept == [0]


def test_empty_messages(spark):
    kept = [r.msg_offset for r in ingest.drop_empty_messages(messages(spark, [None, "", " ", "x"])).collect()]
    assert kept == [2, 3]


def post(id_=BIG_ID, **changes):
    base = {"id": id_, "geo": [1.5, -2.0], "text": "café \U0001F600 \"quoted\"", "user_id": 2 ** 62,
            "hashtags": ["a", "B"], "timestamp": "2026-05-04T00:09:28", "screen_name": "s"}
    base.update(changes)
    return json.dumps(base)


def test_decode_once_or_twice_gives_the_same_post(spark):
    once = post()
    twice = json.dumps(once)
    rows = ingest.decode_messages(messages(spark, [once, twice])).orderBy("msg_offset").collect()
    cols = ["status", "id", "geo", "text", "user_id", "hashtags", "timestamp", "screen_name"]
    assert [rows[0][c] for c in cols] == [rows[1][c] for c in cols]
    assert rows[0].status == "ok" and rows[0].id == BIG_ID and rows[0].user_id == 2 ** 62
    assert rows[0].text == "café \U0001F600 \"quoted\""


# Broken and partial payloads below are made up for the test.
@pytest.mark.parametrize("value, status", [
    (None, "empty"), ("", "empty"), ("{bad", "reject"), ('"just text"', "reject"), ("[1, 2]", "reject"),
    ('{"id": null, "text": "x"}', "reject"), ('{"text": "x"}', "reject"), ('{"id": 1.5}', "reject"),
    ('{"id": "12"}', "reject"), ('{"id": 12}', "ok"), (" ", "reject"),
])
def test_decode_status(spark, value, status):
    row = ingest.decode_messages(messages(spark, [value])).first()
    assert row.status == status
    if status != "ok":
        assert row.id is None and row.text is None


def test_rejects_keep_offset_and_raw_value(spark):
    rows = ingest.rejected_messages(messages(spark, ["{bad", post(), ""])).collect()
    assert [(r.msg_offset, r.value) for r in rows] == [(0, "{bad")]


def test_encode_then_decode_twice_round_trips(spark):
    values = [post(), post(geo=None, hashtags=[], text=None, user_id=None), post(text="back\\slash\nline")]
    decoded = ingest.decode_messages(messages(spark, values)).where("status = 'ok'")
    published = ingest.encode_messages(decoded).collect()
    for row in published:
        inner = json.loads(json.loads(row.published))
        assert set(inner) == {"id", "geo", "text", "user_id", "hashtags", "timestamp", "screen_name"}
        for key in inner:
            assert inner[key] == row[key]


def test_sample_is_stable_across_partitionings(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("msg_offset"), (F.col("id") * 7919 + BIG_ID).alias("id"))
    a = {r.id for r in ingest.sample_posts(df, 0.1).collect()}
    b = {r.id for r in ingest.sample_posts(df.repartition(7), 0.1).collect()}
    assert a == b and 350 < len(a) < 650


def test_feed_classes_come_in_order(spark):
    # An error page, a notice and broken objects, made up for the test.
    values = [None, raw(text="deleted"), raw(lang="fr"), json.dumps({"lang": "en", "text": "no id"}), "<html>",
              raw(), json.dumps({"delete": {}})]
    classes = [r.ingest_class for r in ingest.classify_feed_messages(messages(spark, values)).orderBy("msg_offset")
               .collect()]
    assert classes == ["empty", "deleted", "foreign", "rejected", "rejected", "kept", "deleted"]


def test_double_encoded_with_leading_white_space(spark):
    row = ingest.decode_messages(messages(spark, ["\t\n " + json.dumps(post())])).first()
    assert row.status == "ok" and row.id == BIG_ID
