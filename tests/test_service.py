"""The connected streams: posts published from the raw feed, read back, scored and totalled."""

import datetime as dt
import json
import os

import pytest
from tidemark.schemas import MESSAGE
from tidemark.streaming import service

T0 = dt.datetime(2026, 5, 4)


def raw_post(i, text, tag, minute, lang="en"):
    """A provider post made up for this test; its clock runs two hours ahead of UTC."""
    return json.dumps({"created_at": (T0 + dt.timedelta(minutes=minute)).strftime("%a %b %d %H:%M:%S +0200 %Y"), "id": i, "text": text, "lang": lang,
                       "user": {"id": 5, "screen_name": "u"}, "geo": None, "entities": {"hashtags": [{"text": tag}] if tag else []}})


# A made-up feed: three files, with a redelivery, a late post, a foreign one, a notice and broken text.
FILES = [
    [raw_post(1, "good", "solar", 0), raw_post(2, "bad. bad", "heat", 0), "{cut", None],
    [raw_post(1, "good", "solar", 0), raw_post(3, "good", "solar", 0, "de"), '{"delete": {"status": {"id": 1}}}', raw_post(4, "good", None, 1)],
    [raw_post(5, "good. good", "solar", 0), raw_post(6, "bad", "none", 2), '{"lang": "en", "text": "no id"}', ""],
]
# One sentence scores 3 if good and -1 if bad.
TOTALS = {("Solar", 0): 3 + 3 + 6, ("Heat", 0): -2}


@pytest.fixture()
def tables(spark):
    return (spark.createDataFrame([("Solar", ["solar"], 0), ("Heat", ["heat"], 1)], "concept string, hashtag_list array<string>, priority int"),
            spark.createDataFrame([("good", 1), ("bad", -1)], "word string, weight int"))


def add_file(spark, folder, number):
    rows = [(10 * number + i, T0 + dt.timedelta(hours=number), value) for i, value in enumerate(FILES[number])]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def read_feed(spark, folder):
    return spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(folder)


def forget_last_commit(out, stream):
    """Make a stream believe that it was killed before its last micro-batch was committed."""
    commits = os.path.join(out, "_checkpoints", stream, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def assert_whole_result(spark, out):
    totals = {(r.concept, (r.window_start - T0).seconds // 60): r.sentiment for r in service.read_totals(spark, out).collect()}
    assert totals == TOTALS
    archive = spark.read.parquet(f"{out}/archive").select("tweet", "insertion_time").collect()
    posts = service.published_messages(spark, out, stream=False).collect()
    assert sorted((r.tweet, r.insertion_time) for r in archive) == sorted((r.value, r.arrival_time) for r in posts)
    assert sorted(json.loads(json.loads(r.value))["id"] for r in posts) == [1, 1, 2, 4, 5, 6]
    rejects = service.published_messages(spark, out, "rejects", stream=False).collect()
    assert sorted((r.msg_offset, r.value) for r in rejects) == [(2, "{cut"), (22, '{"lang": "en", "text": "no id"}')]


def test_streams_resume_in_the_middle(spark, tables, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    add_file(spark, feed, 0)
    service.run_service(read_feed(spark, feed), *tables, out)
    # The publishing stream goes on alone; its readers catch up later.
    add_file(spark, feed, 1)
    service.start_ingest(read_feed(spark, feed), out).awaitTermination()
    add_file(spark, feed, 2)
    service.run_service(read_feed(spark, feed), *tables, out)
    assert_whole_result(spark, out)


@pytest.mark.parametrize("stream", ["ingest", "archive", "sentiment"])
def test_a_repeated_batch_changes_nothing(spark, tables, scratch_dir, stream):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    for number in range(3):
        add_file(spark, feed, number)
    service.run_service(read_feed(spark, feed), *tables, out)
    forget_last_commit(out, stream)
    service.run_service(read_feed(spark, feed), *tables, out)
    assert_whole_result(spark, out)


def test_streams_side_by_side(spark, tables, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    add_file(spark, feed, 0)
    queries = service.run_service(read_feed(spark, feed), *tables, out, trigger={"processingTime": "0 seconds"})
    try:
        for number in (1, 2):
            add_file(spark, feed, number)
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert_whole_result(spark, out)


def test_an_empty_feed_gives_no_totals(spark, tables, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    spark.createDataFrame([], MESSAGE).write.parquet(feed)
    service.run_service(read_feed(spark, feed), *tables, os.path.join(scratch_dir, "out"))
    assert service.read_totals(spark, os.path.join(scratch_dir, "out")).count() == 0
