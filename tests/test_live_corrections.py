"""Streams that correct what they said before: deleted posts and silent hosts."""

import datetime as dt
import json
import os
import random

import pytest

from tidemark.streaming import alarms, deletions
from tidemark.schemas import MESSAGE

T0 = dt.datetime(2026, 5, 4)


def post(i, minute=0):
    """A provider post made up for this test; it scores 3."""
    return json.dumps({"created_at": (T0 + dt.timedelta(minutes=minute)).strftime("%a %b %d %H:%M:%S +0000 %Y"), "id": i, "text": "good", "lang": "en",
                       "user": {"id": 5, "screen_name": "u"}, "geo": None, "entities": {"hashtags": [{"text": "solar"}]}})


def notice(i):
    return json.dumps({"delete": {"status": {"id": i, "user_id": 5}}})


def forget_last_commit(checkpoint):
    """Make a stream believe that it was killed before its last micro-batch was committed."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.mark.parametrize("replayed", [False, True])
def test_deleted_posts_leave_the_totals(spark, scratch_dir, replayed):
    feed, out, checkpoint = (os.path.join(scratch_dir, n) for n in ("feed", "out", "checkpoint"))
    concepts = spark.createDataFrame([("Solar", ["solar"], 0)], "concept string, hashtag_list array<string>, priority int")
    lexicon = spark.createDataFrame([("good", 1)], "word string, weight int")
    # Post 1 is counted before its notice, 2 comes with it, 3 after it; 4 stays; minute 1 ends without a post.
    files = [[post(1), post(4), post(5, 1), notice(3)], [notice(1), notice(1), post(2), notice(2), post(3), None], [post(1), post(4), notice(5), notice(99), notice(3)]]
    expected = [{0: 6, 1: 3}, {0: 3, 1: 3}, {0: 6}]
    for number, values in enumerate(files):
        rows = [(10 * number + i, T0, value) for i, value in enumerate(values)]
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(feed)
        for _ in range(2 if replayed else 1):
            deletions.run_deletion_aware_stream(spark.readStream.schema(MESSAGE).parquet(feed), concepts, lexicon, out, checkpoint)
            found = {(r.window_start - T0).seconds // 60: r.sentiment for r in deletions.read_remaining_totals(spark, out).collect()}
            assert found == expected[number]
            if replayed:
                forget_last_commit(checkpoint)


SAMPLES = "node string, time timestamp, host_group string"


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


def add_samples(spark, folder, times):
    spark.createDataFrame([(node, at(m), "g") for node, m in times], SAMPLES).coalesce(1).write.mode("append").parquet(folder)


def test_each_silence_has_one_alarm_and_one_all_clear(spark, scratch_dir):
    folder, out, checkpoint = (os.path.join(scratch_dir, n) for n in ("samples", "out", "checkpoint"))
    # Made-up samples, per batch: a falls silent; it comes back; late samples shorten one silence and disprove another.
    batches = [[("a", 0), ("b", 0), ("b", 15), ("b", 30)], [("a", 40), ("b", 41)], [("c", 41), ("b", 80)], [("a", 30), ("b", 50), ("b", 65)]]
    notices = [
        [("a", 0, None, "alarm")],
        [("a", 0, 40, "all-clear")],
        [("a", 40, None, "alarm"), ("b", 41, None, "alarm"), ("b", 41, 80, "all-clear"), ("c", 41, None, "alarm")],
        [("a", 0, 30, "corrected"), ("b", 41, None, "withdrawn")],
    ]
    for number, times in enumerate(batches):
        add_samples(spark, folder, times)
        # The second run repeats the batch.
        for _ in range(1 + number % 2):
            alarms.run_alarm_stream(spark.readStream.schema(SAMPLES).parquet(folder), out, checkpoint)
            sent = spark.read.schema(alarms.NOTICES).parquet(f"{out}/notices").where(f"batch_id = {number}").collect()
            minutes = lambda t: None if t is None else int((t - T0).total_seconds() // 60)
            assert sorted(((r.node, minutes(r.last_seen), minutes(r.back_at), r.notice) for r in sent), key=str) == sorted(notices[number], key=str)
            forget_last_commit(checkpoint)


def test_silences_do_not_depend_on_the_order_of_arrival(spark, scratch_dir):
    rng = random.Random(3)
    times = [(node, rng.randint(0, 600)) for node in "abc" for _ in range(30)]
    expected = []
    for node in "abc":
        own = sorted({m for n, m in times if n == node})
        clock = max(m for _, m in times)
        expected += [(node, at(m), at(m + 15), at(n) if n is not None else None) for m, n in zip(own, own[1:] + [None]) if (clock if n is None else n) > m + 15]
    out = os.path.join(scratch_dir, "out")
    for start in range(0, 90, 30):
        add_samples(spark, os.path.join(scratch_dir, "samples"), rng.sample(times, 90)[:30] if start < 60 else times)
        alarms.run_alarm_stream(spark.readStream.schema(SAMPLES).parquet(os.path.join(scratch_dir, "samples")), out, os.path.join(scratch_dir, "checkpoint"))
    assert sorted(map(str, map(tuple, alarms.read_silences(spark, out).collect()))) == sorted(map(str, expected))
