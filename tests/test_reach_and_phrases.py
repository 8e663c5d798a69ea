"""Reach from daily summaries, phrase mentions and the capacity grid, on rows made up for the tests."""

import datetime as dt
import os
import random
from tidemark.operators import phrases, reach
from tidemark.operators.telemetry import capacity_series
from tidemark.schemas import METRIC_SAMPLES
from tidemark.sources import stores

T0 = dt.datetime(2026, 5, 4)


def test_reach_counts_people_once_and_changes_only_its_own_days(spark, scratch_dir):
    def posts(rows):
        return reach.daily_reach(spark.createDataFrame([(c, u, T0 + dt.timedelta(days=d)) for c, u, d in rows], "concept string, user_id long, event_time timestamp"))

    # Author 1 posts on several days; one post has no author; day 9 is more than a week after day 0.
    stored = reach.store_daily_reach(posts([("a", 1, 0), ("a", 1, 2), ("a", 2, 2), ("a", 1, 9), ("b", None, 3), (None, 4, 1)]), scratch_dir)
    day = lambda n: (T0 + dt.timedelta(days=n)).date()
    assert sorted(map(tuple, reach.trailing_reach(stored).collect())) == [("a", day(0), 1, 1), ("a", day(2), 3, 2), ("a", day(9), 1, 1), ("b", day(3), 1, 0)]
    assert [tuple(r) for r in reach.reach_between(stored, day(0), day(9)).where("concept = 'a'").collect()] == [("a", 4, 2)]
    before = stores._current_folders(spark, scratch_dir)[1]
    stored = reach.store_daily_reach(posts([("a", 1, 2), ("a", 2, 2), ("a", 3, 2)]), scratch_dir)
    after = stores._current_folders(spark, scratch_dir)[1]
    assert sum(before[b] != after[b] for b in after) == 1
    assert [tuple(r) for r in reach.reach_between(stored, day(0), day(9)).where("concept = 'a'").collect()] == [("a", 5, 3)]


def test_phrase_mentions_equal_a_plain_scan(spark):
    rng = random.Random(9)
    vocabulary = ["solar", "roof", "it's", "Été", "x_1", "the", "a"]
    texts = [rng.choice([" ", ", ", "! "]).join(rng.choice(vocabulary) for _ in range(rng.randint(0, 12))) for _ in range(300)] + [None, ""]
    posts = spark.createDataFrame([(i % 250, i % 7 or None, t) for i, t in enumerate(texts)], "id long, user_id long, text string")
    openings = spark.createDataFrame([("Solar, ROOF! now",), ("the the",), ("a it's the",), ("one",), (None,), ("solar roof",)], "tweet string")
    tracked = phrases.opening_phrases(openings, "tweet")
    found = {r["phrase"]: (r["posts"], r["authors"]) for r in phrases.phrase_mentions(posts, tracked).collect()}
    assert set(found) == {"solar roof", "solar roof now", "the the", "a it's", "a it's the"}
    for phrase, counts in found.items():
        hits = [(i % 250, i % 7 or None) for i, t in enumerate(texts)
                if f" {phrase} " in " " + " ".join("".join(c if c.isalnum() or c in "_'" else " " for c in (t or "").lower()).split()) + " "]
        assert counts == (len({i for i, _ in hits}), len({u for _, u in hits if u}))


def test_many_phrases(spark):
    tracked = spark.range(300_000).selectExpr("concat('w', id, ' w', id + 1) AS phrase")
    posts = spark.createDataFrame([(1, 5, "w7 w8 w9"), (2, 5, "w8, w9"), (3, None, "w9 w8")], "id long, user_id long, text string")
    found = phrases.phrase_mentions(posts, tracked)
    assert sorted(map(tuple, found.where("posts > 0").collect())) == [("w7 w8", 1, 1), ("w8 w9", 2, 1)] and found.count() == 300_000


def test_capacity_carries_values_for_a_bounded_time(spark):
    def sample(node, minute, idle, free, total, group="g"):
        return (group, node, T0 + dt.timedelta(minutes=minute), None, None, None, idle, None, None, None, None, total, free, None, None)

    rows = [sample("a", 0, 90.0, 1024, 2048), sample("a", 0, 90.0, 1024, 2048), sample("a", 12, None, 512, 0), sample("b", 5, 50.0, 1024, 2048), sample("c", -15, 10.0, 0, 0),
            sample("z", -60, 1.0, 1, 1, "old")]
    series = capacity_series(spark.createDataFrame(rows, METRIC_SAMPLES), "2026-05-04 00:00:00", "2026-05-04 00:30:00")
    found = {(r["host_group"], r["tick"].minute): tuple(r)[2:] for r in series.collect()}
    assert found == {
        ("g", 0): (2, 50.0, 50.0, 1.0, 2.0), ("g", 5): (2, 30.0, 50.0, 2.0, 4.0), ("g", 10): (2, 30.0, 50.0, 2.0, 4.0),
        ("g", 15): (2, 50.0, (1 - 768 / 1024) * 100, 1.5, 2.0), ("g", 20): (2, 50.0, (1 - 768 / 1024) * 100, 1.5, 2.0),
        ("g", 25): (1, None, None, 0.5, 0.0), ("g", 30): (0, None, None, None, None),
    } | {("old", t): (0, None, None, None, None) for t in range(0, 35, 5)}
