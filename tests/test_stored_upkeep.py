"""Jobs that keep the stored tables up to date: repeated, killed and read back."""

import os

import pytest

from tests.compare import normalize_rows, spark_rows
from tidemark.operators import tables as tb
from tidemark.plans import stored
from tidemark.schemas import SENTIMENT_DETAIL
from tidemark.session import table_dir
from tidemark.sources.stores import read_snapshot


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return normalize_rows(spark_rows(df), df.columns, 6)


def test_dashboard_reads_what_it_wrote_and_so_does_ad_hoc_sql(spark, folder, scratch_dir):
    first = rows(stored.dashboard_refresh(spark, folder))
    assert first and rows(stored.dashboard_refresh(spark, folder)) == first
    detail = read_snapshot(spark, table_dir(spark, "dashboard-detail", folder))
    placeholders = " OR ".join(f"{c} = '{text}'" for c, text in tb.PLACEHOLDERS.items())
    assert detail.where(placeholders).isEmpty() and detail.count() == detail.select("tweet_id").distinct().count()
    total = stored.ad_hoc_table_sql(spark, folder, "SELECT count(*) AS n, count(DISTINCT s.tweet_id) AS posts FROM sentiment s JOIN hashtag USING (tweet_id)").first()
    assert total["n"] == sum(count * row[1] for row, count in first.items()) and total["posts"] <= detail.count()


def test_rescored_store_is_up_to_date(spark, folder, scratch_dir):
    changed = stored.rescore_stored_posts(spark, folder, scratch_dir)
    scores = {r["tweet_id"]: r["new_sentiment"] for r in changed.collect()}
    before = {r["tweet_id"]: r.asDict() for r in stored.latest_scored_posts(spark, folder).collect()}
    after = {r["tweet_id"]: r.asDict() for r in read_snapshot(spark, os.path.join(scratch_dir, "detail")).collect()}
    assert scores and set(after) == set(before)
    for tweet_id, row in after.items():
        expected = before[tweet_id] | ({"sentiment": scores[tweet_id], "insertion_time": row["insertion_time"]} if tweet_id in scores else {})
        assert row == expected
    assert stored.rescore_stored_posts(spark, folder, scratch_dir).isEmpty()


@pytest.mark.parametrize("killed", [False, True])
def test_recovered_posts_count_once(spark, folder, scratch_dir, monkeypatch, killed):
    if killed:
        def fail(*args, **kwargs):
            raise RuntimeError("killed")
        with monkeypatch.context() as patched:
            patched.setattr(stored, "merge_by_key", fail)
            with pytest.raises(RuntimeError, match="killed"):
                stored.recover_missed_posts(spark, folder, scratch_dir)
    report = stored.recover_missed_posts(spark, folder, scratch_dir).collect()
    totals = {(r["concept"], r["window_start"]): r["sentiment"] for r in tb.summary_totals(stored.read_recovered_summary(spark, folder, scratch_dir)).collect()}
    expected = {(r["concept"], r["window_start"]): r["sentiment"] for r in stored.summary_totals(spark, folder).collect()}
    assert report and all(expected.get((r["concept"], r["window_start"])) == r["stored"] for r in report)
    for r in report:
        expected[r["concept"], r["window_start"]] = (r["stored"] or 0) + r["added"]
        assert r["total"] == expected[r["concept"], r["window_start"]]
    assert totals == expected
    assert stored.recover_missed_posts(spark, folder, scratch_dir).isEmpty()
    again = {(r["concept"], r["window_start"]): r["sentiment"] for r in tb.summary_totals(stored.read_recovered_summary(spark, folder, scratch_dir)).collect()}
    assert again == totals


def test_stored_hashtags_of_odd_rows(spark):
    # Detail rows made up for this test.
    detail = spark.createDataFrame([("1", "a, b, a", None, None, "7", None, None, 2, None), ("2", "", None, None, None, None, None, 5, None),
                                    ("3", None, None, None, "7", None, None, 1, None), ("4", "a, , A", None, None, None, None, None, 3, None)], SENTIMENT_DETAIL)
    tags = tb.stored_hashtags(detail)
    assert sorted(map(tuple, tags.collect())) == [("1", "a"), ("1", "b"), ("4", "A"), ("4", "a")]
    assert sorted(map(tuple, tb.hashtag_report(tags, detail).collect())) == [("A", 1, 0, 3), ("a", 2, 1, 5), ("b", 1, 1, 2)]
