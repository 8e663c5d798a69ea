"""Upkeep of stored tables: history of the host monitor, totals after concept edits, repaired details."""

import os

from tests.compare import normalize_rows, spark_rows
from tidemark.operators import tables as tb
from tidemark.operators import telemetry as tm
from tidemark.plans import posts, stored, telemetry


def _rows(df, columns=None):
    return normalize_rows(spark_rows(df), columns or df.columns, 6)


def test_monitor_merges_each_file_once(spark, data_root, scratch_dir):
    data_dir, history = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "history")
    first = telemetry.host_monitor_cycle(spark, data_dir, history)
    expected = _rows(first)
    assert expected and _rows(telemetry.host_monitor_cycle(spark, data_dir, history)) == expected


def test_monitor_skips_merged_and_unreadable_files(spark):
    header = "us,sy,ni,id,wa,hi,si,st,tot,free,used,buff\n"
    files = spark.createDataFrame([("a/n/1000", header + "1,0,0,99,0,0,0,0,8,4,4,0"), ("a/n/2000", header + "1,0,0,98,0,0,0,0,8,4,4,0"),
                                   ("a/n/core.7", "x"), ("a/n/3000", None), ("a/n/99999999999999999999", header + "1")], "path string, body string")
    history = tm.parse_metric_files(files.where("path = 'a/n/1000'"), keep=("path",))
    merged = tm.merge_new_files(tm.merge_new_files(history, files), files)
    assert sorted((r.path, r.id) for r in merged.collect()) == [("a/n/1000", 99.0), ("a/n/2000", 98.0)]


def test_changed_windows_turn_old_totals_into_new_ones(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        changed = stored.concept_edit_backfill(spark, data_dir, scratch_dir)
    edited = stored.concept_upsert(spark, data_dir)
    scored = stored.trends.totals_before_and_after(posts.tagged_posts(spark, data_dir), edited, edited, posts.lexicon(spark, data_dir))
    assert changed.count() > 0
    assert scored.where("NOT old_sentiment <=> new_sentiment").isEmpty()
    assert (_rows(stored.read_concept_totals(spark, scratch_dir), ["concept", "window_start", "sentiment"])
            == _rows(scored.withColumnRenamed("new_sentiment", "sentiment"), ["concept", "window_start", "sentiment"]))


def test_repair_takes_values_from_the_last_delivery(spark):
    # Stored rows and posts made up for this test.
    detail = spark.createDataFrame([
        ("1", "TEST_HASHTAGS", "t", "TEST_GEO", "TEST_USERID", "TEST_TIMESTAMP", "TEST_SCREEN_NAME", 2, "2026-05-04"),
        ("1", "old", "t", None, "5", "x", "y", 1, "2026-05-03"), ("01", "TEST_HASHTAGS", "t", "[1.0]", "6", "x", "TEST_GEO", 0, "2026-05-04"),
        ("2", "kept", None, None, "TEST_USERID", None, "z", 0, "2026-05-04")],
        "tweet_id string, hashtags string, tweet string, geo string, user_id string, tweet_time string, screen_name string, "
        "sentiment int, at string").selectExpr("* except (at)", "cast(at as timestamp) AS insertion_time")
    delivered = spark.createDataFrame([(1, 1, ["a"], [9.0, 9.0], 7, "early", "n"), (2, 1, ["a", "b"], [1.5, -2.0], 8, "late", None), (3, 2, [], None, None, None, "q")],
                                      "msg_offset long, id long, hashtags array<string>, geo array<double>, user_id long, timestamp string, "
                                      "screen_name string").selectExpr("*", "'text' AS text")
    repaired = tb.repair_detail(detail, delivered)
    assert sorted(tuple(r)[:-1] for r in repaired.collect()) == [
        ("01", None, "t", "[1.0]", "6", "x", "TEST_GEO", 0), ("1", "a, b", "t", "[1.5,-2.0]", "8", "late", None, 2),
        ("2", "kept", None, None, None, None, "z", 0)]
    assert _rows(tb.repair_detail(repaired, delivered)) == _rows(repaired)


def test_a_second_set_of_edits_builds_on_the_first(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    first = stored.read_table(spark, data_dir, "concept_updates")
    # An edit made up for this test: the most frequent concept loses all its tags.
    second = first.unionByName(spark.sql("SELECT 'Solar Rollout' AS concept, CAST(NULL AS array<string>) AS hashtag_list, 1 AS priority, timestamp'2027-01-01' AS updated_at"))
    stored.concept_edit_backfill(spark, data_dir, scratch_dir, first)
    stored.concept_edit_backfill(spark, data_dir, scratch_dir, second)
    edited = stored.cc.upsert_concepts(posts.concepts(spark, data_dir), second)
    expected = stored.trends.totals_before_and_after(posts.tagged_posts(spark, data_dir), edited, edited, posts.lexicon(spark, data_dir))
    totals = stored.read_concept_totals(spark, scratch_dir)
    assert totals.where("concept = 'Solar Rollout'").isEmpty()
    assert _rows(totals, ["concept", "window_start", "sentiment"]) == _rows(expected.withColumnRenamed("new_sentiment", "sentiment"), ["concept", "window_start", "sentiment"])


def test_monitor_opens_no_file_twice(spark, data_root, scratch_dir, monkeypatch):
    data_dir, opened = os.path.join(data_root, "sf0.001"), []
    merge = tm.merge_new_files
    monkeypatch.setattr(tm, "merge_new_files", lambda samples, files: opened.append(files.count()) or merge(samples, files))
    for _ in range(2):
        telemetry.host_monitor_cycle(spark, data_dir, scratch_dir)
    assert opened[0] > 0 and opened[1] == 0
