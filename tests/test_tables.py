import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators import tables as tb
from tidemark.schemas import CONCEPT_SUMMARY, DETAIL_COLUMNS, SENTIMENT_DETAIL
from tidemark.sources.stores import read_batches, replace_table, write_batch


def detail(spark, rows):
    return spark.createDataFrame(rows, SENTIMENT_DETAIL)


def t(hours: int) -> dt.datetime:
    return dt.datetime(2026, 5, 4) + dt.timedelta(hours=hours)


def test_latest_row_per_tweet_id_keeps_leading_zeros(spark):
    rows = [("0000001", "a", "old", None, "1", "x", "s", 0, t(0)),
            ("0000001", "b", "new", None, "1", "x", "s", 5, t(2)),
            ("1", "c", "other", None, "1", "x", "s", 7, t(1)),
            ("0000001", "b", "new", None, "1", "x", "s", 5, t(2))]
    got = {r.tweet_id: (r.tweet, r.sentiment) for r in tb.latest_scored_posts(detail(spark, rows)).collect()}
    assert got == {"0000001": ("new", 5), "1": ("other", 7)}


def as_set(df):
    return sorted(tuple(r) for r in df.select(*DETAIL_COLUMNS).collect())


def test_upsert_new_row_wins_and_replay_changes_nothing(spark):
    stored = detail(spark, [("5", "a", "stored", None, "1", "x", "s", 1, t(100)),
                            ("6", "a", "kept", None, "1", "x", "s", 2, t(0))])
    new = spark.createDataFrame(
        [(10, "5", "b", "first", None, "1", "y", "s", 3, t(1)), (11, "5", "b", "second", None, "1", "y", "s", 4, t(1))],
        "msg_offset long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SENTIMENT_DETAIL.fields))
    once = tb.upsert_scored_posts(stored, new)
    twice = tb.upsert_scored_posts(once, new)
    assert as_set(once) == as_set(twice)
    got = {r.tweet_id: r.tweet for r in once.collect()}
    assert got == {"5": "second", "6": "kept"}


def test_partial_sums_add_up_and_replays_count_once(spark):
    w = dt.datetime(2026, 5, 4, 0, 1)
    rows = [("C", w, 1, 3, t(1)), ("C", w, 2, -1, t(2)), ("C", w, 2, -1, t(3)), ("D", w, 1, 5, t(1))]
    summary = spark.createDataFrame(rows, CONCEPT_SUMMARY)
    got = {r.concept: (r.sentiment, r.batches) for r in tb.summary_totals(summary).collect()}
    assert got == {"C": (2, 2), "D": (5, 1)}


def test_concept_series_in_time_order(spark):
    rows = [("C", dt.datetime(2026, 5, 5, h), 1, h, t(1)) for h in (5, 1, 3)] + [("C", dt.datetime(2026, 5, 6), 1, 9, t(1))]
    totals = tb.summary_totals(spark.createDataFrame(rows, CONCEPT_SUMMARY))
    series = tb.concept_series(totals, "C", "2026-05-05 00:00:00", "2026-05-06 00:00:00").collect()
    assert [r.sentiment for r in series] == [1, 3, 5]


def test_drop_header_rows_removes_all_copies_of_first_row(spark):
    rows = [("2", "h", "t", None, "u", "x", "s", 1, t(0)), (None, "h", "t", None, "u", "x", "s", 1, t(0)),
            (None, "h", "t", None, "u", "x", "s", 1, t(0)), ("1", None, "t", None, "u", "x", "s", 1, t(0))]
    kept = tb.drop_header_rows(detail(spark, rows)).collect()
    assert sorted(r.tweet_id for r in kept) == ["1", "2"]


def test_explode_hashtags_is_distinct(spark):
    posts = spark.createDataFrame([(1, ["a", "a", None, "B"]), (1, ["a"]), (2, ["b"])], "id long, hashtags array<string>")
    assert sorted(tuple(r) for r in tb.explode_hashtags(posts).collect()) == [("1", "B"), ("1", "a"), ("2", "b")]


def test_to_sentiment_rows_by_name(spark):
    scored = spark.createDataFrame([(1, 2 ** 60, [1.5, -2.0], None, 3, ["x", "y"], "2026-05-04T00:00:00", "s", 4)],
                                   "msg_offset long, id long, geo array<double>, text string, user_id long, "
                                   "hashtags array<string>, timestamp string, screen_name string, sentiment int")
    row = tb.to_sentiment_rows(scored, "2026-05-11 00:00:00").first()
    assert row.tweet_id == str(2 ** 60) and row.hashtags == "x, y" and row.tweet is None
    assert row.geo == "[1.5,-2.0]" and row.user_id == "3" and row.sentiment == 4
    assert row.insertion_time == dt.datetime(2026, 5, 11)


def test_batch_folders_replace_their_own_output(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    df1 = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch(df1, table, 0)
    write_batch(df1, table, 1)
    write_batch(spark.createDataFrame([(3,)], "x int"), table, 1)
    rows = sorted((r.batch_id, r.x) for r in read_batches(spark, table).collect())
    assert rows == [(0, 1), (0, 2), (1, 3)]
    assert read_batches(spark, os.path.join(scratch_dir, "missing")) is None
    back = replace_table(df1.withColumn("y", F.lit("a")), os.path.join(scratch_dir, "r"))
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, "a")]


def test_typed_rows_validation(spark):
    rows = spark.createDataFrame([(1, "1", "t", 3), (2, None, "t", 3), (3, "3", None, 3)],
                                 "msg_offset long, tweet_id string, tweet string, sentiment int")
    for c in ["hashtags", "geo", "user_id", "tweet_time", "screen_name"]:
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    rows = rows.withColumn("insertion_time", F.current_timestamp())
    got = {r.msg_offset: r.valid for r in tb.typed_detail_rows(rows).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_append_valid_rows_skips_empty_sides(spark, scratch_dir):
    from tidemark.sources.stores import append_valid_rows
    rows = spark.createDataFrame([(1, True), (2, True)], "x int, valid boolean")
    table, rejects = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "r")
    assert append_valid_rows(rows, table, rejects) == 2
    assert append_valid_rows(rows, table, rejects) == 2
    assert sorted(r.x for r in spark.read.parquet(table).collect()) == [1, 1, 2, 2]
    assert not os.path.exists(rejects)
    assert append_valid_rows(spark.createDataFrame([(3, False)], "x int, valid boolean"), table, rejects) == 0
    assert [r.x for r in spark.read.parquet(rejects).collect()] == [3]


def test_registered_tables_answer_sql(spark, data_root):
    from tidemark.plans.stored import ad_hoc_table_sql, register_tables
    folder = os.path.join(data_root, "sf0.001")
    assert register_tables(spark, folder) == ["sentiment", "hashtag", "summary", "tweets", "concepts"]
    top = spark.sql("SELECT concept, sum(sentiment) AS s FROM summary GROUP BY concept ORDER BY s DESC LIMIT 1")
    assert top.count() == 1
    counts = {r.table_name: r.row_count for r in ad_hoc_table_sql(spark, folder).collect()}
    assert set(counts) == {"sentiment", "hashtag", "summary", "tweets", "concepts"} and counts["concepts"] == 17
