import datetime as dt
import json
import os

import pytest

from tidemark.operators import aggregates as agg
from tidemark.operators import concepts as cc
from tidemark.operators import ingest
from tidemark.operators import tables as tb
from tidemark.operators.sentiment import Lexicon, score_posts
from tidemark.schemas import MESSAGE, METRIC_SAMPLES
from tidemark.plans import posts
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming import sentiment as ss
from tidemark.streaming.utilization import read_report, run_utilization_stream
from tidemark.operators.telemetry import utilization_rollup

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)
CONCEPTS = [("Solar", ["solar", "#panels"], 0), ("Heat", ["heat"], 1)]
WEIGHTS = [("love", 1), ("great", 1), ("bad", -1), ("awful", -1)]


def topic_value(i, text, tags, minute, twice=True):
    # A published post, made up for the test.
    post = {"id": 10 ** 18 + i, "geo": None, "text": text, "user_id": 7, "hashtags": tags,
            "timestamp": (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S"), "screen_name": "u"}
    inner = json.dumps(post)
    return json.dumps(inner) if twice else inner


def batch_rows(offsets):
    rows = []
    for i in offsets:
        tags = [["solar"], ["heat", "x"], ["x", "heat"], [], ["panels"]][i % 5]
        text = ["I love it. Great!", "bad day", "awful. bad. love", "nothing", None][i % 5]
        rows.append((i, T0 + dt.timedelta(seconds=i), topic_value(i, text, tags, i % 7, twice=i % 3 != 0)))
    rows.append((max(offsets) + 1000, T0, "{truncated"))  # a broken message, made up for the test
    return rows


@pytest.fixture()
def source(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "data")
    os.makedirs(folder)
    spark.createDataFrame(CONCEPTS, "concept string, hashtag_list array<string>, priority int") \
        .write.parquet(os.path.join(folder, "concepts.parquet"))
    spark.createDataFrame(WEIGHTS, "word string, weight int").write.parquet(os.path.join(folder, "lexicon.parquet"))
    return folder


def add_messages(spark, folder, rows, name="topic_messages"):
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_sentiment_stream_equals_batch_across_restart_and_replay(spark, source, scratch_dir):
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    concepts = spark.read.parquet(os.path.join(source, "concepts.parquet"))
    lexicon = spark.read.parquet(os.path.join(source, "lexicon.parquet"))
    stored = spark.createDataFrame([("0000001", "x", "old", None, "1", "t", "s", 9, T0)],
                                   "tweet_id string, hashtags string, tweet string, geo string, user_id string, "
                                   "tweet_time string, screen_name string, sentiment int, insertion_time timestamp")
    first, second = batch_rows(range(0, 20)), batch_rows(range(10, 40))
    add_messages(spark, source, first)
    ss.run_sentiment_stream(stream_table(spark, source, "topic_messages", 1), concepts, lexicon, out, checkpoint)
    add_messages(spark, source, second)
    ss.run_sentiment_stream(stream_table(spark, source, "topic_messages", 1), concepts, lexicon, out, checkpoint)

    all_messages = spark.createDataFrame(first + second, MESSAGE)
    tagged = ingest.require_hashtags(ingest.decoded_posts(all_messages))
    scored = score_posts(cc.assign_concept(tagged, concepts), Lexicon(lexicon))
    expected_totals = {(r.concept, r.window_start): r.sentiment for r in agg.concept_sentiment(scored).collect()}

    def stream_totals():
        return {(r.concept, r.window_start): r.sentiment
                for r in tb.summary_totals(ss.stream_summary(spark, out)).collect()}

    assert stream_totals() == expected_totals

    def detail_without_time():
        return sorted(tuple(r)[:-1] for r in ss.stream_detail(spark, out, stored).collect())

    new_rows = tb.to_sentiment_rows(scored, "2030-01-01 00:00:00")
    expected = sorted(tuple(r)[:-1] for r in tb.upsert_scored_posts(stored, new_rows).collect())
    before = detail_without_time()
    assert before == expected
    assert ("0000001", "x", "old", None, "1", "t", "s", 9) in before

    # Replaying a micro-batch overwrites its own folders and changes neither output.
    handler = ss.sentiment_batch_handler(concepts, Lexicon(lexicon), out)
    handler(spark.createDataFrame(first, MESSAGE), 0)
    assert stream_totals() == expected_totals
    assert detail_without_time() == before
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert {r.value for r in rejects} == {"{truncated"}
    pairs = sorted(map(tuple, ss.stream_hashtags(spark, out).collect()))
    assert pairs == sorted(map(tuple, tb.explode_hashtags(tagged).collect()))


def test_watermark_drops_posts_older_than_it(spark, source, scratch_dir):
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    concepts = spark.read.parquet(os.path.join(source, "concepts.parquet"))
    lexicon = spark.read.parquet(os.path.join(source, "lexicon.parquet"))
    # One file per restart from the checkpoint, so the batches come in this order; the
    # watermark and the running totals carry over through the checkpoint.
    for i, (text, minute) in enumerate([("love", 0), ("love", 120), ("love great", 0)]):
        add_messages(spark, source, [(i, T0, topic_value(i, text, ["solar"], minute))])
        ss.run_watermarked_stream(stream_table(spark, source, "topic_messages", 1), concepts, lexicon, out,
                                  checkpoint, watermark="10 minutes")
    got = {r.window_start: r.sentiment for r in ss.read_watermarked_totals(spark, out).collect()}
    assert got == {T0: 3, T0 + dt.timedelta(minutes=120): 3}


def test_utilization_stream_final_report_equals_batch(spark, source, scratch_dir):
    t = dt.datetime(2026, 5, 10, 11, 50)
    rows = [("g", "a", t, 1.0, 1.0, 0.0, 90.0, 0.0, 0.0, 0.0, 0.0, 4096, 2048, 0, 0),
            ("g", "b", t, 1.0, 1.0, 0.0, 70.0, 0.0, 0.0, 0.0, 0.0, 8192, 2048, 0, 0),
            ("g", "a", t - dt.timedelta(hours=2), 1.0, 1.0, 0.0, 10.0, 0.0, 0.0, 0.0, 0.0, 4096, 0, 0, 0)]
    folder = os.path.join(source, "metric_samples.parquet")
    spark.createDataFrame(rows[:2], METRIC_SAMPLES).coalesce(1).write.mode("append").parquet(folder)
    spark.createDataFrame(rows[2:], METRIC_SAMPLES).coalesce(1).write.mode("append").parquet(folder)
    out = os.path.join(scratch_dir, "util")
    as_of = "2026-05-10 12:00:00"
    run_utilization_stream(stream_table(spark, source, "metric_samples", 1), out, out + "_ckpt", as_of, 30)
    expected = utilization_rollup(spark.createDataFrame(rows, METRIC_SAMPLES), as_of, 30)
    assert sorted(tuple(r) for r in read_report(spark, out).collect()) == sorted(tuple(r) for r in expected.collect())


def test_arrival_lateness_counts_posts_past_the_watermark(spark):
    rows = [(T0, T0 + dt.timedelta(seconds=s)) for s in (0, 30, 599, 601, 3600)]
    df = spark.createDataFrame(rows, "event_time timestamp, arrival_time timestamp")
    row = agg.arrival_lateness(df, 600).first()
    assert (row.day, row.posts, row.late_posts, row.max_delay_s) == (T0.date(), 5, 2, 3600.0)
    assert row.p50_delay_s == 599.0 and row.p99_delay_s == 3600.0


def test_tumbling_windows_share_the_minute(spark):
    times = [T0, T0 + dt.timedelta(seconds=59.999), T0 + dt.timedelta(seconds=60)]
    df = spark.createDataFrame([(x,) for x in times], "t timestamp")
    starts = [r.window.start for r in agg.tumbling(df, "t", "60 seconds").orderBy("t").collect()]
    assert starts == [T0, T0, T0 + dt.timedelta(seconds=60)]


def test_compacted_detail_equals_resolved_detail(spark, source, scratch_dir):
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    concepts = spark.read.parquet(os.path.join(source, "concepts.parquet"))
    lexicon = spark.read.parquet(os.path.join(source, "lexicon.parquet"))
    add_messages(spark, source, batch_rows(range(0, 15)))
    ss.run_sentiment_stream(stream_table(spark, source, "topic_messages", 1), concepts, lexicon, out, checkpoint)
    compacted = ss.compact_stream_detail(spark, out, os.path.join(scratch_dir, "compacted"))
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, ss.stream_detail(spark, out).collect()))


def test_detail_before_any_batch_is_empty(spark, scratch_dir):
    detail = ss.stream_detail(spark, os.path.join(scratch_dir, "nothing"))
    assert detail.count() == 0 and detail.columns[0] == "tweet_id"


@pytest.mark.parametrize("extra_words", [0, 50_000])
def test_running_totals_with_a_large_lexicon(spark, data_root, scratch_dir, extra_words):
    data_dir = os.path.join(data_root, "sf0.001")
    words = spark.range(extra_words).selectExpr("concat('unused', id) AS word", "1 AS weight")
    lexicon = read_table(spark, data_dir, "lexicon").select("word", "weight").unionByName(words)
    ss.run_watermarked_stream(stream_table(spark, data_dir, "topic_messages"), read_table(spark, data_dir, "concepts"), lexicon,
                           f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", "10 days")
    got = ss.read_watermarked_totals(spark, f"{scratch_dir}/out")
    want = posts.concept_sentiment_per_minute(spark, data_dir).select(got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
