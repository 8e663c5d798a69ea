"""Jobs that write a whole table: a repeated run leaves one set of output."""

import os

from tidemark.operators import ingest
from tidemark.plans import posts, stored
from tidemark.sources.stores import read_snapshot, write_snapshot


def test_repeated_runs_leave_one_set_of_output(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    for name, query in [("hashtags", posts.explode_hashtags), ("detail", stored.upsert_scored_posts)]:
        table = os.path.join(scratch_dir, name)
        first = query(spark, data_dir, out=table)
        n = first.count()
        assert query(spark, data_dir, out=table).count() == n == read_snapshot(spark, table).count() > 0
        assert first.count() == n


def test_rejects_are_written_once(spark, data_root, scratch_dir):
    data_dir, table = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "rejects")
    for _ in range(2):
        decoded = posts.decode_messages(spark, data_dir, rejects=table)
    rejected = {r.msg_offset for r in decoded.where("status = 'reject'").collect()}
    rows = read_snapshot(spark, table).collect()
    assert len(rows) == len(rejected) and {r.msg_offset for r in rows} == rejected and all(r.value for r in rows)


def test_an_empty_snapshot_replaces_a_full_one(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    assert read_snapshot(spark, table) is None
    write_snapshot(spark.range(3), table)
    write_snapshot(spark.range(0), table)
    assert read_snapshot(spark, table).count() == 0


def test_purge_needs_a_notice_with_an_integer_id(spark):
    # Notices and posts made up for this test.
    feed = spark.createDataFrame([(v,) for v in [
        '{"delete": {"status": {"id": 9007199254740993}}}', '{"delete": {"status": {"id": 9007199254740993}}}',
        '{"delete": {"status": {"id": "2"}}}', '{"delete": {"status": {"id": 3}}', '{"id": 4, "text": "delete"}',
        '{"delete": null}', '{"delete": {"status": {"id": 77}}}', None, ""]], "value string")
    archive = spark.createDataFrame([(1, 9007199254740993), (2, 9007199254740992), (3, 2), (4, 3), (5, 4), (6, None),
                                     (7, 9007199254740993)], "msg_offset long, id long")
    left = ingest.purge_deleted(archive, feed)
    assert sorted(r.msg_offset for r in left.collect()) == [2, 3, 4, 5, 6]
    assert left.columns == archive.columns
