"""Tables with a commit log: killed writes, merges by key and what they rewrite."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators.tables import latest_rows
from tidemark.sources import stores
from tidemark.sources.stores import bucket_of, merge_by_key, read_snapshot, write_snapshot

SCHEMA = "key string, value long"


def newest(stored, changes):
    """The changed row of a key where there is one, else the stored one."""
    rows = stored.withColumn("new", F.lit(0)).unionByName(changes.withColumn("new", F.lit(1)))
    return latest_rows(rows, ["key"], ["new", "value"]).select("key", "value")


def content(df):
    return {r["key"]: r["value"] for r in df.collect()}


def data_files(table):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(os.path.join(table, "data", "*", "*", "*.parquet"))}


@pytest.fixture()
def rows(spark):
    return spark.range(500).select(F.col("id").cast("string").alias("key"), F.lit(0).cast("long").alias("value"))


def test_a_merge_rewrites_only_the_buckets_of_changed_keys(spark, rows, scratch_dir):
    merge_by_key(rows.limit(0), scratch_dir, "key", newest, start=rows, buckets=16)
    before, folders = data_files(scratch_dir), stores._current_folders(spark, scratch_dir)[1]
    changes = spark.createDataFrame([("7", 1), ("7", 3), ("new", 2)], SCHEMA)
    merged = merge_by_key(changes, scratch_dir, "key", newest, buckets=16)
    assert content(merged) == {str(i): 0 for i in range(500)} | {"7": 3, "new": 2}
    touched = {r[0] for r in changes.select(bucket_of("key", 16)).distinct().collect()}
    now = stores._current_folders(spark, scratch_dir)[1]
    assert {b for b in now if now[b] != folders[b]} == touched and 0 < len(touched) < 16
    after = data_files(scratch_dir)
    assert {p: after[p] for p in before} == before
    assert len(set(after) - set(before)) == len(touched)


def test_repeating_a_merge_changes_nothing(spark, rows, scratch_dir):
    changes = spark.createDataFrame([("1", 5), (None, 6)], SCHEMA)
    once = content(merge_by_key(changes, scratch_dir, "key", newest, start=rows, buckets=4))
    assert once == content(merge_by_key(changes, scratch_dir, "key", newest, buckets=4)) and once[None] == 6 and len(once) == 501


def test_buckets_can_be_emptied_and_filled_again(spark, scratch_dir):
    one = spark.createDataFrame([("a", 1)], SCHEMA)
    merge_by_key(one, scratch_dir, "key", newest, buckets=4)
    assert content(merge_by_key(one, scratch_dir, "key", lambda stored, changes: stored.join(changes, "key", "left_anti"), buckets=4)) == {}
    assert content(merge_by_key(one, scratch_dir, "key", newest, buckets=4)) == {"a": 1}


def test_a_snapshot_becomes_keyed_and_the_other_way_round(spark, rows, scratch_dir):
    write_snapshot(rows, scratch_dir)
    change = spark.createDataFrame([("3", 9)], SCHEMA)
    assert content(merge_by_key(change, scratch_dir, "key", newest, buckets=8))["3"] == 9
    assert read_snapshot(spark, scratch_dir).count() == 500
    write_snapshot(change, scratch_dir)
    assert content(read_snapshot(spark, scratch_dir)) == {"3": 9}


class Killed(Exception):
    pass


@pytest.mark.parametrize("step", ["data", "log"])
@pytest.mark.parametrize("keyed", [False, True])
def test_a_killed_write_leaves_the_old_table_and_the_next_one_succeeds(spark, rows, scratch_dir, monkeypatch, step, keyed):
    def write(df):
        return merge_by_key(df, scratch_dir, "key", newest, buckets=4) if keyed else write_snapshot(df, scratch_dir)

    write(rows)
    before, changes = content(read_snapshot(spark, scratch_dir)), spark.createDataFrame([("1", 5)], SCHEMA)
    with monkeypatch.context() as patched:
        if step == "log":
            def killed(*args):
                raise Killed
            patched.setattr(stores, "_commit", killed)
        else:
            # Rows that fail while they are written, after others were.
            changes = changes.unionByName(changes).withColumn("value", F.when(F.spark_partition_id() >= 0, F.raise_error(F.lit("killed"))).cast("long"))
        with pytest.raises(Exception):
            write(changes)
    assert content(read_snapshot(spark, scratch_dir)) == before
    changes = spark.createDataFrame([("1", 5)], SCHEMA)
    assert content(write(changes)) == (before | {"1": 5} if keyed else {"1": 5})


def test_half_written_folders_are_never_read(spark, rows, scratch_dir):
    write_snapshot(rows, scratch_dir)
    rows.limit(3).write.parquet(os.path.join(scratch_dir, "data", "left-by-a-killed-job"))
    rows.limit(1).write.parquet(os.path.join(scratch_dir, "log", "_temporary", "0"))
    assert read_snapshot(spark, scratch_dir).count() == 500
