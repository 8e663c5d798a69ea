import datetime as dt

import pytest

from tidemark.operators import telemetry as tm
from tidemark.schemas import METRIC_SAMPLES

T0 = dt.datetime(2026, 5, 10, 12, 0, 0)
HEADER = "us,sy,ni,id,wa,hi,si,st,tot,free,used,buff"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def sample(group, node, seconds, idle, tot, free):
    return (group, node, at(seconds), 1.0, 1.0, 0.0, float(idle), 0.0, 0.0, 0.0, 0.0, tot, free, 0, 0)


@pytest.fixture(scope="module")
def samples(spark):
    rows = [sample("g", "a", 0, 90, 4096, 2048), sample("g", "b", 0, 70, 8192, 2048), sample("g", "a", 3, 80, 4096, 1024)]
    return spark.createDataFrame(rows, METRIC_SAMPLES)


def test_rollup_matches_worked_example(samples):
    rows = {(r.level, r.node): r for r in tm.utilization_rollup(samples, at(10), 30).collect()}
    g = rows[("group", None)]
    assert (g.cpu_pct, g.mem_pct, g.free_mb, g.total_mb, g.heartbeat_s) == (20.0, 68.75, 1.0, 4.0, 7.0)
    a, b = rows[("node", "a")], rows[("node", "b")]
    assert (a.cpu_pct, a.mem_pct, a.free_mb, a.total_mb, a.heartbeat_s) == (15.0, 62.5, 1.0, 4.0, 7.0)
    assert (b.cpu_pct, b.mem_pct, b.free_mb, b.total_mb, b.heartbeat_s) == (30.0, 75.0, 2.0, 8.0, 10.0)


def test_format_utilization(samples):
    rows = {r.node: r for r in tm.format_utilization(tm.utilization_rollup(samples, at(10), 30)).collect()}
    assert (rows[None].cpu_text, rows[None].mem_text, rows[None].memory_text, rows[None].heartbeat_text) == \
        ("20.00", "68.75", "1.0/4.0", "7.00")


def test_node_in_two_groups_shows_pooled_numbers(spark):
    rows = [sample("g", "hub", 0, 90, 100, 50), sample("h", "hub", 0, 70, 100, 50), sample("h", "x", 0, 10, 100, 0)]
    report = tm.utilization_rollup(spark.createDataFrame(rows, METRIC_SAMPLES), at(10), 30).collect()
    hub = [r for r in report if r.node == "hub"]
    assert sorted(r.host_group for r in hub) == ["g", "h"] and {r.cpu_pct for r in hub} == {20.0}
    assert {r.total_mb for r in hub} == {200 / 1024}


def test_retention_keeps_boundary_and_future(spark):
    rows = [sample("g", "a", -1800, 1, 1, 1), sample("g", "a", -1800.001, 1, 1, 1), sample("g", "a", 600, 1, 1, 1)]
    kept = tm.retain_recent(spark.createDataFrame(rows, METRIC_SAMPLES), at(0), 30).collect()
    assert sorted(r.time for r in kept) == [at(-1800), at(600)]


def test_latest_memory_skips_nodes_that_missed_the_poll(samples):
    row = tm.latest_memory(samples).first()
    assert (row.newest, row.free_mb, row.total_mb) == (at(3), 1.0, 4.0)


def test_latest_samples_keeps_ties(spark):
    rows = [sample("g", "a", 5, 1, 1, 1), sample("h", "a", 5, 2, 1, 1), sample("g", "a", 1, 3, 1, 1),
            sample("g", "a", 5, 1, 1, 1)]
    assert len(tm.latest_samples(spark.createDataFrame(rows, METRIC_SAMPLES)).collect()) == 3


def test_stale_nodes_and_heartbeat(spark):
    rows = [sample("g", "a", -900, 1, 1, 1), sample("g", "b", -901, 1, 1, 1), sample("g", "c", 60, 1, 1, 1)]
    df = spark.createDataFrame(rows, METRIC_SAMPLES)
    stale = [(r.node, r.age_s) for r in tm.stale_nodes(df, at(0), 15).collect()]
    assert stale == [("b", 901.0)]
    ages = {r.node: r.heartbeat_s for r in tm.heartbeat_age(df, at(0)).collect()}
    assert ages == {"a": 900.0, "b": 901.0, "c": -60.0}


def test_parse_metric_files(spark):
    # Monitor files, including failed polls and stray names, made up for the test.
    ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    files = [
        (f"g/a/{ms}", f"{HEADER}\n1,2,0,90,0,0,0,0,4096,2048,1,1"),
        (f"g/a/{ms + 1}", HEADER),
        (f"g/a/{ms + 2}", ""),
        (f"g/a/{ms}.tmp", f"{HEADER}\n1,2,0,90,0,0,0,0,4096,2048,1,1"),
        (f"g/a/core.{ms}", f"{HEADER}\n1,2,0,90,0,0,0,0,4096,2048,1,1"),
        (f"g/b/{ms + 3}", f"{HEADER}\n1,2,0,x,0,0,0,0"),
        ("h/a/e.csv", f"{HEADER},time\n1,2,0,50,0,0,0,0,10,5,1,1,2026-05-06 13:22:05.123\n\n"
                      "1,2,0,60,0,0,0,0,10,5,1,1,2026-05-06 13:22:08.000\r\n"),
    ]
    df = spark.createDataFrame(files, "path string, body string")
    rows = sorted(tm.parse_metric_files(df).collect(), key=lambda r: (r.host_group, r.node, r.time))
    assert [(r.host_group, r.node) for r in rows] == [("g", "a"), ("g", "b"), ("h", "a"), ("h", "a")]
    assert rows[0].time == T0 and rows[0].id == 90.0 and rows[0].tot == 4096
    assert rows[1].id is None and rows[1].tot is None
    assert rows[2].time == dt.datetime(2026, 5, 6, 13, 22, 5, 123000) and rows[3].id == 60.0
    times = {r.path: r.time for r in tm.sample_time_from_path(df).collect()}
    assert times[f"g/a/{ms}"] == T0 and times["h/a/e.csv"] is None and times[f"g/a/{ms}.tmp"] is None


def test_sliding_windows_hold_each_sample_six_times(spark):
    rows = [sample("g", "a", 0, 90, 100, 50)]
    out = tm.utilization_sliding(spark.createDataFrame(rows, METRIC_SAMPLES), 30, 5).collect()
    assert len(out) == 6 and all(r.window_start <= T0 < r.window_end and r.samples == 1 for r in out)


def test_membership(spark):
    rows = [sample("g", "b", 0, 1, 1, 1), sample("g", "a", 0, 1, 1, 1), sample("g", "a", 1, 1, 1, 1),
            sample("h", "a", 0, 1, 1, 1)]
    got = {r.host_group: (r.nodes, r.node_count) for r in tm.host_membership(spark.createDataFrame(rows, METRIC_SAMPLES)).collect()}
    assert got == {"g": (["a", "b"], 2), "h": (["a"], 1)}


def test_extract_metric_columns_from_captured_lines(spark):
    captured = ("%Cpu(s):  1.0 us,  0.5 sy,  0.0 ni, 98.3 id,  0.2 wa,  0.0 hi,  0.0 si,  0.0 st\n"
                "KiB Mem :  8009184 total,  5510410 free,  1323083 used,  1175691 buff/cache")
    df = spark.createDataFrame([(captured,), ("%Cpu(s):  1.0 us",)], "captured string")
    rows = tm.extract_metric_columns(df).collect()
    assert (rows[0].us, rows[0].id, rows[0].st, rows[0].tot, rows[0].buff) == (1.0, 98.3, 0.0, 8009184, 1175691)
    assert rows[1].us == 1.0 and rows[1].sy is None and rows[1].tot is None


def test_union_samples_by_name(spark):
    a = spark.createDataFrame([("g", "a", T0, 1.0)], "host_group string, node string, time timestamp, id double")
    b = spark.createDataFrame([(T0, "b", "g")], "time timestamp, node string, host_group string")
    rows = sorted(tm.union_samples(a, b, a).collect(), key=lambda r: (r.node, r.id or 0))
    assert [(r.node, r.id) for r in rows] == [("a", 1.0), ("a", 1.0), ("b", None)]


def test_compacted_line_with_bad_time_keeps_its_row(spark):
    df = spark.createDataFrame([("h/a/e.csv", f"{HEADER},time\n1,2,0,50,0,0,0,0,10,5,1,1,soon")], "path string, body string")
    rows = tm.parse_metric_files(df).collect()
    assert [(r.time, r.id) for r in rows] == [(None, 50.0)]


def test_with_sample_time_reads_millis_or_text(spark):
    df = spark.createDataFrame([("1778414400000",), ("2026-05-06 13:22:05.123",), ("core.1",), (None,)], "t string")
    got = [r.time for r in tm.with_sample_time(df, "t").collect()]
    assert got == [T0, dt.datetime(2026, 5, 6, 13, 22, 5, 123000), None, None]
