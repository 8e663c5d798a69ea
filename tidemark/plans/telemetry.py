"""Queries over host telemetry: sample files, parsed samples and the utilization report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import telemetry as tm
from tidemark.session import new_run_dir, table_dir
from tidemark.sources.metrics import export_metrics, read_exported_metrics, write_compacted_samples
from tidemark.sources.stores import read_batches, read_snapshot, table_version, write_batch, write_snapshot
from tidemark.sources.tables import read_table

# Report clock and retention used by the telemetry queries.
DEFAULT_AS_OF = "2026-05-10 12:00:00"
RETENTION_MINUTES = 30
# Range of the charted capacity series.
SERIES_START, SERIES_END = "2026-05-04 00:00:00", "2026-05-11 00:00:00"
STALE_MINUTES = 15


def metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed host samples of the data folder."""
    return read_table(spark, data_dir, "metric_samples")


def metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor files of the data folder, spread over all cores when they are few splits."""
    return read_table(spark, data_dir, "metric_files", spread=True)


def read_metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed samples parsed from the listed monitor files."""
    return tm.parse_metric_files(metric_files(spark, data_dir))


def sample_time_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample time of each monitor file, from its epoch-millisecond name."""
    return tm.sample_time_from_path(metric_files(spark, data_dir).select("path"))


def retain_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host samples of the 30 minutes before the report clock, and later ones."""
    return tm.retain_recent(metric_samples(spark, data_dir), DEFAULT_AS_OF, RETENTION_MINUTES)


def select_hosts(spark: SparkSession, data_dir: str, group: str | None = "compute", node: str | None = None) -> DataFrame:
    """Host samples of one group and/or node."""
    return tm.select_hosts(metric_samples(spark, data_dir), group, node)


def latest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample taken at its node's newest time, ties included."""
    return tm.latest_samples(metric_samples(spark, data_dir), by="node")


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU usage per host group: 100 minus the mean idle percentage."""
    return tm.cpu_usage(metric_samples(spark, data_dir))


def memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory usage per host group: one minus mean free over mean total, in percent."""
    return tm.memory_usage(metric_samples(spark, data_dir))


def latest_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and total memory per host group at its newest poll, in MiB."""
    return tm.latest_memory(metric_samples(spark, data_dir))


def heartbeat_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each node's newest sample to the report clock."""
    return tm.heartbeat_age(metric_samples(spark, data_dir), DEFAULT_AS_OF)


def host_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host group's distinct nodes and their number."""
    return tm.host_membership(metric_samples(spark, data_dir))


def utilization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group and node utilization report over the last 30 minutes."""
    return tm.utilization_rollup(metric_samples(spark, data_dir), DEFAULT_AS_OF, RETENTION_MINUTES)


def format_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The utilization report as display text."""
    return tm.format_utilization(utilization_rollup(spark, data_dir))


def stale_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and node pairs that have not reported for more than 15 minutes."""
    return tm.stale_nodes(metric_samples(spark, data_dir), DEFAULT_AS_OF, STALE_MINUTES)


def utilization_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU and memory usage per group over 30-minute windows sliding every 5 minutes."""
    return tm.utilization_sliding(metric_samples(spark, data_dir), 30, 5)


def host_capacity_series(spark: SparkSession, data_dir: str, start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Load and memory per host group every five minutes; a node that missed a poll counts with values of up to 15 minutes before."""
    return tm.capacity_series(metric_samples(spark, data_dir), start, end)


def compacted_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed samples of the last 30 minutes before the report clock."""
    return tm.metric_frame(tm.retain_recent(read_metric_files(spark, data_dir), DEFAULT_AS_OF, RETENTION_MINUTES))


def metric_file_compaction(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the retained samples partitioned by group and node to a new folder; return them
    as read back."""
    out = out or new_run_dir(spark, "metric-compaction")
    return write_compacted_samples(compacted_samples(spark, data_dir), out)


def metric_snapshot_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Overwrite a CSV snapshot of the retained samples; return it as read back."""
    out = out or new_run_dir(spark, "metric-snapshot")
    export_metrics(compacted_samples(spark, data_dir), out)
    return read_exported_metrics(spark, out)


def host_monitor_cycle(spark: SparkSession, data_dir: str, history: str | None = None,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One pass of the host monitor: add newly polled files to the stored samples, expire old
    ones, keep the rest for the next pass, and report utilization.

    Under ``history`` are the tables ``samples``, which starts from the parsed samples of the data
    folder, and ``files``, the paths merged so far. A file in it is not opened again, even when all its samples have expired.
    """
    history = history or table_dir(spark, "monitor-history", data_dir)
    samples_table, files_table = os.path.join(history, "samples"), os.path.join(history, "files")
    samples = read_snapshot(spark, samples_table)
    if samples is None:
        samples = tm.metric_frame(metric_samples(spark, data_dir)).withColumn("path", F.lit(None).cast("string"))
    merged = read_batches(spark, files_table)
    polled = metric_files(spark, data_dir)
    new_files = polled if merged is None else polled.join(merged.select("path"), "path", "left_anti")
    kept = write_snapshot(tm.retain_recent(tm.merge_new_files(samples, new_files), as_of, RETENTION_MINUTES), samples_table)
    # Should the job be killed before this, the next pass still knows the files of all samples that are kept.
    write_batch(new_files.select("path"), files_table, table_version(spark, samples_table))
    return tm.utilization_rollup(kept, as_of, RETENTION_MINUTES)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables, for tests.
# ---------------------------------------------------------------------------------------

_AS_OF_SQL = f"TIMESTAMPTZ '{DEFAULT_AS_OF}+00'"
_SINCE_SQL = f"({_AS_OF_SQL} - INTERVAL {RETENTION_MINUTES} MINUTE)"
_SAMPLE_COLUMNS_SQL = "host_group, node, time, us, sy, ni, id, wa, hi, si, st, tot, free, used, buff"

SAMPLE_TIME_FROM_PATH_SQL = r"""
SELECT path, CASE WHEN regexp_full_match(string_split(path, '/')[-1], '[0-9]+')
                  THEN make_timestamptz(TRY_CAST(string_split(path, '/')[-1] AS BIGINT) * 1000) END AS time
FROM metric_files
"""
READ_METRIC_FILES_SQL = r"""
WITH files AS (
  SELECT string_split(path, '/') AS seg, regexp_split_to_array(body, '\r?\n') AS lines FROM metric_files),
named AS (
  SELECT seg[1] AS host_group, seg[2] AS node, seg[-1] AS name, string_split(lines[1], ',') AS header, lines,
         CASE WHEN regexp_full_match(seg[-1], '[0-9]+') THEN make_timestamptz(TRY_CAST(seg[-1] AS BIGINT) * 1000) END
           AS file_time
  FROM files),
line_rows AS (
  SELECT host_group, node, name, header, file_time, unnest(lines) AS line, unnest(range(len(lines))) AS pos
  FROM named WHERE file_time IS NOT NULL OR name = 'e.csv'),
value_rows AS (
  SELECT *, string_split(line, ',') AS v FROM line_rows WHERE pos > 0 AND length(trim(line)) > 0),
fields AS (
  SELECT host_group, node,
    CASE WHEN name = 'e.csv'
         THEN TRY_CAST(CASE WHEN list_position(header, 'time') > 0 THEN v[list_position(header, 'time')] END || 'Z'
                       AS TIMESTAMPTZ)
         ELSE file_time END AS time,
    TRY_CAST(trim(CASE WHEN list_position(header, 'us') > 0 THEN v[list_position(header, 'us')] END) AS DOUBLE) AS us,
    TRY_CAST(trim(CASE WHEN list_position(header, 'sy') > 0 THEN v[list_position(header, 'sy')] END) AS DOUBLE) AS sy,
    TRY_CAST(trim(CASE WHEN list_position(header, 'ni') > 0 THEN v[list_position(header, 'ni')] END) AS DOUBLE) AS ni,
    TRY_CAST(trim(CASE WHEN list_position(header, 'id') > 0 THEN v[list_position(header, 'id')] END) AS DOUBLE) AS id,
    TRY_CAST(trim(CASE WHEN list_position(header, 'wa') > 0 THEN v[list_position(header, 'wa')] END) AS DOUBLE) AS wa,
    TRY_CAST(trim(CASE WHEN list_position(header, 'hi') > 0 THEN v[list_position(header, 'hi')] END) AS DOUBLE) AS hi,
    TRY_CAST(trim(CASE WHEN list_position(header, 'si') > 0 THEN v[list_position(header, 'si')] END) AS DOUBLE) AS si,
    TRY_CAST(trim(CASE WHEN list_position(header, 'st') > 0 THEN v[list_position(header, 'st')] END) AS DOUBLE) AS st,
    TRY_CAST(trim(CASE WHEN list_position(header, 'tot') > 0 THEN v[list_position(header, 'tot')] END) AS BIGINT) AS tot,
    TRY_CAST(trim(CASE WHEN list_position(header, 'free') > 0 THEN v[list_position(header, 'free')] END) AS BIGINT)
      AS free,
    TRY_CAST(trim(CASE WHEN list_position(header, 'used') > 0 THEN v[list_position(header, 'used')] END) AS BIGINT)
      AS used,
    TRY_CAST(trim(CASE WHEN list_position(header, 'buff') > 0 THEN v[list_position(header, 'buff')] END) AS BIGINT)
      AS buff
  FROM value_rows)
SELECT * FROM fields
"""
METRIC_FILE_COMPACTION_SQL = (f"SELECT * FROM ({READ_METRIC_FILES_SQL}) WHERE time >= {_SINCE_SQL}")
METRIC_SNAPSHOT_EXPORT_SQL = METRIC_FILE_COMPACTION_SQL
RETAIN_RECENT_SQL = f"SELECT {_SAMPLE_COLUMNS_SQL} FROM metric_samples WHERE time >= {_SINCE_SQL}"
SELECT_HOSTS_SQL = f"SELECT {_SAMPLE_COLUMNS_SQL} FROM metric_samples WHERE host_group = 'compute'"
LATEST_SAMPLES_SQL = f"""
SELECT {_SAMPLE_COLUMNS_SQL} FROM (
  SELECT *, max(time) OVER (PARTITION BY node) AS newest FROM metric_samples) WHERE time = newest
"""
CPU_USAGE_SQL = "SELECT host_group, 100 - avg(id) AS cpu_pct FROM metric_samples GROUP BY host_group"
MEMORY_USAGE_SQL = ("SELECT host_group, (1 - avg(free) / nullif(avg(tot), 0)) * 100 AS mem_pct "
                    "FROM metric_samples GROUP BY host_group")
LATEST_MEMORY_SQL = """
WITH newest AS (SELECT host_group, max(time) AS newest FROM metric_samples GROUP BY host_group)
SELECT n.host_group, n.newest, sum(m.free) / 1024.0 AS free_mb, sum(m.tot) / 1024.0 AS total_mb
FROM newest n JOIN metric_samples m ON m.host_group = n.host_group AND m.time = n.newest
GROUP BY n.host_group, n.newest
"""
HEARTBEAT_AGE_SQL = f"""
SELECT node, max(time) AS last_seen, (epoch_us({_AS_OF_SQL}) - epoch_us(max(time))) / 1e6 AS heartbeat_s
FROM metric_samples GROUP BY node
"""
HOST_MEMBERSHIP_SQL = """
SELECT host_group, list(DISTINCT node ORDER BY node) AS nodes, count(DISTINCT node) AS node_count
FROM metric_samples GROUP BY host_group
"""
STALE_NODES_SQL = f"""
SELECT host_group, node, last_seen, age_s FROM (
  SELECT host_group, node, max(time) AS last_seen, (epoch_us({_AS_OF_SQL}) - epoch_us(max(time))) / 1e6 AS age_s
  FROM metric_samples GROUP BY host_group, node)
WHERE age_s > {STALE_MINUTES * 60}
"""


def _rollup_level_sql(key: str) -> str:
    return f"""
  SELECT s.{key}, 100 - avg(r.id) AS cpu_pct, (1 - avg(r.free) / nullif(avg(r.tot), 0)) * 100 AS mem_pct,
         max(r.time) AS newest
  FROM recent r JOIN (SELECT DISTINCT {key} FROM recent) s ON r.{key} = s.{key} GROUP BY s.{key}"""


UTILIZATION_ROLLUP_SQL = f"""
WITH recent AS (SELECT * FROM metric_samples WHERE time >= {_SINCE_SQL}),
g AS ({_rollup_level_sql("host_group")}),
n AS ({_rollup_level_sql("node")}),
g_mem AS (
  SELECT g.host_group, sum(r.free) / 1024.0 AS free_mb, sum(r.tot) / 1024.0 AS total_mb
  FROM g JOIN recent r ON r.host_group = g.host_group AND r.time = g.newest GROUP BY g.host_group),
n_mem AS (
  SELECT n.node, sum(r.free) / 1024.0 AS free_mb, sum(r.tot) / 1024.0 AS total_mb
  FROM n JOIN recent r ON r.node = n.node AND r.time = n.newest GROUP BY n.node)
SELECT 'group' AS level, g.host_group, CAST(NULL AS VARCHAR) AS node, g.cpu_pct, g.mem_pct, m.free_mb, m.total_mb,
       (epoch_us({_AS_OF_SQL}) - epoch_us(g.newest)) / 1e6 AS heartbeat_s
FROM g JOIN g_mem m ON g.host_group = m.host_group
UNION ALL
SELECT 'node', p.host_group, n.node, n.cpu_pct, n.mem_pct, m.free_mb, m.total_mb,
       (epoch_us({_AS_OF_SQL}) - epoch_us(n.newest)) / 1e6
FROM n JOIN n_mem m ON n.node = m.node JOIN (SELECT DISTINCT host_group, node FROM recent) p ON p.node = n.node
"""
UTILIZATION_STREAM_SQL = UTILIZATION_ROLLUP_SQL
FORMAT_UTILIZATION_SQL = f"""
SELECT level, host_group, node, printf('%05.2f', cpu_pct) AS cpu_text, printf('%05.2f', mem_pct) AS mem_text,
       printf('%.1f/%.1f', free_mb, total_mb) AS memory_text, printf('%.2f', heartbeat_s) AS heartbeat_text
FROM ({UTILIZATION_ROLLUP_SQL})
"""
UTILIZATION_SLIDING_SQL = """
WITH w AS (
  SELECT host_group, id, free, tot,
         to_timestamp(floor(epoch(time) / 300) * 300 - 300 * unnest(range(6))) AS window_start
  FROM metric_samples)
SELECT host_group, window_start, window_start + INTERVAL 30 MINUTE AS window_end, 100 - avg(id) AS cpu_pct,
       (1 - avg(free) / nullif(avg(tot), 0)) * 100 AS mem_pct, count(*) AS samples
FROM w GROUP BY host_group, window_start
"""
HOST_MONITOR_CYCLE_SQL = f"""
WITH metric_samples AS (
  SELECT {_SAMPLE_COLUMNS_SQL} FROM main.metric_samples
  UNION ALL SELECT {_SAMPLE_COLUMNS_SQL} FROM ({READ_METRIC_FILES_SQL}))
SELECT * FROM ({UTILIZATION_ROLLUP_SQL})
"""
HOST_CAPACITY_SERIES_SQL = f"""
WITH ticks AS (SELECT unnest(generate_series(TIMESTAMPTZ '{SERIES_START}+00', TIMESTAMPTZ '{SERIES_END}+00', INTERVAL 5 MINUTE)) AS tick),
nodes AS (SELECT DISTINCT host_group, node FROM metric_samples),
samples AS (SELECT host_group, node, time, any_value(id) AS id, any_value(free) AS free, any_value(tot) AS tot FROM metric_samples GROUP BY ALL),
carried AS (
  SELECT n.host_group, t.tick, s.time, s.id, s.free, s.tot
  FROM (SELECT * FROM nodes, ticks) t JOIN nodes n ON n.host_group = t.host_group AND n.node = t.node
  ASOF LEFT JOIN samples s ON s.host_group = t.host_group AND s.node = t.node AND t.tick >= s.time)
SELECT host_group, tick, count(*) FILTER (WHERE fresh) AS nodes,
       100 - avg(id) FILTER (WHERE fresh) AS cpu_pct,
       (1 - avg(free) FILTER (WHERE fresh) / nullif(avg(tot) FILTER (WHERE fresh), 0)) * 100 AS mem_pct,
       sum(free) FILTER (WHERE fresh) / 1024.0 AS free_mb, sum(tot) FILTER (WHERE fresh) / 1024.0 AS total_mb
FROM (SELECT *, coalesce(tick - time <= INTERVAL 15 MINUTE, false) AS fresh FROM carried) GROUP BY host_group, tick
"""
