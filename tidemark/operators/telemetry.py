"""Host telemetry: parse monitor sample files and compute CPU, memory and heartbeat reports
per host group and node.

Samples carry ``host_group``, ``node``, ``time``, CPU shares ``us sy ni id wa hi si st`` (``id``
is the idle percentage) and memory ``tot free used buff`` in KiB. Per-key maxima are computed
by partial aggregation and joined back, so a node holding a large share of all samples never
forces its rows into one task. Those joins carry no broadcast hint: adaptive execution
measures the aggregated side once it is materialized and broadcasts it only when it is
actually small, without an extra pass over the samples to count it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import epoch_millis_name, utc_instant, wall_clock_utc
from tidemark.schemas import METRIC_COLUMNS, METRIC_VALUE_FIELDS

# Name of the compacted history file kept in each node folder.
COMPACTED_FILE = "e.csv"
# Layout of the time column of compacted history files (UTC).
COMPACTED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _clock(as_of: datetime | str | Column | None) -> Column:
    return utc_instant(as_of)


def sample_time_from_path(files: DataFrame, path: str = "path") -> DataFrame:
    """Add ``time``: the file name read as epoch milliseconds when it has digits only."""
    return files.withColumn("time", epoch_millis_name(F.element_at(F.split(F.col(path), "/"), -1)))


def with_sample_time(df: DataFrame, column: str, name: str = "time") -> DataFrame:
    """Add the sample time ``name`` from ``column``: digits are epoch milliseconds, other
    text is a UTC timestamp such as ``2026-05-06 13:22:05.123``; anything else is null."""
    text = F.trim(F.col(column))
    as_text = wall_clock_utc(F.regexp_replace(text, " ", "T"))
    return df.withColumn(name, F.coalesce(epoch_millis_name(text), as_text))


def parse_metric_files(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed samples from monitor files given as ``path`` and ``body`` rows; ``keep`` columns stay.

    Group and node are the first two path segments. A file named by digits holds samples of
    that epoch millisecond; the compacted ``e.csv`` carries each line's time in a ``time``
    column; other names are skipped. The first line is the header; each later non-empty line
    is one sample whose values map to the header names in order. Missing values and values
    that are not numbers are null; so is the time of a compacted line whose time field does
    not parse. Header-only and empty files give no rows.
    """
    segments = F.split(F.col("path"), "/")
    name = F.element_at(segments, -1)
    lines = F.split(F.col("body"), r"\r?\n")
    files_ = (files.select(*keep, F.element_at(segments, 1).alias("host_group"), F.element_at(segments, 2).alias("node"),
                           name.alias("_name"), epoch_millis_name(name).alias("_file_time"),
                           F.split(F.element_at(lines, 1), ",").alias("_header"), lines.alias("_lines"))
              .where(F.col("_file_time").isNotNull() | (F.col("_name") == COMPACTED_FILE)))
    rows = (files_.select(*keep, "host_group", "node", "_name", "_file_time", "_header",
                          F.posexplode("_lines").alias("_pos", "_line"))
            .where((F.col("_pos") > 0) & (F.length(F.trim(F.col("_line"))) > 0))
            .withColumn("_values", F.split(F.col("_line"), ",")))

    def field(column: str) -> Column:
        index = F.array_position(F.col("_header"), column)
        return F.when(index > 0, F.try_element_at(F.col("_values"), index.cast("int")))

    line_time = wall_clock_utc(F.regexp_replace(field("time"), " ", "T"))
    time = F.when(F.col("_name") == COMPACTED_FILE, line_time).otherwise(F.col("_file_time"))
    values = [F.trim(field(c)).try_cast(t).alias(c) for c, t in METRIC_VALUE_FIELDS]
    return rows.select(*keep, "host_group", "node", time.alias("time"), *values)


def extract_metric_columns(captured: DataFrame, column: str = "captured") -> DataFrame:
    """Turn captured CPU and memory summary lines into the twelve sample columns.

    The capture holds the CPU line (``%Cpu(s): 1.0 us, 0.5 sy, ...``) and the memory line
    (``KiB Mem : 8009184 total, 5510410 free, ...``) of a ``top`` run. Its numbers, in order,
    are us, sy, ni, id, wa, hi, si, st, tot, free, used, buff; missing ones are null.
    """
    digits = F.regexp_replace(F.translate(F.col(column), "\n", ","), r"[^0-9,.]", "")
    values = F.filter(F.split(digits, ","), lambda v: F.length(v) > 0)
    cols = [F.try_element_at(values, F.lit(i + 1)).try_cast(t).alias(c) for i, (c, t) in enumerate(METRIC_VALUE_FIELDS)]
    return captured.select("*", *cols)


def union_samples(*frames: DataFrame) -> DataFrame:
    """Concatenate sample frames by column name, keeping duplicates; columns missing from a
    frame are null."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result


def merge_new_files(history: DataFrame, files: DataFrame) -> DataFrame:
    """``history`` and the samples of those ``files`` that it holds nothing of yet.

    ``history`` has the sample columns and ``path``, the file that a sample came from (null: none).
    A file whose samples have all expired from the history is read again, and expires again.
    """
    merged = history.where(F.col("path").isNotNull()).select("path").distinct()
    return union_samples(history, parse_metric_files(files.join(merged, "path", "left_anti"), keep=("path",)))


def retain_recent(samples: DataFrame, as_of: datetime | str | Column | None = None, minutes: int = 30) -> DataFrame:
    """Keep samples with ``time >= as_of - minutes``: the boundary and future samples stay."""
    return samples.where(F.col("time") >= _clock(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES"))


def select_hosts(samples: DataFrame, group: str | None = None, node: str | None = None) -> DataFrame:
    """Exact-name slice by group and/or node; a None argument does not filter."""
    if group is not None:
        samples = samples.where(F.col("host_group") == group)
    if node is not None:
        samples = samples.where(F.col("node") == node)
    return samples


def latest_samples(samples: DataFrame, by: str = "node") -> DataFrame:
    """Every sample taken at its ``by`` key's newest time, ties and copies included."""
    newest = samples.groupBy(by).agg(F.max("time").alias("_newest"))
    return (samples.join(newest, [by])
            .where(F.col("time") == F.col("_newest")).drop("_newest")
            .select(*samples.columns))


def _cpu(sum_id: Column, n_id: Column) -> Column:
    return F.lit(100.0) - F.try_divide(sum_id, n_id.cast("double"))


def _mem(sum_free, n_free, sum_tot, n_tot) -> Column:
    mean_free = F.try_divide(sum_free, n_free.cast("double"))
    mean_tot = F.try_divide(sum_tot, n_tot.cast("double"))
    return (F.lit(1.0) - F.try_divide(mean_free, F.when(mean_tot != 0, mean_tot))) * 100.0


def cpu_usage(samples: DataFrame, by: str = "host_group") -> DataFrame:
    """``100 - mean(id)`` per key, the mean skipping nulls."""
    return samples.groupBy(by).agg((F.lit(100.0) - F.avg("id")).alias("cpu_pct"))


def memory_usage(samples: DataFrame, by: str = "host_group") -> DataFrame:
    """``(1 - mean(free) / mean(tot)) * 100`` per key; buffers count as used. Null when
    mean(tot) is null or zero."""
    mean_tot = F.avg("tot")
    return samples.groupBy(by).agg(
        ((F.lit(1.0) - F.try_divide(F.avg("free"), F.when(mean_tot != 0, mean_tot))) * 100.0).alias("mem_pct"))


def _per_time(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Sums and counts per key and sample time: the small table later stages work on."""
    return samples.groupBy(*keys, "time").agg(
        F.sum("id").alias("s_id"), F.count("id").alias("n_id"),
        F.sum("free").alias("s_free"), F.count("free").alias("n_free"),
        F.sum("tot").alias("s_tot"), F.count("tot").alias("n_tot"))


def _stats_from_per_time(per_time: DataFrame, key: str, as_of: Column) -> DataFrame:
    at_newest = F.max_by(F.struct("s_free", "s_tot"), "time")
    return (per_time.groupBy(key).agg(
        F.sum("s_id").alias("s_id"), F.sum("n_id").alias("n_id"), F.sum("s_free").alias("s_free"),
        F.sum("n_free").alias("n_free"), F.sum("s_tot").alias("s_tot"), F.sum("n_tot").alias("n_tot"),
        F.max("time").alias("newest"), at_newest.alias("_at"))
        .select(key, _cpu(F.col("s_id"), F.col("n_id")).alias("cpu_pct"),
                _mem(F.col("s_free"), F.col("n_free"), F.col("s_tot"), F.col("n_tot")).alias("mem_pct"),
                (F.col("_at.s_free") / 1024.0).alias("free_mb"), (F.col("_at.s_tot") / 1024.0).alias("total_mb"),
                "newest", _seconds_between(F.col("newest"), as_of).alias("heartbeat_s")))


def _seconds_between(earlier: Column, later: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def latest_memory(samples: DataFrame, by: str = "host_group") -> DataFrame:
    """Free and total memory (MiB) summed over the rows at each key's newest time; a node
    that missed that poll is not counted."""
    per_time = _per_time(samples, [by])
    return (per_time.groupBy(by).agg(F.max("time").alias("newest"),
                                     F.max_by(F.struct("s_free", "s_tot"), "time").alias("_at"))
            .select(by, "newest", (F.col("_at.s_free") / 1024.0).alias("free_mb"),
                    (F.col("_at.s_tot") / 1024.0).alias("total_mb")))


def heartbeat_age(samples: DataFrame, as_of: datetime | str | Column | None = None, by: str = "node") -> DataFrame:
    """Seconds from each key's newest sample to ``as_of``; negative for future samples."""
    return (samples.groupBy(by).agg(F.max("time").alias("last_seen"))
            .withColumn("heartbeat_s", _seconds_between(F.col("last_seen"), _clock(as_of))))


def host_membership(samples: DataFrame) -> DataFrame:
    """Each group's distinct nodes (sorted, binary order) and their number."""
    nodes = F.sort_array(F.collect_set("node"))
    return samples.groupBy("host_group").agg(nodes.alias("nodes")).withColumn("node_count", F.size("nodes").cast("long"))


def utilization_rollup(samples: DataFrame, as_of: datetime | str | Column | None = None, minutes: int = 30) -> DataFrame:
    """Utilization report over the samples of the last ``minutes`` before ``as_of``.

    Group rows (level ``group``, node null) use each group's samples. Node rows pool a node's
    samples across all its groups and repeat under each group where it has retained samples.
    For a sample set: CPU ``100 - mean(id)``, memory ``(1 - mean(free)/mean(tot)) * 100``,
    free and total MiB summed over the rows at the set's newest time, and heartbeat seconds
    from that time to ``as_of``. Each level first reduces samples to sums per key and poll
    time, so later stages handle one row per key and poll. The retention filter reaches the
    Parquet scan, so each level reads only the retained slice.
    """
    clock = _clock(as_of)
    recent = retain_recent(samples, clock, minutes)
    group_stats = _stats_from_per_time(_per_time(recent, ["host_group"]), "host_group", clock)
    node_stats = _stats_from_per_time(_per_time(recent, ["node"]), "node", clock)
    membership = recent.select("host_group", "node").distinct()
    report_columns = ["cpu_pct", "mem_pct", "free_mb", "total_mb", "heartbeat_s"]
    groups = group_stats.select(F.lit("group").alias("level"), "host_group",
                                F.lit(None).cast("string").alias("node"), *report_columns)
    nodes = (node_stats.join(membership, "node")
             .select(F.lit("node").alias("level"), "host_group", "node", *report_columns))
    return groups.unionByName(nodes)


def capacity_series(samples: DataFrame, start: datetime | str, end: datetime | str, step_minutes: int = 5,
                    max_age_minutes: int = 15) -> DataFrame:
    """Load and memory of each host group at even ticks from ``start`` to ``end``.

    At a tick a node counts with its newest sample in the group, if that is at most ``max_age_minutes`` old. Every
    sample is therefore offered to the few ticks that it can serve, and the newest offer wins; no
    node's history is ever sorted or gathered in one task. Groups of the table have a row at every tick.
    """
    first, last = utc_instant(start), utc_instant(end)
    step = F.lit(step_minutes * 60_000_000)
    since = F.unix_micros("time") - F.unix_micros(first)
    number = F.floor((F.unix_micros(last) - F.unix_micros(first)) / step)
    lowest, highest = F.greatest(F.lit(0), F.ceil(since / step)), F.least(number, F.floor((since + max_age_minutes * 60_000_000) / step))
    offers = samples.select("host_group", "node", "time", "id", "free", "tot", F.explode(F.when(lowest <= highest, F.sequence(lowest, highest))).alias("i"))
    newest = offers.groupBy("host_group", "i", "node").agg(F.max_by(F.struct("id", "free", "tot"), "time").alias("s"))
    usage = newest.groupBy("host_group", "i").agg(
        F.count(F.lit(1)).alias("nodes"), (100 - F.avg("s.id")).alias("cpu_pct"),
        ((1 - F.avg("s.free") / F.nullif(F.avg("s.tot"), F.lit(0.0))) * 100).alias("mem_pct"),
        (F.sum("s.free") / 1024).alias("free_mb"), (F.sum("s.tot") / 1024).alias("total_mb"))
    grid = samples.select("host_group").distinct().withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), number)))
    return (grid.join(usage, ["host_group", "i"], "left")
            .select("host_group", F.timestamp_micros(F.unix_micros(first) + F.col("i") * step).alias("tick"), F.coalesce("nodes", F.lit(0)).alias("nodes"),
                    "cpu_pct", "mem_pct", "free_mb", "total_mb"))


def format_utilization(report: DataFrame) -> DataFrame:
    """Display text: percentages with two decimals zero-padded to five characters, memory as
    ``free/total`` with one decimal, heartbeat with two decimals; null values give null."""
    def fmt(pattern: str, *cols: str) -> Column:
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        return F.when(present, F.format_string(pattern, *[F.col(c) for c in cols]))

    return report.select("level", "host_group", "node",
                         fmt("%05.2f", "cpu_pct").alias("cpu_text"), fmt("%05.2f", "mem_pct").alias("mem_text"),
                         fmt("%.1f/%.1f", "free_mb", "total_mb").alias("memory_text"),
                         fmt("%.2f", "heartbeat_s").alias("heartbeat_text"))


def stale_nodes(samples: DataFrame, as_of: datetime | str | Column | None = None, limit_minutes: int = 15) -> DataFrame:
    """(group, node) pairs whose newest sample is more than ``limit_minutes`` before ``as_of``."""
    clock = _clock(as_of)
    last = samples.groupBy("host_group", "node").agg(F.max("time").alias("last_seen"))
    age = _seconds_between(F.col("last_seen"), clock)
    return (last.withColumn("age_s", age)
            .where(F.col("age_s") > F.lit(float(limit_minutes * 60))))


def utilization_sliding(samples: DataFrame, window_minutes: int = 30, slide_minutes: int = 5) -> DataFrame:
    """CPU and memory usage per group over windows of ``window_minutes`` sliding every
    ``slide_minutes``, aligned to the epoch; each sample falls in window/slide windows.

    Samples are first reduced to sums per group and slide-sized bucket; only those bucket
    rows are copied into the windows that cover them, so the fan-out costs nothing per
    sample.
    """
    if window_minutes % slide_minutes:
        raise ValueError("window_minutes must be a multiple of slide_minutes")
    fan_out = window_minutes // slide_minutes
    bucket = F.window("time", f"{slide_minutes} minutes").getField("start")
    buckets = samples.groupBy("host_group", bucket.alias("bucket")).agg(
        F.sum("id").alias("s_id"), F.count("id").alias("n_id"), F.sum("free").alias("s_free"),
        F.count("free").alias("n_free"), F.sum("tot").alias("s_tot"), F.count("tot").alias("n_tot"),
        F.count(F.lit(1)).alias("samples"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(fan_out - 1)),
                         lambda j: F.col("bucket") - F.make_dt_interval(mins=j * slide_minutes))
    windows = buckets.withColumn("window_start", F.explode(starts))
    sums = windows.groupBy("host_group", "window_start").agg(
        *[F.sum(c).alias(c) for c in ["s_id", "n_id", "s_free", "n_free", "s_tot", "n_tot", "samples"]])
    return sums.select("host_group", "window_start",
                       (F.col("window_start") + F.make_dt_interval(mins=F.lit(window_minutes))).alias("window_end"),
                       _cpu(F.col("s_id"), F.col("n_id")).alias("cpu_pct"),
                       _mem(F.col("s_free"), F.col("n_free"), F.col("s_tot"), F.col("n_tot")).alias("mem_pct"),
                       F.col("samples").cast("long").alias("samples"))


def metric_frame(samples: DataFrame) -> DataFrame:
    """Samples in the column order of the stored metric tables."""
    return samples.select(*METRIC_COLUMNS)


