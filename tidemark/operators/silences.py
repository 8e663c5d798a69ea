"""Silences of hosts: times without a sample for longer than a limit.

A node's samples are kept as *runs*, stretches of time in which no two neighbouring samples are further
apart than the limit. Runs can be merged in any order and take one row per silence, however many
samples there are; late samples lengthen, join or split off runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUNS = "node string, first timestamp, last timestamp"


def sample_runs(samples: DataFrame, minutes: int = 15) -> DataFrame:
    """The runs of ``samples(node, time)``: one row per node and run, with its first and last time.

    Samples are first reduced to slots no longer than the limit, each of which is a run by itself. So no
    task gets all samples of a node that sends very many.
    """
    slot = F.floor(F.unix_micros("time") / F.lit(minutes * 60_000_000))
    slots = samples.where("node IS NOT NULL AND time IS NOT NULL").groupBy("node", slot.alias("slot")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    return merge_runs(slots.drop("slot"), minutes)


def merge_runs(runs: DataFrame, minutes: int = 15) -> DataFrame:
    """Join runs that overlap or lie no further apart than the limit."""
    in_order = Window.partitionBy("node").orderBy("first", "last")
    covered_to = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = covered_to.isNull() | (F.col("first") > covered_to + F.expr(f"INTERVAL {int(minutes)} MINUTES"))
    numbered = runs.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("node", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def silences(runs: DataFrame, minutes: int = 15) -> DataFrame:
    """One row per silence: the last sample before it, when the alarm is due, and the next sample.

    ``back_at`` is null for a silence that lasts at the newest time of any node.
    """
    limit = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    clock = runs.agg(F.max("last").alias("clock"))
    next_run = F.lead("first").over(Window.partitionBy("node").orderBy("first"))
    # The clock is a single row.
    return (runs.withColumn("back_at", next_run).crossJoin(F.broadcast(clock)).where(F.col("back_at").isNotNull() | (F.col("clock") > F.col("last") + limit))
            .select("node", F.col("last").alias("last_seen"), (F.col("last") + limit).alias("alarm_at"), "back_at"))


def notices_due(current: DataFrame, sent: DataFrame) -> DataFrame:
    """What to tell about the ``current`` silences after the notices ``sent`` before.

    ``notice`` is ``alarm``, ``all-clear`` (once the host is back), ``withdrawn`` (late samples show that there was no such silence)
    or ``corrected`` (they show another end). ``sent(node, last_seen, alarm_at, back_at, notice, batch_id)`` holds all earlier notices.
    """
    key = ["node", "last_seen"]
    # Of one batch, an all-clear follows its alarm.
    order = F.struct("batch_id", (F.col("notice") != "alarm").cast("int"))
    known = sent.groupBy(*key).agg(F.max_by(F.struct("alarm_at", "back_at", "notice"), order).alias("known")).where("known.notice <> 'withdrawn'")
    compared = current.withColumn("now", F.struct("alarm_at", "back_at")).select(*key, "now").join(known, key, "full")
    is_new, gone = F.col("known").isNull(), F.col("now").isNull()
    back, told = F.col("now.back_at"), F.col("known.back_at")
    due = F.array_compact(F.array(
        F.when(gone, F.lit("withdrawn")), F.when(is_new, F.lit("alarm")), F.when(~gone & back.isNotNull() & told.isNull(), F.lit("all-clear")),
        F.when(~gone & told.isNotNull() & ~back.eqNullSafe(told), F.lit("corrected"))))
    return compared.withColumn("notice", F.explode(due)).select(
        *key, F.coalesce("now.alarm_at", "known.alarm_at").alias("alarm_at"), F.when(F.col("notice") != "alarm", back).alias("back_at"), "notice")
