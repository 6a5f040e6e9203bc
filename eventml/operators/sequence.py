"""Time-ordered operators: gaps between a key's events, merged timelines, follow-up pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def inter_arrival(df: DataFrame, key: str, ts: str, tie: str, start: str) -> DataFrame:
    """Seconds since the same key's previous event (never negative; the first from ``start``).

    Events are ordered by (ts, tie) per key. To keep a hot key from landing in a
    single task, each key's events are first split by hour: gaps inside an hour
    come from a window over (key, hour); the first event of an hour looks up the
    last event of the key's previous active hour from a small per-(key, hour)
    summary.
    """
    d = df.withColumn("_hour", F.floor(F.unix_seconds(F.col(ts)) / 3600))
    within = Window.partitionBy(key, "_hour").orderBy(ts, tie)
    d = d.withColumn("_prev", F.lag(F.col(ts)).over(within))
    last_of_hour = d.groupBy(key, "_hour").agg(F.max_by(F.col(ts), F.struct(F.col(ts), F.col(tie))).alias("_last"))
    by_key = Window.partitionBy(key).orderBy("_hour")
    carry = last_of_hour.select(key, "_hour", F.lag("_last").over(by_key).alias("_carry"))
    d = d.join(carry, [key, "_hour"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"), F.to_timestamp(F.lit(start)))
    gap = (F.unix_micros(F.col(ts)) - F.unix_micros(prev)) / F.lit(1e6)
    return d.withColumn("gap_seconds", F.greatest(F.lit(0.0), gap)).drop("_hour", "_prev", "_carry")


def global_sequence(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Number rows 1..n in a total order without pulling them into one task.

    The rows are range-partitioned and sorted, each task numbers its own rows,
    and a per-partition offset (one row per partition) is added. The sorted rows
    are checkpointed so both passes see the same partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: small enough to order globally and broadcast
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = sorted_df.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_off") + (F.col("_mid") - F.col("_first")) + 1).drop(
        "_pid", "_mid", "_first", "_off")


def followed_by(first: DataFrame, second: DataFrame, within_seconds: int) -> DataFrame:
    """Pairs (a, b) with equal ``key`` and ``a.ts <= b.ts <= a.ts + within``.

    A range join made an equi-join: time is cut into buckets as wide as the
    window, each first event is matched to its own and the next bucket, and the
    exact bounds are checked after the join. The bucket in the key also splits a
    busy key over many tasks.

    Both inputs need columns ``key``, ``ts`` and ``id``.
    """
    w = int(within_seconds)
    bucket = F.floor(F.unix_micros("ts") / F.lit(w * 1_000_000))
    a = first.where(F.col("key").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("key"), F.col("ts").alias("a_ts"), F.col("id").alias("a_id"),
        F.explode(F.array(bucket, bucket + 1)).alias("bucket"))
    b = second.where(F.col("key").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("key"), F.col("ts").alias("b_ts"), F.col("id").alias("b_id"), bucket.alias("bucket"))
    pairs = a.join(b, ["key", "bucket"])
    lag = F.unix_micros("b_ts") - F.unix_micros("a_ts")
    pairs = pairs.where((lag >= 0) & (lag <= F.lit(w * 1_000_000)))
    return pairs.select("a_id", "b_id", "key", (lag / F.lit(1e6)).alias("gap_seconds"))


def gap_sessions(events: DataFrame, gap_seconds: float, totals: dict[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """Sessions of each ``key``: an event more than the gap after the previous one starts a new session.

    Time is cut into slices as long as the gap. Events of one slice are never further apart than that, so each slice is
    summed up first, map side, however many events a busy key has there; sessions then join slices whose edges lie
    within the gap. ``totals`` names aggregates that can be taken of a slice and again, by the same function, of slices:
    (function, column) pairs such as ``(F.sum, F.col("failed"))``. Needs columns ``key`` and ``ts``, both never null.
    """
    gap = max(round(gap_seconds * 1_000_000), 0)
    piece = F.floor(F.unix_micros("ts") / F.lit(max(gap, 1)))
    slices = events.groupBy("key", piece.alias("slice")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), *[f(c).alias(n) for n, (f, c) in totals.items()])
    order = Window.partitionBy("key").orderBy("slice")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    numbered = slices.withColumn("new", F.coalesce((pause > gap).cast("int"), F.lit(1))).withColumn(
        "session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("key", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        *[f(F.col(n)).alias(n) for n, (f, _) in totals.items()]).drop("session")
