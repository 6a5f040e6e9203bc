"""Volume planning on the business calendar: days, hours and event times.

The plans are small (one row per day, or per day and hour); only the final
expansion into one row per event is large, and it is cut into bounded chunks
that are spread over tasks before they are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventml.functions import calendar, draws

CHUNK_ROWS = 50_000


def business_days(spark: SparkSession, start: str, end: str, profiles: DataFrame, profile: str) -> DataFrame:
    """One row per date from start to end (inclusive) with its kind and its profile's volume shape."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    days = days.select("date", calendar.is_business_day(F.col("date")).alias("is_business_day"))
    days = days.withColumn("day_kind", F.when(F.col("is_business_day"), "workday").otherwise("reduced"))
    prof = profiles.where(F.col("profile") == profile).select("day_kind", "factor", "peak_hour", "weights")
    return days.join(prof, "day_kind", "left").select(
        "date", "is_business_day", "day_kind", "factor", "peak_hour", "weights")


def day_count(per_day: int, factor: Column) -> Column:
    """max(1, per_day * factor rounded half to even)."""
    return F.greatest(F.lit(1), F.bround(F.lit(float(per_day)) * factor, 0)).cast("long")


def daily_schedule(spark: SparkSession, as_of: str, days: int, per_day: int, profiles: DataFrame,
                   profile: str) -> DataFrame:
    """The ``days`` full days before ``as_of`` with each day's planned event count."""
    first = F.date_sub(F.to_date(F.lit(as_of)), days)
    last = F.date_sub(F.to_date(F.lit(as_of)), 1)
    cal = spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    cal = cal.withColumn("day_kind", calendar.day_kind(F.col("day")))
    prof = profiles.where(F.col("profile") == profile).select("day_kind", "factor", "peak_hour", "weights")
    return cal.join(prof, "day_kind", "left").select(
        "day", "day_kind", day_count(per_day, F.col("factor")).alias("count"), "peak_hour", "weights")


def _weight_sum(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)


def hourly_allocation(schedule: DataFrame) -> DataFrame:
    """Spread each day's count over 24 hours by the weights; the rounding difference goes to the peak hour.

    Works on one row per day with array functions, then explodes; no shuffle.
    """
    total = _weight_sum(F.col("weights"))
    rounded = F.transform(F.col("weights"), lambda w: F.bround(F.col("count") * w / total, 0))
    with_rounded = schedule.withColumn("r", rounded)
    diff = F.col("count") - F.aggregate(F.col("r"), F.lit(0.0), lambda a, x: a + x)
    fixed = F.transform(F.col("r"), lambda x, i: F.when(i == F.col("peak_hour"), x + diff).otherwise(x))
    out = with_rounded.select("day", F.posexplode(fixed).alias("hour", "rows"))
    return out.where(F.col("rows") != 0).select("day", F.col("hour").cast("int"), F.col("rows").cast("long"))


def event_times(allocation: DataFrame, tz: str, seed: int) -> DataFrame:
    """One row per allocated event: a sequence number and a UTC time inside its local hour.

    The second within the hour is a hash draw keyed by the sequence number, so the
    result does not depend on partitioning. Each (day, hour) is cut into chunks of
    at most ``CHUNK_ROWS`` rows, and chunks are spread over tasks before expansion.
    """
    order = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    # the allocation holds one row per day and hour, so this global window is small
    offsets = allocation.withColumn("offset", F.coalesce(F.sum("rows").over(order), F.lit(0)))
    n_chunks = F.ceil(F.col("rows") / F.lit(CHUNK_ROWS))
    chunks = offsets.withColumn("chunk", F.explode(F.sequence(F.lit(0), (n_chunks - 1).cast("int"))))
    chunks = chunks.withColumn("lo", F.col("offset") + F.col("chunk") * CHUNK_ROWS + 1)
    chunks = chunks.withColumn("hi", F.least(F.col("offset") + F.col("rows"),
                                             F.col("lo") + F.lit(CHUNK_ROWS - 1)))
    chunks = chunks.repartition("lo")
    ev = chunks.select("day", "hour", F.explode(F.sequence("lo", "hi")).alias("event_seq"))
    hour_start = F.to_utc_timestamp(
        F.make_timestamp(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0), F.lit(0)),
        tz)
    second = draws.uniform_int(seed, "event_time", F.col("event_seq"), 0, 3599)
    ts = F.timestamp_seconds(F.unix_seconds(hour_start) + second)
    return ev.select(F.col("event_seq").cast("long"), "day", "hour", ts.alias("ts"))


def top_up_hours(remaining: Column, weights: Column, start_hour: Column) -> Column:
    """Array of 24 row counts spreading ``remaining`` over hours from ``start_hour`` on.

    Rounded shares first; the difference is then added to, or taken from, the
    heaviest remaining hours one at a time (ties go to the earlier hour), never
    taking an hour below 0.
    """
    w = F.transform(weights, lambda x, i: F.when(i >= start_hour, x).otherwise(F.lit(0.0)))
    total = _weight_sum(w)
    r = F.transform(w, lambda x: F.when(total > 0, F.bround(remaining * x / total, 0)).otherwise(F.lit(0.0)))
    diff = remaining - F.aggregate(r, F.lit(0.0), lambda a, x: a + x)
    # order of hours: heaviest first, earlier hour on ties
    ranked = F.array_sort(F.transform(w, lambda x, i: F.struct((-x).alias("k"), i.alias("h"))))
    order = F.transform(ranked, lambda s: s["h"])
    # positive difference: one more row for each of the first diff hours with weight
    pos = F.transform(r, lambda x, i: F.when(
        (diff > 0) & (F.element_at(w, i + 1) > 0) & (F.array_position(order, i) <= diff), x + 1).otherwise(x))
    # negative difference: one less for the first |diff| hours (in weight order) that still hold rows
    eligible = F.filter(order, lambda h: F.element_at(r, h + 1) > 0)
    neg = F.transform(pos, lambda x, i: F.when(
        (diff < 0) & (F.array_position(eligible, i) > 0) & (F.array_position(eligible, i) <= -diff), x - 1)
        .otherwise(x))
    return neg


def remaining_day_events(plan_hours: DataFrame, day: Column, now: Column, tz: str, seed: int) -> DataFrame:
    """Today's top-up events: times within each remaining local hour; times already past move to now + 1..30 s.

    ``plan_hours`` has (hour, rows) for the local ``day``.
    """
    alloc = plan_hours.select(day.alias("day"), F.col("hour").cast("int"), F.col("rows").cast("long"))
    ev = event_times(alloc, tz, seed)
    late = F.timestamp_seconds(F.unix_seconds(now) + draws.uniform_int(seed, "catch_up", F.col("event_seq"), 1, 30))
    return ev.withColumn("ts", F.when(F.col("ts") < now, late).otherwise(F.col("ts")))
