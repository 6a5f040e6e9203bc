import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventml.functions import calendar
from eventml.operators import schedule
from eventml.plans import calendar_jobs


def _day_types(spark, days):
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    return {str(r.d): r.t for r in df.select("d", calendar.day_type(F.col("d")).alias("t")).collect()}


def test_fixed_holiday_cases(spark):
    got = _day_types(spark, ["2026-05-25", "2026-11-26", "2026-07-03", "2026-07-04", "2027-12-31", "2026-01-19",
                             "2026-02-16", "2026-01-01", "2026-01-02", "2026-01-03"])
    assert got["2026-05-25"] == "holiday"  # last Monday of May
    assert got["2026-11-26"] == "holiday"  # fourth Thursday of November
    assert got["2026-07-03"] == "holiday"  # Saturday July 4 observed on Friday
    assert got["2026-07-04"] == "weekend"
    assert got["2027-12-31"] == "holiday"  # Saturday Jan 1 2028 observed the year before
    assert got["2026-01-19"] == "holiday" and got["2026-02-16"] == "holiday" and got["2026-01-01"] == "holiday"
    assert got["2026-01-02"] == "workday" and got["2026-01-03"] == "weekend"


def test_holidays_per_year(spark):
    hol = calendar.federal_holidays(spark, 2020, 2030).where(F.year("date").between(2020, 2030))
    per_year = {r[0]: r[1] for r in hol.groupBy(F.year("date")).count().collect()}
    # eleven a year, except when a Saturday New Year's Day moves into the previous year
    assert all(v in (10, 11, 12) for v in per_year.values())
    assert sum(per_year.values()) == 11 * 11


def test_half_to_even_day_count(spark):
    one = spark.range(1).select(schedule.day_count(30, F.lit(0.15)).alias("n"))
    assert one.collect()[0].n == 4


def _alloc(spark, sf001, kind, count):
    prof = spark.read.parquet(f"{sf001}/day_profiles.parquet").where(
        (F.col("profile") == "default") & (F.col("day_kind") == kind))
    one = prof.select(F.to_date(F.lit("2026-02-02")).alias("day"), F.lit(count).cast("long").alias("count"),
                      "peak_hour", "weights")
    return [(r.hour, r.rows) for r in schedule.hourly_allocation(one).orderBy("hour").collect()]


def test_workday_allocation(spark, sf001):
    got = _alloc(spark, sf001, "workday", 2000)
    assert [h for h, _ in got] == list(range(5, 22))
    assert [r for _, r in got] == [2, 7, 36, 132, 192, 228, 240, 235, 228, 204, 180, 144, 96, 48, 19, 7, 2]


def test_reduced_allocation(spark, sf001):
    got = _alloc(spark, sf001, "reduced", 300)
    assert [h for h, _ in got] == list(range(6, 20))
    assert [r for _, r in got] == [8, 16, 24, 32, 32, 28, 32, 32, 24, 24, 16, 16, 8, 8]


@pytest.mark.parametrize("remaining,start", [(0, 11), (1, 11), (7, 23), (999, 0), (12345, 13), (5, 22)])
def test_top_up_hours_sum_and_sign(spark, sf001, remaining, start):
    prof = spark.read.parquet(f"{sf001}/day_profiles.parquet").where(
        (F.col("profile") == "default") & (F.col("day_kind") == "workday"))
    arr = prof.select(schedule.top_up_hours(F.lit(float(remaining)), F.col("weights"), F.lit(start)).alias("a"),
                      "weights").collect()[0]
    rows, weights = arr.a, arr.weights
    assert min(rows) >= 0
    assert all(r == 0 for h, r in enumerate(rows) if h < start)
    if sum(w for h, w in enumerate(weights) if h >= start) > 0:
        assert sum(rows) == remaining
    else:
        assert sum(rows) == 0


def test_event_times_follow_allocation_and_seed(spark, sf001):
    et = calendar_jobs.event_times(spark, sf001, per_day=300, days=5, seed=3)
    alloc = calendar_jobs.hourly_allocation(spark, sf001, per_day=300, days=5)
    per = {(r.day, r.hour): r.n for r in et.groupBy("day", "hour").agg(F.count("*").alias("n")).collect()}
    assert per == {(r.day, r.hour): r.rows for r in alloc.collect()}
    first = {r.event_seq: r.ts for r in et.collect()}
    again = {r.event_seq: r.ts for r in calendar_jobs.event_times(spark, sf001, per_day=300, days=5, seed=3)
             .repartition(7).collect()}
    other = {r.event_seq: r.ts for r in calendar_jobs.event_times(spark, sf001, per_day=300, days=5, seed=4).collect()}
    assert first == again
    assert first != other
    # each time lies inside its local hour
    local = et.select("hour", F.hour(calendar.local_time(F.col("ts"), "America/New_York")).alias("h"))
    assert local.where(F.col("hour") != F.col("h")).count() == 0
