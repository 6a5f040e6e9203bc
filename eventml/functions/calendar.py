"""Business calendar as column expressions.

US federal holidays by observed date are computed from the date itself, so
tagging any number of rows needs no lookup table, join or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-date US federal holidays as (month, day): New Year's Day, Juneteenth,
# Independence Day, Veterans Day, Christmas Day. Saturday ones are observed the
# Friday before, Sunday ones the Monday after.
FIXED_HOLIDAYS = [(1, 1), (6, 19), (7, 4), (11, 11), (12, 25)]

# Floating US federal holidays as (month, weekday, first day, last day): the
# holiday is that weekday falling within those days of the month. Weekday uses
# Spark's dayofweek numbering (1 = Sunday, 2 = Monday, 5 = Thursday).
# MLK Day, Presidents' Day, Memorial Day, Labor Day, Columbus Day, Thanksgiving.
FLOATING_HOLIDAYS = [(1, 2, 15, 21), (2, 2, 15, 21), (5, 2, 25, 31), (9, 2, 1, 7),
                     (10, 2, 8, 14), (11, 5, 22, 28)]


def _is_month_day(d: Column, month: int, day: int) -> Column:
    return (F.month(d) == month) & (F.dayofmonth(d) == day)


def is_observed_holiday(d: Column) -> Column:
    """True when date ``d`` is a US federal holiday by observed date."""
    dow = F.dayofweek(d)
    conds = []
    for month, day in FIXED_HOLIDAYS:
        on_day = _is_month_day(d, month, day) & dow.between(2, 6)
        friday_before = (dow == 6) & _is_month_day(F.date_add(d, 1), month, day)
        monday_after = (dow == 2) & _is_month_day(F.date_sub(d, 1), month, day)
        conds.append(on_day | friday_before | monday_after)
    for month, weekday, first, last in FLOATING_HOLIDAYS:
        conds.append((F.month(d) == month) & (dow == weekday) & F.dayofmonth(d).between(first, last))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def day_type(d: Column) -> Column:
    """'holiday', else 'weekend', else 'workday'; null for a null date."""
    return (F.when(d.isNull(), F.lit(None))
            .when(is_observed_holiday(d), "holiday")
            .when(is_weekend(d), "weekend")
            .otherwise("workday"))


def is_business_day(d: Column) -> Column:
    return ~is_weekend(d) & ~is_observed_holiday(d)


def day_kind(d: Column) -> Column:
    """Volume-profile kind of a date: 'workday' on business days, else 'reduced'."""
    return F.when(is_business_day(d), "workday").otherwise("reduced")


def local_time(ts: Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant (the session time zone is UTC)."""
    return F.from_utc_timestamp(ts, tz)


def local_date(ts: Column, tz: str) -> Column:
    return F.to_date(local_time(ts, tz))


def federal_holidays(spark, first_year: int, last_year: int):
    """One row per observed holiday date of the given years (plus a spilled Dec 31)."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.make_date(F.lit(first_year - 1), F.lit(12), F.lit(31)),
        F.make_date(F.lit(last_year), F.lit(12), F.lit(31)))).alias("date"))
    return days.where(is_observed_holiday(F.col("date")))


def duckdb_holiday_sql(d: str) -> str:
    """The same holiday rule as a DuckDB SQL expression over date expression ``d``."""
    dow = f"dayofweek({d})"  # DuckDB: 0 = Sunday
    parts = []
    for month, day in FIXED_HOLIDAYS:
        parts.append(f"(month({d}) = {month} AND day({d}) = {day} AND {dow} BETWEEN 1 AND 5)")
        parts.append(f"({dow} = 5 AND month({d} + 1) = {month} AND day({d} + 1) = {day})")
        parts.append(f"({dow} = 1 AND month({d} - 1) = {month} AND day({d} - 1) = {day})")
    for month, weekday, first, last in FLOATING_HOLIDAYS:
        parts.append(f"(month({d}) = {month} AND {dow} = {weekday - 1} AND day({d}) BETWEEN {first} AND {last})")
    return "(" + " OR ".join(parts) + ")"


def duckdb_day_type_sql(d: str) -> str:
    return (f"CASE WHEN {d} IS NULL THEN NULL WHEN {duckdb_holiday_sql(d)} THEN 'holiday' "
            f"WHEN dayofweek({d}) IN (0, 6) THEN 'weekend' ELSE 'workday' END")
