"""Backfills: labelled audit streams and trace spans for the days before a date.

Rows per local day and hour follow the business calendar; every stream is
generated and appended by Spark, partitioned by local event date, with the
declared nested schema of its template. Each run also writes a load report
(rows written and failed per stream and day).
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.functions import calendar
from eventml.operators import generate, schedule
from eventml.session import path_exists, run_dir
from eventml.sources import tables
from eventml.sources.tables import read_table

TZ = "America/New_York"
LOG_STREAMS = ["app_audit", "identity_audit", "db_audit"]


def backfill(spark: SparkSession, data_dir: str, streams: list[str], as_of: str, days: int, per_day: int,
             anomaly_pct: float, tz: str, profile: str, seed: int, out: str) -> DataFrame:
    """Generate and append each stream; returns rows written per (stream, event_date, hour)."""
    profiles = read_table(spark, data_dir, "day_profiles")
    plan = schedule.daily_schedule(spark, as_of, days, per_day, profiles, profile)
    alloc = schedule.hourly_allocation(plan)
    reports = []
    for i, stream in enumerate(streams):
        stream_seed = seed * 1000 + i
        times = schedule.event_times(alloc, tz, stream_seed)
        rows = generate.BUILDERS[stream](times, anomaly_pct, stream_seed)
        declared = tables.template_for(spark, data_dir, stream, rows.schema)
        typed = tables.conform(rows, declared).withColumn(
            "event_date", calendar.local_date(F.col("event_time"), tz))
        if path_exists(spark, f"{out}/{stream}"):
            # a repeated run finds its rows there already; only the dates it covers are read
            there = spark.read.parquet(f"{out}/{stream}").select("event_date", "row_id")
            typed = typed.join(there.join(typed.select("event_date").distinct(), "event_date", "left_semi"),
                               ["event_date", "row_id"], "left_anti")
        typed.write.mode("append").partitionBy("event_date").parquet(f"{out}/{stream}")
        written = spark.read.parquet(f"{out}/{stream}")
        # a row fails when it lost its event time or id while taking the declared types
        reports.append(written.groupBy("event_date").agg(
            F.count_if(F.col("event_time").isNotNull() & F.col("row_id").isNotNull()).alias("written"),
            F.count_if(F.col("event_time").isNull() | F.col("row_id").isNull()).alias("failed"))
            .withColumn("stream", F.lit(stream)))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report.write.mode("overwrite").parquet(f"{out}/_load_report")
    parts = None
    for stream in streams:
        w = spark.read.parquet(f"{out}/{stream}").select(
            F.lit(stream).alias("stream"), "event_date", F.hour(calendar.local_time(F.col("event_time"), tz))
            .cast("int").alias("hour"))
        parts = w if parts is None else parts.unionByName(w)
    return parts.groupBy("stream", "event_date", "hour").agg(F.count(F.lit(1)).alias("rows"))


def backfill_log_streams(spark: SparkSession, data_dir: str, as_of: str = "2026-03-01", days: int = 30,
                         per_day: int = 2000, anomaly_pct: float = 15, tz: str = TZ, profile: str = "default",
                         seed: int = 42, out: str | None = None) -> DataFrame:
    """Generate the application, identity and database audit streams for the days before ``as_of``."""
    generate.check_anomaly_pct(anomaly_pct, 1, 49)
    out = out or run_dir(spark, "backfill_logs")
    return backfill(spark, data_dir, LOG_STREAMS, as_of, days, per_day, anomaly_pct, tz, profile, seed, out)


def backfill_spans(spark: SparkSession, data_dir: str, as_of: str = "2026-03-01", days: int = 30,
                   per_day: int = 3000, anomaly_pct: float = 5, tz: str = TZ, profile: str = "default",
                   seed: int = 42, out: str | None = None) -> DataFrame:
    """Generate trace spans with injected, labelled anomalies for the days before ``as_of``."""
    if anomaly_pct > 20:
        warnings.warn(f"anomaly_pct {anomaly_pct} is above 20: anomalies will no longer be rare", stacklevel=2)
    generate.check_anomaly_pct(anomaly_pct, 0, 100)
    out = out or run_dir(spark, "backfill_spans")
    counts = backfill(spark, data_dir, ["apm_spans"], as_of, days, per_day, anomaly_pct, tz, profile, seed, out)
    return counts.select("event_date", "hour", "rows")


def synthetic_table(spark: SparkSession, data_dir: str, spec: str = "branch_access", rows: int | None = None,
                    like: str = "app_audit", seed: int = 42) -> DataFrame:
    """A new source built from one field list of ``field_specs``.

    Without ``rows`` the table takes the volume and time span of the ``like``
    stream, so a new source can be tried beside an existing one at the same
    size. The rows are drawn from hashes of the row number and the seed, so
    the same arguments give the same table under any partitioning.
    """
    specs = read_table(spark, data_dir, "field_specs")
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    t = F.col(tables.TIME_FIELD)
    span = read_table(spark, data_dir, like).agg(
        F.count(F.lit(1)).alias("n"), F.date_format(F.min(t), iso).alias("lo"), F.date_format(F.max(t), iso).alias("hi"))
    n, lo, hi = span.collect()[0]
    time_range = {"start": lo, "end": hi} if lo is not None and hi is not None and hi > lo else {}
    return generate.generate_table(spark, specs, spec, int(rows if rows is not None else n), seed, **time_range)
