"""Calendar jobs: business days, planned volumes, event times and day tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.functions import calendar
from eventml.functions.calendar import duckdb_day_type_sql
from eventml.functions.schema import col
from eventml.operators import schedule
from eventml.sources.tables import EVENT_TABLES, documents, read_table

TZ = "America/New_York"


def business_days(spark: SparkSession, data_dir: str, start: str = "2026-01-01", end: str = "2026-02-28",
                  profile: str = "default") -> DataFrame:
    """One row per date with its business-day flag, day kind and the profile's volume shape."""
    return schedule.business_days(spark, start, end, read_table(spark, data_dir, "day_profiles"), profile)


BUSINESS_DAYS_SQL = f"""
WITH d AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS date),
k AS (SELECT date, {duckdb_day_type_sql('date')} = 'workday' AS is_business_day FROM d)
SELECT k.date, k.is_business_day, CASE WHEN k.is_business_day THEN 'workday' ELSE 'reduced' END AS day_kind,
       p.factor, p.peak_hour, p.weights
FROM k LEFT JOIN day_profiles p
  ON p.profile = 'default' AND p.day_kind = CASE WHEN k.is_business_day THEN 'workday' ELSE 'reduced' END
"""


def daily_schedule(spark: SparkSession, data_dir: str, as_of: str = "2026-03-01", days: int = 30,
                   per_day: int = 2000, profile: str = "default") -> DataFrame:
    """Planned event count for each full day before ``as_of``, scaled by the calendar."""
    plan = schedule.daily_schedule(spark, as_of, days, per_day, read_table(spark, data_dir, "day_profiles"), profile)
    return plan.select("day", "day_kind", "count")


DAILY_SCHEDULE_SQL = f"""
WITH d AS (SELECT unnest(generate_series(DATE '2026-03-01' - 30, DATE '2026-03-01' - 1, INTERVAL 1 DAY))::DATE AS day),
k AS (SELECT day, CASE WHEN {duckdb_day_type_sql('day')} = 'workday' THEN 'workday' ELSE 'reduced' END AS day_kind FROM d)
SELECT k.day, k.day_kind, greatest(1, round_even(2000 * p.factor, 0))::BIGINT AS count
FROM k JOIN day_profiles p ON p.profile = 'default' AND p.day_kind = k.day_kind
"""


def hourly_allocation(spark: SparkSession, data_dir: str, as_of: str = "2026-03-01", days: int = 30,
                      per_day: int = 2000, profile: str = "default") -> DataFrame:
    """Each planned day's count spread over its hours, keeping the day total exact."""
    plan = schedule.daily_schedule(spark, as_of, days, per_day, read_table(spark, data_dir, "day_profiles"), profile)
    return schedule.hourly_allocation(plan)


HOURLY_ALLOCATION_SQL = f"""
WITH d AS (SELECT unnest(generate_series(DATE '2026-03-01' - 30, DATE '2026-03-01' - 1, INTERVAL 1 DAY))::DATE AS day),
k AS (SELECT day, CASE WHEN {duckdb_day_type_sql('day')} = 'workday' THEN 'workday' ELSE 'reduced' END AS day_kind FROM d),
s AS (SELECT k.day, greatest(1, round_even(2000 * p.factor, 0)) AS cnt, p.peak_hour, p.weights,
             list_reduce(p.weights, lambda a, b: a + b) AS wsum
      FROM k JOIN day_profiles p ON p.profile = 'default' AND p.day_kind = k.day_kind),
h AS (SELECT day, cnt, peak_hour, (g.i - 1)::INT AS hour, round_even(cnt * weights[g.i] / wsum, 0) AS r
      FROM s, (SELECT unnest(range(1, 25)) AS i) g),
t AS (SELECT day, sum(r) AS tot FROM h GROUP BY day)
SELECT h.day, h.hour, (CASE WHEN h.hour = h.peak_hour THEN h.r + (h.cnt - t.tot) ELSE h.r END)::BIGINT AS rows
FROM h JOIN t USING (day)
WHERE (CASE WHEN h.hour = h.peak_hour THEN h.r + (h.cnt - t.tot) ELSE h.r END) <> 0
"""


def event_times(spark: SparkSession, data_dir: str, as_of: str = "2026-03-01", days: int = 30,
                per_day: int = 2000, profile: str = "default", tz: str = TZ, seed: int = 42) -> DataFrame:
    """One reproducible UTC event time per allocated event, inside its local hour."""
    plan = schedule.daily_schedule(spark, as_of, days, per_day, read_table(spark, data_dir, "day_profiles"), profile)
    return schedule.event_times(schedule.hourly_allocation(plan), tz, seed)


def top_up_today(spark: SparkSession, data_dir: str, as_of: str = "2026-02-27T16:30:00Z", per_day: int = 1_000_000,
                 profile: str = "default", tz: str = TZ, table: str = "app_audit") -> DataFrame:
    """The rest of today's events for a stream: the day's target minus what is written, over the hours left."""
    now = F.to_timestamp(F.lit(as_of))
    local_now = calendar.local_time(now, tz)
    profiles = read_table(spark, data_dir, "day_profiles").where(F.col("profile") == profile)
    day_start = F.to_utc_timestamp(F.to_timestamp(F.to_date(local_now)), tz)
    day_end = F.to_utc_timestamp(F.to_timestamp(F.date_add(F.to_date(local_now), 1)), tz)
    stream = read_table(spark, data_dir, table)
    # the UTC bounds reach the Parquet scan; the local date test keeps the result exact
    today = (stream.where((F.col("event_time") >= day_start) & (F.col("event_time") < day_end))
             .where(calendar.local_date(F.col("event_time"), tz) == F.to_date(local_now)))
    written = today.agg(F.count_distinct("row_id").alias("written")).collect()[0]["written"]
    base = spark.range(1).select(F.to_date(local_now).alias("d"), F.hour(local_now).alias("h"),
                                 F.lit(written).cast("long").alias("written"))
    base = base.withColumn("day_kind", calendar.day_kind(F.col("d")))
    plan = base.join(profiles, "day_kind")
    target = schedule.day_count(per_day, F.col("factor"))
    plan = plan.withColumn("remaining", F.greatest(F.lit(0), target - F.col("written")).cast("double"))
    hours = schedule.top_up_hours(F.col("remaining"), F.col("weights"), F.col("h"))
    out = plan.select(F.posexplode(hours).alias("hour", "rows"))
    return out.where(F.col("rows") > 0).select(F.col("hour").cast("int"), F.col("rows").cast("long"))


def tag_day_type(spark: SparkSession, data_dir: str, tz: str = TZ) -> DataFrame:
    """Tag each application audit document as a holiday, weekend or workday in local time."""
    df = documents(read_table(spark, data_dir, "app_audit").where(F.col("event_time").isNotNull())
                   .select("row_id", "event_time"))
    d = calendar.local_date(F.col("event_time"), tz)
    return df.select("row_id", d.alias("local_date"), calendar.day_type(d).alias("day_type"))


TAG_DAY_TYPE_SQL = f"""
WITH d AS (SELECT DISTINCT row_id, (event_time AT TIME ZONE 'America/New_York')::DATE AS local_date
           FROM app_audit WHERE event_time IS NOT NULL)
SELECT row_id, local_date, {duckdb_day_type_sql('local_date')} AS day_type FROM d
"""


ANOMALY_FLAGS = {"app_audit": "audit.is_suspicious", "apm_spans": "labels.is_anomalous"}


def daily_volume_summary(spark: SparkSession, data_dir: str, tz: str = TZ) -> DataFrame:
    """Documents and labelled anomalies per stream and local day, with day type, subtotals and a total."""
    parts = None
    for t in EVENT_TABLES:
        df = read_table(spark, data_dir, t).where(F.col("event_time").isNotNull())
        flag = F.coalesce(col(ANOMALY_FLAGS[t]), F.lit(False)) if t in ANOMALY_FLAGS else F.lit(None).cast("boolean")
        slim = df.select(F.lit(t).alias("stream"), "row_id", "event_time", flag.alias("flag"))
        parts = slim if parts is None else parts.unionByName(slim)
    docs = parts.dropDuplicates(["stream", "row_id"])
    docs = docs.withColumn("event_date", calendar.local_date(F.col("event_time"), tz))
    rolled = docs.rollup("stream", "event_date").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum(F.when(F.col("flag").isNull(), F.lit(None)).when(F.col("flag"), F.lit(1)).otherwise(F.lit(0)))
        .cast("long").alias("anomalies"))
    return rolled.select(
        "stream", "event_date",
        F.when(F.col("event_date").isNotNull(), calendar.day_type(F.col("event_date"))).alias("day_type"),
        "docs", "anomalies")


DAILY_VOLUME_SUMMARY_SQL = f"""
WITH u AS (
  SELECT DISTINCT 'app_audit' AS stream, row_id, event_time, coalesce(audit.is_suspicious, false) AS flag FROM app_audit WHERE event_time IS NOT NULL
  UNION ALL SELECT DISTINCT 'identity_audit', row_id, event_time, NULL::BOOLEAN FROM identity_audit WHERE event_time IS NOT NULL
  UNION ALL SELECT DISTINCT 'db_audit', row_id, event_time, NULL::BOOLEAN FROM db_audit WHERE event_time IS NOT NULL
  UNION ALL SELECT DISTINCT 'apm_spans', row_id, event_time, coalesce(labels.is_anomalous, false) FROM apm_spans WHERE event_time IS NOT NULL),
d AS (SELECT stream, (event_time AT TIME ZONE 'America/New_York')::DATE AS event_date, flag FROM u)
SELECT stream, event_date,
  CASE WHEN event_date IS NULL THEN NULL ELSE {duckdb_day_type_sql('event_date')} END AS day_type,
  count(*)::BIGINT AS docs,
  sum(CASE WHEN flag IS NULL THEN NULL WHEN flag THEN 1 ELSE 0 END)::BIGINT AS anomalies
FROM d GROUP BY ROLLUP (stream, event_date)
"""


def _bucket_seconds(bucket: str) -> int:
    n, unit = bucket.split()
    unit = unit.rstrip("s").lower()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(n) * scale


def event_volume_histogram(spark: SparkSession, data_dir: str, bucket: str = "1 hour", tz: str = TZ) -> DataFrame:
    """Events per stream per local time bucket, showing working-hour peaks and weekend dips.

    Counting distinct ``row_id`` per bucket is planned as a two-level aggregate
    keyed by the row id first, so the busiest hour is spread over many tasks.
    """
    size = _bucket_seconds(bucket)
    parts = None
    for t in EVENT_TABLES:
        slim = (read_table(spark, data_dir, t).where(F.col("event_time").isNotNull())
                .select(F.lit(t).alias("source"), "row_id", "event_time"))
        parts = slim if parts is None else parts.unionByName(slim)
    local = calendar.local_time(F.col("event_time"), tz)
    start = F.timestamp_seconds(F.floor(F.unix_seconds(local) / size) * size).cast("timestamp_ntz")
    return parts.groupBy("source", start.alias("bucket_start")).agg(F.count_distinct("row_id").alias("events"))


EVENT_VOLUME_HISTOGRAM_SQL = """
WITH u AS (
  SELECT 'app_audit' AS source, row_id, event_time FROM app_audit
  UNION ALL SELECT 'identity_audit', row_id, event_time FROM identity_audit
  UNION ALL SELECT 'db_audit', row_id, event_time FROM db_audit
  UNION ALL SELECT 'apm_spans', row_id, event_time FROM apm_spans)
SELECT source, time_bucket(INTERVAL 1 HOUR, event_time AT TIME ZONE 'America/New_York') AS bucket_start,
       count(DISTINCT row_id)::BIGINT AS events
FROM u WHERE event_time IS NOT NULL GROUP BY ALL
"""
