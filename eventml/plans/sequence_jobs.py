"""Sequence jobs over the audit streams: gaps, merged timeline and identity-then-database pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.functions.schema import col
from eventml.operators.sequence import followed_by, gap_sessions, global_sequence, inter_arrival
from eventml.session import work_root
from eventml.sources.tables import documents, read_table

PRIVILEGED = ["SYSDBA", "DBA", "CREATE ANY PROCEDURE"]


def inter_arrival_gaps(spark: SparkSession, data_dir: str, start: str = "2026-01-01T05:00:00Z") -> DataFrame:
    """For every application audit document, seconds since the same user's previous document."""
    df = read_table(spark, data_dir, "app_audit")
    slim = documents(df.where(F.col("event_time").isNotNull() & col("user.id").isNotNull())
                     .select("row_id", col("user.id").alias("user_id"), F.col("event_time").alias("ts")))
    out = inter_arrival(slim, "user_id", "ts", "row_id", start)
    return out.select("row_id", "user_id", "ts", "gap_seconds")


INTER_ARRIVAL_GAPS_SQL = """
WITH d AS (SELECT DISTINCT row_id, "user".id AS user_id, event_time AS ts FROM app_audit
           WHERE event_time IS NOT NULL AND "user".id IS NOT NULL)
SELECT row_id, user_id, ts,
  greatest(0.0, (epoch_us(ts) - epoch_us(coalesce(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, row_id),
                                               TIMESTAMPTZ '2026-01-01 05:00:00+00'))) / 1e6) AS gap_seconds
FROM d
"""

AUDIT_STREAMS = ["app_audit", "identity_audit", "db_audit"]


def merged_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three audit streams as one sequence in event-time order, ties by source then row id."""
    work_root(spark)
    parts = None
    for t in AUDIT_STREAMS:
        slim = documents(read_table(spark, data_dir, t).where(F.col("event_time").isNotNull())
                         .select(F.lit(t).alias("source"), "row_id", F.col("event_time").alias("ts")))
        parts = slim if parts is None else parts.unionByName(slim)
    seq = global_sequence(parts, [F.col("ts"), F.col("source"), F.col("row_id")])
    return seq.select("seq", "source", "row_id", "ts")


MERGED_TIMELINE_SQL = """
WITH u AS (
  SELECT DISTINCT 'app_audit' AS source, row_id, event_time AS ts FROM app_audit WHERE event_time IS NOT NULL
  UNION ALL SELECT DISTINCT 'identity_audit', row_id, event_time FROM identity_audit WHERE event_time IS NOT NULL
  UNION ALL SELECT DISTINCT 'db_audit', row_id, event_time FROM db_audit WHERE event_time IS NOT NULL)
SELECT row_number() OVER (ORDER BY ts, source, row_id)::BIGINT AS seq, source, row_id, ts FROM u
"""


def identity_then_privileged_db(spark: SparkSession, data_dir: str, within: str = "10 minutes",
                                privileged: list[str] = PRIVILEGED) -> DataFrame:
    """Identity events followed within ``within`` by a privileged database action of the same user."""
    n, unit = within.split()
    seconds = int(n) * {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    ident = read_table(spark, data_dir, "identity_audit").select(
        col("user.id").alias("key"), F.col("event_time").alias("ts"), F.col("row_id").alias("id"))
    db = (read_table(spark, data_dir, "db_audit")
          .where(col("oracle.database_audit.privilege").isin(privileged))
          .select(col("client.user.id").alias("key"), F.col("event_time").alias("ts"), F.col("row_id").alias("id")))
    pairs = followed_by(ident, db, seconds)
    return pairs.select(F.col("a_id").alias("identity_row_id"), F.col("b_id").alias("db_row_id"),
                        F.col("key").alias("user_id"), "gap_seconds")


IDENTITY_THEN_PRIVILEGED_DB_SQL = """
SELECT i.row_id AS identity_row_id, d.row_id AS db_row_id, i."user".id AS user_id,
       (epoch_us(d.event_time) - epoch_us(i.event_time)) / 1e6 AS gap_seconds
FROM identity_audit i JOIN db_audit d ON i."user".id = d.client."user".id
WHERE d.oracle.database_audit.privilege IN ('SYSDBA', 'DBA', 'CREATE ANY PROCEDURE')
  AND d.event_time >= i.event_time AND d.event_time <= i.event_time + INTERVAL 10 MINUTE
"""


def privileged_access_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 60) -> DataFrame:
    """Each person's application, identity and database events as sessions, with what happened in them.

    ``escalated`` marks sessions where an identity event is followed (or met) by privileged database work.
    """
    parts = None
    for table, person in (("app_audit", "user.id"), ("identity_audit", "user.id"), ("db_audit", "client.user.id")):
        df = read_table(spark, data_dir, table)
        privileged = (col("oracle.database_audit.privilege").isin(PRIVILEGED) if table == "db_audit" else F.lit(False))
        slim = documents(df.select(
            "row_id", col(person).alias("key"), F.col("event_time").alias("ts"), F.lit(table).alias("stream"),
            F.coalesce(F.lower(F.trim(col("event.outcome"))) == "failure", F.lit(False)).alias("failed"),
            F.coalesce(privileged, F.lit(False)).alias("privileged"))).where("key is not null and ts is not null")
        parts = slim if parts is None else parts.unionByName(slim)

    def events(condition: Column) -> tuple:
        return F.sum, condition.cast("long")

    stream = F.col("stream")
    found = gap_sessions(parts, gap_minutes * 60, {
        "app_events": events(stream == "app_audit"), "identity_events": events(stream == "identity_audit"),
        "db_events": events(stream == "db_audit"), "failures": events(F.col("failed")),
        "privileged_events": events(F.col("privileged")),
        "first_identity": (F.min, F.when(stream == "identity_audit", F.col("ts"))),
        "last_privileged": (F.max, F.when(F.col("privileged"), F.col("ts")))})
    escalated = F.coalesce(F.col("last_privileged") >= F.col("first_identity"), F.lit(False))
    return found.select(F.col("key").alias("user_id"), "session_start", "session_end", "app_events", "identity_events",
                        "db_events", "failures", "privileged_events", escalated.alias("escalated"))


PRIVILEGED_ACCESS_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT row_id, "user".id AS k, event_time AS ts, 'a' AS s, event.outcome AS o, NULL AS p FROM app_audit
  UNION ALL SELECT DISTINCT row_id, "user".id, event_time, 'i', event.outcome, NULL FROM identity_audit
  UNION ALL SELECT DISTINCT row_id, client."user".id, event_time, 'd', event.outcome, oracle.database_audit.privilege
            FROM db_audit),
g AS (SELECT *, coalesce(lower(trim(o)) = 'failure', false) AS f,
        coalesce(p IN ('SYSDBA', 'DBA', 'CREATE ANY PROCEDURE'), false) AS v,
        coalesce(ts - lag(ts) OVER (PARTITION BY k ORDER BY ts) > INTERVAL 60 MINUTE, true) AS fresh
      FROM e WHERE k IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY k ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT k AS user_id, min(ts) AS session_start, max(ts) AS session_end, count_if(s = 'a') AS app_events,
  count_if(s = 'i') AS identity_events, count_if(s = 'd') AS db_events, count_if(f) AS failures,
  count_if(v) AS privileged_events, coalesce(max(ts) FILTER (v) >= min(ts) FILTER (s = 'i'), false) AS escalated
FROM n GROUP BY k, session
"""
