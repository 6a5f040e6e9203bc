"""Exploration jobs over the audit and span streams: recent counts, filters and profiles.

Every job takes a session and the folder holding the tables, and returns a
DataFrame; nothing is collected. The ``*_SQL`` constants state the same results
in DuckDB SQL over the tables registered as views, and the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventml.functions.schema import col, leaves
from eventml.operators import profile
from eventml.operators.recent import conditional_counts, label_balance, within_last
from eventml.sources.tables import documents, read_table

AS_OF = "2026-03-01T05:00:00Z"


# ---------------------------------------------------------------- recent counts

def class_balance_30d(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                      label: str = "ping_one.audit.risk.level") -> DataFrame:
    """Identity-audit documents of the last 30 days per risk level, largest first.

    Used before training to see whether the classes are balanced.
    """
    recent = within_last(read_table(spark, data_dir, "identity_audit"), "30 days", as_of)
    return label_balance(recent, label, "risk_level")


CLASS_BALANCE_30D_SQL = """
SELECT ping_one.audit.risk.level AS risk_level, count(*)::BIGINT AS doc_count
FROM identity_audit
WHERE event_time > TIMESTAMPTZ '2026-03-01 05:00:00+00' - INTERVAL 30 DAY
GROUP BY 1 ORDER BY doc_count DESC, risk_level ASC NULLS LAST
"""


def privileged_db_activity_counts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Database audit events of the last 30 days, and how many used SYSDBA or DBA or dropped a table."""
    recent = within_last(read_table(spark, data_dir, "db_audit"), "30 days", as_of)
    priv = col("oracle.database_audit.privilege")
    return conditional_counts(recent, [
        ("sysdba_count", priv == "SYSDBA"),
        ("dba_count", priv == "DBA"),
        ("drop_count", col("oracle.database_audit.action") == "DROP TABLE"),
    ])


PRIVILEGED_DB_ACTIVITY_COUNTS_SQL = """
SELECT count(*)::BIGINT AS total,
       sum(CASE WHEN oracle.database_audit.privilege = 'SYSDBA' THEN 1 ELSE 0 END)::BIGINT AS sysdba_count,
       sum(CASE WHEN oracle.database_audit.privilege = 'DBA' THEN 1 ELSE 0 END)::BIGINT AS dba_count,
       sum(CASE WHEN oracle.database_audit.action = 'DROP TABLE' THEN 1 ELSE 0 END)::BIGINT AS drop_count
FROM db_audit
WHERE event_time > TIMESTAMPTZ '2026-03-01 05:00:00+00' - INTERVAL 30 DAY
"""


def suspicious_signal_counts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Application audit documents of the last 30 days and how many show each risk signal."""
    recent = documents(within_last(read_table(spark, data_dir, "app_audit"), "30 days", as_of)
                       .select("row_id", "audit.risk_score", "audit.off_hours", "audit.new_device", "audit.vpn_detected",
                               "audit.mfa_used", col("source.geo.country_iso_code").alias("country")))
    country = F.col("country")
    return conditional_counts(recent, [
        ("high_risk", F.col("risk_score") > 75),
        ("off_hours", F.col("off_hours")),
        ("new_device", F.col("new_device")),
        ("vpn", F.col("vpn_detected")),
        ("no_mfa", ~F.col("mfa_used")),
        ("foreign", country.isNotNull() & (country != "US")),
    ])


SUSPICIOUS_SIGNAL_COUNTS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (row_id) row_id, audit, source FROM app_audit
  WHERE event_time > TIMESTAMPTZ '2026-03-01 05:00:00+00' - INTERVAL 30 DAY)
SELECT count(*)::BIGINT AS total,
  sum(CASE WHEN audit.risk_score > 75 THEN 1 ELSE 0 END)::BIGINT AS high_risk,
  sum(CASE WHEN audit.off_hours THEN 1 ELSE 0 END)::BIGINT AS off_hours,
  sum(CASE WHEN audit.new_device THEN 1 ELSE 0 END)::BIGINT AS new_device,
  sum(CASE WHEN audit.vpn_detected THEN 1 ELSE 0 END)::BIGINT AS vpn,
  sum(CASE WHEN NOT audit.mfa_used THEN 1 ELSE 0 END)::BIGINT AS no_mfa,
  sum(CASE WHEN source.geo.country_iso_code IS NOT NULL AND source.geo.country_iso_code <> 'US'
           THEN 1 ELSE 0 END)::BIGINT AS "foreign"
FROM d
"""


def events_in_window(spark: SparkSession, data_dir: str, as_of: str = "2026-02-27T20:00:00Z",
                     interval: str = "15 minutes") -> DataFrame:
    """Application audit documents newer than ``as_of - interval`` (no upper bound)."""
    recent = within_last(read_table(spark, data_dir, "app_audit"), interval, as_of)
    return documents(recent.select("row_id", F.col("event_time").alias("ts")))


EVENTS_IN_WINDOW_SQL = """
SELECT DISTINCT row_id, event_time AS ts FROM app_audit
WHERE event_time > TIMESTAMPTZ '2026-02-27 20:00:00+00' - INTERVAL 15 MINUTE
"""


def filter_events(spark: SparkSession, data_dir: str, role: str = "admin", outcome: str = "failure",
                  min_score: float = 65) -> DataFrame:
    """Audit documents whose roles contain ``role``, with that exact outcome and a score of at least ``min_score``."""
    df = read_table(spark, data_dir, "app_audit")
    hits = df.where(F.array_contains(col("user.roles"), role)
                    & (col("event.outcome") == outcome)
                    & (col("audit.risk_score") >= min_score))
    return documents(hits.select("row_id", F.col("event_time").alias("ts"), col("user.id").alias("user_id"),
                                 col("audit.risk_score").alias("risk_score")))


FILTER_EVENTS_SQL = """
SELECT DISTINCT row_id, event_time AS ts, "user".id AS user_id, audit.risk_score AS risk_score
FROM app_audit
WHERE list_contains("user".roles, 'admin') AND event.outcome = 'failure' AND audit.risk_score >= 65
"""


# ---------------------------------------------------------------- field profiles

def field_coverage(spark: SparkSession, data_dir: str, table: str = "app_audit") -> DataFrame:
    """For every leaf field: documents, documents carrying a value, and the null share."""
    return profile.field_coverage(read_table(spark, data_dir, table))


def numeric_profile(spark: SparkSession, data_dir: str, table: str = "apm_spans") -> DataFrame:
    """Minimum, maximum, mean and count of every numeric leaf field, in one pass."""
    return profile.numeric_profile(read_table(spark, data_dir, table))


def field_cardinality(spark: SparkSession, data_dir: str, table: str = "app_audit") -> DataFrame:
    """Exact distinct values of every text and boolean leaf, classed constant, low or high."""
    return profile.field_cardinality(read_table(spark, data_dir, table))


def field_cardinality_approx(spark: SparkSession, data_dir: str, table: str = "app_audit") -> DataFrame:
    """Estimated distinct values per text and boolean leaf, with the class kept exact."""
    return profile.field_cardinality_approx(read_table(spark, data_dir, table))


PROFILE_FEATURES = ["audit.risk_score", "audit.mfa_used", "audit.off_hours", "audit.new_device",
                    "audit.vpn_detected"]


def profile_by_class(spark: SparkSession, data_dir: str, label: str = "audit.is_suspicious",
                     features: list[str] = PROFILE_FEATURES) -> DataFrame:
    """Per feature and label value: documents, filled documents, mean and population deviation.

    Booleans count as 1 and 0, which makes their mean the share of true values.
    """
    df = read_table(spark, data_dir, "app_audit")
    slim = documents(df.select("row_id", col(label).alias("label"),
                               *[col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)]))
    slim = slim.where(F.col("label").isNotNull())
    long = slim.select("label", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"f{i}").alias("x")) for i, f in enumerate(features)])))
    return long.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("docs"), F.count("x").alias("non_null"),
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("stddev"))


CATEGORY_FEATURES = ["event.action", "event.outcome", "source.geo.country_iso_code", "user.roles"]


def category_share_by_class(spark: SparkSession, data_dir: str, label: str = "audit.is_suspicious",
                            features: list[str] = CATEGORY_FEATURES) -> DataFrame:
    """Per label value, the share of documents carrying each value of the categorical features.

    A null value is a value of its own; each element of an array counts once per document.
    """
    df = read_table(spark, data_dir, "app_audit")
    types = dict(leaves(df.schema))
    slim = documents(df.select("row_id", col(label).alias("label"),
                               *[col(f).alias(f"c{i}") for i, f in enumerate(features)]))
    slim = slim.where(F.col("label").isNotNull())
    items = []
    for i, f in enumerate(features):
        c = F.col(f"c{i}")
        if isinstance(types[f], T.ArrayType):
            vals = F.when(F.size(c) > 0, F.array_distinct(c)).otherwise(F.array(F.lit(None).cast("string")))
        else:
            vals = F.array(c.cast("string"))
        items.append(F.struct(F.lit(f).alias("feature"), vals.alias("vals")))
    per_label = slim.groupBy("label").agg(F.count(F.lit(1)).alias("label_docs"))
    long = (slim.select("label", F.inline(F.array(*items)))
            .select("label", "feature", F.explode("vals").alias("value")))
    counts = long.groupBy("feature", "label", "value").agg(F.count(F.lit(1)).alias("docs"))
    return counts.join(F.broadcast(per_label), "label").select(
        "feature", "label", "value", "docs", (F.col("docs") / F.col("label_docs")).alias("share"))


# ---------------------------------------------------------------- span durations

def span_duration_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per span type: the normal range (5th to 95th percentile), median and 99th percentile of duration."""
    spans = documents(read_table(spark, data_dir, "apm_spans")
                      .select("row_id", col("span.type").alias("span_type"),
                              col("span.duration.us").alias("us")))
    probs = [0.05, 0.5, 0.95, 0.99]
    q = profile.exact_percentiles(spans, "span_type", "us", probs)
    docs = spans.groupBy("span_type").agg(F.count("us").alias("docs"))
    out = docs.join(q, docs["span_type"].eqNullSafe(q["span_type"]), "left").select(
        docs["span_type"], "docs", *[F.col(f"q{i}").alias(n) for i, n in enumerate(["p05", "p50", "p95", "p99"])])
    return out


SPAN_DURATION_BASELINE_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) row_id, span.type AS span_type, span.duration.us AS us FROM apm_spans)
SELECT span_type, count(us)::BIGINT AS docs,
  quantile_cont(us, 0.05) AS p05, quantile_cont(us, 0.5) AS p50,
  quantile_cont(us, 0.95) AS p95, quantile_cont(us, 0.99) AS p99
FROM d GROUP BY span_type
"""


def span_duration_baseline_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Span duration percentiles per type from mergeable sketches (rank error about 1/accuracy)."""
    spans = documents(read_table(spark, data_dir, "apm_spans")
                      .select("row_id", col("span.type").alias("span_type"),
                              col("span.duration.us").alias("us")))
    est = F.percentile_approx("us", [0.05, 0.5, 0.95, 0.99], accuracy)
    return spans.groupBy("span_type").agg(F.count("us").alias("docs"), est.alias("q")).select(
        "span_type", "docs", *[F.col("q")[i].cast("double").alias(n)
                               for i, n in enumerate(["p05", "p50", "p95", "p99"])])
