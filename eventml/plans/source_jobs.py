"""Jobs about sources and schemas: views over several streams, templates and their evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventml.functions.schema import col, leaves, matches_any
from eventml.session import run_dir
from eventml.sources import tables, upgrade
from eventml.sources.tables import EVENT_TABLES, documents, read_table


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity and database audit documents as one input, by field name.

    The whole schemas are compared first; a path typed two ways fails the job
    before any row is read.
    """
    named = {t: read_table(spark, data_dir, t) for t in ("identity_audit", "db_audit")}
    u = tables.union_sources(named)
    return u.select(
        F.col("_source").alias("source"), "row_id", F.col("event_time").alias("ts"), col("event.outcome").alias("outcome"),
        col("user.roles").alias("roles"), col("ping_one.audit.risk.score").alias("risk_score"),
        col("ping_one.audit.risk.level").alias("risk_level"),
        col("oracle.database_audit.action").alias("db_action"),
        col("oracle.database_audit.privilege").alias("db_privilege"))


UNION_SOURCES_SQL = """
SELECT 'identity_audit' AS source, row_id, event_time AS ts, event.outcome AS outcome, NULL::VARCHAR[] AS roles,
       ping_one.audit.risk.score AS risk_score, ping_one.audit.risk.level AS risk_level,
       NULL::VARCHAR AS db_action, NULL::VARCHAR AS db_privilege FROM identity_audit
UNION ALL
SELECT 'db_audit', row_id, event_time, event.outcome, "user".roles, NULL, NULL,
       oracle.database_audit.action, oracle.database_audit.privilege FROM db_audit
"""


def read_data_view(spark: SparkSession, data_dir: str, patterns: str = "*_audit") -> DataFrame:
    """Every event table matching the wildcard patterns as one view with a time field."""
    view = tables.read_view(spark, data_dir, patterns)
    slim = view.select(F.col("_source").alias("source"), "row_id", F.col("event_time").alias("ts"), col("event.outcome").alias("outcome"))
    return slim.dropDuplicates(["source", "row_id"])


READ_DATA_VIEW_SQL = """
SELECT DISTINCT 'app_audit' AS source, row_id, event_time AS ts, event.outcome AS outcome FROM app_audit
UNION ALL SELECT DISTINCT 'identity_audit', row_id, event_time, event.outcome FROM identity_audit
UNION ALL SELECT DISTINCT 'db_audit', row_id, event_time, event.outcome FROM db_audit
"""


def rank_sources(spark: SparkSession, data_dir: str, keywords: list[str] = ["identity"]) -> DataFrame:
    """Size, schema width and recency of each event table, ranked as candidate sources."""
    parts = None
    for t in EVENT_TABLES:
        df = read_table(spark, data_dir, t)
        width = len(leaves(df.schema))
        match = any(k.lower() in t.lower() for k in keywords)
        one = df.agg(F.count_distinct("row_id").alias("docs"), F.min("event_time").alias("first_ts"),
                     F.max("event_time").alias("last_ts")).select(
            F.lit(t).alias("table_name"), "docs", F.lit(width).alias("leaf_fields"), "first_ts", "last_ts",
            F.lit(match).alias("name_match"))
        parts = one if parts is None else parts.unionByName(one)
    # one row per table: a global window is fine here
    w = Window.orderBy(F.col("name_match").desc(), F.col("last_ts").desc_nulls_last(),
                       F.col("leaf_fields").desc(), F.col("docs").desc(), F.col("table_name"))
    return parts.withColumn("rank", F.row_number().over(w).cast("int"))


def analyzed_field_list(spark: SparkSession, data_dir: str, includes: list[str] = [],
                        excludes: list[str] = ["user.id", "user.name", "user.email", "audit.session_id",
                                               "event_time", "message"],
                        table: str = "app_audit") -> DataFrame:
    """Resolve include and exclude wildcards against the table's leaf fields."""
    schema = read_table(spark, data_dir, table).schema
    return spark.createDataFrame(resolve_fields(schema, includes, excludes), "path string, spark_type string")


def resolve_fields(schema: T.StructType, includes: list[str], excludes: list[str]) -> list[tuple[str, str]]:
    """Leaves kept by includes (all when empty) minus excludes; an unmatched exclude is an error."""
    all_leaves = leaves(schema)
    for e in excludes:
        if not any(matches_any(p, [e]) for p, _ in all_leaves):
            raise ValueError(f"excluded field {e} matches no field of the table")
    kept = [(p, t) for p, t in all_leaves if not includes or matches_any(p, includes)]
    kept = [(p, t) for p, t in kept if not matches_any(p, excludes)]
    return [(p, t.simpleString()) for p, t in kept]


def field_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths that the latest declared templates type differently, with the types and templates."""
    latest = tables.latest_template(read_table(spark, data_dir, "field_mappings"))
    return (latest.groupBy("path")
            .agg(F.array_sort(F.collect_set("field_type")).alias("types"),
                 F.array_sort(F.collect_set("template")).alias("templates"))
            .where(F.size("types") >= 2))


FIELD_TYPE_CONFLICTS_SQL = """
WITH l AS (SELECT template, path, arg_max(field_type, version) AS field_type FROM field_mappings GROUP BY ALL)
SELECT path, list_sort(list_distinct(list(field_type))) AS types, list_sort(list_distinct(list(template))) AS templates
FROM l GROUP BY path HAVING count(DISTINCT field_type) >= 2
"""


def evolve_stream_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each template's paths over all versions: when added, kept, or retyped (a conflict)."""
    m = read_table(spark, data_dir, "field_mappings")
    g = m.groupBy("template", "path").agg(
        F.min("version").alias("first_version"),
        F.min_by("field_type", "version").alias("field_type"),
        F.max_by("field_type", "version").alias("last_type"),
        F.count_distinct("field_type").alias("n_types"))
    return g.select(
        "template", "path", F.col("first_version").cast("int"), "field_type",
        F.when(F.col("n_types") > 1, "conflict").when(F.col("first_version") == 1, "kept").otherwise("added")
        .alias("status"),
        F.when(F.col("n_types") > 1, F.col("last_type")).alias("new_type"))


EVOLVE_STREAM_SCHEMA_SQL = """
SELECT template, path, min(version)::INT AS first_version, arg_min(field_type, version) AS field_type,
  CASE WHEN count(DISTINCT field_type) > 1 THEN 'conflict' WHEN min(version) = 1 THEN 'kept' ELSE 'added' END AS status,
  CASE WHEN count(DISTINCT field_type) > 1 THEN arg_max(field_type, version) END AS new_type
FROM field_mappings GROUP BY template, path
"""


def template_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields stored but not declared, declared but not stored, or stored with another type."""
    latest = tables.latest_template(read_table(spark, data_dir, "field_mappings"))
    stored = []
    for t in EVENT_TABLES:
        for path, dtype in leaves(read_table(spark, data_dir, t).schema):
            stored.append((t, path, dtype.simpleString()))
    stored_df = spark.createDataFrame(stored, "template string, spath string, stored_type string")
    # the two leaves of a point count as the point's one path
    geo = F.regexp_replace("spath", r"\.(lat|lon)$", "")
    stored_df = stored_df.withColumn("path", geo).groupBy("template", "path").agg(
        F.when(F.count(F.lit(1)) > 1, F.concat(F.lit("struct<"), F.concat_ws(",", F.array_sort(
            F.collect_list(F.concat(F.regexp_extract("spath", r"([^.]+)$", 1), F.lit(":"), F.col("stored_type"))))),
            F.lit(">"))).otherwise(F.first("stored_type")).alias("stored"),
        F.first("spath").alias("spath"))
    # stored leaves that are not points keep their own path
    declared = latest.select("template", "path", "field_type")
    mapping = F.create_map(*[x for k, v in tables.TEMPLATE_TYPES.items() for x in (F.lit(k), F.lit(v))])
    joined = declared.join(stored_df, ["template", "path"], "full_outer")
    elem = F.regexp_replace(F.col("stored"), r"^array<(.*)>$", "$1")
    issue = (F.when(F.col("field_type").isNull(), "not_declared")
             .when(F.col("stored").isNull(), "not_stored")
             .when(mapping[F.col("field_type")] != elem, "type_mismatch"))
    out = joined.select(F.col("template").alias("table_name"), "path", issue.alias("issue"),
                        F.col("field_type").alias("declared"), "stored")
    return out.where(F.col("issue").isNotNull())


def conform_to_template(spark: SparkSession, data_dir: str, table: str = "app_audit") -> DataFrame:
    """Incoming rows given exactly the template's nested types; absent fields null, dirty leaves null."""
    raw = read_table(spark, data_dir, table)
    schema = tables.template_for(spark, data_dir, table, raw.schema)
    return tables.conform(raw, schema)


def upgrade_stored_streams(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring every event table to its latest template in ``store`` and say what happened to each field.

    A table with a field that can't change its type without loss is left alone. ``non_null`` counts the rows of the
    upgraded table that have a value there. Running it again on the same ``store`` changes nothing.
    """
    latest = tables.latest_template(read_table(spark, data_dir, "field_mappings")).collect()  # one row per declared path
    store = store or run_dir(spark, "upgraded_streams")
    rows = []
    for t in EVENT_TABLES:
        current = upgrade.current_version(spark, f"{store}/{t}")
        source = spark.read.parquet(current) if current else read_table(spark, data_dir, t)
        declared = {r["path"]: tables.TEMPLATE_TYPES[r["field_type"]] for r in latest if r["template"] == t}
        rows += [(t, *r) for r in upgrade.upgrade_table(source, declared, f"{store}/{t}")]
    return spark.createDataFrame(rows, "table_name string, path string, change string, non_null long")
