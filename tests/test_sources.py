import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventml.plans import ingest_jobs, source_jobs
from eventml.sources import tables, upgrade
from eventml.sources.tables import read_table


def test_union_fails_naming_the_field(spark, sf001):
    named = {t: read_table(spark, sf001, t) for t in ("app_audit", "apm_spans")}
    with pytest.raises(tables.FieldTypeConflict, match="event.category"):
        tables.union_sources(named)


def test_union_fills_missing_nested_fields(spark):
    a = spark.createDataFrame([(1, (1.0, "x"))], "row_id long, s struct<p:double,q:string>")
    b = spark.createDataFrame([(2, ("y",))], "row_id long, s struct<q:string>")
    rows = {r.row_id: r for r in tables.union_sources({"a": a, "b": b}).collect()}
    assert rows[2].s.p is None and rows[2].s.q == "y" and rows[2]._source == "b"


def test_conform_fills_and_coerces(spark):
    df = spark.createDataFrame([(1, ("12", "n/a"))], "row_id long, s struct<a:string,b:string>")
    schema = T.StructType([T.StructField("row_id", T.LongType()),
                           T.StructField("s", T.StructType([T.StructField("a", T.IntegerType()),
                                                            T.StructField("b", T.DoubleType()),
                                                            T.StructField("c", T.StringType())])),
                           T.StructField("t", T.StructType([T.StructField("u", T.BooleanType())]))])
    row = tables.conform(df, schema).collect()[0]
    assert row.s.a == 12 and row.s.b is None and row.s.c is None and row.t is None


def test_excluding_an_unknown_field_fails(spark, sf001):
    with pytest.raises(ValueError, match="no.such"):
        source_jobs.analyzed_field_list(spark, sf001, excludes=["no.such"])


def test_analyzed_fields_default(spark, sf001):
    paths = {r.path for r in source_jobs.analyzed_field_list(spark, sf001).collect()}
    assert "audit.risk_score" in paths and "user.id" not in paths and "message" not in paths
    assert "row_id" not in paths


def test_read_view_requires_a_match(spark, sf001):
    with pytest.raises(ValueError):
        tables.read_view(spark, sf001, "nothing_*")


def test_template_report_finds_declared_differences(spark, sf001):
    rows = {(r.table_name, r.path): r.issue for r in source_jobs.template_conformance_report(spark, sf001).collect()}
    assert rows[("apm_spans", "service.node.configured_name")] == "not_stored"
    assert rows[("db_audit", "process.pid")] == "type_mismatch"


def test_reading_refuses_a_retyped_field_but_widens_integers(spark, sf001, tmp_path):
    schema = tables.template_for(spark, sf001, "apm_spans", read_table(spark, sf001, "apm_spans").schema)
    assert schema["span"].dataType["db"].dataType["rows_affected"].dataType == T.LongType()
    rows = [("t", "a.b", "keyword", 1), ("t", "a.b", "text", 2), ("t", "c", "keyword", 1), ("t", "c", "long", 2), ("u", "a", "long", 1)]
    spark.createDataFrame(rows, "template string, path string, field_type string, version int").write.parquet(
        str(tmp_path / "field_mappings.parquet"))
    with pytest.raises(tables.FieldTypeConflict, match="field c of t"):
        tables.template_for(spark, str(tmp_path), "t")
    assert tables.template_for(spark, str(tmp_path), "u").fieldNames() == ["row_id", "a"]


def test_upgrade_widens_adds_and_refuses(spark, tmp_path):
    rows = [(1, (5, ["x"], None), None, (1.0, None)), (1, (5, ["x"], None), None, (1.0, None)),
            (2, (None, [], "z"), "y", (None, None)), (3, None, "y", None)]
    df = spark.createDataFrame(rows, "row_id long, a struct<n:int,tags:array<string>,other:string>, b string, p struct<lat:double,lon:double>")
    declared = {"a.n": "bigint", "a.tags": "string", "a.fresh": "double", "b": "string", "q.r.s": "boolean", "q.t": "int",
                "p": "struct<lat:double,lon:double>"}
    folder = str(tmp_path / "t")
    changes = upgrade.upgrade_table(df, declared, folder)
    assert changes == [("a.fresh", "added", 0), ("a.n", "widened", 2), ("a.other", "undeclared", 1), ("a.tags", "kept", 3),
                       ("b", "kept", 2), ("p", "kept", 2), ("q.r.s", "added", 0), ("q.t", "added", 0)]
    written = spark.read.parquet(upgrade.current_version(spark, folder))
    assert written.select("a.n").schema["n"].dataType == T.LongType()
    assert written.where("row_id = 3").first().a is None and written.count() == 4
    assert written.select(df.columns).select("row_id", "a.n", "a.tags", "a.other", "b", "p").exceptAll(
        df.select("row_id", F.col("a.n").cast("long").alias("n"), "a.tags", "a.other", "b", "p")).count() == 0
    again = upgrade.upgrade_table(written, declared, folder)
    assert {c for _, c, _ in again} == {"kept", "undeclared"} and upgrade.current_version(spark, folder).endswith("version-1")
    refused = upgrade.upgrade_table(written, declared | {"b": "bigint"}, folder)
    assert ("b", "refused", None) in refused and {n for _, _, n in refused} == {None}
    assert upgrade.current_version(spark, folder).endswith("version-1")


def test_upgraded_streams_keep_every_row(spark, odd, tmp_path):
    store = str(tmp_path / "streams")
    first = {(r.table_name, r.path): r for r in source_jobs.upgrade_stored_streams(spark, odd, store).collect()}
    assert first["db_audit", "process.pid"].change == "widened" and first["apm_spans", "span.db.rows_affected"].change == "widened"
    again = {(r.table_name, r.path): r.non_null for r in source_jobs.upgrade_stored_streams(spark, odd, store).collect()}
    assert again == {k: r.non_null for k, r in first.items()}
    for t in {t for t, _ in first if all(r.change != "refused" for (u, _), r in first.items() if u == t)}:
        path = upgrade.current_version(spark, f"{store}/{t}")
        assert path.endswith("version-1") and spark.read.parquet(path).count() == read_table(spark, odd, t).count()


def test_ingest_twice_writes_each_row_once(spark, odd, tmp_path):
    out = str(tmp_path / "stream")
    first = {r.event_date: r.rows for r in ingest_jobs.ingest_event_export(spark, odd, out=out).collect()}
    second = {r.event_date: r.rows for r in ingest_jobs.ingest_event_export(spark, odd, out=out).collect()}
    assert first == second
    written = spark.read.parquet(f"{out}/app_audit")
    assert written.count() == written.select("row_id").distinct().count()
    quarantined = spark.read.parquet(f"{out}/app_audit_quarantine")
    assert quarantined.where(F.col("event_time").isNotNull()).count() == 0
    total = read_table(spark, odd, "app_audit").select("row_id").distinct().count()
    assert written.count() + quarantined.select("row_id").distinct().count() == total
