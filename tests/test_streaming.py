"""Streams equal batch results, and restarts from a checkpoint neither lose nor repeat rows."""

import pytest
from pyspark.sql import functions as F

from eventml.plans import model_jobs, streaming_jobs
from eventml.sources.tables import read_table

TABLES = ["identity_audit", "db_audit", "apm_spans", "score_requests", "field_mappings", "day_profiles", "app_audit"]


@pytest.fixture(scope="module")
def split_dir(spark, odd, tmp_path_factory):
    """The odd tables rewritten as folders of several files, so streams see several batches."""
    out = str(tmp_path_factory.mktemp("split"))
    for t in TABLES:
        df = read_table(spark, odd, t)
        df.repartition(4, F.rand(7)).write.parquet(f"{out}/{t}.parquet")
    return out


def test_stream_scoring_equals_batch_and_restarts_cleanly(spark, split_dir, tmp_path):
    out = str(tmp_path / "scored")
    first = streaming_jobs.stream_inference_scoring(spark, split_dir, out=out, max_files=1)
    n1 = first.count()
    again = streaming_jobs.stream_inference_scoring(spark, split_dir, out=out, max_files=1)
    assert again.count() == n1
    batch = model_jobs.score_events(spark, split_dir, num_top_classes=-1)
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0


def test_stream_ingest_writes_each_row_once(spark, split_dir, tmp_path):
    out = str(tmp_path / "ingest")
    counts = {r.event_date: r.rows for r in
              streaming_jobs.stream_ingest_events(spark, split_dir, out=out, max_files=1).collect()}
    table = spark.read.parquet(f"{out}/table")
    assert table.count() == table.select("row_id").distinct().count()
    src = read_table(spark, split_dir, "apm_spans")
    accepted = src.where(F.col("event_time").isNotNull()).select("row_id").distinct().count()
    assert sum(counts.values()) == accepted
    again = {r.event_date: r.rows for r in
             streaming_jobs.stream_ingest_events(spark, split_dir, out=out, max_files=1).collect()}
    assert again == counts
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.where(F.col("reason") != "missing event_time").count() == 0


def test_recent_windows_count_everything(spark, split_dir, tmp_path):
    got = streaming_jobs.recent_predictions_by_class(spark, split_dir, out=str(tmp_path / "w"))
    total = read_table(spark, split_dir, "identity_audit").where(F.col("event_time").isNotNull()).count()
    assert got.agg(F.sum("docs")).collect()[0][0] == total


def test_attach_scores_only_new_documents(spark, split_dir, tmp_path):
    at = "2026-02-15T05:00:00Z"
    got = streaming_jobs.attach_default_scoring(spark, split_dir, attach_at=at, out=str(tmp_path / "a"))
    docs = model_jobs.risk_documents(spark, split_dir).select(
        F.col("_source").alias("source"), "row_id", (F.col("event.ingested") >= F.to_timestamp(F.lit(at))).alias("new"))
    j = got.join(docs, ["source", "row_id"])
    assert j.where(F.col("scored") != F.coalesce(F.col("new"), F.lit(False))).count() == 0
    assert j.where(F.col("scored") & F.col("prediction").isNull()).count() == 0


def test_stream_outlier_scores_are_bounded(spark, split_dir, tmp_path):
    out = tmp_path / "o"
    got = streaming_jobs.stream_outlier_scoring(spark, split_dir, out=str(out)).persist()
    saved = {f.name for f in (out / "model").iterdir()}
    assert streaming_jobs.stream_outlier_scoring(spark, split_dir, out=str(out)).count() == got.count()
    assert saved == {f.name for f in (out / "model").iterdir()}  # a restart goes on with the same model
    assert got.count() == got.select("row_id").distinct().count()
    assert got.where((F.col("outlier_score") < 0) | (F.col("outlier_score") > 1)).count() == 0
