import pytest
from pyspark.sql import functions as F
from eventml.plans import calendar_jobs, generation_jobs


def test_backfill_counts_and_shares(spark, sf001, tmp_path):
    out = str(tmp_path / "bf")
    got = generation_jobs.backfill_log_streams(spark, sf001, per_day=300, days=10, out=out)
    alloc = {(r.day, r.hour): r.rows for r in
             calendar_jobs.hourly_allocation(spark, sf001, per_day=300, days=10).collect()}
    for stream in generation_jobs.LOG_STREAMS:
        per = {(r.event_date, r.hour): r.rows for r in got.where(F.col("stream") == stream).collect()}
        assert per == alloc
    app = spark.read.parquet(f"{out}/app_audit")
    share = app.agg(F.avg(F.col("audit.is_suspicious").cast("double"))).collect()[0][0]
    assert 0.10 < share < 0.20
    report = spark.read.parquet(f"{out}/_load_report")
    assert report.agg(F.sum("failed")).collect()[0][0] == 0


def test_backfill_is_reproducible(spark, sf001, tmp_path):
    a = generation_jobs.backfill_spans(spark, sf001, per_day=200, days=3, out=str(tmp_path / "a"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        generation_jobs.backfill_spans(spark, sf001, per_day=200, days=3, out=str(tmp_path / "b"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ra = spark.read.parquet(str(tmp_path / "a" / "apm_spans")).drop("event_date")
    rb = spark.read.parquet(str(tmp_path / "b" / "apm_spans")).drop("event_date")
    assert ra.exceptAll(rb).count() == 0 and ra.count() == rb.count() == a.agg(F.sum("rows")).collect()[0][0]
    assert ra.where((F.col("transaction.duration.us") <= F.col("span.duration.us"))
                    | (F.col("event.duration") != F.col("span.duration.us") * 1000)).count() == 0


def test_anomaly_pct_bounds(spark, sf001):
    with pytest.raises(ValueError):
        generation_jobs.backfill_log_streams(spark, sf001, anomaly_pct=50)
