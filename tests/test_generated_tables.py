import datetime as dt
import time

from pyspark.sql import functions as F

from eventml.operators import schedule
from eventml.plans import calendar_jobs
from eventml.streaming.live import live_events


def test_live_stream_continues_without_repeats(spark, tmp_path):
    q = (live_events(spark, "app_audit", 50, 15, seed=9).writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "ck")).option("path", str(tmp_path / "out")).start())
    deadline = time.time() + 120
    while len([p for p in q.recentProgress if p["numInputRows"] > 0]) < 2 and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.count() >= 50 and out.count() == out.select("row_id").distinct().count()


def test_remaining_day_events(spark, sf001):
    plan = calendar_jobs.top_up_today(spark, sf001, per_day=500)
    now = F.to_timestamp(F.lit("2026-02-27T16:30:00Z"))
    ev = schedule.remaining_day_events(plan, F.lit(dt.date(2026, 2, 27)), now, "America/New_York", 5)
    assert ev.count() == plan.agg(F.sum("rows")).collect()[0][0]
    assert ev.where(F.col("ts") < now).count() == 0
