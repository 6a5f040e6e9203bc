"""Loading raw exports into append-only stream tables.

Accepted rows (with an event time) are appended partitioned by their local
event date; rows without one go to a quarantine table with a reason. A row id
already in the stream table is not written again, so rerunning a load or
resuming a stopped one leaves each row id exactly once. The check reads back
only the partitions of the dates being loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.functions import calendar


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def append_events(df: DataFrame, table_dir: str, quarantine_dir: str, tz: str, key: str = "row_id",
                  ts: str = "event_time") -> dict:
    """Append ``df`` to the stream table at ``table_dir``; returns accepted and quarantined counts."""
    spark = df.sparkSession
    bad = df.where(F.col(ts).isNull()).withColumn("reason", F.lit("missing event_time"))
    good = df.where(F.col(ts).isNotNull()).dropDuplicates([key]).withColumn(
        "event_date", calendar.local_date(F.col(ts), tz))
    if _exists(spark, table_dir):
        existing = spark.read.parquet(table_dir)
        # dynamic partition pruning keeps this to the dates present in the load
        dates = good.select("event_date").distinct()
        existing = existing.join(dates, "event_date", "left_semi").select(key)
        good = good.join(existing, key, "left_anti")
    good = good.persist()
    accepted = good.count()
    good.write.mode("append").partitionBy("event_date").parquet(table_dir)
    good.unpersist()
    bad = bad.dropDuplicates([key])
    if _exists(spark, quarantine_dir):
        bad = bad.join(spark.read.parquet(quarantine_dir).select(key), key, "left_anti")
    bad = bad.persist()
    quarantined = bad.count()
    if quarantined:
        bad.write.mode("append").parquet(quarantine_dir)
    bad.unpersist()
    return {"accepted": accepted, "quarantined": quarantined}
