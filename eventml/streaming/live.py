"""Generated events as a live stream, continuing a backfill.

The ``rate-micro-batch`` source numbers rows without gaps across batches and
restarts; each number is the row key of the generators, so a live stream and a
backfill with the same seed never repeat a row, and a restart repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.operators import generate


def live_events(spark: SparkSession, stream: str, rows_per_batch: int, anomaly_pct: float, seed: int = 42,
                first_seq: int = 1_000_000_000, start_millis: int | None = None,
                millis_per_batch: int = 1000) -> DataFrame:
    """A streaming DataFrame of generated ``stream`` rows (app_audit, identity_audit, db_audit or apm_spans)."""
    reader = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
              .option("advanceMillisPerBatch", millis_per_batch))
    if start_millis is not None:
        reader = reader.option("startTimestamp", int(start_millis))
    rate = reader.load()
    times = rate.select((F.col("value") + F.lit(first_seq)).alias("event_seq"), F.col("timestamp").alias("ts"))
    return generate.BUILDERS[stream](times, anomaly_pct, seed)
