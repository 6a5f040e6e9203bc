"""Loading a raw stream export into its stream table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.session import run_dir
from eventml.sources import tables
from eventml.sources.ingest import append_events
from eventml.sources.tables import read_table, table_path

TZ = "America/New_York"


def ingest_event_export(spark: SparkSession, data_dir: str, source: str = "app_audit", tz: str = TZ,
                        out: str | None = None) -> DataFrame:
    """Load one export with its declared template schema; rows per local event date that were accepted."""
    out = out or run_dir(spark, "ingest")
    stored = read_table(spark, data_dir, source).schema
    schema = tables.template_for(spark, data_dir, source, stored)
    export = spark.read.schema(schema).parquet(table_path(data_dir, source))
    report = append_events(export, f"{out}/{source}", f"{out}/{source}_quarantine", tz)
    spark.createDataFrame([(source, report["accepted"], report["quarantined"])],
                          "source string, accepted long, quarantined long").write.mode("append").json(f"{out}/_reports")
    written = spark.read.parquet(f"{out}/{source}")
    return written.groupBy("event_date").agg(F.count_distinct("row_id").alias("rows"))


INGEST_EVENT_EXPORT_SQL = """
SELECT (event_time AT TIME ZONE 'America/New_York')::DATE AS event_date, count(DISTINCT row_id)::BIGINT AS rows
FROM app_audit WHERE event_time IS NOT NULL GROUP BY 1
"""
