"""Streaming jobs: score, count and ingest events as they arrive.

Each job reads its tables as streams with a declared schema, runs until it
has caught up (``availableNow``) and returns the committed output read back as
a batch. Outputs and checkpoints live under the shared work folder; a rerun
with the same checkpoint continues where the last one stopped.
"""

from __future__ import annotations

import base64
import pickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.functions import calendar
from eventml.functions.schema import col
from eventml.operators import classify, frozen_outliers, outliers
from eventml.operators.neighbors import SPAN_FEATURES, SPAN_Z_NAMES
from eventml.plans import model_jobs, scoring_jobs
from eventml.session import run_dir
from eventml.sources import tables
from eventml.sources.requests import parse_requests
from eventml.sources.tables import read_table
from eventml.streaming.io import batch_writer, exists, read_output, read_stream, run_until_caught_up

TZ = "America/New_York"


def _risk_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    streams = {t: read_stream(spark, data_dir, t, read_table(spark, data_dir, t).schema, max_files)
               for t in model_jobs.RISK_TABLES}
    return tables.union_sources(streams)


def score_stream(docs: DataFrame, model: classify.TrainedModel) -> DataFrame:
    """Stateless per-document scoring; works the same on batch and streaming input."""
    prepared = classify.prepare(docs, model.spec)
    return classify.predict(classify.probabilities(prepared, model), model)


def stream_inference_scoring(spark: SparkSession, data_dir: str, out: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Score every identity and database audit document as it arrives and append the scored rows."""
    model = model_jobs.risk_model(spark, data_dir)  # loaded once, never refit here
    out = out or run_dir(spark, "stream_inference")
    scored = score_stream(_risk_stream(spark, data_dir, max_files), model).select(
        "source", "row_id", "prediction", F.col("top_classes").cast(scoring_jobs.TOP_CLASSES_TYPE).alias("top_classes"))
    run_until_caught_up(scored.writeStream.format("parquet").option("path", f"{out}/data"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data")


def attach_default_scoring(spark: SparkSession, data_dir: str, attach_at: str = "2026-02-15T05:00:00Z",
                           out: str | None = None) -> DataFrame:
    """Score documents ingested at or after ``attach_at``; earlier documents stay unscored."""
    model = model_jobs.risk_model(spark, data_dir)
    out = out or run_dir(spark, "attached_scoring")
    new = _risk_stream(spark, data_dir).where(col("event.ingested") >= F.to_timestamp(F.lit(attach_at)))
    scored = score_stream(new, model).select("source", "row_id", "prediction")
    # one query, so one checkpoint, covers every attached stream
    run_until_caught_up(scored.writeStream.format("parquet").option("path", f"{out}/data"), f"{out}/checkpoint")
    done = spark.read.parquet(f"{out}/data")
    every = model_jobs.risk_documents(spark, data_dir).select(F.col("_source").alias("source"), "row_id").distinct()
    return every.join(done, ["source", "row_id"], "left").select(
        "source", "row_id", F.col("prediction").isNotNull().alias("scored"), "prediction")


def recent_predictions_by_class(spark: SparkSession, data_dir: str, class_field: str = "ping_one.audit.risk.level",
                                window_minutes: int = 15, out: str | None = None) -> DataFrame:
    """Documents per class in tumbling event-time windows, counted as they arrive; late ones still count.

    Each micro-batch writes its own partial counts; the result sums them. No
    state store, no watermark, so nothing late is dropped and state does not grow.
    """
    out = out or run_dir(spark, "recent_predictions")
    stream = read_stream(spark, data_dir, "identity_audit", read_table(spark, data_dir, "identity_audit").schema)
    size = window_minutes * 60

    def partial(batch: DataFrame) -> DataFrame:
        start = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / size) * size)
        return (batch.where(F.col("event_time").isNotNull())
                .groupBy(start.alias("window_start"), col(class_field).alias("class"))
                .agg(F.count(F.lit(1)).alias("docs")))

    run_until_caught_up(stream.writeStream.foreachBatch(batch_writer(f"{out}/data", transform=partial)),
                        f"{out}/checkpoint")
    parts = read_output(spark, f"{out}/data", "window_start timestamp, class string, docs long, batch_id int")
    total = parts.groupBy("window_start", "class").agg(F.sum("docs").cast("long").alias("docs"))
    return total.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {window_minutes} MINUTES"))
                        .alias("window_end"), "class", "docs")


RECENT_PREDICTIONS_BY_CLASS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end,
       ping_one.audit.risk.level AS class, count(*)::BIGINT AS docs
FROM identity_audit WHERE event_time IS NOT NULL GROUP BY ALL
"""


def stream_score_requests(spark: SparkSession, data_dir: str, out: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Score requests continuously as they arrive, recording inference errors; restartable without loss."""
    risk = model_jobs.risk_model(spark, data_dir)
    app = model_jobs.suspicious_model(spark, data_dir)
    out = out or run_dir(spark, "stream_requests")
    stream = read_stream(spark, data_dir, "score_requests", read_table(spark, data_dir, "score_requests").schema,
                         max_files)

    def score(batch: DataFrame) -> DataFrame:
        return scoring_jobs.score_parsed(parse_requests(batch), risk, app).select(
            "request_id", "target", "prediction", "inference_error")

    run_until_caught_up(stream.writeStream.foreachBatch(
        batch_writer(f"{out}/data", transform=score)), f"{out}/checkpoint")
    return read_output(spark, f"{out}/data").select("request_id", "target", "prediction", "inference_error")


def stream_outlier_scoring(spark: SparkSession, data_dir: str, fit_until: str = "2026-02-01T05:00:00Z",
                           out: str | None = None) -> DataFrame:
    """Score arriving spans with an outlier model frozen from spans ingested before ``fit_until``."""
    out = out or run_dir(spark, "stream_outliers")
    spans = read_table(spark, data_dir, "apm_spans")
    cut = F.to_timestamp(F.lit(fit_until))
    # fitted and saved before streaming starts; a restart goes on with the saved model
    if not exists(spark, f"{out}/model/_SUCCESS"):
        _save_frozen(spark, frozen_outliers.fit_frozen(spans.where(col("event.ingested") < cut), SPAN_FEATURES, SPAN_Z_NAMES),
                     f"{out}/model")
    model = _load_frozen(spark, f"{out}/model")
    stream = read_stream(spark, data_dir, "apm_spans", spans.schema).where(col("event.ingested") >= cut)

    def score(batch: DataFrame) -> DataFrame:
        batch = batch.dropDuplicates(["row_id"])  # copies would multiply in the join
        s = frozen_outliers.score_spans(batch, model, SPAN_FEATURES)
        return (batch.select("row_id", F.to_date("event_time").alias("event_date")).join(s, "row_id")
                .withColumn("severity", outliers.severity(F.col("outlier_score"))))

    run_until_caught_up(stream.writeStream.foreachBatch(
        batch_writer(f"{out}/data", partition_by=["event_date"], dedupe_key="row_id", transform=score)),
        f"{out}/checkpoint")
    return read_output(spark, f"{out}/data").select("row_id", "outlier_score", "severity")


def _load_frozen(spark: SparkSession, path: str) -> frozen_outliers.FrozenOutlierModel:
    return pickle.loads(base64.b64decode(spark.read.parquet(path).first()["model"]))


def _save_frozen(spark: SparkSession, model: frozen_outliers.FrozenOutlierModel, path: str) -> None:
    blob = base64.b64encode(pickle.dumps(model)).decode()
    spark.createDataFrame([(blob,)], "model string").coalesce(1).write.mode("overwrite").parquet(path)


def stream_ingest_events(spark: SparkSession, data_dir: str, table: str = "apm_spans", tz: str = TZ,
                         out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append arriving export rows to the stream table by local event date, each row id once.

    Rows without an event time go to a quarantine table with a reason.
    """
    out = out or run_dir(spark, "stream_ingest")
    raw_schema = read_table(spark, data_dir, table).schema
    schema = tables.template_for(spark, data_dir, table, raw_schema)
    stream = read_stream(spark, data_dir, table, schema, max_files)

    def accepted(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("event_time").isNotNull()).withColumn(
            "event_date", calendar.local_date(F.col("event_time"), tz))

    def quarantined(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("event_time").isNull()).withColumn("reason", F.lit("missing event_time"))

    run_until_caught_up(stream.writeStream.foreachBatch(batch_writer(
        f"{out}/table", partition_by=["event_date"], dedupe_key="row_id", transform=accepted,
        side_outputs={f"{out}/quarantine": quarantined})), f"{out}/checkpoint")
    written = read_output(spark, f"{out}/table")
    return written.groupBy("event_date").agg(F.count_distinct("row_id").alias("rows"))
