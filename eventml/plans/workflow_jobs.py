"""Preparing and tuning classification jobs, and the readiness workflow that gates them."""

from __future__ import annotations

import dataclasses
import json

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.operators import classify, readiness, selection, tuning
from eventml.operators.recent import within_last
from eventml.plans import model_jobs
from eventml.session import shared_dir
from eventml.sources.tables import read_table, table_path


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suspicious-activity job's features as model input: one numeric vector per document.

    Categories are indexed with encoders fitted on training rows only (unseen
    values and nulls get their own index); numeric and boolean nulls get a
    sentinel, so no document fails to encode.
    """
    spec = model_jobs.SUSPICIOUS_SPEC
    prepared = model_jobs.suspicious_prepared(spark, data_dir)
    train = classify.with_numeric(prepared.where(F.col("is_training")), spec)
    encoder = classify.encoder_pipeline(spec).fit(train)
    encoded = encoder.transform(classify.with_numeric(prepared, spec))
    names = F.array(*[F.lit(f.path) for f in spec.features])
    return encoded.select("row_id", "is_training", F.col("y").alias("label"), names.alias("feature_names"),
                          vector_to_array("features").alias("features"))


def select_features_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features with no variance or no statistical link to the suspicious label are dropped."""
    return selection.relevance(model_jobs.suspicious_prepared(spark, data_dir), model_jobs.SUSPICIOUS_SPEC)


def tune_hyperparameters(spark: SparkSession, data_dir: str, folds: int = 3, max_iter: int = 20) -> DataFrame:
    """Coarse then fine grid search of tree depth and step size by cross-validation on training rows."""
    spec = dataclasses.replace(model_jobs.RISK_SPEC, max_iter=max_iter)
    results = tuning.search(model_jobs.risk_prepared(spark, data_dir, spec), spec, folds=folds)
    chosen = tuning.best(results)
    rows = [(r.round, r.params["max_depth"], r.params["step_size"], r.loss, r.accuracy, r is chosen) for r in results]
    return spark.createDataFrame(rows, "round string, max_depth int, step_size double, mean_log_loss double, "
                                       "mean_accuracy double, chosen boolean")


def _job_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def auto_classify_workflow(spark: SparkSession, data_dir: str, source: str = "identity_audit",
                           job_id: str = "identity_risk_level", label: str = "ping_one.audit.risk.level",
                           objective: str = "maximize_minimum_recall", training_percent: int = 80,
                           min_docs: int = 5000, train: bool = False, as_of: str = "2026-03-01T05:00:00Z",
                           job_store: str | None = None) -> DataFrame:
    """Readiness checks for a classification job, its configuration created once, training only when asked.

    A failed volume gate stops the run: every later step is recorded as skipped.
    """
    df = read_table(spark, data_dir, source)
    log = []
    gate = readiness.volume_gate(df, min_docs).collect()[0]
    docs = int(gate["docs"])
    log.append((1, "count_docs", "ok", docs))
    log.append((2, "volume_gate", "ok" if gate["passed"] else "failed", docs))
    if not gate["passed"]:
        log += [(3, "label_distribution", "skipped", None), (4, "check_existing", "skipped", None),
                (5, "create_job", "skipped", None), (6, "train", "skipped", None)]
    else:
        recent = within_last(df, "30 days", as_of).count()
        log.append((3, "label_distribution", "ok", recent))
        store = job_store or shared_dir(spark, "jobs")
        path = f"{store}/{job_id}"
        exists = _job_exists(spark, path)
        log.append((4, "check_existing", "ok", None))
        if exists:
            log.append((5, "create_job", "skipped", None))
        else:
            config = {"job_id": job_id, "source": source, "label": label, "objective": objective,
                      "training_percent": training_percent}
            spark.createDataFrame([(json.dumps(config),)], "config string").coalesce(1).write.mode(
                "errorifexists").json(path)
            log.append((5, "create_job", "ok", None))
        if train and _job_exists(spark, f"{path}/results"):
            log.append((6, "train", "ok", None))  # a job is trained once
        elif train:
            base = model_jobs.RISK_SPEC if source in model_jobs.RISK_TABLES else model_jobs.SUSPICIOUS_SPEC
            spec = dataclasses.replace(base, name=job_id, label=label, objective=objective, training_percent=training_percent,
                                       features=[f for f in base.features if f.path != label])
            prepared = classify.prepare(df.withColumn("_source", F.lit(source)), spec)
            model = model_jobs.trained(spark, spec, prepared, [table_path(data_dir, source)])
            scored = classify.predict(classify.probabilities(prepared, model), model)
            scored.select("source", "row_id", "prediction", "top_classes", "is_training").write.mode(
                "overwrite").parquet(f"{path}/results")
            log.append((6, "train", "ok", None))
        else:
            log.append((6, "train", "skipped", None))
    return spark.createDataFrame(log, "step_no int, step string, status string, docs long")
