"""Training jobs that settle their own features or parameters: all fields explained, anomaly kinds, a derived label."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.functions.schema import col
from eventml.operators import backtest, classify, explain, selection, tuning
from eventml.operators.classify import Feature, JobSpec, TrainedModel
from eventml.operators.fields import all_features
from eventml.plans.model_jobs import RISK_SPEC, RISK_TABLES, largest_contributions, mean_contributions, risk_documents
from eventml.session import run_dir, shared_dir
from eventml.sources.tables import documents, read_table, table_path

#: Fields that say who acted, not what happened.
PERSON_FIELDS = ["row_id", "_source", "user.id", "user.name"]

WIDE_RISK_SPEC = JobSpec(name="wide_risk", label="ping_one.audit.risk.level", features=[], max_iter=20, step_size=0.3)

SPAN_KIND_SPEC = JobSpec(
    name="span_anomaly_kind", label="labels.anomaly_type",
    features=[*[Feature(p, "numeric") for p in ("span.duration.us", "transaction.duration.us", "http.response.status_code",
                                                "http.request.body.bytes", "http.response.body.bytes", "span.db.rows_affected")],
              *[Feature(p, "categorical") for p in ("span.type", "span.subtype", "span.action", "event.outcome")]],
    weight_grid=[2 ** (j / 2) for j in range(-14, 15)])

#: The database audit fields that record the outcome again, or only name a person, process, entry or session.
OUTCOME_FIELDS = ["event.outcome", "oracle.database_audit.status", "oracle.database_audit.result_code"]
DATABASE_IDS = ["row_id", "client.user.id", "process.pid", "oracle.database_audit.entry.id", "oracle.database_audit.session_id"]
FAILURE_SPEC = JobSpec(name="database_failure", label="failed", features=[])

PERSON_DAY_SPEC = JobSpec(name="suspicious_day", label="label", features=[])


def _saved(spark: SparkSession, spec: JobSpec, inputs: list[str], build: Callable[[], TrainedModel]) -> TrainedModel:
    """The model saved for this request over these inputs; built and saved first if there is none."""
    path = shared_dir(spark, "models", spec.name, spec.fingerprint(inputs))
    if not classify.exists(spark, path):
        model = build()
        model.trained_at = dt.datetime.now(dt.timezone.utc).isoformat()
        classify.save(model, spark, path)
    return classify.load(spark, path)


def wide_risk_classifier(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Train the risk model on every audit field but ids and names, and explain each prediction.

    A field that gives the level away stands out in ``top_features``, a useless one at the end of the written table
    ``<dest>_importance``. Database documents have no level: they are scored, never learned from.
    """
    docs = risk_documents(spark, data_dir)

    def build() -> TrainedModel:
        training = docs.where(classify.training_side(col(WIDE_RISK_SPEC.label), WIDE_RISK_SPEC))
        spec = replace(WIDE_RISK_SPEC, features=all_features(training, [*PERSON_FIELDS, WIDE_RISK_SPEC.label]))
        return classify.fit(classify.prepare(docs, spec), spec)

    model = _saved(spark, WIDE_RISK_SPEC, [table_path(data_dir, t) for t in RISK_TABLES], build)
    prepared = classify.prepare(docs, model.spec, carry=True)
    scored = explain.explained(classify.predict(classify.probabilities(prepared, model, keep_inputs=True), model), model)
    names = explain.feature_names(model.spec)
    dest = dest or run_dir(spark, "wide_risk_scored")
    written = classify.write_results(scored, model, F.struct("prediction", "is_training", "top_classes", "explanation"), dest)
    mean_contributions(written.select("ml.explanation.contributions"), names).write.mode("overwrite").parquet(
        f"{dest}_importance")
    top = largest_contributions(F.col("ml.explanation.contributions"), names, 5)
    return written.select(F.col("_source").alias("source"), "row_id", "ml.is_training", "ml.prediction", top.alias("top_features"))


def span_anomaly_triage(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Learn the kinds of span anomaly from labelled spans and name the likeliest kind for every span.

    Rare kinds count as much as common ones: class weights aim at the highest recall of the worst class. A label with
    fewer than 2 or more than 30 kinds is refused.
    """
    spans = documents(read_table(spark, data_dir, "apm_spans"))
    kinds = spans.select(col(SPAN_KIND_SPEC.label).alias("kind")).where("kind is not null").distinct()
    found = kinds.limit(classify.MAX_CLASSES + 1).count()
    if not 2 <= found <= classify.MAX_CLASSES:
        raise ValueError(f"{SPAN_KIND_SPEC.label} needs 2 to {classify.MAX_CLASSES} kinds")
    prepared = classify.prepare(spans, SPAN_KIND_SPEC, keys=["row_id"], carry=True)
    model = _saved(spark, SPAN_KIND_SPEC, [table_path(data_dir, "apm_spans")],
                   lambda: classify.fit(prepared.drop("doc"), SPAN_KIND_SPEC))
    scored = classify.predict(classify.probabilities(prepared, model), model)
    written = classify.write_results(scored, model, F.struct("prediction", "is_training", "top_classes"),
                                     dest or run_dir(spark, "span_kinds_scored"))
    return written.select("row_id", "ml.is_training", "ml.prediction", "ml.top_classes")


def with_failure_label(df: DataFrame) -> DataFrame:
    """Adds ``failed``: whether the event's outcome is a failure, however it is spelled; null without an outcome."""
    return df.withColumn("failed", F.lower(F.trim(col("event.outcome"))) == "failure")


def train_on_derived_label(spark: SparkSession, data_dir: str, dest: str | None = None, max_depth: int | None = None,
                           step_size: float | None = None, seed: int = 7) -> DataFrame:
    """Which database events fail, learned from a stream without a label: derive it, choose fields, tune, fit, score.

    Fields that are constant or unrelated to the label are dropped; tree depth and step size are searched where they
    aren't given; the final model is fitted with both choices and saved with them. Test documents take part in none of
    these steps.
    """
    docs = with_failure_label(documents(read_table(spark, data_dir, "db_audit")))
    given = {k: v for k, v in (("max_depth", max_depth), ("step_size", step_size)) if v is not None}
    request = replace(FAILURE_SPEC, seed=seed, **given, name=FAILURE_SPEC.name + "".join(f"_{k}_{v}" for k, v in given.items()))

    def build() -> TrainedModel:
        training = docs.where(classify.training_side(F.col("failed"), request))
        spec = replace(request, features=all_features(training, [*OUTCOME_FIELDS, *DATABASE_IDS, "failed"]))
        kept = selection.linked_features(classify.prepare(training, spec, keys=["row_id"]), spec)
        spec = replace(spec, features=kept)
        prepared = classify.prepare(training, spec, keys=["row_id"]).persist()
        unset = tuple(name for name in tuning.COARSE if name not in given)
        if unset:
            trials = tuning.search(prepared, replace(spec, max_iter=20), unset, folds=2)
            spec = replace(spec, **tuning.best(trials).params)
        model = classify.fit(prepared, spec)
        prepared.unpersist()
        return model

    model = _saved(spark, request, [table_path(data_dir, "db_audit")], build)
    prepared = classify.prepare(docs, model.spec, keys=["row_id"], carry=True)
    scored = classify.predict(classify.probabilities(prepared, model), model)
    ml = F.struct((F.col("prediction") == "true").alias("prediction"), F.col("probs")[1].alias("probability"), "is_training")
    written = classify.write_results(scored, model, ml, dest or run_dir(spark, "database_failures_scored"))
    return written.select("row_id", F.col("failed").alias("label"), "ml.is_training", "ml.prediction", "ml.probability")


def retraining_backtest(spark: SparkSession, data_dir: str, start: str = "2026-02-02T05:00:00Z", weeks: int = 4) -> DataFrame:
    """Whether a risk model trained once stays good on later documents or should be retrained every week."""
    docs = documents(read_table(spark, data_dir, "identity_audit"))
    spec = replace(RISK_SPEC, features=[f for f in RISK_SPEC.features if not f.path.startswith("oracle.")])
    return backtest.weekly(docs, spec, col("event.ingested"), dt.datetime.fromisoformat(start), weeks)


def person_days(events: DataFrame, tz: str) -> DataFrame:
    """Application audit events folded into one row per person and local day, under the names of the fields they come from.

    Values are collected without repeats, so a busy account's day stays as small as anyone's.
    """
    def times(field: str) -> Column:
        return F.count_if(F.coalesce(col(f"audit.{field}"), F.lit(False))).alias(field)

    flagged = col("audit.is_suspicious")
    signals = ["mfa_used", "off_hours", "new_device", "vpn_detected"]
    days = events.where(col("user.id").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        col("user.id").alias("user_id"), F.to_date(F.from_utc_timestamp("event_time", tz)).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.collect_set(col("event.action")).alias("action"),
        F.collect_set(col("source.geo.country_iso_code")).alias("country"),
        F.array_distinct(F.flatten(F.collect_set(F.coalesce(col("user.roles"), F.array().cast("array<string>"))))).alias("roles"),
        F.when(F.bool_or(flagged), True).when(F.count_if(flagged.isNull()) == 0, False).alias("label"), *map(times, signals))
    return days.select(
        F.xxhash64("user_id", "day").alias("row_id"), "user_id", "day", "label", "events",
        F.struct("action").alias("event"), F.struct(F.struct(F.col("country").alias("country_iso_code")).alias("geo")).alias("source"),
        F.struct("roles").alias("user"), F.struct(*signals).alias("audit"))


def person_day_classifier(spark: SparkSession, data_dir: str, tz: str = "America/New_York", dest: str | None = None) -> DataFrame:
    """Which people's days look suspicious as a whole, each with the features that say so.

    Every action, country and role of a day is a feature of its own, so a new mix of known ones is judged by its parts.
    """
    columns = ["row_id", "event_time", "user", "event", "source", "audit"]
    days = person_days(documents(read_table(spark, data_dir, "app_audit").select(*columns)), tz)

    def build() -> TrainedModel:
        training = days.where(classify.training_side(F.col("label"), PERSON_DAY_SPEC))
        spec = replace(PERSON_DAY_SPEC, features=all_features(training, ["row_id", "user_id", "day", "label"]))
        return classify.fit(classify.prepare(days, spec, keys=["row_id"]), spec)

    request = replace(PERSON_DAY_SPEC, name=f"{PERSON_DAY_SPEC.name}_{tz.replace('/', '_')}")
    model = _saved(spark, request, [table_path(data_dir, "app_audit")], build)
    prepared = classify.prepare(days, model.spec, keys=["row_id"], carry=True)
    scored = classify.predict(classify.probabilities(prepared, model, keep_inputs=True), model)
    top = largest_contributions(F.col("explanation.contributions"), explain.feature_names(model.spec), 5)
    ml = F.struct((F.col("prediction") == "true").alias("prediction"), F.col("probs")[1].alias("probability"), "is_training",
                  top.alias("top_features"))
    written = classify.write_results(explain.explained(scored, model, F.lit("true")), model, ml,
                                     dest or run_dir(spark, "person_days_scored"))
    return written.select("user_id", "day", "events", "label", "ml.is_training", "ml.prediction", "ml.probability", "ml.top_features")
