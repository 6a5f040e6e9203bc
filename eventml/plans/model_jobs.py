"""Classification jobs: the three-class risk model over identity and database audit, and the
suspicious-activity model over application audit.

A model is trained once per (job, input tables, parameters) and saved under the
shared work folder; later jobs load it instead of fitting again, which is how
scoring always uses the saved model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventml.operators import calibration, classify, explain
from eventml.operators.classify import Feature, JobSpec
from eventml.session import run_dir, shared_dir
from eventml.sources.tables import documents, read_table, table_path, union_sources

RISK_SPEC = JobSpec(
    name="risk_level",
    label="ping_one.audit.risk.level",
    features=[Feature("ping_one.audit.risk.score", "numeric"), Feature("ping_one.audit.action.type", "categorical"),
              Feature("ping_one.audit.result.status", "categorical"), Feature("event.outcome", "categorical"),
              Feature("oracle.database_audit.action", "categorical"),
              Feature("oracle.database_audit.privilege", "categorical")],
)

SUSPICIOUS_SPEC = JobSpec(
    name="suspicious_activity",
    label="audit.is_suspicious",
    features=[Feature("audit.risk_score", "numeric"), Feature("audit.mfa_used", "boolean"),
              Feature("audit.off_hours", "boolean"), Feature("audit.new_device", "boolean"),
              Feature("audit.vpn_detected", "boolean"), Feature("user.roles", "categorical"),
              Feature("event.action", "categorical"), Feature("source.geo.country_iso_code", "categorical")],
)

RISK_TABLES = ("identity_audit", "db_audit")


# ---------------------------------------------------------------- inputs

def risk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity and database audit documents by field name; fails on a field typed two ways."""
    return union_sources({t: read_table(spark, data_dir, t) for t in RISK_TABLES})


def risk_prepared(spark: SparkSession, data_dir: str, spec: JobSpec = RISK_SPEC) -> DataFrame:
    return classify.prepare(risk_documents(spark, data_dir), spec)


def app_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(read_table(spark, data_dir, "app_audit")).withColumn("_source", F.lit("app_audit"))


def suspicious_prepared(spark: SparkSession, data_dir: str, spec: JobSpec = SUSPICIOUS_SPEC) -> DataFrame:
    return classify.prepare(app_documents(spark, data_dir), spec)


# ---------------------------------------------------------------- models

def trained(spark: SparkSession, spec: JobSpec, prepared: DataFrame, inputs: list[str],
            keep: bool = True) -> classify.TrainedModel:
    """Load the saved model for these inputs and parameters; if absent, fit it first and save it unless ``keep`` is false."""
    path = shared_dir(spark, "models", spec.name, spec.fingerprint(inputs))
    if not classify.exists(spark, path):
        model = classify.fit(prepared, spec)
        model.trained_at = dt.datetime.now(dt.timezone.utc).isoformat()
        if not keep:
            return model
        classify.save(model, spark, path)
    return classify.load(spark, path)


def risk_model(spark: SparkSession, data_dir: str, spec: JobSpec = RISK_SPEC, keep: bool = True) -> classify.TrainedModel:
    return trained(spark, spec, risk_prepared(spark, data_dir, spec), [table_path(data_dir, t) for t in RISK_TABLES], keep)


def suspicious_model(spark: SparkSession, data_dir: str, spec: JobSpec = SUSPICIOUS_SPEC,
                     keep: bool = True) -> classify.TrainedModel:
    return trained(spark, spec, suspicious_prepared(spark, data_dir, spec), [table_path(data_dir, "app_audit")], keep)


def risk_scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, classify.TrainedModel]:
    model = risk_model(spark, data_dir)
    return classify.predict(classify.probabilities(risk_prepared(spark, data_dir), model), model), model


# ---------------------------------------------------------------- jobs

def risk_level_classifier(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Train (or load) the three-class risk model, score every document and write the results.

    Database documents carry no label: they are scored, never trained on.
    """
    model = risk_model(spark, data_dir)
    prepared = classify.prepare(risk_documents(spark, data_dir), RISK_SPEC, carry=True)
    scored = classify.predict(classify.probabilities(prepared, model), model)
    written = classify.write_results(scored, model, F.struct("prediction", "is_training", "top_classes"),
                                     dest or run_dir(spark, "risk_level_scored"))
    return written.select(F.col("_source").alias("source"), "row_id", "ml.is_training", "ml.prediction", "ml.top_classes")


def suspicious_activity_classifier(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Train (or load) the suspicious-event model, score every application audit document and write the results."""
    model = suspicious_model(spark, data_dir)
    prepared = classify.prepare(app_documents(spark, data_dir), SUSPICIOUS_SPEC, carry=True)
    scored = classify.predict(classify.probabilities(prepared, model), model)
    ml = F.struct((F.col("prediction") == "true").alias("prediction"), F.col("probs")[1].alias("probability"), "is_training")
    written = classify.write_results(scored, model, ml, dest or run_dir(spark, "suspicious_scored"))
    return written.select("row_id", "ml.is_training", "ml.prediction", "ml.probability")


def score_events(spark: SparkSession, data_dir: str, num_top_classes: int = 2) -> DataFrame:
    """Apply the saved risk model in batch: prediction and the likeliest classes per document."""
    scored, _ = risk_scored(spark, data_dir)
    return scored.select("source", "row_id", "prediction",
                         classify.top_k(F.col("top_classes"), num_top_classes).alias("top_classes"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted risk level on the held-out test documents."""
    scored, model = risk_scored(spark, data_dir)
    return classify.confusion(scored, model.classes)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per risk level and overall accuracy on test documents."""
    scored, model = risk_scored(spark, data_dir)
    return classify.class_metrics(classify.confusion(scored, model.classes).persist())


def confident_alerts(spark: SparkSession, data_dir: str, cls: str = "HIGH", min_prob: float = 0.85) -> DataFrame:
    """Documents predicted as ``cls`` with at least ``min_prob`` probability for it."""
    scored, model = risk_scored(spark, data_dir)
    i = model.classes.index(cls)
    p = F.col("probs")[i]
    return scored.where((F.col("prediction") == cls) & (p >= min_prob)).select("source", "row_id", p.alias("probability"))


def _explained(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Every scored document with the contributions to its predicted class, and the features they belong to."""
    model = risk_model(spark, data_dir)
    scored = classify.predict(classify.probabilities(risk_prepared(spark, data_dir), model, keep_inputs=True), model)
    return explain.explained(scored, model), explain.feature_names(model.spec)


def largest_contributions(contributions: Column, features: list[str], k: int) -> Column:
    """The k features with the largest absolute contribution, largest first, ties by name."""
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in features]).alias("feature"), contributions.alias("importance"))
    return F.slice(F.array_sort(pairs, lambda a, b: F.when(F.abs(a["importance"]) > F.abs(b["importance"]), -1)
                                .when(F.abs(a["importance"]) < F.abs(b["importance"]), 1)
                                .when(a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0)), 1, k)


def explain_predictions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k features contributing most to each document's predicted class, with signed contributions."""
    if k == 0:
        return spark.createDataFrame([], "source string, row_id long, rank int, feature string, importance double")
    ex, features = _explained(spark, data_dir)
    top = largest_contributions(F.col("explanation.contributions"), features, k)
    out = ex.select("source", "row_id", F.posexplode(top).alias("pos", "e"))
    return out.select("source", "row_id", (F.col("pos") + 1).cast("int").alias("rank"), "e.feature", "e.importance")


def mean_contributions(contributions: DataFrame, features: list[str]) -> DataFrame:
    """Features ranked by their mean absolute contribution; the one column holds a document's contributions."""
    c = F.col(contributions.columns[0])
    means = contributions.agg(*[F.avg(F.abs(c[i])).alias(f"m{i}") for i in range(len(features))])
    agg = means.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean_abs_importance"))
                                          for i, f in enumerate(features)])))
    # one row per feature: a global window is small
    w = Window.orderBy(F.col("mean_abs_importance").desc(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features ranked by mean absolute contribution over all scored documents."""
    ex, features = _explained(spark, data_dir)
    return mean_contributions(ex.select("explanation.contributions"), features)


def assign_class_min_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights maximising the worst per-class recall on validation rows, with test recalls."""
    model = risk_model(spark, data_dir)
    probs = classify.probabilities(risk_prepared(spark, data_dir), model).persist()
    weights = classify.choose_weights(probs.where(F.col("is_validation")), model.classes, model.spec.weight_grid)
    test = probs.where(F.col("y").isNotNull() & ~F.col("is_training"))
    both = classify.predict(test, model, [1.0] * len(model.classes)).withColumnRenamed("prediction", "p1")
    both = classify.predict(both.drop("top_classes"), model, weights).withColumnRenamed("prediction", "p2")
    rec = both.groupBy(F.col("y").alias("class_name")).agg(
        F.avg((F.col("p1") == F.col("y")).cast("double")).alias("recall_argmax"),
        F.avg((F.col("p2") == F.col("y")).cast("double")).alias("recall_weighted"))
    wdf = spark.createDataFrame(list(zip(model.classes, [float(x) for x in weights])), "class_name string, weight double")
    return wdf.join(rec, "class_name", "left")


def model_training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final parameters and tree count of each saved model, read back from where scoring loads it."""
    rows = []
    for model in (risk_model(spark, data_dir), suspicious_model(spark, data_dir)):
        rows += model.stats()
    return spark.createDataFrame(rows, "model string, class_name string, num_trees int, max_depth int, "
                                       "step_size double, subsampling_rate double, max_iter int, max_bins int, "
                                       "objective string, trained_at string, path string")


def alert_threshold_report(spark: SparkSession, data_dir: str, cls: str = "HIGH") -> DataFrame:
    """For thresholds of 0 to 95 percent: how many test documents would raise an alert for ``cls``, and how many rightly.

    An alert needs the class to be predicted and its calibrated probability to reach the threshold.
    """
    scored, model = risk_scored(spark, data_dir)
    test = calibration.calibrated(scored, model, cls).where(F.col("y").isNotNull() & ~F.col("is_training"))
    alert, hit, p = F.col("prediction") == cls, F.col("y") == cls, F.col("calibrated")
    reached = F.filter(F.sequence(F.lit(0), F.lit(95), F.lit(5)), lambda t: alert & (p >= t / 100))
    # 20 rows at most for each alert, folded before any shuffle
    found = test.select(hit.alias("hit"), p.alias("p"), F.explode(reached).alias("min_percent")).groupBy("min_percent").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if("hit").alias("hits"), F.avg("p").alias("mean_probability"))
    wanted = test.agg(F.count_if(hit)).first()[0]
    alerts, hits = F.coalesce("alerts", F.lit(0)), F.coalesce("hits", F.lit(0))
    return spark.range(0, 100, 5).select(F.col("id").cast("int").alias("min_percent")).join(found, "min_percent", "left").select(
        "min_percent", alerts.alias("alerts"), hits.alias("hits"), F.try_divide(hits, alerts).alias("precision"),
        F.try_divide(hits, F.lit(wanted)).alias("recall"), "mean_probability")
