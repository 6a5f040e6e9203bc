import pytest
from pyspark.sql import functions as F

from eventml.operators import classify, explain
from eventml.plans import model_jobs


@pytest.fixture(scope="module")
def risk(spark, sf001):
    model = model_jobs.risk_model(spark, sf001)
    scored, _ = model_jobs.risk_scored(spark, sf001)
    return model, scored.persist()


def test_probabilities_sum_to_one(risk):
    _, scored = risk
    s = scored.select(F.aggregate("top_classes", F.lit(0.0), lambda a, c: a + c["class_probability"]).alias("s"))
    assert s.where(F.abs(F.col("s") - 1) > 1e-6).count() == 0


def test_unlabelled_documents_never_train(risk):
    _, scored = risk
    assert scored.where(F.col("y").isNull() & F.col("is_training")).count() == 0
    assert scored.where(F.col("source") == "db_audit").where(F.col("is_training")).count() == 0


def test_split_ignores_partitioning(spark, sf001):
    a = model_jobs.risk_prepared(spark, sf001).select("source", "row_id", "is_training")
    b = model_jobs.risk_prepared(spark, sf001).repartition(5).select("source", "row_id", "is_training")
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("source") == "identity_audit").agg(F.avg(F.col("is_training").cast("double"))).collect()[0][0]
    assert 0.72 < share < 0.86


def test_score_law_boundaries(spark, sf001, risk):
    _, scored = risk
    ident = spark.read.parquet(f"{sf001}/identity_audit.parquet").select(
        "row_id", F.col("ping_one.audit.risk.score").alias("s"))
    j = scored.where(F.col("source") == "identity_audit").join(ident, "row_id")
    assert j.where((F.col("s") >= 60) & (F.col("prediction") == "LOW")).count() == 0
    assert j.where((F.col("s") < 40) & (F.col("prediction") == "HIGH")).count() == 0


def test_save_and_load_keep_predictions(spark, sf001, risk, tmp_path):
    model, scored = risk
    path = str(tmp_path / "m")
    classify.save(model, spark, path)
    again = classify.load(spark, path)
    rescored = classify.predict(classify.probabilities(model_jobs.risk_prepared(spark, sf001), again), again)
    left = scored.select("source", "row_id", "prediction", "top_classes")
    right = rescored.select("source", "row_id", "prediction", "top_classes")
    assert left.exceptAll(right).count() == 0


def test_a_filter_on_predictions_asks_the_trees_once(spark, sf001, risk):
    model, _ = risk
    scored = classify.predict(classify.probabilities(model_jobs.risk_prepared(spark, sf001), model), model)
    alerts = scored.where((F.col("prediction") == "HIGH") & (F.col("probs")[0] >= 0.5))

    def calls(df):
        return df.select("row_id", "probs")._jdf.queryExecution().optimizedPlan().toString().count("UDF(")

    assert calls(alerts) == calls(scored) > 0


def test_contributions_add_up(spark, sf001, risk):
    model, _ = risk
    scored = classify.predict(classify.probabilities(model_jobs.risk_prepared(spark, sf001), model, keep_inputs=True), model)
    e, margin = F.col("explanation"), F.col("margins")[F.array_position(
        F.array(*[F.lit(c) for c in model.classes]), F.col("prediction")).cast("int") - 1]
    total = e.baseline + F.aggregate(e.contributions, F.lit(0.0), lambda a, x: a + x)
    off = explain.explained(scored, model).where((F.abs(total - margin) > 1e-6) | (F.abs(e.raw - margin) > 1e-6))
    assert off.count() == 0


def test_min_recall_weights_help_the_worst_class(spark, sf001):
    rows = {r.class_name: r for r in model_jobs.assign_class_min_recall(spark, sf001).collect()}
    assert all(r.weight > 0 for r in rows.values())
    assert min(r.recall_weighted for r in rows.values()) >= min(r.recall_argmax for r in rows.values())


def test_confusion_and_metrics_agree(spark, sf001):
    m = model_jobs.confusion_matrix(spark, sf001).collect()
    assert len(m) == 9
    metrics = {r.class_name: r for r in model_jobs.class_metrics(spark, sf001).collect()}
    total = sum(r.docs for r in m)
    correct = sum(r.docs for r in m if r.actual == r.predicted)
    for c, r in metrics.items():
        support = sum(x.docs for x in m if x.actual == c)
        assert r.support == support
        assert r.accuracy == pytest.approx(correct / total)
        assert r.accuracy <= 0.85


def test_suspicious_model_accuracy(spark, sf001):
    scored = model_jobs.suspicious_activity_classifier(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/app_audit.parquet").dropDuplicates(["row_id"]).select(
        "row_id", F.col("audit.is_suspicious").alias("y"))
    test = scored.join(truth, "row_id").where(~F.col("is_training") & F.col("y").isNotNull())
    acc = test.agg(F.avg((F.col("y") == F.col("prediction")).cast("double"))).collect()[0][0]
    assert acc >= 0.97
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_every_value_of_an_array_counts(spark):
    # made-up rows: only the second role tells the classes apart
    rows = [(i, ["viewer", "admin" if i % 2 else "guest"], bool(i % 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "row_id long, roles array<string>, label boolean").withColumn("_source", F.lit("t"))
    spec = classify.JobSpec("roles", "label", [classify.Feature("roles", "categorical")], max_iter=3)
    prepared = classify.prepare(df, spec)
    model = classify.fit(prepared, spec)
    scored = classify.predict(classify.probabilities(prepared, model), model)
    assert scored.where("prediction <> y").count() == 0


def test_alike_rows_are_learned_from_as_one(spark):
    # made up for the test: a missing number counts for itself, and only values above 70 or missing ones belong to class b
    value = F.when(F.col("id") % 10 == 0, None).otherwise((F.col("id") * 7919 % 10_007) / 100)
    docs = spark.range(20_000).select(F.col("id").alias("row_id"), value.alias("value"), (F.col("id") % 3).cast("string").alias("text"))
    docs = docs.withColumn("label", F.when(F.col("value").isNull() | (F.col("value") > 70), "b").otherwise("a"))
    features = [classify.Feature("value", "numeric"), classify.Feature("text", "categorical")]
    spec = classify.JobSpec(name="alike", label="label", features=features, max_iter=5)
    prepared = classify.prepare(docs, spec, keys=["row_id"])
    model = classify.fit(prepared, spec, fold_from=1000)
    limits = model.spec.features[0].limits
    assert 20 <= len(limits) <= 31 and limits == sorted(limits)

    raw = prepared.where("is_training")
    folded = classify._folded(raw, model.spec)
    assert folded.agg(F.sum("weight")).first()[0] == raw.count()
    assert folded.count() <= 2 * 2 * 3 * 33 * classify.FOLD_PARTS
    judged = classify.predict(classify.probabilities(prepared, model), model)
    assert judged.where("prediction = y").count() / 20_000 > 0.97


def test_only_common_kinds_of_rows_are_dealt_into_parts(spark):
    # made up for the test: 2,000 rows that all differ twice, one row a hundred thousand times
    docs = spark.range(104_000).select(F.col("id").alias("row_id"), F.lit("a").alias("y"), F.lit(False).alias("is_validation"),
                                       F.when(F.col("id") < 4000, F.col("id") % 2000).otherwise(-1).cast("double").alias("f0"))
    spec = classify.JobSpec("common", "label", [classify.Feature("value", "numeric")])
    weights = [r["weight"] for r in classify._folded(docs, spec).collect()]
    assert sorted(weights) == [2.0] * 2000 + [10_000.0] * 10
