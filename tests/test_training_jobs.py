"""Explanations, class weights, wide features, feature choice and the jobs that train with them."""

import datetime as dt
import itertools
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventml.operators import backtest, classify, explain, selection, tuning
from eventml.operators.classify import Feature, JobSpec
from eventml.operators.fields import all_features
from eventml.plans import model_jobs, training_jobs


def expected_output(tree, x, known, groups, node=0):
    """A tree's output where only the known features are given, straight from the definition."""
    if tree["left"][node] < 0:
        return tree["value"][node]
    left, right = tree["left"][node], tree["right"][node]
    if groups[tree["feature"][node]] in known:
        return expected_output(tree, x, known, groups, left if explain.goes_left(tree, node, x[None])[0] else right)
    share = tree["cover"][left] / tree["cover"][node]
    return (share * expected_output(tree, x, known, groups, left)
            + (1 - share) * expected_output(tree, x, known, groups, right))


def random_tree(rng, columns, depth):
    nodes = {k: [] for k in ("value", "cover", "left", "right", "feature", "ncat", "split")}

    def grow(cover, depth):
        at = len(nodes["value"])
        for k, v in (("value", rng.normal()), ("cover", cover), ("left", -1), ("right", -1), ("feature", -1), ("ncat", -1), ("split", [0.0])):
            nodes[k].append(v)
        if depth and cover > 1:
            column = int(rng.integers(columns))
            nodes["feature"][at] = column
            nodes["ncat"][at], nodes["split"][at] = (3, [0.0, 2.0]) if column == 0 else (-1, [float(rng.normal())])
            part = int(rng.integers(1, cover))
            nodes["left"][at] = grow(part, depth - 1)
            nodes["right"][at] = grow(cover - part, depth - 1)
        return at

    grow(1000, depth)
    return {k: v if k == "split" else np.array(v) for k, v in nodes.items()} | {"weight": float(rng.normal())}


def test_contributions_equal_the_definition():
    rng = np.random.default_rng(3)
    groups = np.array([0, 1, 1, 2, 3])  # two columns stand for one feature
    trees = [random_tree(rng, 5, 5) for _ in range(6)]
    x = np.column_stack([rng.integers(0, 3, 20), rng.normal(size=(20, 4))]).astype(float)
    phi, baseline, raw = explain.shapley(trees, x, groups)
    for row in range(len(x)):
        def value(known):
            return sum(t["weight"] * expected_output(t, x[row], known, groups) for t in trees)
        for f in range(4):
            others = [g for g in range(4) if g != f]
            exact = sum(math.factorial(k) * math.factorial(3 - k) / 24 * (value({*s, f}) - value(set(s)))
                        for k in range(4) for s in itertools.combinations(others, k))
            assert phi[row, f] == pytest.approx(exact, abs=1e-9)
        assert baseline == pytest.approx(value(set())) and raw[row] == pytest.approx(value({0, 1, 2, 3}))


def test_weights_lift_the_rarest_of_many_classes(spark):
    # made-up probabilities: every class is plain to see, but rare ones lose to the common one at equal weights
    rng, classes = np.random.default_rng(5), [f"c{i:02}" for i in range(12)]
    rows = []
    for t in range(12):
        for _ in range(400 if t == 0 else 20):
            p = rng.uniform(0, 0.02, 12)
            p[0] += 0.5
            p[t] += 0.2
            rows.append((classes[t], (p / p.sum()).tolist()))
    df = spark.createDataFrame(rows, "y string, probs array<double>")

    def recalls(weights):
        right = df.withColumn("p", classify.weighted_argmax(F.col("probs"), weights, 12)).groupBy("y").agg(
            F.avg((F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("p") + 1) == F.col("y")).cast("double")))
        return dict(right.collect())

    weights = classify.choose_weights(df, classes, [2 ** (j / 2) for j in range(-8, 9)])
    assert min(recalls([1.0] * 12).values()) == 0 and min(recalls(weights).values()) > 0.9


def test_mixes_of_known_roles_keep_their_effect(spark):
    # made-up rows: "admin" decides the label; training never sees it together with "guest"
    roles = [["viewer"], ["viewer", "admin"], ["guest"], ["admin"], None, []]
    rows = [(i, roles[i % 6], f"id{i}", "admin" in (roles[i % 6] or [])) for i in range(600)]
    df = spark.createDataFrame(rows, "row_id long, roles array<string>, code string, label boolean")
    features = all_features(df, ["row_id", "label"])
    assert features == [Feature("roles", "contains", [v]) for v in ("admin", "viewer", "guest")] + [Feature("code", "categorical", [])]
    spec = JobSpec("roles", "label", features, max_iter=5)
    prepared = classify.prepare(df, spec, keys=["row_id"])
    assert selection.linked_features(prepared, spec) == features[:3]
    model = classify.fit(prepared, spec)
    new = spark.createDataFrame([(1, ["guest", "admin"]), (2, ["guest", "unknown"])], "row_id long, roles array<string>")
    scored = classify.predict(classify.probabilities(classify.prepare(new, spec, keys=["row_id"]), model), model)
    assert {r.row_id: r.prediction for r in scored.collect()} == {1: "true", 2: "false"}


def test_thirty_classes_train_and_thirty_one_are_refused(spark):
    # made-up rows: the number says the class
    rows = spark.range(2400).selectExpr("id AS row_id", "CAST(id % 30 AS DOUBLE) AS x", "CONCAT('k', id % 30) AS kind",
                                        "CONCAT('k', id % 31) AS more")
    spec = JobSpec("many", "kind", [Feature("x", "numeric")], max_iter=2, max_depth=3)
    prepared = classify.prepare(rows, spec, keys=["row_id"])
    model = classify.fit(prepared, spec)
    scored = classify.predict(classify.probabilities(prepared, model), model)
    assert len(model.classes) == 30 and scored.where("prediction = y").count() > 0.9 * 2400
    with pytest.raises(ValueError, match="2 to 30"):
        classify.fit(classify.prepare(rows, replace(spec, label="more"), keys=["row_id"]), replace(spec, label="more"))


def test_wide_model_shows_the_leaking_field(spark, sf001, tmp_path):
    found = training_jobs.wide_risk_classifier(spark, sf001, str(tmp_path / "w")).persist()
    written = spark.read.parquet(str(tmp_path / "w"))
    labelled = written.where("ping_one.audit.risk.level is not null").select(F.col("_source").alias("source"), "row_id", "ping_one.audit.risk.level")
    named = F.exists("top_features", lambda t: t.feature == "ping_one.audit.result.description")
    rates = found.join(labelled, ["source", "row_id"]).agg(
        F.avg(named.cast("int")).alias("named"), F.avg(F.when(~F.col("is_training"), (F.col("level") == F.col("prediction")).cast("int")))
        .alias("right")).first()
    assert rates["named"] >= 0.9 and rates["right"] >= 0.99
    e = F.col("ml.explanation")
    off = e.baseline + F.aggregate(e.contributions, F.lit(0.0), lambda a, c: a + c) - e.raw
    assert written.where(F.abs(off) > 1e-6).count() == 0 and written.count() == found.count()
    importance = spark.read.parquet(str(tmp_path / "w_importance")).orderBy("rank").collect()
    assert importance[0].feature == "ping_one.audit.result.description" and len(importance) > 30


def test_every_kind_of_span_is_ranked(spark, sf001):
    found = training_jobs.span_anomaly_triage(spark, sf001).collect()
    assert len(found) == len({r.row_id for r in found})
    for r in found:
        assert len({t.class_name for t in r.top_classes}) == 5 and sum(t.class_probability for t in r.top_classes) == pytest.approx(1)


def test_model_on_a_derived_label(spark, sf001, tmp_path):
    dest = str(tmp_path / "d")
    found = training_jobs.train_on_derived_label(spark, sf001, dest, max_depth=3).persist()
    assert found.where("label is null and is_training").count() == 0 and found.where("probability not between 0 and 1").count() == 0
    assert {r.actual for r in spark.read.parquet(f"{dest}_confusion").collect()} == {"true", "false"}


def test_backtest_never_learns_from_the_future(spark):
    # made-up rows: what the number says about the label turns round after the first week
    start = dt.datetime(2026, 2, 2, 5, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(hours=i % 672 - 168), float(i % 2), (i % 2 == 1) != (i % 672 >= 336)) for i in range(4032)]
    rows += [(-1, None, 1.0, True), (-2, start, 1.0, None), (-3, start + dt.timedelta(weeks=9), 1.0, True)]
    df = spark.createDataFrame(rows, "row_id long, at timestamp, x double, label boolean")
    spec = JobSpec("turn", "label", [Feature("x", "numeric")], max_iter=5)
    found = backtest.weekly(df, spec, F.col("at"), start, 4).collect()
    assert [(r.train_docs, r.test_docs) for r in found] == [(1008, 1008), (2016, 1008), (3024, 1008), (4032, 0)]
    assert [r.frozen_accuracy for r in found] == [1, 0, 0, None]
    assert found[0].retrained_accuracy == 1 and found[3].retrained_min_recall is None
    none = backtest.weekly(df.limit(0), spec, F.col("at"), start, 1).first()
    assert (none.train_docs, none.frozen_accuracy) == (0, None)


def test_days_are_judged_by_their_parts(spark, sf001):
    found = training_jobs.person_day_classifier(spark, sf001).persist()
    events = spark.read.parquet(f"{sf001}/app_audit.parquet").dropDuplicates(["row_id"])
    assert found.agg(F.sum("events")).first()[0] == events.where("user.id is not null and event_time is not null").count()
    assert found.where("label is null and is_training").count() == 0
    test = found.where("label is not null and not is_training").groupBy("label").agg(
        F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("recall"))
    assert min(r.recall for r in test.collect()) >= 0.9
    assert {t.feature for r in found.select("top_features").limit(50).collect() for t in r.top_features} <= {
        "events", "event.action", "source.geo.country_iso_code", "user.roles", "audit.mfa_used", "audit.off_hours",
        "audit.new_device", "audit.vpn_detected"}


def test_thresholds_count_fewer_and_fewer_alerts(spark, sf001):
    rows = model_jobs.alert_threshold_report(spark, sf001).orderBy("min_percent").collect()
    assert [r.min_percent for r in rows] == list(range(0, 100, 5))
    assert all(a.alerts >= b.alerts and a.hits >= b.hits for a, b in zip(rows, rows[1:]))
    assert abs(rows[0].precision - rows[0].mean_probability) < 0.15


def test_trials_over_many_rows_learn_from_kinds_of_rows(spark, monkeypatch):
    """Many alike rows reach each fit as few weighted ones, and trials come out as over single rows."""
    rows = spark.range(6000).select(
        F.col("id").alias("row_id"), F.lit(True).alias("is_training"), (F.col("id") % 10 == 3).alias("is_validation"),
        F.when(F.col("id") % 7 < 3, "a").otherwise("b").alias("y"), F.when(F.col("id") % 5 > 0, (F.col("id") % 7).cast("double")).alias("f0"),
        F.concat(F.lit("k"), F.col("id") % 3).alias("f1"))
    spec = JobSpec("made_up", "y", [Feature("a", "numeric"), Feature("b", "categorical")], max_iter=3)
    seen, fit = [], classify.fit

    def watched(prepared, *args, **kwargs):
        seen.append(prepared.count())
        return fit(prepared, *args, **kwargs)

    monkeypatch.setattr(classify, "fit", watched)
    single = tuning.search(rows, spec, ("step_size",), folds=2)
    assert min(seen) == 6000
    seen.clear()
    folded = tuning.search(rows, spec, ("step_size",), folds=2, fold_from=1000)
    assert max(seen) < 600
    assert [t.params for t in folded] == [t.params for t in single]
    assert [t.loss for t in folded] == pytest.approx([t.loss for t in single], rel=0.1)
    assert [t.accuracy for t in folded] == pytest.approx([t.accuracy for t in single], abs=0.02)
