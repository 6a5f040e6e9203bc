"""Replaying the past: how a model trained once does on later documents, and one retrained for every period."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventml.operators import classify
from eventml.operators.classify import JobSpec, TrainedModel

RESULT = ("week_start timestamp, train_docs long, test_docs long, frozen_accuracy double, retrained_accuracy double, "
          "frozen_min_recall double, retrained_min_recall double")


def _figures(rows: DataFrame, model: TrainedModel | None) -> tuple[float | None, float | None]:
    """Accuracy and smallest recall over the classes present; both null without a model or documents."""
    if model is None:
        return None, None
    judged = classify.predict(classify.probabilities(rows, model), model)
    counts = judged.groupBy("y").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("y")).alias("ok")).collect()
    if not counts:
        return None, None
    return sum(r["ok"] for r in counts) / sum(r["n"] for r in counts), min(r["ok"] / r["n"] for r in counts)


def weekly(df: DataFrame, spec: JobSpec, known_at: Column, start: datetime, weeks: int) -> DataFrame:
    """One row per week from ``start`` (which carries its time zone): accuracy and worst recall of both models.

    ``known_at`` says when a document could be learned from. The frozen model learns from everything known before the
    first week, the retrained one from everything known before the week it is judged on, so neither ever sees its
    future. Documents without a label or that time are left out.
    """
    spec = replace(spec, training_percent=100)
    length = timedelta(weeks=1)
    since = F.unix_micros(known_at) - round(start.timestamp() * 1_000_000)
    week = F.floor(since / F.lit(length // timedelta(microseconds=1))).cast("int")
    # everything before the first week is week -1
    dated = df.where(known_at.isNotNull()).withColumn("_week", F.greatest(week, F.lit(-1))).where(F.col("_week") < weeks)
    rows = classify.prepare(dated, spec, keys=["row_id", "_week"]).where("y is not null").persist()
    counts: dict[int, Counter] = {w: Counter() for w in range(-1, weeks)}
    for r in rows.groupBy("_week", "y").count().collect():  # weeks x classes
        counts[r["_week"]][r["y"]] = r["count"]
    before = [sum((counts[v] for v in range(-1, w)), Counter()) for w in range(weeks)]

    def fit(w: int) -> TrainedModel | None:
        """The model as of the start of a week; none where the past holds fewer than two classes."""
        return classify.fit(rows.where(F.col("_week") < w), spec) if len(before[w]) > 1 else None

    tested = [w for w in range(weeks) if counts[w]]
    judged = [(w, m) for w in tested for m in sorted({0, w})]  # a week and the model that judges it
    with ThreadPoolExecutor(max_workers=4) as pool:
        models = dict(zip({0, *tested}, pool.map(fit, {0, *tested})))
        figures = dict(zip(judged, pool.map(lambda j: _figures(rows.where(F.col("_week") == j[0]), models[j[1]]), judged)))
    out = []
    for w in range(weeks):
        frozen, retrained = figures.get((w, 0), (None, None)), figures.get((w, w), (None, None))
        out.append((start + w * length, before[w].total(), counts[w].total(), frozen[0], retrained[0], frozen[1], retrained[1]))
    rows.unpersist()
    return df.sparkSession.createDataFrame(out, RESULT)
