"""Search of boosted-tree parameters by cross-validation on training rows, coarse then fine."""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventml.functions import draws
from eventml.operators import classify
from eventml.operators.classify import JobSpec

#: What the first round tries; the second goes on around its best.
COARSE = {"max_depth": [2, 4], "step_size": [0.1, 0.3]}
FINE_STEPS = (0.6, 1.5)


@dataclass
class Trial:
    round: str
    params: dict
    loss: float
    accuracy: float


def cross_validated(train: DataFrame, spec: JobSpec, folds: int) -> tuple[float, float]:
    """Mean log loss and accuracy over folds of the training rows; each fold is judged by a model that never saw it.

    A row counts as often as its ``weight`` says.
    """
    losses, accuracies = [], []
    for k in range(folds):
        fit_rows = train.withColumn("is_training", F.col("fold") != k).withColumn(
            "is_validation", F.col("is_validation") & (F.col("fold") != k))
        model = classify.fit(fit_rows, replace(spec, objective="maximize_accuracy"))
        held = classify.probabilities(train.where(F.col("fold") == k), model)
        idx = F.array_position(F.array(*[F.lit(c) for c in model.classes]), F.col("y")).cast("int") - 1
        # a class that the other folds lack has probability 0
        p = F.greatest(F.when(idx >= 0, F.get("probs", idx)).otherwise(0.0), F.lit(1e-15))
        pred = classify.weighted_argmax(F.col("probs"), [1.0] * len(model.classes), len(model.classes))
        mean = lambda c: F.sum(c * F.col("weight")) / F.sum(F.when(c.isNotNull(), F.col("weight")))
        row = held.agg(mean(-F.log(p)).alias("loss"), mean((pred == idx).cast("double")).alias("acc")).first()
        losses.append(row["loss"])
        accuracies.append(row["acc"])
    return sum(losses) / folds, sum(accuracies) / folds


def best(trials: list[Trial]) -> Trial:
    """The trial with the lowest loss; ties go to the shallower trees and smaller steps."""
    return min(trials, key=lambda t: (t.loss, t.params["max_depth"], t.params["step_size"]))


def search(prepared: DataFrame, spec: JobSpec, unset: tuple[str, ...] = tuple(COARSE), folds: int = 3,
           fold_from: int = classify.FOLD_FROM) -> list[Trial]:
    """Try tree depth and step size where they are ``unset``; the others keep the value they have in ``spec``.

    The trials of a round are fitted side by side. From ``fold_from`` training rows on, alike rows of a fold become one
    weighted row before the first trial, so that the trials' work grows with the kinds of rows and not with the rows.
    """
    every = prepared.where("is_training").withColumn(
        "fold", F.floor(draws.uniform(spec.seed, "fold", F.col("row_id")) * folds).cast("int")).persist()
    many = every.count() >= fold_from
    train = classify.alike_as_one(every, spec, ["fold", "is_training", "is_validation"]) if many else every.withColumn("weight", F.lit(1.0))
    train = train.persist()
    train.count()
    every.unpersist()
    trials: list[Trial] = []

    def run(name: str, candidates: list[dict]) -> None:
        done = [t.params for t in trials]
        candidates = [c for c in candidates if c not in done]
        with ThreadPoolExecutor(max_workers=4) as pool:
            scores = list(pool.map(lambda c: cross_validated(train, replace(spec, **c), folds), candidates))
        trials.extend(Trial(name, c, *s) for c, s in zip(candidates, scores))

    fixed = {name: [getattr(spec, name)] for name in COARSE}
    grid = {name: COARSE[name] if name in unset else fixed[name] for name in COARSE}
    run("coarse", [dict(zip(grid, values)) for values in itertools.product(*grid.values())])
    top = best(trials).params
    if "step_size" in unset:
        run("fine", [top | {"step_size": round(top["step_size"] * f, 4)} for f in FINE_STEPS])
    if "max_depth" in unset:
        run("fine", [top | {"max_depth": top["max_depth"] + d} for d in (-1, 1)])
    train.unpersist()
    return trials
