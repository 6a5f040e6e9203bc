"""Per-row feature contributions for boosted-tree models (exact Shapley values).

For a set S of known features, a tree's expected output follows the row's branch at splits on known features and
averages both branches by their training cover at the others. A leaf adds to that expectation only through the splits
on its own path, so its share of every Shapley value follows from the few features there: the work grows with the
leaves and the square of the depth, not with the number of feature subsets. Contributions plus the expectation with
nothing known add up to the raw score. Several model columns of one field (one per value of an array, say) count as one
feature.

Rows on the same side of every split get equal contributions, so each batch computes those once. Nothing is joined: the
contributions are a column of the scored rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.operators.classify import JobSpec, TrainedModel
from eventml.session import ship_package

EXPLANATION = "contributions array<double>, baseline double, raw double"


def load_trees(spark: SparkSession, model_path: str) -> list[dict]:
    """Node arrays of every tree of a saved GBT model, with its weight. Bounded by the model, not the data."""
    data = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", F.col("nodeData.impurityStats")[0].alias("cover"), "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
        "nodeData.split.numCategories").toPandas()
    meta = spark.read.parquet(f"{model_path}/treesMetadata").toPandas()
    weights = dict(zip(meta.iloc[:, 0].astype(int), meta.iloc[:, 2].astype(float)))
    trees = []
    for tid, g in data.groupby("treeID"):
        g = g.sort_values("id")
        trees.append({
            "weight": weights[int(tid)],
            "value": g["prediction"].to_numpy(float), "cover": g["cover"].to_numpy(float),
            "left": g["leftChild"].to_numpy(int), "right": g["rightChild"].to_numpy(int),
            "feature": g["featureIndex"].to_numpy(int), "ncat": g["numCategories"].to_numpy(int),
            "split": [list(x) for x in g["leftCategoriesOrThreshold"]],
        })
    return trees


def goes_left(tree: dict, node: int, x: np.ndarray) -> np.ndarray:
    f = tree["feature"][node]
    if tree["ncat"][node] > 0:
        return np.isin(x[:, f], np.array(tree["split"][node], dtype=float))
    return x[:, f] <= tree["split"][node][0]


def _decisions(trees: list[dict], x: np.ndarray) -> list[np.ndarray]:
    """Per tree, whether each row goes left at each node."""
    out = []
    for tree in trees:
        go = np.zeros((len(tree["left"]), len(x)), bool)
        for node in np.flatnonzero(tree["left"] >= 0):
            go[node] = goes_left(tree, node, x)
        out.append(go)
    return out


def _leaf_paths(tree: dict, groups: np.ndarray) -> Iterator[tuple[float, dict[int, tuple[float, list]]]]:
    """Each leaf's value, and per feature on its way there the share of training rows that its splits let through
    and the turns (node, left or right) that a row must take."""
    stack = [(0, {})]
    while stack:
        node, path = stack.pop()
        if tree["left"][node] < 0:
            yield tree["weight"] * tree["value"][node], path
            continue
        cover = tree["cover"][node]
        for child, left in ((tree["left"][node], True), (tree["right"][node], False)):
            share = tree["cover"][child] / cover if cover > 0 else 0.5
            feature = int(groups[tree["feature"][node]])
            before, turns = path.get(feature, (1.0, []))
            stack.append((child, path | {feature: (before * share, [*turns, (node, left)])}))


def shapley(trees: list[dict], x: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Contributions (rows, features), the baseline and the raw score (rows); ``groups`` gives each column's feature."""
    go = _decisions(trees, x)
    phi, baseline, raw = np.zeros((int(groups.max()) + 1, len(x))), 0.0, np.zeros(len(x))
    for tree, turns in zip(trees, go):
        for value, path in _leaf_paths(tree, groups):
            features, d = list(path), len(path)
            share = [path[f][0] for f in features]
            met = [np.logical_and.reduce([turns[n] == left for n, left in path[f][1]]).astype(float) for f in features]
            baseline += value * math.prod(share)
            raw += value * np.prod(met, axis=0) if d else value
            for j, f in enumerate(features):
                # coefficient k: weight of all sets of k other features on this path that lead to the leaf
                sets = np.zeros((d, len(x)))
                sets[0] = 1.0
                for i in range(d):
                    if i != j:
                        sets[1:] = sets[1:] * share[i] + sets[:-1] * met[i]
                        sets[0] *= share[i]
                weight = [math.factorial(k) * math.factorial(d - 1 - k) / math.factorial(d) for k in range(d)]
                phi[f] += value * (weight @ sets) * (met[j] - share[j])
    return phi.T, baseline, raw


def feature_names(spec: JobSpec) -> list[str]:
    """The explained features, in the order of their contributions: each field once."""
    return list(dict.fromkeys(f.path for f in spec.features))


def explained(scored: DataFrame, model: TrainedModel, of_class: Column | None = None) -> DataFrame:
    """Adds ``explanation``: contributions of ``feature_names`` to the raw score of one class, the baseline and that
    raw score. The class is the predicted one unless given. ``scored`` needs ``fx``; the model must have been saved."""
    spark = scored.sparkSession
    ship_package(spark)
    models = [load_trees(spark, f"{model.path}/model_{i}") for i in range(len(model.models))]
    names = feature_names(model.spec)
    groups = np.array([names.index(f.path) for f in model.spec.features])
    binary = model.binary

    def explain(inputs: pd.Series, classes: pd.Series) -> pd.DataFrame:
        contributions, baseline, raw = np.zeros((len(inputs), len(names))), np.zeros(len(inputs)), np.zeros(len(inputs))
        for c in classes.unique():
            rows = np.flatnonzero(classes == c)
            trees, sign = (models[0], 1 if c == 1 else -1) if binary else (models[c], 1)
            x = np.stack(inputs.iloc[rows].to_numpy()).astype(float)
            sides = np.packbits(np.concatenate(_decisions(trees, x)), axis=0).T
            _, first, back = np.unique(sides, axis=0, return_index=True, return_inverse=True)
            phi, base, score = shapley(trees, x[first], groups)
            contributions[rows], baseline[rows], raw[rows] = sign * phi[back], sign * base, sign * score[back]
        return pd.DataFrame({"contributions": list(contributions), "baseline": baseline, "raw": raw})

    of_class = F.col("prediction") if of_class is None else of_class
    index = F.array_position(F.array(*[F.lit(c) for c in model.classes]), of_class).cast("int") - 1
    return scored.withColumn("explanation", F.pandas_udf(explain, EXPLANATION)("fx", index))
