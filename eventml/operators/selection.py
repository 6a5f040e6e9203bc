"""Feature relevance before fitting: variance and mutual information with the label.

Numeric features are cut into quantile bins from a mergeable sketch;
categorical ones use their values. Mutual information comes from grouped
counts of (feature, bin, label), so the work is one scan plus a small table.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventml.operators.classify import Feature, JobSpec


def relevance(prepared: DataFrame, spec: JobSpec, bins: int = 10, min_information: float = 1e-3) -> DataFrame:
    """Per feature: variance of its numeric encoding, bins, mutual information with the label, keep and reason."""
    train = prepared.where(F.col("is_training"))
    numeric = [i for i, f in enumerate(spec.features) if f.kind != "categorical"]
    enc = {}
    for i, f in enumerate(spec.features):
        c = F.col(f"f{i}")
        enc[i] = c.cast("double") if f.kind != "categorical" else c
    qs = [j / bins for j in range(1, bins)]
    cuts = {}
    if numeric:
        row = train.agg(*[F.percentile_approx(enc[i], qs, 1000).alias(f"q{i}") for i in numeric]).collect()[0]
        cuts = {i: sorted(set(x for x in (row[f"q{i}"] or []) if x is not None)) for i in numeric}
    items = []
    for i, f in enumerate(spec.features):
        if f.kind == "categorical":
            b = F.coalesce(enc[i], F.lit("<null>"))
        else:
            arr = F.array(*[F.lit(float(c)) for c in cuts.get(i, [])]) if cuts.get(i) else F.array().cast("array<double>")
            b = F.when(enc[i].isNull(), F.lit("<null>")).otherwise(
                F.size(F.filter(arr, lambda c: c < enc[i])).cast("string"))
        items.append(F.struct(F.lit(f.path).alias("feature"), b.alias("bin")))
    long = train.select("y", F.inline(F.array(*items)))
    joint = long.groupBy("feature", "bin", "y").agg(F.count(F.lit(1)).alias("n"))
    px = joint.groupBy("feature", "bin").agg(F.sum("n").alias("nx"))
    py = joint.groupBy("feature", "y").agg(F.sum("n").alias("ny"))
    tot = joint.groupBy("feature").agg(F.sum("n").alias("total"))
    mi = (joint.join(px, ["feature", "bin"]).join(py, ["feature", "y"]).join(tot, "feature")
          .select("feature", "bin", (F.col("n") / F.col("total") * F.log(
              F.col("n") * F.col("total") / (F.col("nx") * F.col("ny")))).alias("term")))
    info = mi.groupBy("feature").agg(F.sum("term").alias("mutual_information"),
                                     F.count_distinct("bin").alias("bins"))
    var_items = [F.struct(F.lit(spec.features[i].path).alias("feature"), enc[i].alias("x")) for i in numeric]
    if var_items:
        variances = train.select(F.inline(F.array(*var_items))).groupBy("feature").agg(F.var_pop("x").alias("variance"))
    else:
        variances = prepared.sparkSession.createDataFrame([], "feature string, variance double")
    out = info.join(variances, "feature", "left")
    constant = F.col("bins") <= 1
    weak = F.col("mutual_information") < min_information
    return out.select("feature", "bins", "variance", "mutual_information", (~constant & ~weak).alias("keep"),
                      F.when(constant, "no_variance").when(weak, "no_link_to_label").alias("reason"))


def linked_features(prepared: DataFrame, spec: JobSpec) -> list[Feature]:
    """The features whose link to the label is more than chance, judged on training rows alone.

    A feature without any link still shows some mutual information; twice that times the rows then follows a
    chi-square distribution. Kept is what exceeds its mean by four standard deviations. Fields that several features
    stand for (one per array element) are kept or dropped whole. At least the most informative field stays.
    """
    classes = prepared.where("is_training").agg(F.count_distinct("y").alias("k"), F.count(F.lit(1)).alias("n")).first()
    named = replace(spec, features=[replace(f, path=str(i)) for i, f in enumerate(spec.features)])
    found = {int(r["feature"]): r for r in relevance(prepared, named).collect()}  # one row per feature

    def excess(i: int) -> float:
        free = (found[i]["bins"] - 1) * (classes["k"] - 1)
        if free <= 0:
            return -math.inf
        return (2 * classes["n"] * found[i]["mutual_information"] - free) / math.sqrt(2 * free)

    by_field: dict[str, float] = {}
    for i, f in enumerate(spec.features):
        by_field[f.path] = max(by_field.get(f.path, -math.inf), excess(i))
    best = max(by_field, key=lambda p: by_field[p])
    return [f for f in spec.features if by_field[f.path] > 4 or f.path == best]
