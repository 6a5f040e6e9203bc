"""An outlier model frozen from earlier spans, for scoring new spans one batch at a time.

It keeps the standardization statistics, an isolation forest, a bounded
reference sample (with each reference point's k-distance and local reachability
density) for neighbour scores, and the logistic calibration of every method.
Everything it holds is bounded, so it is shipped whole to scoring tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventml.functions import draws
from eventml.operators import iforest, neighbors, outliers
from eventml.session import ship_package

METHODS = ["lof", "kth_distance", "iforest"]


@dataclass
class FrozenOutlierModel:
    names: list[str]
    stats: dict
    forest: iforest.Forest
    ref_ids: np.ndarray
    ref_x: np.ndarray
    ref_kdist: np.ndarray
    ref_lrd: np.ndarray
    k: int
    calib: dict | None = None

    def standardize(self, raw: np.ndarray) -> np.ndarray:
        out = np.zeros_like(raw, dtype=float)
        for j, n in enumerate(self.names):
            mean, sd = self.stats[n]
            if mean is None or sd is None or sd == 0:
                continue
            z = (raw[:, j] - mean) / sd
            out[:, j] = np.where(np.isnan(z), 0.0, z)
        return out

    def method_scores(self, ids: np.ndarray, z: np.ndarray, chunk: int = 2048) -> dict[str, np.ndarray]:
        kth = np.zeros(len(z))
        lof = np.zeros(len(z))
        for s in range(0, len(z), chunk):
            zz = z[s:s + chunk]
            d = np.sqrt(((zz[:, None, :] - self.ref_x[None, :, :]) ** 2).sum(axis=2))
            d[ids[s:s + chunk, None] == self.ref_ids[None, :]] = np.inf  # a reference row is not its own neighbour
            order = np.lexsort((np.broadcast_to(self.ref_ids, d.shape), d), axis=1)[:, :self.k]
            dk = np.take_along_axis(d, order, axis=1)
            kth[s:s + chunk] = dk[:, -1]
            reach = np.maximum(self.ref_kdist[order], dk)
            lrd = 1.0 / np.maximum(1e-10, reach.mean(axis=1))
            lof[s:s + chunk] = self.ref_lrd[order].mean(axis=1) / lrd
        return {"lof": lof, "kth_distance": kth, "iforest": self.forest.score(z)}

    def score(self, ids: np.ndarray, raw: np.ndarray) -> np.ndarray:
        m = self.method_scores(ids, self.standardize(raw))
        parts = []
        for name in METHODS:
            median, upper = self.calib[name]
            scale = (upper - median) / outliers.LN9 if upper > median else max(abs(upper), 1e-12) * 1e-3 + 1e-12
            parts.append(1.0 / (1.0 + np.exp(-(m[name] - upper) / scale)))
        return np.mean(parts, axis=0)


def _raw_columns(df: DataFrame, features: Sequence[str], names: Sequence[str], key: str) -> DataFrame:
    from eventml.functions.schema import col
    return df.select(F.col(key), *[col(f).cast("double").alias(n) for f, n in zip(features, names)])


def fit_frozen(spans: DataFrame, features: Sequence[str], names: Sequence[str], k: int = 10,
               reference_size: int = 2000, outlier_fraction: float = 0.05, seed: int = 11,
               key: str = "row_id") -> FrozenOutlierModel:
    """Fit on the given spans: statistics, forest, reference sample and calibration."""
    ship_package(spans.sparkSession)
    z, stats = neighbors.standardize(spans, features, names, key)
    z = z.persist()
    forest = iforest.fit_forest(z, names, 100, 256, seed, key)
    n = z.count()
    frac = min(1.0, 2.0 * reference_size / max(n, 1))
    ref = (z.where(draws.uniform(seed, "reference", F.col(key)) < F.lit(frac))
           .orderBy(draws.uniform(seed, "reference", F.col(key))).limit(reference_size).toPandas())
    ref_x = ref[list(names)].to_numpy(float)
    ref_ids = ref[key].to_numpy()
    d = np.sqrt(((ref_x[:, None, :] - ref_x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    kk = min(k, max(len(ref_x) - 1, 1))
    order = np.lexsort((np.broadcast_to(ref_ids, d.shape), d), axis=1)[:, :kk]
    dk = np.take_along_axis(d, order, axis=1)
    kdist = dk[:, -1]
    reach = np.maximum(kdist[order], dk)
    lrd = 1.0 / np.maximum(1e-10, reach.mean(axis=1))
    model = FrozenOutlierModel(list(names), stats, forest, ref_ids, ref_x, kdist, lrd, kk)
    scores = method_scores_df(z, model, key)
    model.calib = outliers.calibration(scores, METHODS, outlier_fraction)
    z.unpersist()
    return model


def method_scores_df(z: DataFrame, model: FrozenOutlierModel, key: str = "row_id") -> DataFrame:
    names = model.names

    def run(batches):
        for b in batches:
            if not len(b):
                continue
            m = model.method_scores(b[key].to_numpy(), b[names].to_numpy(float))
            yield pd.DataFrame({key: b[key].to_numpy(), **m})
    return z.select(key, *names).mapInPandas(run, f"{key} long, lof double, kth_distance double, iforest double")


def score_spans(spans: DataFrame, model: FrozenOutlierModel, features: Sequence[str], key: str = "row_id") -> DataFrame:
    """(key, outlier_score) for raw span rows; works on batch and streaming DataFrames."""
    names = model.names
    raw = _raw_columns(spans, features, names, key)

    def run(batches):
        for b in batches:
            if not len(b):
                continue
            s = model.score(b[key].to_numpy(), b[names].to_numpy(float))
            yield pd.DataFrame({key: b[key].to_numpy(), "outlier_score": s})
    return raw.mapInPandas(run, f"{key} long, outlier_score double")
