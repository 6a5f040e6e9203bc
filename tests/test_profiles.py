"""Profiles against plain pandas over the same rows."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from eventml.plans import exploration


def _flat(path):
    t = pq.read_table(path).to_pandas()
    t = t.drop_duplicates(subset=["row_id"])
    return t


def _get(obj, parts):
    for p in parts:
        if obj is None:
            return None
        obj = obj.get(p) if isinstance(obj, dict) else None
    return obj


def _present(v):
    if v is None:
        return False
    if hasattr(v, "__len__") and not isinstance(v, str):
        return True
    return not pd.isna(v)


def _leaf(df, path):
    parts = path.split(".")
    return df[parts[0]].map(lambda v: _get(v, parts[1:]) if len(parts) > 1 else v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_coverage_and_cardinality_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    pdf = _flat(f"{d}/app_audit.parquet")
    cov = {r.path: r for r in exploration.field_coverage(spark, d).collect()}
    card = {r.path: r for r in exploration.field_cardinality(spark, d).collect()}
    approx = {r.path: r for r in exploration.field_cardinality_approx(spark, d).collect()}
    for path, r in cov.items():
        vals = _leaf(pdf, path)
        non_null = int(vals.map(_present).sum())
        assert r.docs == len(pdf) and r.non_null == non_null, path
    for path, r in card.items():
        vals = _leaf(pdf, path)
        seen = set()
        for v in vals:
            if v is None:
                continue
            if hasattr(v, "__len__") and not isinstance(v, str):
                seen.update(x for x in v if x is not None)
            else:
                seen.add(v)
        assert r.distinct_values == len(seen), path
        assert approx[path].cardinality_class == r.cardinality_class
        assert abs(approx[path].distinct_values - r.distinct_values) <= 0.05 * max(r.distinct_values, 1)


def test_numeric_profile_brute_force(spark, odd):
    pdf = _flat(f"{odd}/apm_spans.parquet")
    got = {r.path: r for r in exploration.numeric_profile(spark, odd).collect()}
    vals = _leaf(pdf, "span.duration.us").dropna().astype(float)
    r = got["span.duration.us"]
    assert r["count"] == len(vals) and r["min"] == vals.min() and r["max"] == vals.max()
    assert r["avg"] == pytest.approx(vals.mean())


def test_approx_percentiles_within_rank_error(spark, sf001):
    exact = {r.span_type: r for r in exploration.span_duration_baseline(spark, sf001).collect()}
    pdf = _flat(f"{sf001}/apm_spans.parquet")
    types = _leaf(pdf, "span.type")
    dur = _leaf(pdf, "span.duration.us")
    for r in exploration.span_duration_baseline_approx(spark, sf001).collect():
        assert r.docs == exact[r.span_type].docs
        vals = sorted(float(v) for t, v in zip(types, dur) if t == r.span_type and v is not None)
        n = len(vals)
        for p, est in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n
