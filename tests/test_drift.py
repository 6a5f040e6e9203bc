"""Drift of later periods against plain Python over the same made-up rows."""

import random
from collections import Counter

import pytest

from eventml.operators.drift import drift
from eventml.operators.profile import exact_percentiles


def expected(rows, period, field, numeric):
    base = [r[field] for r in rows if r["week"] == -1 and r[field] is not None]
    all_now = [r[field] for r in rows if r["week"] == period]
    now = [v for v in all_now if v is not None]
    if numeric:
        unseen = sum(not base or not min(base) <= v <= max(base) for v in now)
        gaps = [abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in base) / len(base)) for x in {*now, *base}] if now and base else []
        distance = max(gaps) if gaps else None
    else:
        unseen = sum(v not in base for v in now)
        a, b = Counter(now), Counter(base)
        distance = sum(abs(a[v] / len(now) - b[v] / len(base)) for v in {*a, *b}) / 2 if now and base else None
    return len(all_now), len(all_now) - len(now), unseen, distance


def test_drift_equals_plain_python(spark):
    rng = random.Random(8)
    rows = [{"week": w, "x": rng.choice([None, rng.randrange(20 + 3 * w)]), "y": None if w < 0 else 1.5,
             "s": rng.choice([None, "a", "b", "B", f"w{w}"]), "t": None} for w in (-1, 0, 2) for _ in range(80)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "week int, x int, y double, s string, t string").repartition(6)
    found = {(r.week, r.field): (r.docs, r.nulls, r.unseen, r.distance) for r in drift(df, "week", 3, ["x", "y"], ["s", "t"]).collect()}
    assert len(found) == 12
    for (week, field), row in found.items():
        want = expected(rows, week, field, field in "xy")
        assert row[:3] == want[:3] and (row[3] == want[3] if want[3] is None else row[3] == pytest.approx(want[3]))


def test_percentiles_of_a_dominant_group(spark):
    # nine tenths of all values belong to one group, which spreads over ranges of values
    rows = [("big" if i % 10 else None, (i * 7919) % 5000) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(8)
    found = {r.g: (r.q0, r.q1) for r in exact_percentiles(df, "g", "v", [0.05, 0.5]).collect()}
    for g, got in found.items():
        values = sorted(v for h, v in rows if h == g)
        for p, q in zip((0.05, 0.5), got):
            at = (len(values) - 1) * p
            low = values[int(at)]
            assert q == pytest.approx(low + (values[min(int(at) + 1, len(values) - 1)] - low) * (at - int(at)))
