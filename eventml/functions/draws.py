"""Reproducible random draws as column expressions.

A draw is a hash of (seed, field name, row key), so it does not depend on how
the rows are partitioned or ordered, and it stays inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, field: str, key: Column) -> Column:
    """A draw from U[0, 1) keyed by (seed, field, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(field), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, field: str, key: Column, low: int, high: int) -> Column:
    """A whole number drawn uniformly from [low, high], both ends included."""
    return (F.lit(low) + F.floor(uniform(seed, field, key) * F.lit(high - low + 1))).cast("long")


def normal(seed: int, field: str, key: Column) -> Column:
    """A standard normal draw (Box-Muller on two independent uniforms)."""
    u1 = F.greatest(uniform(seed, field + "#1", key), F.lit(1e-300))
    u2 = uniform(seed, field + "#2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def choice(seed: int, field: str, key: Column, values: list) -> Column:
    """A uniform pick from a literal list; repeats in the list act as weights."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = F.floor(uniform(seed, field, key) * F.lit(len(values))).cast("int") + F.lit(1)
    return F.element_at(arr, idx)


def weighted_choice(seed: int, field: str, key: Column, weighted: list[tuple[object, float]]) -> Column:
    """A pick by cumulative thresholds over (value, weight) pairs."""
    total = float(sum(w for _, w in weighted))
    u = uniform(seed, field, key)
    expr = None
    acc = 0.0
    for value, weight in weighted[:-1]:
        acc += weight / total
        expr = (F.when(u < F.lit(acc), F.lit(value)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(value)))
    last = F.lit(weighted[-1][0])
    return last if expr is None else expr.otherwise(last)
