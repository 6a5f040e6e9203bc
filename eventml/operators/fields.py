"""Every field of a table as model features, for jobs that don't choose fields beforehand."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventml.functions.schema import col, is_numeric, leaves
from eventml.operators.classify import Feature


def frequent_values(rows: DataFrame, paths: list[str], min_share: float) -> dict[str, list[str]]:
    """Per text or array field the values that at least ``min_share`` of the rows hold, most frequent first.

    Counted in one pass over all fields. At most 1 / ``min_share`` values of a text field can be that frequent, so what
    comes back is bounded however many different values there are.
    """
    if not paths:
        return {}
    types = dict(leaves(rows.schema, skip=()))
    held = []
    for p in paths:
        values = F.array_distinct(col(p).cast("array<string>")) if isinstance(types[p], T.ArrayType) else F.array(
            col(p).cast("string"))
        held.append(F.struct(F.lit(p).alias("path"), values.alias("values")))
    total = rows.count()
    counts = (rows.select(F.inline(F.array(*held))).select("path", F.explode("values").alias("value"))
              .where("value is not null").groupBy("path", "value").agg(F.count(F.lit(1)).alias("n")))
    found: dict[str, list[str]] = {p: [] for p in paths}
    for r in counts.where(F.col("n") >= min_share * total).orderBy(F.col("n").desc(), "value").collect():
        found[r["path"]].append(r["value"])
    return found


def all_features(training: DataFrame, exclude: Iterable[str], max_values: int = 30, min_share: float = 0.002) -> list[Feature]:
    """Features for every leaf field but the excluded ones and timestamps.

    Numbers and flags stay as they are. A text field tells its ``max_values`` most frequent values apart, so ids and
    addresses can't swamp a model. Each frequent element of an array is a feature of its own: a mix of known elements
    that was never seen before still says what its elements say. Only ``training`` rows decide which values count.
    """
    skip = set(exclude)
    fields = [(p, t) for p, t in leaves(training.schema, skip=()) if p not in skip and not isinstance(t, (T.TimestampType, T.DateType))]
    texts = [p for p, t in fields if not is_numeric(t) and not isinstance(t, T.BooleanType)]
    values = frequent_values(training, texts, min_share)
    out = []
    for path, kind in fields:
        if is_numeric(kind):
            out.append(Feature(path, "numeric"))
        elif isinstance(kind, T.BooleanType):
            out.append(Feature(path, "boolean"))
        elif isinstance(kind, T.ArrayType):
            out += [Feature(path, "contains", [v]) for v in values[path][:max_values]] or [Feature(path, "contains", [])]
        else:
            out.append(Feature(path, "categorical", sorted(values[path][:max_values])))
    return out
