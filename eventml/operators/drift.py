"""How far later rows have moved from those a model learned from, field by field and without labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventml.operators.profile import running_totals


def _value_counts(df: DataFrame, fields: Sequence[str], kind: str, period: str, periods: int) -> DataFrame:
    """Per field and value how often it occurs in the baseline (``c0``) and in each period (``c1`` and on)."""
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"`{f}`").cast(kind).alias("value")) for f in fields])
    return df.select(period, F.inline(values)).where("value is not null").groupBy("field", "value").agg(
        *[F.count_if(F.col(period) == i - 1).alias(f"c{i}") for i in range(periods + 1)])


def _per_period(measures: Sequence[tuple[Column, Column, Column]]) -> list[Column]:
    """Aggregates for each period from (values, unseen values, distance)."""
    return [c for i, (seen, unseen, distance) in enumerate(measures)
            for c in (F.sum(seen).alias(f"v{i}"), F.sum(unseen).alias(f"u{i}"), distance.alias(f"d{i}"))]


def drift(df: DataFrame, period: str, periods: int, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Rows of ``period, field, docs, nulls, unseen, distance`` for the periods 0 to ``periods`` - 1.

    ``period`` numbers each row's period, -1 for the baseline; the fields are top-level columns. ``unseen`` counts values outside the baseline's range
    (texts: not in the baseline). ``distance`` is the largest difference between both cumulative shares (texts: half
    the sum of differences between shares), null where either side has no values. All of it comes from counts per
    distinct value.
    """
    counts = [f"c{i}" for i in range(periods + 1)]
    ordered = running_totals(_value_counts(df, numbers, "double", period, periods), "field", "value", counts)
    base_to, base_all = F.col("c0_to"), F.col("c0_all")
    outside = (base_to == 0) | ((base_to == base_all) & (F.col("c0") == 0))
    number_rows = ordered.groupBy("field").agg(*_per_period([
        (F.col(c), F.when(outside, F.col(c)).otherwise(0),
         F.max(F.abs(F.try_divide(f"{c}_to", f"{c}_all") - F.try_divide(base_to, base_all)))) for c in counts[1:]]))
    held = _value_counts(df, texts, "string", period, periods)
    totals = held.groupBy(F.col("field").alias("f")).agg(*[F.sum(c).alias(f"{c}_all") for c in counts])
    text_rows = held.join(totals, F.col("field") == F.col("f")).groupBy("field").agg(*_per_period([
        (F.col(c), F.when(F.col("c0") == 0, F.col(c)).otherwise(0),
         F.sum(F.abs(F.try_divide(c, f"{c}_all") - F.try_divide("c0", base_all))) / 2) for c in counts[1:]]))
    found = number_rows.unionByName(text_rows).select("field", F.posexplode(F.array(*[
        F.struct(F.col(f"v{i}").alias("held"), F.col(f"u{i}").alias("unseen"), F.col(f"d{i}").alias("distance"))
        for i in range(periods)])).alias(period, "m")).select(period, "field", "m.*")
    spark = df.sparkSession
    sizes = df.groupBy(period).agg(F.count(F.lit(1)).alias("docs"))
    grid = spark.createDataFrame([(w, f) for w in range(periods) for f in [*numbers, *texts]], f"{period} int, field string")
    docs, nothing = F.coalesce("docs", F.lit(0)), F.lit(0)
    return grid.join(sizes, period, "left").join(found, [period, "field"], "left").select(
        period, "field", docs.alias("docs"), (docs - F.coalesce("held", nothing)).alias("nulls"),
        F.coalesce("unseen", nothing).alias("unseen"), "distance")
