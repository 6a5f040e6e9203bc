"""Recent-data filters and counting aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventml.functions.schema import col


def parse_instant(as_of: str) -> Column:
    """An ISO-8601 instant (with Z or an offset) as a timestamp literal."""
    return F.to_timestamp(F.lit(as_of))


def within_last(df: DataFrame, interval: str, as_of: str, ts: str = "event_time") -> DataFrame:
    """Rows with ``ts > as_of - interval``; strict, no upper bound, null never qualifies.

    The bound is a constant, so the filter reaches the Parquet scan.
    """
    bound = parse_instant(as_of) - F.expr(f"INTERVAL {interval}")
    return df.where(col(ts) > bound)


def label_balance(df: DataFrame, label: str, alias: str = "label") -> DataFrame:
    """Rows per label value (null is its own group), largest first, ties by value, null last."""
    out = df.groupBy(col(label).alias(alias)).agg(F.count(F.lit(1)).alias("doc_count"))
    return out.orderBy(F.col("doc_count").desc(), F.col(alias).asc_nulls_last())


def conditional_counts(df: DataFrame, conditions: Sequence[tuple[str, Column]], total: str = "total") -> DataFrame:
    """One row: the row count and, per condition, a sum of 1 per matching row and 0 otherwise.

    A null condition counts as 0; an empty input gives a total of 0 and null sums.
    """
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long").alias(name)
             for name, cond in conditions]
    return df.agg(*aggs)
