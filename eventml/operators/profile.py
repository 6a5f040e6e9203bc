"""Profiles of nested event tables, each computed in one scan.

The per-field questions (how often is it filled, what range, how many values)
are answered by one aggregate over all fields rather than one query per field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventml.functions.schema import col, is_numeric, is_string_like, leaves
from eventml.session import work_root
from eventml.sources.tables import documents


def _stack(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def field_coverage(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Per leaf: documents, documents with a value, and the null share.

    Only the key and one presence bit per leaf are shuffled to drop repeated
    documents, so the shuffle stays small however wide the rows are.
    """
    paths = [p for p, _ in leaves(df.schema, skip=(key,))]
    bits = [F.when(col(p).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("byte").alias(f"b{i}")
            for i, p in enumerate(paths)]
    flags = documents(df.select(F.col(key), *bits), key)
    agg = flags.agg(F.count(F.lit(1)).alias("docs"),
                    *[F.sum(f"b{i}").cast("long").alias(f"n{i}") for i in range(len(paths))])
    out = agg.select(F.col("docs"), _stack([
        F.struct(F.lit(p).alias("path"), F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("non_null"))
        for i, p in enumerate(paths)]))
    return out.select(
        "path", "docs", "non_null",
        F.when(F.col("docs") == 0, F.lit(0.0))
        .otherwise((F.col("docs") - F.col("non_null")) / F.col("docs")).alias("null_share"))


def numeric_profile(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Count, min, max and mean of every numeric leaf, over distinct documents."""
    paths = [p for p, t in leaves(df.schema, skip=(key,)) if is_numeric(t)]
    slim = documents(df.select(F.col(key), *[col(p).cast("double").alias(f"v{i}")
                                              for i, p in enumerate(paths)]), key)
    aggs = []
    for i in range(len(paths)):
        v = F.col(f"v{i}")
        aggs += [F.count(v).alias(f"c{i}"), F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"),
                 F.avg(v).alias(f"av{i}")]
    one = slim.agg(*aggs)
    return one.select(_stack([
        F.struct(F.lit(p).alias("path"), F.col(f"c{i}").alias("count"), F.col(f"mn{i}").alias("min"),
                 F.col(f"mx{i}").alias("max"), F.col(f"av{i}").alias("avg"))
        for i, p in enumerate(paths)]))


def value_census(df: DataFrame, paths: Sequence[tuple[str, T.DataType]], whole_arrays: bool = False) -> DataFrame:
    """Distinct (path, value) pairs of the given leaves, values as text.

    Array elements are counted one by one unless ``whole_arrays``. Partial
    aggregation removes repeats inside each task before the shuffle, so a hot
    value costs one row per task.
    """
    def as_text(p: str, t: T.DataType) -> Column:
        c = col(p)
        if isinstance(t, T.ArrayType):
            return F.to_json(c) if whole_arrays else c.cast("array<string>")
        return c.cast("string")

    items = []
    for p, t in paths:
        v = as_text(p, t)
        if isinstance(t, T.ArrayType) and not whole_arrays:
            items.append(F.struct(F.lit(p).alias("path"), v.alias("vals")))
        else:
            items.append(F.struct(F.lit(p).alias("path"), F.array(v).alias("vals")))
    pairs = (df.select(_stack(items))
             .select("path", F.explode("vals").alias("value"))
             .where(F.col("value").isNotNull()))
    return pairs.groupBy("path", "value").agg(F.count(F.lit(1)).alias("rows"))


def distinct_counts(df: DataFrame, paths: Sequence[tuple[str, T.DataType]], whole_arrays: bool = False) -> DataFrame:
    """Exact distinct non-null values per leaf (0 for a leaf that is always null)."""
    census = value_census(df, paths, whole_arrays).groupBy("path").agg(
        F.count(F.lit(1)).alias("distinct_values"))
    spark = df.sparkSession
    all_paths = spark.createDataFrame([(p,) for p, _ in paths], "path string")
    return all_paths.join(census, "path", "left").select(
        "path", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


def varied_leaves(df: DataFrame, paths: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Per leaf, whether it holds two or more distinct non-null values (as text; array elements one by one).

    A leaf has fewer than two values exactly when its smallest and largest
    value agree or it has none, so one min/max aggregate decides it: no
    shuffle and no per-value state, whatever the leaf's cardinality.
    """
    lows, highs = [], []
    for i, (p, t) in enumerate(paths):
        if isinstance(t, T.ArrayType):
            v = col(p).cast("array<string>")
            lo, hi = F.array_min(v), F.array_max(v)
        else:
            lo = hi = col(p).cast("string")
        lows.append(F.min(lo).alias(f"lo{i}"))
        highs.append(F.max(hi).alias(f"hi{i}"))
    agg = df.agg(*lows, *highs)
    return agg.select(_stack([
        F.struct(F.lit(p).alias("path"), F.coalesce(F.col(f"lo{i}") != F.col(f"hi{i}"), F.lit(False)).alias("varied"))
        for i, (p, _) in enumerate(paths)]))


def cardinality_class(n: Column) -> Column:
    return F.when(n <= 1, "constant").when(n <= 10, "low").otherwise("high")


def counted_leaves(df: DataFrame, key: str = "row_id") -> list[tuple[str, T.DataType]]:
    """String and boolean leaves and arrays of strings."""
    return [(p, t) for p, t in leaves(df.schema, skip=(key,)) if is_string_like(t)]


def field_cardinality(df: DataFrame, key: str = "row_id") -> DataFrame:
    counts = distinct_counts(df, counted_leaves(df, key))
    return counts.select("path", "distinct_values", cardinality_class(F.col("distinct_values")).alias("cardinality_class"))


def field_cardinality_approx(df: DataFrame, key: str = "row_id", rsd: float = 0.02,
                             recount_below: int = 16) -> DataFrame:
    """HyperLogLog estimates in one pass; leaves estimated near the class bounds are recounted exactly.

    The recount touches only the few leaves with small estimates, whose distinct
    values are few, so its shuffle is tiny.
    """
    paths = counted_leaves(df, key)
    scalar_paths = [(i, p, t) for i, (p, t) in enumerate(paths) if not isinstance(t, T.ArrayType)]
    array_paths = [(p, t) for p, t in paths if isinstance(t, T.ArrayType)]
    est = df.agg(*[F.approx_count_distinct(col(p), rsd).alias(f"e{i}") for i, p, _ in scalar_paths])
    est_row = est.collect()[0]
    estimates = {p: int(est_row[f"e{i}"]) for i, p, _ in scalar_paths}
    # arrays have their elements counted, which needs an explode; they go through the census
    recount = [(p, t) for p, t in paths if isinstance(t, T.ArrayType) or estimates[p] <= recount_below]
    spark = df.sparkSession
    base = spark.createDataFrame([(p, estimates.get(p)) for p, _ in paths], "path string, estimate long")
    if recount:
        exact = distinct_counts(df, recount).withColumnRenamed("distinct_values", "exact")
        base = base.join(exact, "path", "left")
    else:
        base = base.withColumn("exact", F.lit(None).cast("long"))
    n = F.coalesce(F.col("exact"), F.col("estimate"))
    return base.select("path", n.alias("distinct_values"), cardinality_class(n).alias("cardinality_class"))


def running_totals(df: DataFrame, group: str, value: str, counts: Sequence[str]) -> DataFrame:
    """Adds ``<count>_to`` and ``<count>_all``: each count summed up to and with this value, and over the whole group.

    Rows must differ in (group, value). They are dealt out by ranges of it, so a group that holds most of them spreads
    over many tasks; each range starts from what the ranges before it hold, one row per range and group.
    """
    work_root(df.sparkSession)
    # ranges have to stay as they are while their totals are taken
    ranged = df.orderBy(group, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_range", group).agg(*[F.sum(c).alias(f"_{c}") for c in counts])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    sums = sums.select(F.col("_range").alias("_r"), F.col(group).alias("_g"), *[
        c for n in counts for c in (F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"{n}_before"),
                                    F.sum(f"_{n}").over(whole).alias(f"{n}_all"))])
    within = Window.partitionBy("_range", group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.withColumns({f"{c}_to": F.sum(c).over(within) for c in counts})
    out = out.join(sums, (F.col("_range") == F.col("_r")) & F.col(group).eqNullSafe(F.col("_g")))
    out = out.withColumns({f"{c}_to": F.col(f"{c}_to") + F.col(f"{c}_before") for c in counts})
    return out.drop("_range", "_r", "_g", *[f"{c}_before" for c in counts])


def exact_percentiles(df: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated percentiles per group, exact.

    Rows are first folded into (group, value, count); the distinct values are then ranked over ranges of values, so
    neither the rows nor the values of a dominant group have to fit in one task.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("m"))
    cum = running_totals(hist, group, value, ["m"])
    lo, hi, n = F.col("m_to") - F.col("m"), F.col("m_to"), F.col("m_all")
    outs = []
    for i, p in enumerate(probs):
        pos = (n - 1) * F.lit(float(p))
        lo_idx, hi_idx = F.floor(pos), F.ceil(pos)
        # value at 0-based rank r is the row whose [lo, hi) covers r
        at_lo = F.when((lo <= lo_idx) & (lo_idx < hi), F.col(value))
        at_hi = F.when((lo <= hi_idx) & (hi_idx < hi), F.col(value))
        outs.append((F.min(at_lo).alias(f"lo{i}"), F.min(at_hi).alias(f"hi{i}"), F.first(pos - lo_idx).alias(f"fr{i}")))
    agg = cum.groupBy(group).agg(*[c for trio in outs for c in trio])
    return agg.select(group, *[
        (F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * F.col(f"fr{i}")).cast("double").alias(f"q{i}")
        for i in range(len(probs))])
