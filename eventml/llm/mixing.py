"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventml.llm.common import GAP, checkpointed, free_name

REPEATS = 3         # no source and no document is taken more often than this
PREFERENCE = 0.5    # inclusion grows with this power of a document's length class
STRATA = 4096       # slices of the sampling order in which running sizes are added up


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space. Null texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), GAP)
    ends = (F.element_at(parts, 1) == "").cast("int") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
    return (F.size(parts) - ends).cast("long")


def ranked_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights by turns to sources in code-point order, null last."""
    # one row for each source, so this window holds names and not documents
    order = Window.orderBy(F.col("source").isNull(), "source")
    return sources.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1))


def shared_targets(sources: DataFrame, repeats: float = REPEATS) -> DataFrame:
    """Add ``target``: shares of all sizes by weight, none above ``repeats`` times its source.

    What a source can't take goes to the others by weight, again and again until
    none is above. Every turn fills at least one more source, and one row of
    sums decides each turn.
    """
    sources, full = checkpointed(sources), F.lit(False)
    cap, level, before = F.col("source_size") * F.lit(float(repeats)), 0.0, -1
    while True:
        totals = sources.agg(F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))),
                             F.count(F.when(full, 1))).first()
        total, taken, open_weight, count = (float(x or 0) for x in totals)
        if count == before or not open_weight:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * F.lit(level)))
        before, level = count, (total - taken) / open_weight
        full = F.col("weight") * F.lit(level) > cap


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), repeats: int = REPEATS, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document goes into a mix of sources with given weights.

    Expected copies of a document grow with the square root of its length class,
    at most ``repeats``, and add up to its source's target. Whole copies are
    certain. For the fraction that is left, documents are ranked by random odds
    over inclusion odds and taken in that order until the source's words are
    reached: a Pareto sample of fixed size with unequal probabilities.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` for every
    row. Sizes are words. Null sources form a source, empty texts are never
    taken, repeated ids are drawn apart where their sizes differ, and the result
    doesn't depend on partitioning. Other columns of ``docs`` are ignored.
    """
    rows = checkpointed(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")))
    length = F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(-1).cast("int")
    rows = rows.withColumn("length_class", length)
    classes = rows.groupBy("source", "length_class").agg(F.sum("size").alias("words"))
    sources = shared_targets(ranked_weights(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights),
                             repeats)

    # copies = least(repeats, factor * appeal): the longest classes fill up first, the factor fits the rest
    appeal = F.pow(F.lit(2.0), F.col("length_class") * PREFERENCE)
    by_length = Window.partitionBy("source").orderBy(F.desc("length_class"))
    same = classes.where("words > 0").join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    longer = F.coalesce(F.sum("words").over(by_length.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * appeal).over(by_length.rowsBetween(0, Window.unboundedFollowing))
    factors = (same.withColumn("factor", (F.col("target") - repeats * longer) / rest)
               .where(F.col("factor") * appeal <= repeats)
               .groupBy("s").agg(F.max_by("factor", "length_class").alias("factor")))
    plan = checkpointed(sources.join(factors, sources["source"].eqNullSafe(factors["s"]), "left").drop("s")
                        .withColumnRenamed("source", "s"))

    copies = F.when(F.col("size") == 0, 0.0).otherwise(
        F.least(F.lit(float(repeats)), F.coalesce(F.col("factor") * appeal, F.lit(float(repeats)))))
    drawn = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = (rows.join(plan, rows["source"].eqNullSafe(plan["s"])).withColumn("expected", copies)
            .withColumn("whole", F.floor(F.col("expected") + 1e-9))
            .withColumn("chance", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
            .withColumn("odds", F.when(F.col("chance") > 1e-9, drawn / (1 - drawn) * (1 - F.col("chance")) / F.col("chance")))
            .withColumn("stratum", F.floor(F.col("odds") / (1 + F.col("odds")) * STRATA).cast("int")))
    rows = checkpointed(rows.select("doc_id", "source", "size", "source_size", "target", "whole", "odds", "stratum"))

    # words by slice of the order tell in which slice a source's target falls; only there documents are put in order
    slices = rows.groupBy("source", "target", "stratum").agg(
        F.sum(F.col("size") * F.col("whole")).alias("sure"), F.sum("size").alias("words"))
    within = Window.partitionBy("source")
    running = F.sum(F.when(F.col("stratum").isNotNull(), F.col("words"))).over(
        within.orderBy("stratum").rowsBetween(Window.unboundedPreceding, 0))
    slices = (slices.withColumn("left", F.col("target") - F.sum("sure").over(within))
              .withColumn("upto", running).where("stratum IS NOT NULL")
              .groupBy("source", "left").agg(
                  F.coalesce(F.min(F.when(F.col("upto") > F.col("left"), F.col("stratum"))), F.lit(STRATA + 1)).alias("edge"),
                  F.coalesce(F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))), F.lit(0)).alias("before"))
              .withColumnRenamed("source", "s"))
    cut = rows.join(slices, rows["source"].eqNullSafe(slices["s"]), "left").drop("s")
    edge = cut.where("stratum = edge").withColumn("upto", F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("odds", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)))
    edge = edge.withColumn("extra", (F.col("upto") - F.col("size") / 2 <= F.col("left")).cast("int"))
    others = cut.where("stratum IS NULL OR edge IS NULL OR stratum <> edge").withColumn(
        "extra", F.coalesce((F.col("stratum") < F.col("edge")).cast("int"), F.lit(0)))
    columns = ["doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).cast("int").alias("copies")]
    return others.select(*columns).union(edge.select(*columns)).withColumn("taken", F.col("copies") * F.col("size"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """The documents of a mix, each as often as it is taken. Rows that repeat an id and a size count as one choice."""
    doc, size, times, copy = (free_name(docs, n) for n in ("_doc", "_size", "_times", "_copy"))
    copies = mix(docs, weights).where("copies > 0").groupBy(F.col("doc_id").alias(doc), F.col("size").alias(size)).agg(
        F.max("copies").alias(times))
    same = F.col("doc_id").eqNullSafe(F.col(doc)) & (word_count(F.col("text")) == F.col(size))
    return (docs.join(copies, same).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns))
