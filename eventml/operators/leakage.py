"""Fields that give a label away: how well each one guesses it from the other documents with the same value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventml.functions.schema import col, leaves
from eventml.sources.tables import documents


def _comparable(path: str, kind: T.DataType) -> Column:
    """A field's value as text that is equal exactly where the values are."""
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(col(path)).cast("string")
    if isinstance(kind, (T.ArrayType, T.MapType)):
        return F.when(col(path).isNotNull(), F.to_json(F.struct(col(path).alias("v"))))
    return col(path).cast("string")


def label_leakage(df: DataFrame, label: str, key: str = "row_id") -> DataFrame:
    """Per field, how often the most frequent label among all *other* documents with the same value is right.

    There is no guess where no other document has the value, or where two labels are equally frequent. Null is a value.
    Leaving a document out only lowers its own label's count by one, so the two largest label counts of a value decide
    the guesses for all its documents; no document is compared with another. Columns: ``field, docs, guessed, correct,
    accuracy, majority_share``.
    """
    docs = documents(df, key).where(col(label).isNotNull())
    fields = [(p, t) for p, t in leaves(df.schema, skip=(key,)) if p != label]
    values = [F.struct(F.lit(p).alias("field"), _comparable(p, t).alias("value")) for p, t in fields]
    # equal documents' values are counted before anything is shuffled
    counts = (docs.select(col(label).cast("string").alias("y"), F.inline(F.array(*values)))
              .groupBy("field", "value", "y").agg(F.count(F.lit(1)).alias("n")))
    most = F.max("n").over(Window.partitionBy("field", "value"))
    per_value = counts.withColumn("top", most).groupBy("field", "value").agg(
        F.first("top").alias("top"), F.sum("n").alias("docs"), F.count_if(F.col("n") == F.col("top")).alias("tied"),
        F.coalesce(F.max(F.when(F.col("n") < F.col("top"), F.col("n"))), F.lit(0)).alias("next"))
    alone = F.col("tied") == 1
    right = F.when(alone & (F.col("top") - 1 > F.col("next")), F.col("top")).otherwise(0)
    # of two equally frequent labels, leaving a document out lets the other one win
    wrong = F.when(alone, F.col("docs") - F.col("top")).when(F.col("tied") == 2, 2 * F.col("top")).otherwise(0)
    out = per_value.groupBy("field").agg(F.sum("docs").alias("docs"), F.sum(right + wrong).alias("guessed"),
                                         F.sum(right).alias("correct"))
    sizes = docs.groupBy(col(label).cast("string")).count().agg((F.max("count") / F.sum("count")).alias("share")).first()
    accuracy = F.when(F.col("guessed") > 0, F.col("correct") / F.col("guessed"))
    return out.select("field", "docs", F.col("guessed").cast("long"), F.col("correct").cast("long"),
                      accuracy.alias("accuracy"), F.lit(sizes["share"]).cast("double").alias("majority_share"))
