"""Quality rules whose thresholds follow each language and source instead of being fixed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventml.llm.common import checkpointed, words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
SHARED_ROWS = 200  # rows' worth of its whole language in the limits of each source
SPREADS = 3.0      # how many times the distance from median to 90th percentile a value may lie beyond the latter
#: Shares that mark a poor text when high, each with the smallest distance that counts as spread.
SHARES = {"symbol_share": 0.03, "duplicate_line_share": 0.15, "repeat_share": 0.06, "capital_share": 0.1}


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that rules need, over whole texts: words, their characters, symbols, repeated lines and repeated words.

    A word counts as repeated if it lies in a window of five words that the text
    has twice or more. Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), *(F.col(c) for c in ("lang", "source")), text.alias("text"))
    rows = rows.withColumn("words", words(F.col("text"))).withColumn("lines", F.filter(
        F.split("text", "\n"), lambda line: _length_without(line, SPACES) > 0))
    starts = F.slice("words", 1, F.greatest(F.size("words") - 4, F.lit(0)))
    rows = rows.withColumn("windows", F.transform(starts, lambda w, i: F.xxhash64(
        w, *(F.get("words", i + k) for k in range(1, 5)))))
    rows = rows.select(
        "doc_id", "lang", "source", "windows", F.size("words").cast("long").alias("n_words"),
        _length_without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (F.length("text") - _length_without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    # only texts that repeat a window need to know where
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.sort_array(F.transform(F.filter("sorted", lambda x, k: (x.h == F.get("sorted", k - 1).h) | (
        x.h == F.get("sorted", k + 1).h)), lambda x: x.i))
    rows = rows.withColumn("at", repeated)
    covered = F.aggregate("at", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), lambda a, i: F.struct(
        (i + 5).alias("upto"), (a.n + i + 5 - F.greatest(a.upto, i)).alias("n")), lambda a: a.n)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "sorted", "at")


def limits(metrics: DataFrame) -> DataFrame:
    """Highest accepted share of each kind for every language and source.

    Each group's quantile sketches are built where its rows are and merged, so a
    group of any size takes one pass. Each limit is an average of the source's own and its language's, weighted by the
    source's rows against ``SHARED_ROWS``, so few rows decide little and no number of rows changes the rule.
    """
    sketches = metrics.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *(F.kll_sketch_agg_double(s).alias(s) for s in SHARES))
    sketches = checkpointed(sketches)
    whole = sketches.groupBy(F.col("lang").alias("lang_")).agg(*(F.kll_merge_agg_double(s).alias(f"{s}_lang") for s in SHARES))

    def limit(share: str, least: float) -> Column:
        def of(sketch: str) -> Column:
            middle, high = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.5, 0.9))
            return high + SPREADS * F.greatest(high - middle, F.lit(least))

        own = F.col("rows") / (F.col("rows") + SHARED_ROWS)
        return own * of(share) + (1 - own) * of(f"{share}_lang")

    return sketches.join(whole, F.col("lang").eqNullSafe(F.col("lang_"))).select(
        F.col("lang").alias("lang_"), F.col("source").alias("source_"), *(limit(s, n).alias(f"{s}_limit") for s, n in SHARES.items()))


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` marks texts under ten words or with over a fifth of their
    words repeated. The others are kept unless one of their shares lies far
    beyond what is usual for their language and source. Null languages and
    sources are groups of their own. Every row gets its verdict; an empty table
    gives an empty result.
    """
    rows = measured(docs, id_col, text_col)
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    rows = checkpointed(rows.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "capital_share": share("capitals", "word_chars"),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))}))
    within = limits(rows.where("NOT base_failed"))
    usual = F.lit(True)
    for s in SHARES:
        usual = usual & (F.col(s) <= F.col(f"{s}_limit"))
    return rows.join(within, rows["lang"].eqNullSafe(within["lang_"]) & rows["source"].eqNullSafe(within["source_"]),
                     "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))).drop("lang_", "source_")
