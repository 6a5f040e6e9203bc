"""Toxicity scores from two Kneser-Ney character models, one of toxic and one of ordinary documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventml.llm.common import checkpointed, fold, prepare

ORDER = 5            # characters in an n-gram
BITS = 10            # bits that hold one character, so that an n-gram is one integer
ALPHABET = 60        # characters among which the last resort spreads evenly
SLOTS = 1 << 21      # n-grams that a task remembers, so as to send most of them on only once
DISCOUNT = 2.0       # taken from every count of a class, so that one or two chance sightings say nothing
SHARED_DISCOUNT = 0.75
WINDOW = 3           # neighbouring n-grams whose ratios are averaged before extremes are looked for
PER_CLASS = 10_000   # labelled documents of each class that a model is fitted on, at most
SPACE = 32
CONTEXT = 1 << BITS * ORDER  # marks the key of a context, which is an n-gram without its last character


def characters(text: str | None) -> np.ndarray:
    """Lower-case letters as small integers; every run of anything else is one space, and so are both ends."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = ((points >= 97) & (points <= 122)) | (points >= 0xAA)
    coded = np.where(letter, 64 + (points - 64) % ((1 << BITS) - 64), SPACE)
    coded = np.concatenate([[SPACE], coded, [SPACE]])
    return coded[np.concatenate([[True], (coded[1:] != SPACE) | (coded[:-1] != SPACE)])]


def grams(text: str | None) -> np.ndarray:
    """All n-grams of a text as integers, the first character highest."""
    coded = characters(text)
    if len(coded) < ORDER:
        return np.zeros(0, np.int64)
    keys = np.zeros(len(coded) - ORDER + 1, np.int64)
    for i in range(ORDER):
        keys = (keys << BITS) | coded[i:i + len(keys)]
    return keys


def slots(keys: np.ndarray, bits: int = 21) -> np.ndarray:
    return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


class Lookup:
    """Numbers by integer key. The table grows with the keys; those that share a place with another lie in a sorted list."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(len(keys).bit_length(), 4)
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.float32)
        at = slots(keys, self.bits)
        self.keys[at], self.values[at] = keys, values
        more = np.flatnonzero(self.keys[at] != keys)
        more = more[np.argsort(keys[more])]
        self.shared = np.zeros(1 << self.bits, bool)
        self.shared[at[more]] = True
        # the end mark is larger than any key
        self.more_keys = np.append(keys[more], np.iinfo(np.int64).max)
        self.more_values = np.append(values[more], 0).astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its value or 0."""
        at = slots(keys, self.bits)
        known = self.keys[at] == keys
        values = np.where(known, self.values[at], np.float32(0))
        left = np.flatnonzero(~known & self.shared[at])
        place = np.searchsorted(self.more_keys, keys[left])
        same = self.more_keys[place] == keys[left]
        known[left[same]], values[left[same]] = True, self.more_values[place[same]]
        return known, values


def _distinct_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-grams of all texts; most repeats are left out here, the rest by the following aggregate."""
    last = np.full(SLOTS, -1, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 256):
            keys = np.concatenate([np.zeros(0, np.int64), *map(grams, batch["text"].iloc[at:at + 256])])
            keys = np.unique(keys[last[slots(keys)] != keys])
            last[slots(keys)] = keys
            yield pd.DataFrame({"gram": keys, "toxic": 0, "ordinary": 0})


def _counted_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for toxic, rows in batch.groupby("toxic"):
            for at in range(0, len(rows), 256):
                keys, n = np.unique(np.concatenate([np.zeros(0, np.int64), *map(grams, rows["text"].iloc[at:at + 256])]),
                                    return_counts=True)
                yield pd.DataFrame({"gram": keys, "toxic": n * (toxic == 1), "ordinary": n * (toxic != 1)})


def log_ratios(counts: DataFrame) -> DataFrame:
    """``key, ratio``: log of the toxic over the ordinary Kneser-Ney probability of each n-gram's last character.

    ``counts`` has ``gram, toxic, ordinary``. Each class discounts its own counts
    after a context and gives what it saves to one distribution that both share:
    how many different characters precede the shorter n-gram anywhere in the
    corpus. Where neither class has seen an n-gram, the shared part cancels out
    and the ratio of what both save after its context remains: that is the row of
    the context. Contexts that neither has seen favour neither and have no row.
    """
    low = F.lit((1 << BITS * (ORDER - 1)) - 1)
    counts = counts.withColumns({"context": F.shiftright("gram", BITS), "tail": F.col("gram").bitwiseAND(low)})
    after = counts.groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_all") for c in ("toxic", "ordinary")),
        *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_saved") for c in ("toxic", "ordinary")))
    tails = counts.groupBy("tail").agg(F.count("*").alias("before"))
    middle = tails.groupBy(F.shiftright("tail", BITS).alias("middle")).agg(
        F.sum("before").alias("before_all"), F.count("*").alias("before_kinds"))
    shared = tails.withColumn("middle", F.shiftright("tail", BITS)).join(middle, "middle").select("tail", (
        (F.col("before") - SHARED_DISCOUNT + SHARED_DISCOUNT * F.col("before_kinds") / ALPHABET)
        / F.col("before_all")).alias("shared"))

    def saved(c: str) -> Column:
        return F.when(F.col(f"{c}_all") > 0, F.col(f"{c}_saved") / F.col(f"{c}_all")).otherwise(1.0)

    def probability(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"{c}_all")
        return F.when(F.col(f"{c}_all") > 0, own).otherwise(0.0) + saved(c) * F.col("shared")

    seen = (counts.where("toxic + ordinary > 0").join(after, "context").join(shared, "tail")
            .select(F.col("gram").alias("key"), F.log(probability("toxic") / probability("ordinary")).alias("ratio")))
    return seen.union(after.where("toxic_all + ordinary_all > 0").select(
        F.col("context") + CONTEXT, F.log(saved("toxic") / saved("ordinary"))))


@dataclass
class ToxicityModel:
    """Log ratios by n-gram and context, and the weights that turn averages into a probability."""

    ratios: Lookup
    weights: np.ndarray

    def log_ratios(self, keys: np.ndarray) -> np.ndarray:
        known, values = self.ratios.find(keys)
        rest = np.flatnonzero(~known)
        values[rest] = self.ratios.find((keys[rest] >> BITS) + CONTEXT)[1]
        return values

    def evidence(self, text: str | None) -> list[float]:
        """Log ratios of a text per character: the mean, the highest of short stretches, and the mean excess over two
        levels, which keeps the few telling expressions of a long text apart from its noise."""
        keys = grams(text)
        if not len(keys):
            return [0.0] * 4
        sums = np.concatenate([[0.0], np.cumsum(self.log_ratios(keys), dtype=np.float64)])
        width = min(WINDOW, len(keys))
        near = (sums[width:] - sums[:-width]) / WINDOW
        return [sums[-1] / len(keys), near.max(), *(np.maximum(near - level, 0).mean() for level in (0.5, 1.0))]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights @ [1.0, *self.evidence(text)], -30, 30))))


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; a small penalty on scaled features keeps them finite."""
    centre, scale = features.mean(axis=0), np.maximum(features.std(axis=0), 1e-9)
    x = np.column_stack([np.ones(len(features)), (features - centre) / scale])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [1e-2] * features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve(x.T * (p * (1 - p) + 1e-9) @ x + penalty, x.T @ (p - labels) + penalty @ w)
    return np.concatenate([[w[0] - (w[1:] * centre / scale).sum()], w[1:] / scale])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from labelled documents outside fold 0; never from the rest.

    Of each class at most ``per_class`` documents are taken, by hash of their id;
    the counts behind the shared distribution come from all of ``docs``. Fold 1
    of the labelled documents sets how the evidence of a model of the others turns
    into a probability; then the model learns from it too. If a
    class has no documents the model scores every text 0. Rows that repeat an id
    count as often as they stand there.
    """
    spark = docs.sparkSession
    prepare(spark)
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != 0))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    taken = checkpointed(known.where("toxic = 1").orderBy(order, "doc_id").limit(per_class).union(
        known.where("toxic <> 1").orderBy(order, "doc_id").limit(per_class)))
    # at most 2 * per_class rows of two numbers
    sample = checkpointed(docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id"))
    form = "gram long, toxic long, ordinary long"
    first = fold(F.col("doc_id")) == 1
    everywhere, learned, rest = (F.lit(k).alias("part") for k in range(3))
    counts = docs.select("text").mapInPandas(_distinct_grams, form).select("*", everywhere).union(
        sample.where(~first).select("text", "toxic").mapInPandas(_counted_grams, form).select("*", learned)).union(
        sample.where(first).select("text", "toxic").mapInPandas(_counted_grams, form).select("*", rest))
    classes = ("toxic", "ordinary")
    counts = checkpointed(counts.groupBy("gram").agg(
        *(F.sum(F.when(F.col("part") < 2, F.col(c)).otherwise(0)).alias(f"{c}_learned") for c in classes), *(F.sum(c).alias(c) for c in classes)))

    def model(columns: list[str], weights: np.ndarray) -> ToxicityModel:
        # n-grams of the labelled sample and their contexts, all of them
        found = log_ratios(counts.select("gram", *(F.col(n).alias(c) for n, c in zip(columns, classes)))).toArrow()
        return ToxicityModel(Lookup(found["key"].to_numpy(), found["ratio"].to_numpy()), weights)

    weights = np.array([-30.0, 0.0, 0.0, 0.0, 0.0])
    held = spark.sparkContext.broadcast(model([f"{c}_learned" for c in classes], weights))

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"evidence": batch["text"].map(held.value.evidence), "toxic": batch["toxic"]})

    seen = sample.where(first).select("text", "toxic").mapInPandas(evidence, "evidence array<double>, toxic int").toArrow().to_pandas()
    if seen["toxic"].nunique() == 2:
        weights = _logistic(np.stack(seen["evidence"]), (seen["toxic"] == 1).to_numpy(float))
    return model(list(classes), weights)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is toxic. Null and empty texts are scored like texts without evidence."""
    prepare(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(held.value.score).astype("float64")

    return docs.withColumn(into, scores(F.coalesce(F.col(text_col), F.lit(""))))
