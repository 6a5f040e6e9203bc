"""Language of texts from a linear-chain conditional random field that labels every word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventml.llm.common import is_training_row, prepare

CHAIN = 64                # words that are labelled together; longer texts are several chains
TABLE = 1 << 18           # rows of the weight table into which features are hashed
LETTERS = 8               # letters read at once; longer words are read in pieces that overlap by two
SAMPLE_PER_LANGUAGE = 500  # documents of each language that the model is fitted on, about
UNKNOWN = "und"


def find_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, where each word (or piece of a long one) starts and ends, and
    its text. Words are runs of letters."""
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = ((points >= 97) & (points <= 122)) | ((points >= 0xAA) & (points != 0xD7) & (points != 0xF7) &
                                                   ((points < 0x2000) | (points > 0x206F)))
    edges = np.diff(np.concatenate([[False], letter]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # scripts without spaces write whole sentences as one word: pieces show each of their n-grams
    pieces = np.maximum(1, -(-(ends - starts - 2) // (LETTERS - 2)))
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + piece * (LETTERS - 2)
    ends = np.minimum(starts + LETTERS, np.repeat(ends, pieces))
    texts_end = np.cumsum([len(t) + 1 for t in lowered])
    return points, starts, ends, np.searchsorted(texts_end, starts, "right")


def word_features(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows of the weight table for every word: affixes, n-grams and the word itself."""
    at = np.arange(LETTERS)
    head = np.where(starts[:, None] + at < ends[:, None], points[np.minimum(starts[:, None] + at, len(points) - 1)], 1)
    tail = np.where(ends[:, None] - 1 - at[:3] >= starts[:, None], points[np.maximum(ends[:, None] - 1 - at[:3], 0)], 1)
    step = np.int64(1_000_003)
    pairs, triples = head[:, :-1] * step + head[:, 1:], (head[:, :-2] * step + head[:, 1:-1]) * step + head[:, 2:]
    whole = np.zeros(len(starts), np.int64)
    for i in range(LETTERS):
        whole = whole * step + head[:, i]
    columns = [head[:, 0], pairs[:, 0], triples[:, 0], tail[:, 0], tail[:, 0] * step + tail[:, 1],
               (tail[:, 0] * step + tail[:, 1]) * step + tail[:, 2], whole * step + (ends - starts)]
    columns += list(triples.T)
    kinds = [*range(7), *[7] * triples.shape[1]]
    mixed = (np.stack(columns, axis=1) * 16 + kinds).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(46)).astype(np.int64)


@dataclass
class LanguageModel:
    """Weights of word features and of transitions between the languages of neighbouring words."""

    languages: list[str]
    weights: np.ndarray      # TABLE x languages
    transitions: np.ndarray  # languages x languages

    def posteriors(self, scores: np.ndarray, held: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over chains (rows, words, languages): each word's language and, if asked, transition counts."""
        local = np.exp(scores - scores.max(axis=2, keepdims=True)) * held[:, :, None] + ~held[:, :, None]
        step = np.exp(self.transitions - self.transitions.max())
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, local.shape[1]):
            now = ahead[:, t - 1] @ step * local[:, t]
            ahead[:, t] = now / now.sum(axis=1, keepdims=True)
        pairs = np.zeros_like(step)
        for t in range(local.shape[1] - 2, -1, -1):
            after = behind[:, t + 1] * local[:, t + 1]
            if count:
                both = ahead[:, t, :, None] * step * after[:, None, :]
                pairs += (both / both.sum(axis=(1, 2), keepdims=True) * held[:, t + 1, None, None]).sum(axis=0)
            now = after @ step.T
            behind[:, t] = now / now.sum(axis=1, keepdims=True)
        found = ahead * behind
        return found / found.sum(axis=2, keepdims=True), pairs

    def label(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of most words of each text, and the share of its words that are expected to be in it."""
        points, starts, ends, doc = find_words(texts)
        sizes = np.bincount(doc, minlength=len(texts))
        rows = -(-sizes // CHAIN)
        first, before = np.cumsum(rows) - rows, np.cumsum(sizes) - sizes
        place = np.arange(len(doc)) - before[doc]
        row, place = first[doc] + place // CHAIN, place % CHAIN
        scores = np.zeros((rows.sum(), CHAIN, len(self.languages)), np.float32)
        held = np.zeros(scores.shape[:2], bool)
        held[row, place] = True
        if len(starts):
            # most words occur again and again: each is looked up once
            codes = points.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            begun = np.concatenate([[0], starts])
            place_in_word = np.arange(len(points)) - np.repeat(begun, np.diff(np.append(begun, len(points))))
            codes = (codes ^ (codes >> np.uint64(29))) * (2 * place_in_word.astype(np.uint64) + np.uint64(3)) ** np.uint64(3)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])
            _, one, same = np.unique(sums[ends] - sums[starts], return_index=True, return_inverse=True)
            found = np.concatenate([self.weights[word_features(points, starts[k], ends[k])].sum(axis=1)
                                    for k in np.array_split(one, len(one) // 4096 + 1)])
            scores[row, place] = found[same]
        shares = np.zeros((len(texts), len(self.languages)))
        if len(scores):
            found, _ = self.posteriors(scores, held)
            np.add.at(shares, np.repeat(np.arange(len(texts)), rows), (found * held[:, :, None]).sum(axis=1))
        shares /= np.maximum(sizes, 1)[:, None]
        best = shares.argmax(axis=1)
        return ([self.languages[b] if n else UNKNOWN for b, n in zip(best, sizes)],
                np.clip(shares[np.arange(len(texts)), best], 0, 1).tolist())


def _code_switched(texts: list[str], labels: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Training chains that change language now and then: stretches of 4 to 40 words from texts in random order."""
    features = [word_features(*find_words([t])[:3]) for t in texts]
    cuts = [(i, a) for i, f in enumerate(features) for a in range(0, len(f), 40)]
    stretches = [(i, a, int(rng.integers(4, 41))) for i, a in (cuts[k] for k in rng.permutation(len(cuts)))]
    words = np.concatenate([features[i][a:a + n] for i, a, n in stretches])
    langs = np.concatenate([np.full(min(n, len(features[i]) - a), labels[i]) for i, a, n in stretches])
    whole = len(words) // CHAIN * CHAIN
    return words[:whole].reshape(-1, CHAIN, words.shape[1]), langs[:whole].reshape(-1, CHAIN)


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 2, chains: int = 8_000) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of documents outside fold 0.

    About ``per_language`` documents of each language are taken by hash of their
    id, so the fit needs bounded memory, and ``chains`` chains of their words.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & is_training_row(F.col("doc_id"))).select(
        "doc_id", "text", "lang")
    counts = dict(known.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel([UNKNOWN], np.zeros((TABLE, 1), np.float32), np.zeros((1, 1)))
    languages = sorted(counts)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (draw < min(1.0, per_language / n)))
    sample = known.where(chosen).toArrow().to_pandas().sort_values(["doc_id", "text"])
    labels = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    model = LanguageModel(languages, np.zeros((TABLE, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    rng = np.random.default_rng(7)
    if not len(find_words(sample["text"].tolist())[1]):
        return model
    words, langs = _code_switched(sample["text"].tolist(), labels, rng)
    words, langs = words[:chains], langs[:chains]
    seen, seen_steps, truth = np.full(model.weights.shape, 1e-6, np.float32), np.full_like(model.transitions, 1e-6), np.eye(
        len(languages))
    for _ in range(epochs):
        order = rng.permutation(len(words))
        for at in range(0, len(order), 32):
            x, y = words[order[at:at + 32]], langs[order[at:at + 32]]
            found, pairs = model.posteriors(model.weights[x].sum(axis=2), np.ones(y.shape, bool), count=True)
            error = (found - truth[y]).reshape(-1, len(languages)) / len(x)
            rows, back = np.unique(x.reshape(len(error), -1), return_inverse=True)
            back, width = back.reshape(-1), x.shape[2]
            slope = np.stack([np.bincount(back, np.repeat(e, width), len(rows)) for e in error.T], axis=1)
            seen[rows] += slope ** 2
            model.weights[rows] -= 0.1 * slope / np.sqrt(seen[rows])
            real = np.zeros_like(pairs)
            np.add.at(real, (y[:, :-1], y[:, 1:]), 1)
            slope = (pairs - real) / len(x)
            seen_steps += slope ** 2
            model.transitions -= 0.1 * slope / np.sqrt(seen_steps)
    return model


def labelled(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``. Null texts and texts without letters are ``und`` with score 0."""
    prepare(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [held.value.label(texts.iloc[i:i + 200].tolist()) for i in range(0, len(texts), 200)]
            yield pd.DataFrame({"lang_pred": [x for p in parts for x in p[0]], "score": [x for p in parts for x in p[1]]})

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))  # signs such as a degree sign are none
    return docs.withColumn("labels_", label(F.coalesce(F.col(text_col), F.lit("")))).withColumns(
        {"lang_pred": F.when(letters, F.col("labels_.lang_pred")).otherwise(UNKNOWN),
         "score": F.when(letters, F.col("labels_.score")).otherwise(0.0)}).drop("labels_")
