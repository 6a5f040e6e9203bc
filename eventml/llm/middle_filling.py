"""Fill-in-the-middle training texts: a document's middle moves to its end, so that a model learns to write it.

The cuts lie between tokens. A learned index maps the rank of every token boundary to its place in the text: straight
segments predict the place within a fixed error, one stored byte per boundary corrects it exactly. With the index kept
as a table, every further pass over the corpus draws new cuts (another ``seed``) without looking for boundaries again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventml.llm.common import free_name, prepare

#: A residual is kept in one byte; fits stay a little inside that range, as slopes are rounded.
MAX_ERROR = 120
#: Slopes are whole numbers of 2**-30 characters a token, so that Python and the JVM predict alike.
SLOPE_BITS = 30
INDEX_TYPE = "n long, segments array<struct<rank:long,place:long,slope:long>>, residuals binary"


def boundaries(text: bytes) -> np.ndarray:
    """Places (in code points) before, between and after a text's tokens: a word with the white space before it, or
    white space at the very end."""
    raw = np.frombuffer(text, np.uint8)
    if not len(raw):
        return np.zeros(1, np.int64)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    if space[-1]:
        ends = np.append(ends, len(raw))
    places = np.cumsum((raw & 0xC0) != 0x80)
    return np.concatenate([[0], places[ends - 1]])


def fit_segments(places: np.ndarray, max_error: int = MAX_ERROR) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """The fewest-at-each-step segments (first rank, its place, slope) that stay within ``max_error``, and residuals.

    A segment grows as long as one slope through its first boundary passes all others within the error. The next
    boundary always fits, however long its token is.
    """
    segments, predicted, first, n = [], np.empty(len(places), np.int64), 0, len(places)
    while first < n:
        low, high, end, step = -np.inf, np.inf, first + 1, 256
        while end < n:
            run = np.arange(1, min(step, n - end) + 1) + (end - 1 - first)
            rise = places[end:end + len(run)] - places[first]
            lows = np.maximum(np.maximum.accumulate((rise - max_error) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + max_error) / run), high)
            fits = int(np.argmin(np.append(lows <= highs, False)))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end, step = end + fits, step * 2
            if fits < len(run):
                break
        slope = 0 if end == first + 1 else int(round((low + high) / 2 * 2 ** SLOPE_BITS))
        segments.append((first, int(places[first]), slope))
        predicted[first:end] = places[first] + ((slope * np.arange(end - first)) >> SLOPE_BITS)
        first = end
    return segments, places - predicted


def _index(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            places = boundaries(text)
            segments, residuals = fit_segments(places)
            rows.append((len(places) - 1, [dict(zip(("rank", "place", "slope"), s)) for s in segments],
                         (residuals + 128).astype(np.uint8).tobytes()))
        yield pd.DataFrame(rows, columns=["n", "segments", "residuals"])


def boundary_index(text: Column) -> Column:
    """The learned index of a text's token boundaries: token count ``n``, ``segments`` and ``residuals``."""
    return F.pandas_udf(_index, INDEX_TYPE)(F.coalesce(text, F.lit("")).cast("binary"))


def place_of(index: Column, rank: Column) -> Column:
    """How many characters lie before the boundary of the given rank (0 to n): predicted, then corrected exactly."""
    segment = F.element_at(F.filter(index.segments, lambda s: s.rank <= rank), -1)
    guess = segment.place + F.shiftright(segment.slope * (rank - segment.rank), SLOPE_BITS)
    residual = F.conv(F.hex(F.substring(index.residuals, rank.cast("int") + 1, F.lit(1))), 16, 10).cast("long") - 128
    return guess + residual


def rearranged(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first_share: int = 80,
               marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """Documents with ``filling``: token count, form, lengths of prefix and middle, and the training text ``output``.

    ``share`` percent of the texts are cut at two random token boundaries and written as suffix, prefix, middle
    (form ``spm``, ``suffix_first_share`` percent of them) or prefix, suffix, middle (``psm``), each part after its
    mark. The others stay ``plain``, as do empty texts and those that hold a mark. All draws follow from the seed and
    ``doc_id`` alone: repeated rows get equal cuts, a null id counts as the empty text, a null text as an empty one.
    Other columns stay as they are, but for one named ``filling``.
    """
    prepare(docs.sparkSession)
    text, index, draw = F.coalesce(F.col("text"), F.lit("")), free_name(docs, "_index"), free_name(docs, "_draw")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    df = docs.withColumns({index: boundary_index(F.col("text")), draw: F.array(*draws)})
    tokens, h = F.col(index).n, F.col(draw)
    ranks = [h[i] % (tokens + 1) for i in (0, 1)]
    marked = [F.contains(text, F.lit(m)) for m in marks]
    plain = (text == "") | marked[0] | marked[1] | marked[2] | (h[2] % 100 >= share)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first_share, "spm").otherwise("psm")
    cut = F.struct(tokens.alias("n"), form.alias("form"),
                   F.when(~plain, place_of(F.col(index), F.least(*ranks))).alias("start"),
                   F.when(~plain, place_of(F.col(index), F.greatest(*ranks))).alias("end"))
    df = df.withColumn(index, cut)
    c = F.col(index)
    start, end = c.start.cast("int"), c.end.cast("int")
    prefix, middle = F.substring(text, F.lit(1), start), F.substring(text, start + 1, end - start)
    suffix = F.substring(text, end + 1, F.length(text))
    p, s, m = (F.lit(x) for x in marks)
    output = (F.when(c.form == "plain", text).when(c.form == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .otherwise(F.concat(s, suffix, p, prefix, m, middle)))
    filling = F.struct(c.n.alias("n"), c.form.alias("form"), c.start.alias("prefix_chars"),
                       (c.end - c.start).alias("middle_chars"), output.alias("output"))
    return df.withColumn("filling", filling).drop(index, draw)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The original text, from the training text and its form alone."""
    def after(text: Column, mark: str) -> Column:
        return F.substring(text, F.instr(text, mark) + len(mark), F.length(text))

    def before(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, 1)

    p, s, m = marks
    middle, head = after(output, m), before(output, m)
    psm = F.concat(before(after(head, p), s), middle, after(head, s))
    spm = F.concat(after(head, p), middle, before(after(head, s), p))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
