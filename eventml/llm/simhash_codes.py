"""Near-duplicate documents by SimHash fingerprints whose candidates come from a Golay code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventml.llm.common import checkpointed, prepare
from eventml.llm.components import connected_components

#: Generator polynomial of the binary Golay code of length 23: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: (lowest bit, width) of the three segments of a 64-bit fingerprint; each fits a code word of 23 bits.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))
#: A cell with more fingerprints than this is compared block by block, in separate groups.
CELL_LIMIT = 20_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over the word shingles of a text, as a signed integer; 0 without words."""
    import xxhash
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - span + 1]
    hashes = np.fromiter((digest(line[s:e], 42) for s, e in zip(starts.tolist(), ends[span - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _remainder(value: int) -> int:
    for bit in range(22, 10, -1):
        if value >> bit & 1:
            value ^= GENERATOR << bit - 11
    return value


class GolayCode:
    """Nearest code words of 23-bit values: the code is perfect, so each value has exactly one within 3 bits."""

    def __init__(self) -> None:
        self.high = np.array([_remainder(m << 11) for m in range(4096)], np.int64)
        self.error = np.zeros(2048, np.int64)
        bits = [1 << i for i in range(23)]
        for i in range(23):
            for j in range(i, 23):
                for k in range(j, 23):
                    flips = {bits[i], bits[j], bits[k]}
                    self.error[_remainder(sum(flips))] = sum(flips)

    def index(self, values: np.ndarray) -> np.ndarray:
        return (values ^ self.error[self.high[values >> 11] ^ (values & 2047)]) >> 11

    def nearby(self, values: np.ndarray, width: int) -> np.ndarray:
        """Indices for each value and all its one-bit changes: 6 at most differ; repeats are -1."""
        changed = np.stack([self.index(values), *(self.index(values ^ (1 << i)) for i in range(width))], axis=1)
        changed.sort(axis=1)
        changed[:, 1:][changed[:, 1:] == changed[:, :-1]] = -1
        changed = -np.sort(-changed, axis=1)
        return changed[:, :6]


def _segments(prints: np.ndarray) -> list[np.ndarray]:
    return [(prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & (1 << width) - 1 for low, width in SEGMENTS]


def _homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The home cells of each fingerprint, one for each pair of segments."""
    code = GolayCode()
    for batch in batches:
        home = [code.index(p) for p in _segments(batch["print"].to_numpy(np.int64))]
        for k, (i, j) in enumerate(SEGMENT_PAIRS):
            yield pd.DataFrame({"cell": (k << 24) + (home[i] << 12) + home[j]})


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All cells that each fingerprint visits, its home cells included and marked."""
    code = GolayCode()
    for batch in batches:
        prints = batch["print"].to_numpy(np.int64)
        parts = _segments(prints)
        home = [code.index(p) for p in parts]
        near = [code.nearby(p, width) for p, (_, width) in zip(parts, SEGMENTS)]
        for k, (i, j) in enumerate(SEGMENT_PAIRS):
            own = (k << 24) + (home[i] << 12) + home[j]
            cells = (k << 24) + (near[i][:, :, None] << 12) + near[j][:, None, :]
            held = (near[i] >= 0)[:, :, None] & (near[j] >= 0)[:, None, :]
            rows, cells = np.nonzero(held)[0], cells[held]
            yield pd.DataFrame({"cell": cells, "print": prints[rows], "home": cells == own[rows]})


def _roots(prints: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint the smallest one that it reaches by steps of at most ``bits`` bits."""
    order = np.argsort(prints)
    left, roots = prints[order], np.empty(len(prints), np.int64)
    at = order
    while len(left):
        root, frontier = left[0], left[:1]
        roots[at[0]] = root
        left, at = left[1:], at[1:]
        while len(frontier) and len(left):
            close = np.bitwise_count((left ^ frontier[0]).view(np.uint64)) <= bits
            frontier = np.concatenate([frontier[1:], left[close]])
            roots[at[close]] = root
            left, at = left[~close], at[~close]
    return roots


def _links(bits: int):
    """Links inside cells, where rows come sorted by cell; each linked set becomes a star around its smallest."""

    def of_run(run: pd.DataFrame) -> pd.DataFrame:
        cell, block, prints, home = (run[c].to_numpy() for c in ("cell", "block", "print", "home"))
        first = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]) | (block[1:] != block[:-1])]))
        sizes = np.diff(np.append(first, len(cell)))
        worth = (sizes > 1) & np.logical_or.reduceat(home, first)
        pairs = first[worth & (sizes == 2)]
        pairs = pairs[np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= bits]
        found = [np.stack([prints[pairs], prints[pairs + 1]])]
        for at, n in zip(first[worth & (sizes > 2)], sizes[worth & (sizes > 2)]):
            own = np.unique(prints[at:at + n])
            found.append(np.stack([own, _roots(own, bits)]))
        a, b = np.concatenate(found, axis=1)
        return pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            last = batch[["cell", "block"]].iloc[-1] if len(batch) else None
            if last is None or rows < 200_000:
                continue
            joined = pd.concat(held, ignore_index=True)
            open_ = (joined["cell"].to_numpy() == last["cell"]) & (joined["block"].to_numpy() == last["block"])
            if not open_.all():
                yield of_run(joined[~open_])
            held, rows = [joined[open_]], 0
        if held and sum(map(len, held)):
            yield of_run(pd.concat(held, ignore_index=True))

    return run


def linked_fingerprints(prints: DataFrame, max_bits: int = 3, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """Links ``a, b`` that connect exactly those fingerprints which chains of close ones connect.

    ``prints`` has one column of distinct 64-bit integers. Of three segments two
    differ in one bit at most when the whole differs in three (``max_bits`` can't
    be more). Values that differ in one bit share a key if one of them looks
    under the nearest code words of itself and all its one-bit changes, six at
    most. So each fingerprint has a home cell for each pair of segments and
    visits the cells near it; every cell compares what it holds. Crowded cells
    are cut into blocks of ``cell_limit`` home rows, and all visitors go to each.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    prepare(prints.sparkSession)
    name = prints.columns[0]
    cells = prints.select(F.col(name).alias("print")).mapInPandas(_cells, "cell long, print long, home boolean")
    homes = prints.select(F.col(name).alias("print")).mapInPandas(_homes, "cell long")
    # at most three home rows per fingerprint, so this table has 3 / cell_limit rows for each fingerprint
    crowded = homes.groupBy("cell").count().where(F.col("count") > cell_limit).select(
        "cell", F.ceil(F.col("count") / cell_limit).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    cells = (cells.join(F.broadcast(crowded), "cell", "left")
             .withColumn("block", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
                                            .otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
             .select("cell", "block", "print", (F.col("home") & (F.col("blocks").isNull() | (own == F.col("block"))))
                     .alias("home")))
    return (cells.repartition("cell", "block").sortWithinPartitions("cell", "block")
            .mapInPandas(_links(max_bits), "a long, b long"))


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, print`` of every document, over its whole text."""
    prepare(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), prints(F.col(text_col)).alias("print"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints differ little, directly or over others.

    Returns ``doc_id, print, component_id`` for every row; ``component_id`` is the
    smallest id that links reach, the document itself included. Null and blank
    texts have fingerprint zero and link like any other. Rows that repeat an id
    each keep their row; a null id is never the smallest of a group with others.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    rows = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    prints = checkpointed(rows.groupBy("print").agg(F.min("doc_id").alias("least")))
    parts = connected_components(linked_fingerprints(prints.select("print"), max_bits))
    grouped = prints.join(parts.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(grouped.join(least, "component").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Documents without near-duplicates: of each group the one with the smallest id stays, whole.

    Of rows that repeat that id the one with the least hash of its text stays, so reruns agree. Rows without an id can't
    be told apart and all stay.
    """
    groups = near_duplicates(docs.where("doc_id IS NOT NULL"), shingle_words, max_bits)
    stay = groups.where("doc_id = component_id").select("doc_id").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    kept = (docs.join(stay, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(row, F.struct(F.xxhash64("text"), F.xxhash64(row))).alias("row")).select("row.*"))
    return kept.unionByName(docs.where("doc_id IS NULL"))
