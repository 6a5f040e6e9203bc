"""Ranked search: the documents that match each query text best, by term weights and document length.

Documents are searched in shards, one Arrow batch each. A shard holds a posting list per query term, highest impact
first, and all lists of a query are read from the top, block by block, and never out of order (the "no random access"
algorithm). What has been read gives each document a lower limit of its score; the last impact read from the lists
where it has not been seen gives the upper limit. Reading ends when every document that could still be among the best
has one exact score. The best of earlier shards set the bar for later ones, so those are mostly read at the top only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from eventml.llm.common import prepare, stored

#: ASCII letters in lower case, digits and all bytes of other characters belong to terms; the rest separates them.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))
#: Queries are searched in blocks of about this many words, so that what a task must know of them stays small.
BLOCK_WORDS = 200_000
FIRST_READ = 64


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class Query:
    number: int
    terms: np.ndarray     # numbers of its different terms
    repeats: np.ndarray   # how often it has each of them


@dataclass
class Scoring:
    """What the whole collection says about the weight of a term and the length of a document."""
    weights: np.ndarray
    docs: int
    words: int

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        m = 25 + 75 * length * self.docs // self.words
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * m))


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its id, its number of terms, and which query terms it has how often."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                seen = Counter(terms(text.as_py()))
                known = [(vocabulary[t], n) for t, n in seen.items() if t in vocabulary]
                lengths.append(seen.total())
                found += [t for t, _ in known]
                counts += [n for _, n in known]
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists],
                                             ["doc_id", "length", "terms", "counts"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {id_type}, length long, terms array<int>, counts array<int>")


def _scoring(postings: DataFrame, size: int) -> Scoring:
    total = postings.where("length > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("length").alias("words")).first()
    frequency = np.zeros(size, np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one per query term
        frequency[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * total.docs + 2) / (2 * int(df) + 1))) for df in frequency]
    return Scoring(np.array(weights, np.int64), total.docs, total.words or 0)


class Shard:
    """Posting lists of some documents by term, each with the highest impacts first."""

    def __init__(self, batch: pa.RecordBatch, scoring: Scoring):
        batch = batch.take(pc.sort_indices(batch.column("doc_id"), null_placement="at_start"))
        self.ids = batch.column("doc_id")
        held, length = batch.column("terms"), batch.column("length").to_numpy(zero_copy_only=False)
        doc = pc.list_parent_indices(held).to_numpy(zero_copy_only=False)
        term = held.flatten().to_numpy(zero_copy_only=False)
        count = batch.column("counts").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        impact = scoring.impacts(term, count, length[doc]) if len(term) else count
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(scoring.weights) + 1))

    def best(self, query: Query, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents scoring at least ``bar`` (in order of id where scores are equal), and their scores."""
        start, end = self.starts[query.terms], self.starts[query.terms + 1]
        lists = np.arange(len(query.terms))
        lower = np.zeros(len(self.ids), np.int64)
        unseen = np.ones((len(self.ids), len(lists)), bool)
        open_docs, read = np.arange(len(self.ids)), FIRST_READ
        while True:
            stop = np.minimum(start + read, end)
            at = np.concatenate([np.arange(a, b) for a, b in zip(start, stop)])
            source = np.repeat(lists, stop - start)
            np.add.at(lower, self.doc[at], self.impact[at] * query.repeats[source])
            unseen[self.doc[at], source] = False
            # lists read to their end hold nothing more for the documents not seen there
            limit = np.where(stop < end, self.impact[stop - 1], 0) * query.repeats
            known = lower[open_docs]
            if len(known) >= k:
                bar = max(bar, int(np.partition(known, -k)[-k]))
            upper = known + unseen[open_docs] @ limit
            able = upper >= bar
            open_docs = open_docs[able]
            if (upper[able] == known[able]).all():
                break
            start, read = stop, read * 2
        order = np.lexsort((open_docs, -lower[open_docs]))[:k]
        return open_docs[order], lower[open_docs[order]]


def _search_block(docs: DataFrame, block: list[tuple[int, Row]], k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    queries = []
    for number, row in block:
        found = Counter(terms((row["text"] or "").encode()))
        if found:
            queries.append(Query(number, np.array([vocabulary.setdefault(t, len(vocabulary)) for t in found]),
                                 np.array(list(found.values()))))
    postings = stored(_postings(docs, vocabulary), "search_postings")
    scoring = _scoring(postings, len(vocabulary))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {q.number: [] for q in queries}
        for batch in filter(len, batches):
            shard = Shard(batch, scoring)
            for q in queries:
                top = best[q.number]
                found, scores = shard.best(q, k, top[-1][0] if len(top) == k else 1)
                top += zip(scores.tolist(), shard.ids.take(pa.array(found)).to_pylist())
                top.sort(key=lambda x: (-x[0], x[1] is not None, x[1]))
                del top[k:]
        rows = [(number, score, doc_id) for number, top in best.items() for score, doc_id in top]
        number, score, doc_id = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(score, pa.int64()),
                                          pa.array(doc_id, ids)], ["number", "score", "doc_id"])

    from pyspark.sql.pandas.types import to_arrow_type
    ids = to_arrow_type(docs.schema["doc_id"].dataType)
    return postings.where(F.size("terms") > 0).mapInArrow(run, f"number long, score long, doc_id {id_type}")


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id, rank, doc_id, score``; fewer where fewer share a term with it.

    Equal scores rank by ascending ``doc_id``, nulls first. Null and empty texts match nothing. A repeated document
    counts and ranks as often as it stands there; repeated items are searched once, and an ``item_id`` with several
    texts gets one ranking each. Items are taken in blocks of about ``block_words`` words, every block against all
    documents. Other columns of both tables play no part.
    """
    prepare(docs.sparkSession)
    wanted = items.select("item_id", "text").distinct().where("text is not null")
    names, results, block, size = [], [], [], 0
    for number, row in enumerate(stored(wanted, "search_items").toLocalIterator()):
        names.append((number, row["item_id"]))
        block.append((number, row))
        size += len(row["text"]) // 4
        if size >= block_words:
            results.append(_search_block(docs, block, k))
            block, size = [], 0
    if block or not results:
        results.append(_search_block(docs, block, k))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    id_type = items.schema["item_id"].dataType.simpleString()
    named = docs.sparkSession.createDataFrame(names, f"number long, item_id {id_type}")
    return ranked.join(named, "number").select("item_id", "rank", "doc_id", "score")
