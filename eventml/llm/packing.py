"""Packing tokenised documents into sequences of fixed length, with a bound on how few sequences there can be."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventml.llm.common import checkpointed, prepare

LENGTH = 4096
END = 1                 # id after every document
GROUP_ROWS = 50_000     # pieces that are packed in one task, about
ROUNDS = 3              # exchanges between groups that miss their bound, at most
CACHED_WORDS = 1_000_000
CHARACTERS = 8_000_000  # texts of so many characters together are encoded at once
WORD_END = "\x01"
PUNCTUATION = b"!#$%&()*+,-./:;=?@[]^_`{|}~"


def _latin(word: bytes) -> bool:
    if word.isalpha() or word.isascii():
        return word.isalpha()
    text = word.decode("utf-8", "surrogatepass")
    return text.isalpha() and max(text) < "\u0180" and "\u0130" not in text


def _letters_encoding(vocabulary: dict[str, int]):
    """The same byte-pair merges as ranks, for lower-case words that each end in ``WORD_END``.

    The vocabulary writes a byte as its character if that is printable in Latin-1
    and otherwise, counting on, as one from U+0100.
    """
    import tiktoken
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {}
    for token, i in vocabulary.items():
        body = token.removesuffix("</w>")
        if all(c in byte_of for c in body):
            ranks[bytes(byte_of[c] for c in body) + WORD_END.encode() * (body != token)] = i
    ranks[WORD_END.encode()] = vocabulary[next(c for c, b in byte_of.items() if b == ord(WORD_END))]
    return tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})


class WordTokenizer:
    """Ids of texts by a tokenizer that treats words apart, so that each word is encoded once and then looked up."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.known: dict[bytes, bytes] = {}
        self.letters = _letters_encoding(vocabulary)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = tuple(t.content[:2] for t in self.tokenizer.get_added_tokens_decoder().values())

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode words of Latin letters together; each ends in its only end-of-word id."""
        if words:
            text = WORD_END.encode().join([*words, b""]).decode().lower()
            ids = self.letters.encode_to_numpy(text, disallowed_special=())
            raw, stops = ids.astype("<u4", copy=False).tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            self.known.update(zip(words, map(raw.__getitem__, map(slice, [0, *stops], stops)), strict=True))

    def _learn_each(self, words: list[bytes]) -> None:
        for word, ids in zip(words, self._encode([w.decode("utf-8", "surrogatepass") for w in words])):
            self.known[word] = array("I", ids).tobytes()

    def learn(self, words: list[bytes]) -> None:
        """Encode new words. Punctuation after letters is encoded apart from them, so both parts are known sooner."""
        known = self.known
        parts = [(w, body, w[len(body):]) for w in words for body in [w.rstrip(PUNCTUATION)] if _latin(body)]
        self._learn_letters(list({body for _, body, _ in parts}.difference(known)))
        self._learn_each(list({tail for _, _, tail in parts if tail}.difference(known)))
        known.update([(w, known[body] + known[tail]) for w, body, tail in parts if tail])
        self._learn_each([w for w in words if w not in known])

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text. Each different word of all texts is looked up once."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        encoded = [data if any(s in text for s in self.special) else data.lower()
                   for text in texts for data in [text.encode("utf-8", "surrogatepass")]]
        split = pc.ascii_split_whitespace(pa.array(encoded, pa.large_binary()).view(pa.large_string()))
        words = split.values.view(pa.large_binary()).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, different))
        if None in found:
            self.learn([w for w, ids in zip(different, found) if ids is None])
            found = list(map(self.known.__getitem__, different))
        # the ids of all words in a row, taken from those of the different words
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        at = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[at]
        stops = ends[split.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(stops, stops[1:])]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def pieces(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its ids and one end id; only longer ones are cut. Null and
    empty texts are one end id. Rows that repeat an id are documents of their own.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = array("I", [END]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // CHARACTERS):
                rows = []
                for doc, ids in zip(part["doc_id"], tokenizer.ids(part["text"].tolist())):
                    ids += end
                    rows += [(doc, k, k * length, len(x) // 4, zlib.crc32(x)) for k, x in enumerate(
                        ids[i:i + 4 * length] for i in range(0, len(ids), 4 * length))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                    {"doc_id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
                       ).mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def least_bins(sizes: np.ndarray, capacity: int) -> int:
    """A proven lower bound on the bins for ``sizes``, by two families of dual feasible functions.

    The first counts sizes over ``capacity - k`` as whole bins and forgets those
    under ``k``; the second rounds each size down to one of ``k`` steps when k + 1
    of them would overfill a bin. The sum of a function's values is never more
    than the number of bins.
    """
    if not len(sizes):
        return 0
    ordered = np.sort(sizes)
    sums = np.concatenate([[0], np.cumsum(ordered)])
    cuts = np.unique(np.concatenate([[0], ordered[ordered <= capacity // 2]]))
    low, high = np.searchsorted(ordered, cuts, "left"), np.searchsorted(ordered, capacity - cuts, "right")
    best = (len(ordered) - high - (-(sums[high] - sums[low]) // capacity)).max()
    for k in range(1, 21):
        steps, exact = np.divmod((k + 1) * ordered, capacity)
        value = np.where(exact == 0, ordered * k, steps * capacity).sum()
        best = max(best, -(-value // (k * capacity)))
    return int(best)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size: longest first, each into the fullest bin that has room."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has r places left
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            place, room, count = count, capacity, count + 1
        bins[i], offsets[i] = place, capacity - room
        if not waiting[room - size]:
            rooms |= 1 << room - size
        waiting[room - size].append(place)
    return bins, offsets


def pack(items: DataFrame, capacity: int = LENGTH, group_rows: int = GROUP_ROWS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items with a ``length`` of 1 to ``capacity``.

    Items are dealt into groups of bounded size and packed best fit decreasing. A
    group that uses as many bins as its lower bound is done. The others exchange
    their items at random and pack again while that saves bins. Rows with equal
    values are items of their own.
    """
    prepare(items.sparkSession)
    items = checkpointed(items.withColumn("item_", F.monotonically_increasing_id()))

    def packed(rows: DataFrame, groups: int, turn: int) -> DataFrame:
        def one(group: pd.DataFrame) -> pd.DataFrame:
            sizes = group["length"].to_numpy(np.int64)
            bins, offsets = best_fit(sizes, capacity)
            return pd.DataFrame({"item_": group["item_"], "length": sizes, "group_": group["group_"], "bin_": bins,
                                 "offset": offsets, "gap_": bins.max() + 1 > least_bins(sizes, capacity)})

        dealt = rows.select("item_", "length", F.pmod(F.xxhash64("item_", F.lit(turn)), F.lit(groups)).alias("group_"))
        return checkpointed(dealt.groupBy("group_").applyInPandas(
            one, "item_ long, length long, group_ long, bin_ long, offset long, gap_ boolean"
        ).withColumn("turn_", F.lit(turn)))

    def state(rows: DataFrame) -> tuple[int, int]:
        found = rows.groupBy("group_").agg((F.max("bin_") + 1).alias("bins")).agg(F.count("*"), F.sum("bins")).first()
        return found[0], found[1] or 0

    best = packed(items, max(1, -(-items.count() // group_rows)), 0)
    done = [best.where("NOT gap_")]
    open_ = best.where("gap_")
    groups, bins = state(open_)
    for turn in range(1, rounds + 1):
        if groups < 2:
            break
        again = packed(open_, groups, turn)
        if state(again)[1] >= bins:
            break
        done.append(again.where("NOT gap_"))
        open_ = again.where("gap_")
        groups, bins = state(open_)
    result = open_
    for part in done:
        result = result.union(part)
    places = result.select("item_", ((F.col("turn_") * (1 << 30) + F.col("group_")) * (1 << 30) + F.col("bin_")).alias(
        "sequence_id"), "offset")
    return items.join(places, "item_").drop("item_")


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``length`` tokens.

    ``tokenizer_path`` defaults to the word tokenizer in the folder that
    ``TOKENIZER_DIR`` names. An empty table gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(pieces(docs, path, length), length)
