"""Filling in the middle, ranked search and test passages against plain Python over the same rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from eventml.llm import middle_filling, positional_index, ranked_search
from eventml.llm.common import documents

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id int"


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def rearranged(doc_id, text, seed=42):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_tokens_and_come_back(spark, odd, few, none):
    # made-up texts: odd white space, marks, and characters of one to four bytes
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab \n\t<é中\U0001f600 ") for _ in range(rng.randrange(60))) for _ in range(300)]
    made = spark.createDataFrame([(i, t, i) for i, t in enumerate([*texts, "a<P>b c", "<S", "P> x"])], "doc_id long, text string, filling int")
    for docs in (documents(spark, odd), few, made):
        found = middle_filling.rearranged(docs)
        assert found.columns[:len(docs.columns)] == docs.columns
        rows = found.select("doc_id", "text", "filling.*", middle_filling.restored(F.col("filling.output"), F.col("filling.form")).alias("back"))
        for r in rows.collect():
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, r.text)
            assert r.back == (r.text or "")
    assert middle_filling.rearranged(none).count() == 0


def test_learned_index_is_exact_and_small():
    rng = np.random.default_rng(2)
    lengths = np.concatenate([rng.integers(1, 12, 20_000), [50_000], rng.integers(1, 3, 5000), np.full(5000, 7)])
    places = np.concatenate([[0], np.cumsum(lengths)])
    segments, residuals = middle_filling.fit_segments(places)
    assert np.abs(residuals).max() <= 127 and len(segments) < len(places) / 200
    firsts = np.array([s[0] for s in segments])
    for rank in rng.integers(0, len(places), 500):
        first, place, slope = segments[np.searchsorted(firsts, rank, "right") - 1]
        assert place + ((slope * int(rank - first)) >> middle_filling.SLOPE_BITS) + residuals[rank] == places[rank]


def best_documents(docs, items, k=10):
    texts = [words(d.text) for d in docs]
    n, total = sum(map(bool, texts)), sum(map(len, texts))
    frequency = Counter(t for x in texts for t in set(x))
    lists = defaultdict(list)
    for i, x in enumerate(texts):
        for t, count in Counter(x).items():
            lists[t].append((i, count))
    found = []
    for item in {(i.item_id, i.text) for i in items}:
        scores = Counter()
        for t, repeats in Counter(words(item[1])).items():
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
            for i, count in lists[t]:
                m = 25 + 75 * len(texts[i]) * n // total
                scores[i] += repeats * weight * (1_000_000_000 * count // (1000 * count + 8 * m))
        order = sorted((-s, docs[i].doc_id is not None, docs[i].doc_id) for i, s in scores.items() if s > 0)
        found += [(item[0], rank + 1, doc, -s) for rank, (s, _, doc) in enumerate(order[:k])]
    return sorted(found, key=repr)


def test_search_finds_the_best_documents(spark, odd, few, none):
    items = spark.read.parquet(f"{odd}/benchmark.parquet").limit(15)
    docs = documents(spark, odd)
    rows = docs.collect()
    # small shards and small blocks of queries must not change anything
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        small = ranked_search.search(docs, items, block_words=60).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = best_documents(rows, items.collect())
    assert sorted(map(tuple, small), key=repr) == want
    assert sorted(map(tuple, ranked_search.search(docs, items).collect()), key=repr) == want
    # made-up items: repeated, without words, null, and with a column that documents also have
    made = spark.createDataFrame([(1, "River RIVER town", 5), (1, "River RIVER town", 6), (2, "?!", 0), (3, None, 0), (None, "word", 1)], ITEMS)
    found = ranked_search.search(few, made)
    assert sorted(map(tuple, found.collect()), key=repr) == best_documents(few.collect(), made.collect())
    assert ranked_search.search(none, made).count() == 0 and ranked_search.search(few, made.limit(0)).count() == 0


def shared_words(docs, items, length=10):
    windows = defaultdict(set)
    for item in items:
        x = words(item.text)
        for i in range(max(1, len(x) - length + 1) if x else 0):
            windows[tuple(x[i:i + length])].add("" if item.item_id is None else str(item.item_id))
    found = []
    for d in docs:
        x, hit, names = words(d.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(x) - size + 1):
                if (w := tuple(x[i:i + size])) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[w]
        found.append((d.doc_id, len(x), len(hit), sorted(names)))
    return sorted(found, key=repr)


def test_passages_of_test_texts_are_found(spark, odd, few, none):
    def found(docs, items):
        rows = positional_index.contaminated(docs, items).select("doc_id", "n_words", "n_hit", "item_ids").collect()
        return sorted(map(tuple, rows), key=repr)

    items = spark.read.parquet(f"{odd}/benchmark.parquet")
    assert found(documents(spark, odd), items) == shared_words(documents(spark, odd).collect(), items.collect())
    # made-up texts over three words: windows repeat, overlap and have equally rare words
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice(["a", "B", "Été"]) for _ in range(n))
    docs = spark.createDataFrame([(i % 50, text(rng.randrange(200)), i) for i in range(60)], "doc_id long, text string, n_hit int")
    made = spark.createDataFrame([(i // 2, text(rng.choice([0, 1, 2, 9, 10, 11, 14])), 0) for i in range(30)] + [(None, None, 1)], ITEMS)
    assert found(docs, made) == shared_words(docs.collect(), made.collect())
    assert found(few, made) == shared_words(few.collect(), made.collect())
    assert found(none, made) == [] and all(r[2] == 0 for r in found(few, made.limit(0)))


def test_changed_copies_of_a_test_text_are_near(spark):
    # made up: every fifth word of the copy differs, so ten words in a row never agree
    test = [f"w{i}" for i in range(40)]
    copy = [f"x{i}" if i % 5 == 0 else w for i, w in enumerate(test)]
    spread = [x for w in test for x in [w, *["filler"] * 20]]
    texts = [" ".join(["filler"] * 30 + copy + ["filler"] * 30), " ".join(spread), " ".join(test)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # the words that the copy lacks are common elsewhere, so the rarest ones are those it has
    more = spark.createDataFrame([(9, " ".join(test[::5] * 3))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(test))], "item_id long, text string")
    rows = {r.doc_id: (r.n_hit, r.near_item_ids) for r in positional_index.contaminated(docs.union(more), items).collect()}
    assert rows[0] == (0, ["7"]) and rows[1] == (0, []) and rows[2] == (40, ["7"])
