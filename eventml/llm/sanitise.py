"""Finding and masking personal data, and the terms around it that would still give it away."""

from __future__ import annotations

import re
import zlib
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventml.llm.common import checkpointed, free_name, prepare

KINDS = ("email", "ip", "card", "phone")
CONTEXT_WORDS = 10   # words on either side of an entity whose co-occurrence is counted
CAUTION = 3.0        # texts' worth of doubt that a term says more about an entity than chance, against few sightings
NAME_CAUTION = 1.0   # the same for terms that are written like names
GENERALISE_BITS = 1.0  # a term that leaves less doubt than this about the entity is generalised
REMOVE_BITS = 0.1      # one that leaves less than this is removed

SLOTS = 1 << 22          # places in the table that sorts out words before they are counted

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
SPAN = "struct<kind:string,start:int,end:int>"


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _addresses(text: str):
    for run in DOTTED.finditer(text):
        parts, start = run.group().split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield "ip", start, end
            start = end + 1


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _numbers(text: str):
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m.group())
        if 14 <= len(digits) <= 19 and _luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                yield "phone", *m.span()


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of e-mail and IP addresses, card and phone numbers, by start, then kind.

    Each pass takes time in proportion to the text, however long its runs are.
    """
    text = text or ""
    found = [*_emails(text), *_addresses(text), *_numbers(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _covered(text: str, spans) -> bytearray:
    """For each character of a text whether a span holds it."""
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def _like_name(text: str, start: int) -> bool:
    """Whether the word at ``start`` has a capital although no sentence begins there."""
    before = text[max(start - 2, 0):start]
    return text[start].isupper() and len(before) == 2 and before[1] == " " and before[0] not in ".!?: \t\n"


def _scan(text: str | None) -> dict:
    text = text or ""
    spans, near = personal_spans(text), set()
    covered = _covered(text, spans) if spans else b""
    terms = [m for m in TERM.finditer(text) if not any(covered[m.start():m.end()])] if spans else []
    starts, names = [m.start() for m in terms], {m.group().lower() for m in terms if _like_name(text, m.start())}
    for _, start, end in spans:
        at, entity = bisect(starts, start), text[start:end].lower()
        close = {m.group().lower() for m in terms[max(0, at - CONTEXT_WORDS):at + CONTEXT_WORDS]}
        near.update((entity, term, term in names) for term in close)
    return {"base": spans, "entities": sorted({text[start:end].lower() for _, start, end in spans}), "near": sorted(near)}


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base``, the spans that patterns find, their different ``entities``, and ``near``, the terms within ten words of each."""
    prepare(docs.sparkSession)

    @F.pandas_udf(f"struct<base:array<{SPAN}>,entities:array<string>,near:array<struct<entity:string,term:string,name:boolean>>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_scan(t) for t in texts], columns=["base", "entities", "near"])

    return docs.withColumn("found", scanned(F.col(text_col))).select("*", "found.*").drop("found")


def _slots(terms: DataFrame) -> Broadcast:
    """A table of fixed size that tells most other words from the given terms; a join does the rest."""
    wanted = np.zeros(SLOTS, bool)
    wanted[terms.select((F.crc32("term") % SLOTS).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    return terms.sparkSession.sparkContext.broadcast(wanted)


def disclosing_terms(scans: DataFrame, texts: DataFrame, most_bits: float = GENERALISE_BITS) -> DataFrame:
    """``entity, term, bits``: terms that reveal an entity, with the doubt that they leave about it.

    The information that a term gives about an entity is their pointwise mutual
    information over all texts. What the entity's own information content has
    beyond it is the doubt that remains: the negative logarithm of the share of
    the term's documents in which it stands near the entity. That share is drawn
    towards the entity's share of all documents, the more the fewer different
    texts speak for it. So an ordinary word needs to be seen with an entity in
    several texts, however rare it is, while one is enough for a word written like
    a name, if hardly any other text has it. ``scans`` has ``key, entities, near``
    of each document, ``texts`` its ``text``.
    """
    holders = checkpointed(scans.where(F.size("entities") > 0).groupBy("key").agg(
        F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("near").alias("near")))
    pairs = checkpointed(holders.select("copies", F.explode("near").alias("pair")).groupBy("pair.entity", "pair.term").agg(
        F.sum("copies").alias("together"), F.count("*").alias("texts"), F.max("pair.name").alias("name")))
    if pairs.isEmpty():
        return pairs.select("entity", "term", F.lit(0.0).alias("bits"))
    held = _slots(pairs)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                terms = {t.lower() for t in set(TERM.findall(text))}
                counts.update(t for t in terms if held.value[zlib.crc32(t.encode()) % SLOTS])
            if len(counts) > 500_000:
                yield pd.DataFrame({"term": list(counts), "n": list(counts.values())})
                counts.clear()
        if counts:
            yield pd.DataFrame({"term": list(counts), "n": list(counts.values())})

    seen = texts.select("text").mapInPandas(counted, "term string, n long").groupBy("term").agg(F.sum("n").alias("everywhere"))
    usual = holders.select("copies", F.explode("entities").alias("entity")).groupBy("entity").agg(
        (F.sum("copies") / scans.count()).alias("usual"))
    # copies of a text are no further evidence, so the term's documents are scaled to different texts
    among = F.col("texts") * F.greatest("everywhere", "together") / F.col("together")
    caution = F.when(F.col("name"), NAME_CAUTION).otherwise(CAUTION)
    share = (F.col("texts") + caution * F.col("usual")) / (among + caution)
    return pairs.join(seen, "term").join(usual, "entity").where(share > F.col("usual")).select(
        "entity", "term", (-F.log2(share)).alias("bits")).where(F.col("bits") <= most_bits)


def _occurrences(scans: DataFrame, terms: DataFrame) -> DataFrame:
    """``key, start, end, bits``: all places of terms in texts that hold an entity which they disclose."""
    held = _slots(terms)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, base in zip(batch["key"], batch["text"], batch["base"]):
                covered = _covered(text, [(s["kind"], s["start"], s["end"]) for s in base])
                for m in TERM.finditer(text):
                    term = m.group().lower()
                    if held.value[zlib.crc32(term.encode()) % SLOTS] and not any(covered[m.start():m.end()]):
                        rows.append((key, term, *m.span()))
            if rows:
                yield pd.DataFrame(rows, columns=["key", "term", "start", "end"])

    holders = scans.where(F.size("base") > 0)
    # a term discloses only entities that stand near it in about half of its texts or more, so few rows meet here in vain
    return (holders.select("key", "text", "base").mapInPandas(places, "key string, term string, start int, end int")
            .join(terms, "term").join(holders.select("key", F.explode("entities").alias("entity")).distinct(), ["key", "entity"])
            .groupBy("key", "start", "end").agg(F.min("bits").alias("bits")))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start, then kind in the order of ``KINDS`` and further kinds after them."""
    rank = F.array(*map(F.lit, KINDS))
    order = F.array_sort(F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), F.coalesce(F.nullif(F.array_position(rank, s.kind), F.lit(0)), F.lit(9)).alias("rank"),
        s.kind.alias("kind"), s.end.alias("end"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def protected_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Everything in each document that names a person or gives one away.

    Returns ``doc_id, key, base, added``: ``base`` spans have the kinds email, ip,
    card and phone; ``added`` ones are terms that go with them, of kind ``general`` or
    ``remove`` by how surely they disclose the entity, wherever they stand in a
    text that holds it. ``key`` identifies the text. A null text counts as empty, and repeated rows each get their row.
    Documents without personal data never get added spans.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scans = scan(texts.withColumn("key", F.md5("text")))
    scans = checkpointed(scans.withColumn("text", F.when(F.size("base") > 0, F.col("text"))))
    terms = checkpointed(disclosing_terms(scans, texts))
    kind = F.when(F.col("bits") <= REMOVE_BITS, "remove").otherwise("general").alias("kind")
    # a table of its own, so that a text with very many copies can be split in the join
    added = checkpointed(_occurrences(scans, terms).groupBy("key").agg(F.collect_list(F.struct(kind, "start", "end")).alias("added")))
    return scans.join(added, "key", "left").select(
        "doc_id", "key", "base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")).alias("added"))


def _masked(text: str, spans) -> str:
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end <= done:
            continue
        out += [text[done:max(start, done)], "" if kind == "remove" else "[name]" if kind == "general" else f"[{kind}]"]
        done = end
    return "".join([*out, text[done:]])


def sanitised(docs: DataFrame) -> DataFrame:
    """Documents with personal data replaced by its kind, and disclosing terms generalised or removed.

    ``n_chars`` follows the new text; null texts stay null. All rows stay.
    """
    key, found = free_name(docs, "_text_key"), free_name(docs, "_spans")
    spans = protected_spans(docs).where(F.size("base") > 0).dropDuplicates(["key"]).select(
        F.col("key").alias(key), F.concat("base", "added").alias(found))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _masked(t, [(x["kind"], x["start"], x["end"]) for x in s])
                          for t, s in zip(texts, spans)], dtype=object)

    own = F.col("text")
    changed = docs.withColumn(key, F.md5("text")).join(spans, key, "left").withColumn(
        "text", F.when(F.col(found).isNull(), own).otherwise(masked(own, found)))
    return changed.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(*docs.columns)
