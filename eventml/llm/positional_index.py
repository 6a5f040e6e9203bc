"""Where test texts stand in training documents: a positional inverted index, searched for phrases and near matches.

The index keeps one posting (document, word, position) for every place of a word that the test texts use. A phrase is
found by intersecting posting lists moved by the word's offset in the phrase, so that all words of one occurrence point
to the same start. Intersection begins with the rarest word of each window and goes on to the second rarest; only the
few starts on which both agree are checked against the lists of all other words. Everything runs as joins and
aggregates of Spark, without Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventml.llm.common import free_name, stored

#: ASCII letters (in lower case), digits and all characters beyond ASCII make words; the rest lies between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Word lists of test texts are broadcast up to this many words; beyond it Spark joins by shuffle.
BROADCAST_WORDS = 1_000_000
#: A document is known by hashes of its id and its text, so that null and repeated ids do no harm.
DOC = ["doc", "copy"]


def words(text: Column) -> Column:
    """The words of a text, only A to Z lower-cased; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"doc": F.xxhash64("doc_id"), "copy": F.xxhash64("text")})


def _small(df: DataFrame) -> DataFrame:
    """A table of test words, sent to every task where it is small enough for that."""
    return F.broadcast(df) if df.count() <= BROADCAST_WORDS else df


def phrases(items: DataFrame) -> DataFrame:
    """The different word sequences of the test texts: ``phrase, terms, item_ids``. Texts without words have none."""
    terms = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words(F.col("text")).alias("terms"))
    return (terms.where(F.size("terms") > 0).groupBy("terms").agg(F.collect_set("item_id").alias("item_ids"))
            .select(F.sha2(F.concat_ws(" ", "terms").cast("binary"), 256).alias("phrase"), "terms", "item_ids"))


def postings(docs: DataFrame, searched: DataFrame) -> DataFrame:
    """The index: every place in ``docs`` of every word that the ``searched`` phrases hold, as a stored table."""
    vocabulary = stored(searched.select(F.explode("terms").alias("term")).distinct(), "index_words")
    places = _keyed(docs.select("doc_id", "text")).select(*DOC, F.posexplode(words(F.col("text"))).alias("pos", "term"))
    return stored(places.join(_small(vocabulary), "term", "left_semi"), "index_postings")


def _placed_terms(searched: DataFrame, index: DataFrame) -> DataFrame:
    """Every word of every phrase with its offset and how often the documents hold it (0 where never)."""
    places = searched.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("at", "term"))
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    return places.join(counts, "term", "left").fillna(0, "held")


def _anchors(placed: DataFrame, length: int) -> DataFrame:
    """The two rarest words of every window of ``length`` words, each pair once a phrase.

    Windows that hold a word no document has can't occur and are left out.
    """
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - length + 1),
                        F.greatest(F.lit(0), F.least(F.col("at"), F.col("size") - length)))
    windows = placed.select("phrase", F.explode(starts).alias("start"), F.struct("held", "at", "term").alias("w"))
    rarest = windows.groupBy("phrase", "start").agg(F.slice(F.array_sort(F.collect_list("w")), 1, 2).alias("rare"))
    first, second = F.col("rare")[0], F.element_at("rare", -1)
    return rarest.where(first.held > 0).select("phrase", first.term.alias("term"), first["at"].alias("at"),
                                               second.term.alias("next_term"), second["at"].alias("next_at")).distinct()


def occurrences(searched: DataFrame, index: DataFrame, length: int = 10) -> DataFrame:
    """Exact matches of ``length`` words in a row (of the whole phrase, if shorter), overlapping ones joined.

    Rows of ``phrase, doc, copy, first, last``: a phrase's words from one place of the document to another.
    """
    placed = stored(_placed_terms(searched, index), "index_terms")
    anchors = stored(_anchors(placed, length), "index_anchors")
    rare = index.join(_small(anchors), "term").select(
        *DOC, "phrase", (F.col("pos") - F.col("at")).alias("start"), F.col("next_term").alias("term"),
        (F.col("pos") - F.col("at") + F.col("next_at")).alias("pos")).distinct()
    second = index.join(_small(anchors.select(F.col("next_term").alias("term")).distinct()), "term", "left_semi")
    agreed = stored(rare.join(second, [*DOC, "pos", "term"]).select(*DOC, "phrase", "start").distinct(), "index_agreed")
    wanted = agreed.join(_small(placed), "phrase").select(*DOC, "phrase", "start", "size", "at", "term",
                                                          (F.col("start") + F.col("at")).alias("pos"))
    held = index.join(agreed.select(*DOC).distinct(), DOC, "left_semi")
    met = wanted.join(held, [*DOC, "pos", "term"]).groupBy(*DOC, "phrase", "start", "size").agg(
        F.array_sort(F.collect_list("at")).alias("at"))
    # a run of offsets without a gap is long enough where the offset some places on is larger by just as much
    need = F.least(F.lit(length), F.col("size"))
    starts = F.filter("at", lambda a, i: F.get("at", i + need - 1) == a + need - 1)
    runs = met.select(*DOC, "phrase", "start", need.alias("need"), F.explode(starts).alias("at"))
    return runs.select("phrase", *DOC, (F.col("start") + F.col("at")).alias("first"),
                       (F.col("start") + F.col("at") + F.col("need") - 1).alias("last"))


def near_matches(searched: DataFrame, index: DataFrame, rarest: int = 4) -> DataFrame:
    """Documents that hold a phrase's ``rarest`` different words, in any order, within as many words as the phrase has.

    This finds copies whose words were changed or moved. Rows of ``phrase, doc, copy``. Phrases with a word that no
    document has among these, or with fewer different words, don't count.
    """
    placed = _placed_terms(searched, index).select("phrase", "size", "term", "held").distinct()
    order = Window.partitionBy("phrase").orderBy("held", "term")
    rare = stored(placed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rarest), "index_rarest")
    found = index.join(_small(rare.select("phrase", "size", "term", "rank")), "term")
    # stretches of twice the size, one starting at every multiple of it, hold each place twice and each match whole
    block = F.floor(F.col("pos") / F.col("size"))
    blocks = found.withColumn("block", F.explode(F.array(block - 1, block)))
    near = blocks.groupBy("phrase", "size", *DOC, "block").agg(F.collect_set(F.struct("pos", "rank")).alias("places"))

    def complete(first: Column) -> Column:
        reached = F.filter("places", lambda p: (p.pos >= first.pos) & (p.pos < first.pos + F.col("size")))
        return F.size(F.array_distinct(F.transform(reached, lambda p: p["rank"]))) == rarest

    return near.where(F.size("places") >= rarest).where(F.exists("places", complete)).select("phrase", *DOC).distinct()


def contaminated(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """What each document shares with the test texts in ``items``.

    Adds to all columns of ``docs`` (its own columns of these names are replaced): ``n_words``, ``n_hit`` (words inside
    any occurrence of ``length`` words in a row of a test text), ``item_ids`` (of those texts, sorted) and
    ``near_item_ids`` (texts whose four rarest words stand as close together as in the text). Test texts of fewer words count as a whole.
    Null and empty texts have no words; repeated rows get equal results; a null item id counts as the empty text.
    """
    searched = stored(phrases(items), "index_phrases")
    index = postings(docs, searched)
    found = stored(occurrences(searched, index, length), "index_occurrences")
    hit = (found.select(*DOC, F.explode(F.sequence("first", "last")).alias("pos")).distinct()
           .groupBy(*DOC).agg(F.count(F.lit(1)).alias("n_hit")))
    names = searched.select("phrase", F.explode("item_ids").alias("item_id"))

    def listed(matches: DataFrame, name: str) -> DataFrame:
        pairs = matches.select("phrase", *DOC).distinct().join(names, "phrase")
        return pairs.groupBy(*DOC).agg(F.array_sort(F.collect_set("item_id")).alias(name))

    found = hit.join(listed(found, "item_ids"), DOC).join(listed(near_matches(searched, index), "near_item_ids"), DOC, "full")
    key, result, nothing = free_name(docs, "_doc"), free_name(docs, "_found"), F.array().cast("array<string>")
    found = found.select(F.struct(*DOC).alias(key), F.struct("n_hit", "item_ids", "near_item_ids").alias(result))
    keyed = docs.withColumns({key: F.struct(F.xxhash64("doc_id").alias("doc"), F.xxhash64("text").alias("copy")),
                              "n_words": F.size(words(F.col("text"))).cast("long")})
    return keyed.join(found, key, "left").withColumns({
        "n_hit": F.coalesce(f"{result}.n_hit", F.lit(0)).cast("long"),
        **{n: F.coalesce(f"{result}.{n}", nothing) for n in ("item_ids", "near_item_ids")}}).drop(key, result)
