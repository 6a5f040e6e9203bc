"""Document fingerprints from the words that follow common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish after which a chain starts. Chains skip them.
ANCHORS = ("a", "and", "in", "is", "of", "that", "the", "to", "das", "der", "die", "ein", "ist", "und", "zu",
           "de", "des", "est", "et", "la", "le", "les", "un", "une", "el", "en", "los", "que", "una", "y")
CHAIN = 4        # content words in a chain; with its anchor it spans five words
MARK = "\x01"
SLICES = 4096    # ranges of ids in which neighbours are looked for side by side, at most


def signatures(text: Column) -> Column:
    """The set of a text's signatures, sorted: hashes of the chains of content words after common words.

    The start of a text counts as a common word, so that every text with a
    content word has a signature. Where more than one chain of content words
    follows a common word, chains also start at the word with the least hash of
    every four in a row, so that each word lies in some chain, in any language,
    and an edit changes only the chains around it. Letter case and punctuation
    don't matter.
    """
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.concat(F.lit(MARK), F.ltrim(F.regexp_replace(plain, f"(?<= )(?:{'|'.join(ANCHORS)}) ", MARK)))
    chains = F.regexp_extract_all(marked, F.lit(f"{MARK}(?=([^ {MARK}]+(?: [^ ]+){{0,{CHAIN - 1}}}))"), F.lit(1))
    stretches = F.transform(F.split(marked, MARK), lambda s: F.split(F.rtrim(s), " "))
    hashed = F.transform(F.filter(stretches, lambda words: F.size(words) > CHAIN), lambda words: F.struct(
        words.alias("words"), F.transform(words, lambda w: F.xxhash64(w)).alias("hashes")))

    def chosen(s: Column) -> Column:
        """The place of the least hash in every run of a chain's length, each once."""
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(s.words) - CHAIN + 1), lambda k: (
            k - 1 + F.array_position(F.slice(s.hashes, k, CHAIN), F.array_min(F.slice(s.hashes, k, CHAIN)))).cast("int")))

    more = F.flatten(F.transform(hashed, lambda s: F.transform(chosen(s), lambda i: F.array_join(F.slice(s.words, i, CHAIN), " "))))
    return F.sort_array(F.array_distinct(F.transform(F.concat(chains, more), lambda c: F.hash(F.translate(c, MARK, "")))))


def as_text(signature_set: Column) -> Column:
    """A signature set as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.lower(F.hex(
        s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without comparing them if their sizes rule out ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when(small < least * large, 0.0).otherwise(shared / (small + large - shared))


def similar_to(queries: DataFrame, docs: DataFrame, least: float = 0.8) -> DataFrame:
    """For each query the documents at least ``least`` alike: ``query_id, doc_id, likeness``.

    Both tables have ``doc_id, signatures``. Sets are partitioned by length so
    that only those whose sizes allow the similarity meet, and of each set only
    the part in which a match must show is joined.
    """
    def partition(size: Column) -> Column:
        return F.floor(F.log(size) / F.log(F.lit(1 / least))).cast("int")

    def parts(df: DataFrame, name: str, near: tuple[int, ...]) -> DataFrame:
        size = F.size("signatures")
        head = F.slice("signatures", 1, (size - F.ceil(size * least) + 1).cast("int"))
        return df.where(size > 0).select(F.col("doc_id").alias(name), F.col("signatures").alias(f"{name}_set"),
                                         F.explode(F.array(*(partition(size) + k for k in near))).alias("length_class"),
                                         head.alias("head")).withColumn("signature", F.explode("head")).drop("head")

    found = parts(queries, "query_id", (-1, 0, 1)).join(parts(docs, "doc_id", (0,)), ["length_class", "signature"])
    alike = likeness(F.col("query_id_set"), F.col("doc_id_set"), least)
    return found.withColumn("likeness", alike).where(F.col("likeness") >= least).select(
        "query_id", "doc_id", "likeness").distinct()


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of the given columns of the row with the next higher ``doc_id``; the last row gets the first.

    Ids are cut into ranges of about equal size, and the first row of each range
    is also sent to the range before it. Rows with equal ids follow by their text.
    """
    spark = docs.sparkSession
    count = min(SLICES, max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    cuts = sorted({int(c) for c in docs.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.2 / count)})
    slices = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda c: c <= F.col("doc_id")))
    docs = docs.withColumn("slice", F.when(F.col("doc_id").isNull(), 0).otherwise(slices))
    # one row for each range
    firsts = sorted((r["slice"], r["first"], r["none"]) for r in docs.groupBy("slice").agg(
        F.coalesce(F.min("doc_id"), F.lit(0)).alias("first"), F.max(F.col("doc_id").isNull()).alias("none")).collect())
    known = {part: (first, none, firsts[k - 1][0]) for k, (part, first, none) in enumerate(firsts)}
    first, none, earlier = (F.get(F.array(*[F.lit(known.get(part, (None, None, None))[i]).cast(kind) for part in range(len(cuts) + 1)]),
                                  F.col("slice")) for i, kind in enumerate(("long", "boolean", "int")))
    # where a slice holds rows without an id, those come first
    before = F.when(F.when(none, F.col("doc_id").isNull()).otherwise(F.col("doc_id") == first), earlier)
    places = F.filter(F.array(F.struct(F.col("slice").alias("part"), F.lit(False).alias("guest")),
                              F.struct(before.alias("part"), F.lit(True).alias("guest"))), lambda p: p.part.isNotNull())
    order = Window.partitionBy("part").orderBy("guest", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    return (docs.withColumn("place", F.explode(places)).select("*", "place.*").withColumn(
        "next", F.lead(F.struct(*columns)).over(order)).where("NOT guest").drop("slice", "place", "part", "guest"))


def edited_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How steady fingerprints are when the last quarter of each text is replaced.

    The replacement is the start of the next document's text. Returns ``doc_id,
    n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next``,
    the last two being the likeness to the edited and to the next text. Null
    texts count as empty; a table of one row is its own next row.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("signatures", signatures(F.col("text"))), ["text", "signatures"])
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next.text", F.lit(1), quarter))
    rows = rows.withColumn("n_chars", size.cast("long")).withColumn("edited", edited)
    rows = rows.withColumn("edited_signatures", signatures(F.col("edited")))
    return rows.select("doc_id", "n_chars", "edited", as_text(F.col("signatures")).alias("fingerprint"),
                       as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
                       likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
                       likeness(F.col("signatures"), F.col("next.signatures")).alias("near_next"))
