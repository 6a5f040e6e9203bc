"""Ready-made corpus jobs over the documents of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventml.llm import (language_labels, licences, middle_filling, mixing, packing, positional_index, quality_rules,
                         ranked_search, sanitise, simhash_codes, spot_signatures, toxicity)
from eventml.llm.common import documents, is_training_row


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 by turns and share the size of all."""
    return mixing.mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all texts, and how alike they stay when the last quarter of a text is replaced."""
    return spot_signatures.edited_copies(documents(spark, data_dir)).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next")


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned from four fifths of the documents that have one."""
    docs = documents(spark, data_dir)
    return language_labels.labelled(docs, language_labels.fit(docs)).select(
        "doc_id", (~is_training_row(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in as few sequences of 4,096 tokens as found."""
    return packing.packed_documents(documents(spark, data_dir)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text, with the terms that would give it away: counts, a digest of places, all places."""
    found = sanitise.protected_spans(documents(spark, data_dir))
    kinds = F.transform("base", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in sanitise.KINDS]
    return found.select("doc_id", *counts, F.sha2(sanitise.joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        sanitise.joined(F.concat("base", "added")).alias("spans"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document names, or inherits from a licence file above it.

    A document's path is its source and its id. A source that names a licence file, such as ``project/LICENSE``, is the
    path itself, and documents whose sources lie in that folder inherit from it.
    """
    docs = documents(spark, data_dir)
    is_licence_file = F.element_at(F.split("source", "/"), -1).rlike(licences.LICENCE_FILE)
    return licences.scan(docs.withColumn("path", F.when(is_licence_file, F.col("source")).otherwise(
        F.concat_ws("/", "source", F.col("doc_id").cast("string")))))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is toxic, learned from four fifths of the labelled documents."""
    docs = documents(spark, data_dir)
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model).select("doc_id", (~is_training_row(F.col("doc_id"))).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass quality rules that follow their language and source, with the counts behind it."""
    return quality_rules.judged(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in three bits or less."""
    found = simhash_codes.near_duplicates(documents(spark, data_dir), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text as training text for filling in the middle: its form, where it is cut, digests of both texts."""
    filled = middle_filling.rearranged(documents(spark, data_dir)).select("doc_id", "filling.*")
    back = middle_filling.restored(F.col("output"), F.col("form"))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                         F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                         F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten words in a row of a benchmark item, and of which items."""
    found = positional_index.contaminated(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_item_ids").cast("long").alias("n_near_items"))
