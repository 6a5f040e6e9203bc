"""Builds a training corpus: drops toxic and repeated documents, masks personal data, mixes sources, packs sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventml.llm import mixing, packing, sanitise, simhash_codes, toxicity
from eventml.llm.common import DOCUMENT_COLUMNS, documents
from eventml.session import run_dir


def _drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go; null and empty texts stay."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model, into="toxic_").where("toxic_ < 0.5").select(*DOCUMENT_COLUMNS)


def _drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose fingerprints differ in three bits or less one stays, that with the smallest id."""
    return simhash_codes.one_of_each_group(docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_bits=3)


def _mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents stay; personal data in their texts is replaced by its kind."""
    return sanitise.sanitised(docs.select(*DOCUMENT_COLUMNS))


def _mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: up to three times, or not at all."""
    return mixing.mixed(docs.select(*DOCUMENT_COLUMNS))


def _pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4,096 tokens."""
    return packing.packed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", _drop_toxic),
    ("near duplicates", _drop_near_duplicates),
    ("personal data", _mask_personal_data),
    ("source mix", _mix_sources),
    ("packing", _pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written before the next reads it."""
    docs, out = documents(spark, sf_dir), run_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{out}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
