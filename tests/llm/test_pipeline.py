"""The corpus pipeline as a whole, on ordinary, odd and empty documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="packing needs the tokenizer files")


def test_run_packs_what_the_stages_keep(spark, odd):
    packed = corpus_pipeline.run(spark, odd).persist()
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 0 and sizes.where("n <> end OR n > 4096").count() == 0
    known = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").distinct()
    assert packed.where("doc_id IS NOT NULL").join(known, "doc_id", "left_anti").count() == 0


def test_every_stage_takes_odd_and_empty_tables(spark, small, few, none):
    for docs in (few, none):
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small)
            if name != "packing":
                assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.columns[:1] == ["doc_id"]
    assert docs.count() == 0
