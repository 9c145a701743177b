"""The corpus pipeline from end to end."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.test_packing import _sequences


def test_stages_keep_the_columns_and_the_last_packs_what_is_left(spark, data_root, tokenizer_dir):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    left, sizes = docs, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.written(stage(spark, left, folder), "stage")
        assert left.columns == docs.columns
        sizes.append(left.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in left.select("doc_id").collect()}
    _sequences(packed, corpus_pipeline.SEQUENCE_TOKENS)
