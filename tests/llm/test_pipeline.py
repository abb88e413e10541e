"""The corpus pipeline over a small made-up corpus with odd rows."""

from __future__ import annotations

import os

import pytest

from tests.llm.corpus import documents, invented_texts


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline
    docs = documents(spark, invented_texts(40))
    docs = docs.unionByName(docs.limit(5))
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        assert out.count() > 0, name
        if name == "near duplicates":
            assert out.count() == out.select("doc_id").distinct().count() < docs.count()
        docs = out
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "pieces", "decoded"] and encoded.count() > 0
