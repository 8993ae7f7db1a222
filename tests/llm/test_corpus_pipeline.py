from __future__ import annotations

import os

import corpus_pipeline
import pytest


def test_stages_keep_clean_documents_and_their_columns(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        assert 0.6 * before.count() < docs.count() <= before.count(), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == first.columns, name
    texts = {row.doc_id: row.text for row in before.collect()}
    assert {row.doc_id: row.text for row in docs.collect()} == texts


@pytest.mark.parametrize("text", [None, ""])
def test_documents_without_text(spark, tmp_path, text):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(1, text, None, None, None)] * 2, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
