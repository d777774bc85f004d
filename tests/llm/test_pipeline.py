"""The corpus pipeline over a small table."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_stages_keep_columns_and_pass_their_rows_on(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == start.columns and 0 < kept.count()
        docs = kept
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
