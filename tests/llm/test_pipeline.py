import os

import pytest

import corpus_pipeline
from rillflow.session import saved

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files here")


def test_stages_keep_columns_and_drop_rows(spark, tables):
    folder = f"{tables}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = saved(stage(spark, docs, folder), name)
        assert done.columns == docs.columns
        docs = done
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0
    texts = [r.text for r in docs.collect()]
    assert not any("AKIA" in t for t in texts) and any("<assign>" in t for t in texts)


def test_odd_rows(spark, tables):
    # Rows made up for the test: nulls, empty and repeated texts.
    schema = spark.read.parquet(f"{tables}/sf0.001/documents.parquet").schema
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "word " * 50000, None, "a", None)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, f"{tables}/sf0.001").collect()
        assert stage(spark, docs.limit(0), f"{tables}/sf0.001").count() == 0
