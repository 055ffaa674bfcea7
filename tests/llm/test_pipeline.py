"""The stages together: what each must drop and keep."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] // 2
    batches = corpus_pipeline.run(spark, folder)
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in batches.select("doc_id").distinct().collect()} == left
    assert batches.agg(F.min("n_tokens")).first()[0] >= 1
