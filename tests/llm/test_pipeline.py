"""The pipeline from documents to token files."""

import pytest


def test_pipeline(spark, data_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, step in pipeline.STAGES[:-1]:
        docs = step(spark, docs, tables)
        assert docs.columns == columns, name
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids
        ids = kept
    assert pipeline.run(spark, tables).where("n_tokens > 0").count() == docs.count()
