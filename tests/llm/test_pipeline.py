"""The corpus pipeline on the small tables, odd ones included."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stages_keep_clean_documents(spark, data_root, name):
    folder = f"{data_root}/{name}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).cache()
    kept = {r.doc_id for r in result.select("doc_id").distinct().collect()}
    assert kept <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(kept) > 0.75 * docs.count()
    assert result.where("not decodes").count() == 0
    empty = {r.doc_id for r in docs.where("text is null").collect()}
    assert not kept & empty


def test_stages_return_the_columns_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(50).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
