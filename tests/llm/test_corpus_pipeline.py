"""The stages of the corpus pipeline over a folder of tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() <= docs.count()


def test_pipeline_over_odd_tables(spark, odd):
    result = corpus_pipeline.run(spark, odd)
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    assert 0 < result.count() < documents.count()
    assert result.select("doc_id").distinct().count() == result.count()
