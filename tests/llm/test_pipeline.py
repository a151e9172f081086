"""The corpus pipeline on the small tables and on tables with odd rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages_keep_columns_and_only_remove(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.dtypes == docs.dtypes, name
        assert 0 < left.count() <= docs.count()
        assert left.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        docs = left
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.join(docs.withColumnRenamed("text", "was"), "doc_id").where("text <> was").count() == 0
