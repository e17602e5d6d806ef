import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_decodes(spark, tables):
    before = spark.read.parquet(f"{tables}/documents.parquet")
    after = corpus_pipeline.run(spark, tables)
    assert after.columns[:5] == before.columns
    assert after.where("not decodes").count() == 0
    assert 0.6 * before.count() < after.count() < before.count()
