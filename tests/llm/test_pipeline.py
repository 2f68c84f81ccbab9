import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        nothing = stage(spark, empty, folder)
        assert nothing.columns == docs.columns and not nothing.count()
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "ids"]
    assert 0.8 * docs.count() < out.count() <= docs.count()
