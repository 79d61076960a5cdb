import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for k, (title, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        if k < 4:
            assert docs.columns == columns, title
            assert 0 < docs.count() <= before, title
            before = docs.count()
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(docs.columns)
    assert docs.where("piece = 0").count() == before
