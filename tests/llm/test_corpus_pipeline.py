"""The pipeline's stages on the small documents with nulls and repeated rows."""

import corpus_pipeline
from tests.helpers import data_dir


def test_stages_keep_columns_and_only_remove_rows(spark, tmp_path):
    base = data_dir("odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{k}")
        after = spark.read.parquet(f"{tmp_path}/{k}")
        left_over = after.select("doc_id").distinct().join(docs, "doc_id", "left_anti")
        assert left_over.count() == 0
        if k < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns
            assert 0.8 * docs.count() <= after.count() <= docs.count()
        docs = after
