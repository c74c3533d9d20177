"""The pipeline's stages on a small corpus with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (-5, "", "en", None, 0), (-6, None, None, None, None)], docs.schema)
    docs = docs.union(odd).cache()
    n = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names and 0.6 * n < kept.count() <= n
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).count() > 0.6 * n
