"""The pipeline's stages, each on what the one before kept."""

import corpus_pipeline
from tests.llm.test_operators import SCHEMA, made_up_documents


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "size", "row"]
        docs = docs.checkpoint()
        counts.append(docs.count())
    # Without letters: null, empty, blank and dots. Then five exact copies; then near copies.
    assert counts[0] == 16 and counts[1] == 12 and counts[2] == 10
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0
