import os
import sys

from compare import data_dir

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_every_stage_keeps_the_document_columns(spark):
    import corpus_pipeline

    tables = data_dir("odd")
    first = docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, tables), "pipeline-test")
        counts.append(docs.count())
        if len(counts) < len(corpus_pipeline.STAGES):
            assert docs.schema == first.schema
    assert first.count() > counts[0] > counts[1] - 1 and counts[1] > counts[2] > 0 and counts[3] == counts[4] > 0
    assert docs.where("n_tokens != size(tokens)").count() == 0
    assert docs.select("position").distinct().count() == counts[-1]
