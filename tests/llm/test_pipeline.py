"""The corpus pipeline from documents to packed sequences, with a second start from its store."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def files_in(folder):
    return sorted(os.path.join(at, name) for at, _, names in os.walk(folder) for name in names)


def test_every_kept_document_is_packed_whole(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = corpus_pipeline.run(spark, root, scratch)
    stages = [docs, *(spark.read.parquet(f"{scratch}/{i}") for i in range(len(corpus_pipeline.STAGES) - 1))]
    for before, after in zip(stages, stages[1:], strict=False):
        assert after.columns == docs.columns
        assert after.join(before, "doc_id", "left_anti").count() == 0
    kept = {r.doc_id for r in stages[-1].select("doc_id").collect()}
    assert docs.count() / 2 < len(kept) <= docs.count()
    packed = pieces.groupBy("doc_id").agg(F.sum("length").alias("length"), F.max("doc_tokens").alias("tokens")).collect()
    assert {r.doc_id for r in packed} == kept and all(r.length == r.tokens for r in packed)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0

    written = files_in(scratch)
    again = corpus_pipeline.run(spark, root, scratch)
    assert files_in(scratch) == written and again.count() == pieces.count()
