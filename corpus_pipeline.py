"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one reads it, so a lost executor or a restart
costs one stage at most if the run has a ``store`` of its own to go on from.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.decontamination import remove_benchmark
from ridgeline.llm.line_dedup import drop_repeated_lines
from ridgeline.llm.packing import Vocabulary, pack_documents
from ridgeline.llm.similarity_join import one_per_group
from ridgeline.llm.text import read_table
from ridgeline.llm.toxicity import remove_toxic
from ridgeline.session import new_run_dir
from ridgeline.sources.store import is_complete


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_toxic(docs, read_table(spark, folder, "labels"))


def drop_seen_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A document all of whose lines stand in earlier ones stays, with an empty text."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_per_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_benchmark(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, Vocabulary.read(os.environ["TOKENIZER_DIR"]))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_seen_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return the packed pieces.

    Stages whose result lies complete in ``store``, a shared folder, are passed over.
    """
    docs = read_table(spark, folder, "documents")
    store = store or new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{store}/{i}"
        if not is_complete(spark, path):
            stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
