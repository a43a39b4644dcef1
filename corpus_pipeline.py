"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir). All but the last return
the columns of ``docs``; ``run`` writes every stage's result as Parquet in the
shared folder and hands it on, so a stopped or slow stage never repeats the ones before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from risklens.llm import decontaminate, exact_dedup, packing, simhash, toxicity
from risklens.llm.tables import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the grammar, fitted on the labelled ones, finds toxic."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of what is left, packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; the result of the last one."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
