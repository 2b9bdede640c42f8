"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before kept and the folder of
tables, and returns documents with the same columns; the last one returns packed pieces.
``run`` stores each stage's result and reads it back, so a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.llm import decontamination, ngram_join, packing, pii, quality_rules
from matchform.llm.queries import WORD_VOCABULARY, read, vocabulary
from matchform.plans.workspace import run_folder

#: Bytes of rows that a Python worker gets at once.  Spark's own limit counts rows, 10,000 of them, however long their texts are.
BATCH_BYTES = "1m"


def batch_by_size(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of ``BATCH_BYTES``, unless the session has such a limit.

    Workers and executors keep much of the memory that their largest batch took, so each stage would add to it.
    The setting stays, as a stage's result is only computed when it is written.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(limit, spark.conf.get(limit, BATCH_BYTES))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged against the good labelled ones."""
    batch_by_size(spark)
    return quality_rules.passing(docs, read(spark, sf_dir, "labels").where("quality = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    batch_by_size(spark)
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    batch_by_size(spark)
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    batch_by_size(spark)
    return pii.redact(docs, pii.fit(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two length."""
    batch_by_size(spark)
    return packing.pack(docs, vocabulary(WORD_VOCABULARY))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
