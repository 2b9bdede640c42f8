"""Every operator applied to the tables of a folder, with its production parameters.

Each function takes the session and the folder and returns one row per document, page or
piece with its verdict, and hashes of longer results, so that two runs compare quickly.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import chat_format, compression_quality, decontamination, exact_dedup, license_scan, ngram_join, packing, pii, quality_rules, toxicity, url_filter
from matchform.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones."""
    docs = read(spark, folder, "documents")
    return toxicity.toxicity(docs, toxicity.fit(docs, read(spark, folder, "labels")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a quarter of the ids is held out from learning."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = compression_quality.classify(docs, compression_quality.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = read(spark, folder, "documents")
    found = pii.with_spans(docs.select("doc_id", "text"), pii.fit(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pii.strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.PLAIN), F.sha2(listed("pii.strict"), 256).alias("base_sha256"), listed("pii.spans").alias("spans"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in pieces of power-of-two length, each a sequence."""
    pieces = packing.pack(read(spark, folder, "documents"), vocabulary(WORD_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return url_filter.judge_urls(read(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return ngram_join.similar_groups(read(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")


def chat_digests(turns: DataFrame, vocabularies: str) -> DataFrame:
    """Hashes of what formatted conversations hold, read back from their ids and masks."""
    path = os.path.join(vocabularies, BYTE_VOCABULARY)
    return chat_format.read_back(chat_format.format_turns(turns, path), path)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License texts in the documents."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document; good labelled documents are the trusted text."""
    trusted = read(spark, folder, "labels").where("quality = 1")
    return quality_rules.quality_rules(read(spark, folder, "documents"), trusted)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text as others, and which one of them stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    found = exact_dedup.exact_groups(read(spark, folder, "documents"), digest)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
