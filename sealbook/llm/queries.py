"""Queries that run each operator with production settings and return a compact, auditable result.

The source directory contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from sealbook.llm.corpus import text_or_empty
from sealbook.llm.decontamination import contamination_report
from sealbook.llm.extraction import extract_main_text
from sealbook.llm.infilling import InfillingConfig, fill_in_middle
from sealbook.llm.jaccard import ShingleJoinConfig, jaccard_components
from sealbook.llm.lines import dedup_lines
from sealbook.llm.packing import pack_documents
from sealbook.llm.quality import evaluate_quality
from sealbook.llm.resampling import ResamplingConfig, importance_report
from sealbook.llm.sharding import SlotMapStore, shard_manifest
from sealbook.llm.simhash import SimHashConfig, simhash_components
from sealbook.llm.substrings import remove_repeated_passages
from sealbook.llm.token_store import TokenStore
from sealbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from sealbook.sinks.folders import work_folder

TOXICITY_THRESHOLD = 0.3

_HOLDOUT_PREDICATE = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 35-word windows; return each document's word counts and cleaned-text hash."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[\x09-\x0D]\s*+| \s++", " ")
    )
    cleaned = remove_repeated_passages(docs, window=35)
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text using the consensus container paths for its host."""
    return extract_main_text(read_table(spark, source, "pages"))


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove exact and near-duplicate lines; return each document's text and removal counts."""
    return dedup_lines(read_table(spark, source, "documents").select("doc_id", "text"))


def sequence_packing(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each chunk's checksum and position."""
    chunks = pack_documents(
        read_table(spark, source, "documents"), end_id=1, capacity=2048
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def fit_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on the labels, holding out a quarter of the ids for validation."""
    labels = read_table(spark, source, "labels").filter(f"NOT {_HOLDOUT_PREDICATE}")
    return train_toxicity(read_table(spark, source, "documents"), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        read_table(spark, source, "documents"), fit_toxicity_model(spark, source)
    )
    prediction = f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "score", prediction
    )


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 4-word shingles."""
    docs = read_table(spark, source, "documents")
    return jaccard_components(docs, ShingleJoinConfig(words=4, threshold=0.85))


def token_shards(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the token store, then read it back to return each document's position and checksum."""
    store = TokenStore(spark, output or work_folder(spark, "tokens"))
    stored = store.write(read_table(spark, source, "documents"), end_id=2).documents()
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word counts, perplexity and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, source, "documents"))


def slot_sharding(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign documents to 24 size-balanced shards; ``slot`` is the position within the shard."""
    docs = read_table(spark, source, "documents")
    store = SlotMapStore(spark, output or work_folder(spark, "slot-maps"))
    return shard_manifest(docs, store.create(docs, shards=24)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that share 13 tokens with a benchmark item, allowing two substitutions."""
    tables = (read_table(spark, source, name) for name in ("documents", "benchmark"))
    return contamination_report(*tables)


def infilling_examples(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's line-aligned splits and its transformed and restored text hashes."""
    config = InfillingConfig(seed=7, percent=100, spm_percent=50, unit_end="\n")
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return fill_in_middle(docs, config).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(config.restored(col("text"), col("form")), 256).alias("restored_sha256"),
    )


def importance_resampling(spark: SparkSession, source: str) -> DataFrame:
    """Weight each document by similarity to the benchmark and return its rank in a 25% sample."""
    tables = (read_table(spark, source, name) for name in ("documents", "benchmark"))
    return importance_report(
        *tables, ResamplingConfig(percent=25, seed=7, order=2, buckets=10_000)
    )


def simhash_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 3)."""
    components = simhash_components(
        read_table(spark, source, "documents"), SimHashConfig(3, distance=3)
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
