"""Near-duplicate detection using 64-bit SimHash fingerprints joined on deletion variants.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance ``d`` has a
segment that differs in at most one bit. Compared with exact segment matching, this needs half as
many segments, each twice as wide, so unrelated documents rarely collide. Each distinct segment is
indexed under all its variants with one wildcard bit. Two segments differ by one bit if and only if
they share a variant.

A variant matches only two segments, so the index has no hot keys. Candidates that share a segment
or variant are verified on all 64 bits, and there are no false negatives. When thousands of
non-matching fingerprints share a segment, as templated texts can, they are partitioned by their
rarest bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise, starmap
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline_outer,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from sealbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    Materializer,
    doc_key,
    text_or_empty,
    workspace,
    wrap_rows,
)
from sealbook.llm.linking import TokenOverlapBounds, find_connected_components
from sealbook.operators.joins import salted_join
from sealbook.sinks.folders import materialize

BITS = 64


@dataclass(frozen=True)
class SimHashConfig:
    """The shingle size in ``words`` and the maximum Hamming ``distance`` for a match."""

    words: int = 5
    distance: int = 3

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 <= self.distance < BITS:
            raise ValueError(
                f"a shingle needs a word, and the distance must be under {BITS}"
            )

    def are_near(self, left: Column, right: Column) -> Column:
        return bit_count(left.bitwiseXOR(right)) <= self.distance

    def overlap(self) -> TokenOverlapBounds:
        """Return overlap bounds on short fingerprint segments; each differing bit affects one."""
        segments_sql = _segments_sql("content", min(2 * (self.distance + 1), BITS))
        return TokenOverlapBounds(
            expr(segments_sql), lit(self.distance), lit(self.distance)
        )


def simhash_components(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's min id).

    Words are split on ASCII whitespace, and A-Z is lowercased. A fingerprint bit is set if it is
    set in more than half of the shingles' XXH64 hashes, including duplicates; a tie leaves it
    unset. A text shorter than the shingle size forms a single shingle. Null or blank text has
    fingerprint 0 and is matched like any other. Texts are never truncated.

    Rows that share an id are evaluated separately by their own text, and duplicate rows are all
    returned. Rows with a null id are matched as usual, and a component containing only such rows
    has a null id. Other columns are ignored, and empty input returns no rows.
    """
    joined = docs.select("doc_id", *doc_key()).join(
        _assign_components(docs, config), DOC_KEY_COLUMNS
    )
    return joined.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_simhash_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the lowest-id document of each ``simhash_components`` component, unchanged.

    If several texts share that id, the one with the lowest hash is kept. Rows with the same id and
    text are treated as one document and are kept or dropped together.
    """
    representatives = _assign_components(docs, config).filter(
        "first.doc = doc AND first.variant = variant"
    )
    return (
        wrap_rows(docs, *doc_key())
        .join(representatives, DOC_KEY_COLUMNS, "semi")
        .select("row.*")
    )


def group_near_duplicates(
    nodes: DataFrame, config: SimHashConfig, checkpoint: Materializer
) -> DataFrame:
    """Return ``node`` and ``group`` for distinct fingerprints; isolated nodes may be omitted.

    ``nodes`` has the fingerprint as ``node``, and a ``rank`` that is low for likely originals.
    """
    segment_expr = f"inline({_segments_sql('node', config.distance // 2 + 1)}) AS (low, high, bits)"
    segments = nodes.selectExpr("node", "rank", segment_expr)
    shared_variants = checkpoint(_shared_variants(segments))
    exact_buckets = segments.select(
        "node", "rank", xxhash64("bits", "low").alias("bucket")
    )
    variant_buckets = _cross_side_buckets(
        segments.join(shared_variants, ["low", "bits"]), config.distance
    )
    members = checkpoint(exact_buckets.unionByName(variant_buckets))

    def get_contents(candidates: DataFrame) -> DataFrame:
        return candidates.selectExpr("node", "node AS sketch", "node AS content")

    are_near = config.are_near
    return find_connected_components(
        members, get_contents, are_near, are_near, checkpoint, config.overlap()
    )


def _shared_variants(segments: DataFrame) -> DataFrame:
    """Find variants shared by two segments; return each segment's ``side``, ``low`` and ``bits``.

    The two segments differ in only one byte, so each segment is shuffled once per byte rather than
    once per bit. Its variants are then generated and matched within the partition, among at most
    256 segments that are identical outside that byte.
    """
    return (
        segments.selectExpr(
            "low", "high", "bits", "explode(sequence(low, high - 1, 8)) AS start"
        )
        .groupBy("low", "high", "start", expr("bits & ~(255L << start) AS outside"))
        .agg(collect_set("bits").alias("alike"))
        .filter("size(alike) > 1")
        .withColumn("bits", explode("alike"))
        .withColumn(
            "wildcard", expr("explode(sequence(start, least(start + 8, high) - 1))")
        )
        .withColumn("variant", expr("bits & ~(1L << wildcard)"))
        .groupBy("low", "high", "start", "outside", "wildcard", "variant")
        .count()
        .filter("count > 1")
        .selectExpr(
            "wildcard",
            "variant",
            "low",
            "posexplode(array(variant, variant | (1L << wildcard))) AS (side, bits)",
        )
    )


def _cross_side_buckets(variant_matches: DataFrame, distance: int) -> DataFrame:
    """Build candidate buckets for fingerprints that may match the other ``side`` of a variant.

    Such a pair already differs in the wildcard bit, so if the remaining bits are split round-robin
    into ``distance`` bands, at least one band must match exactly. Only band values present on both
    sides become buckets; otherwise, all fingerprints with a common segment would be compared again
    under each of its variants.
    """
    n_bands = max(distance, 1)
    masks = (
        " | ".join(f"(1L << {bit})" for bit in range(n, BITS, n_bands))
        for n in range(n_bands)
    )
    buckets = (
        f"xxhash64(wildcard, variant, {n}, rest & ({mask}))"
        for n, mask in enumerate(masks)
    )
    members = variant_matches.withColumn(
        "rest", expr("node & ~(1L << wildcard)")
    ).selectExpr(
        "node", "rank", "side", f"explode(array({', '.join(buckets)})) AS bucket"
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(side) != max(side) AS met"))
        .filter("met")
    )
    return members.join(shared_buckets, "bucket", "semi").drop("side")


def _segments_sql(fingerprint: str, n_segments: int) -> str:
    """Build SQL that splits a fingerprint into an array of (start, exclusive end, bits) structs."""

    def build_segment_sql(low: int, high: int) -> str:
        mask = f"shiftrightunsigned(-1L, {BITS - high + low}) << {low}"
        return f"struct({low}, {high}, {fingerprint} & ({mask}))"

    bounds = pairwise(BITS * n // n_segments for n in range(n_segments + 1))
    return f"array({', '.join(starmap(build_segment_sql, bounds))})"


def _compute_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return the id and ``fingerprint`` for each document key.

    Duplicate rows do not affect the per-bit majority vote.
    """
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(r"\S++"), 0).alias("words")
    n_shingles = greatest(array_size("words") - config.words + 1, lit(1))
    word_cols = [f"word{n}" for n in range(config.words)]
    shifted = (F.slice("words", n + 1, n_shingles) for n in range(config.words))
    shingle_hash = when(isnull(word_cols[0]), 0).otherwise(
        xxhash64(concat_ws(" ", *word_cols))
    )
    bits = (
        f"if(2 * sum((hash >> {n}) & 1) > count(*), 1L << {n}, 0L)" for n in range(BITS)
    )
    return (
        docs.select(*doc_key(), col("doc_id").cast("long"), words)
        .select(
            *DOC_KEY_COLUMNS,
            "doc_id",
            inline_outer(arrays_zip(*shifted)).alias(*word_cols),
        )
        .select(*DOC_KEY_COLUMNS, "doc_id", shingle_hash.alias("hash"))
        .groupBy(*DOC_KEY_COLUMNS, "doc_id")
        .agg(expr(" | ".join(bits)).alias("fingerprint"))
    )


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each document key's ``fingerprint`` and component representative (``first``)."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY_COLUMNS, "doc_id")
    with workspace(docs.sparkSession) as checkpoint:
        fingerprints = checkpoint(
            _compute_fingerprints(docs, config)
        ).withColumnRenamed("fingerprint", "node")
        distinct = fingerprints.groupBy("node").agg(-count("*"), F.min(sort_key))
        nodes = checkpoint(distinct.toDF("node", "rank", "own"))
        groups = group_near_duplicates(nodes, config, checkpoint)
        representatives = checkpoint(
            groups.join(nodes, "node").groupBy("group").agg(F.min("own").alias("first"))
        )
        components = nodes.join(groups.join(representatives, "group"), "node", "left")
        components = checkpoint(
            components.select("node", coalesce("first", "own").alias("first"))
        )
        assigned = salted_join(fingerprints, components, "node", spread_by="doc")
        return materialize(
            assigned.selectExpr(*DOC_KEY_COLUMNS, "node AS fingerprint", "first")
        )
