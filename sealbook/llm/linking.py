"""Connected components from candidate buckets, without all-pairs comparison within a bucket.

Pairs already in the same group add nothing and are skipped. Each bucket's members are first
compared with one *pivot*, which merges a group of near duplicates in linear time and leaves only
cross-group pairs. A bucket that still has too many pairs, such as one of texts sharing a template,
is split by its members' rarest tokens. The remaining pairs pass a cheap prefilter inside a join
before their contents are compared. The result is identical to comparing every pair in every bucket.

Only DataFrame functions are used. Join inputs are materialized so that adaptive query execution can
split hot keys; keys that have few rows but are expensive to process are salted or tiled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from sealbook.llm.corpus import Materializer
from sealbook.operators.joins import salted_join, apply_bloom_filter

PairPredicate = Callable[[Column, Column], Column]

_PAIRS_PER_MEMBER_THRESHOLD = 32
_MEMBERS_PER_TILE = 512


@dataclass(frozen=True)
class TokenOverlapBounds:
    """Token overlap bounds used to split skewed buckets by prefix filtering.

    ``tokens`` holds the distinct tokens of a ``content``, and ``lacking`` is the most that a match
    can be missing. ``lacking_in_longer`` need only hold for a match that is at least as long. Given
    a token count and the number missing from a match, ``reach`` returns that match's maximum token
    count. If every matching pair is guaranteed to share a bucket, set ``pooled`` to combine the
    skewed buckets and split them as one.
    """

    tokens: Column
    lacking: Column
    lacking_in_longer: Column
    reach: Callable[[Column, Column], Column] | None = None
    pooled: bool = False


def find_connected_components(
    members: DataFrame,
    load_contents: Callable[[DataFrame], DataFrame],
    may_link: PairPredicate,
    is_match: PairPredicate,
    keep: Materializer,
    overlap: TokenOverlapBounds | None = None,
) -> DataFrame:
    """Return ``node`` and ``group`` for every node that shares a bucket with another.

    Each group is labelled with one of its nodes. ``members`` has ``bucket``, ``node`` and ``rank``;
    the lowest rank is preferred as the pivot. ``load_contents`` returns ``node``, ``sketch`` and
    ``content`` for a DataFrame of nodes. ``is_match`` compares two contents, and the prefilter
    ``may_link`` must hold for the sketches of every matching pair. Skewed buckets can be split only
    if ``overlap`` is given.
    """
    pivot_pairs = _with_pivots(members.withColumn("group", col("node")), keep)
    nodes = pivot_pairs.select(explode(array("node", "other")).alias("node")).distinct()
    contents = keep(load_contents(nodes).select("node", "sketch", "content"))
    groups = contents.select("node", col("node").alias("group"))

    def merge_matches(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter("group != other_group").select(
            "node", "group", "other", "other_group"
        )
        pairs = keep(pairs.distinct())
        others = apply_bloom_filter(
            contents.toDF("other", "other_sketch", "other_content"), pairs, "other"
        )
        joined = salted_join(pairs, others, "other", spread_by="node")
        joined = joined.join(apply_bloom_filter(contents, pairs, "node"), "node")
        prefilter = may_link(col("sketch"), col("other_sketch"))
        matches = joined.filter(
            prefilter & is_match(col("content"), col("other_content"))
        )
        return merge_groups(groups, keep(matches.select("group", "other_group")), keep)

    prev_num_pairs = inf
    while True:
        groups = merge_matches(groups, pivot_pairs)
        remaining = keep(
            pivot_pairs.select("bucket", "node", "rank").join(groups, "node")
        )
        buckets = keep(_find_multi_group_buckets(remaining))
        num_members, num_pairs = buckets.agg(F.sum("size"), F.sum("open_pairs")).first()
        if not num_members:
            return groups
        # Until a bucket is split, every pair of its members passes the length filter.
        default_bounds = dict.fromkeys(("length", "reach", "farthest"), lit(0))
        remaining = remaining.join(buckets, "bucket").withColumns(default_bounds)
        is_skewed = num_pairs > _PAIRS_PER_MEMBER_THRESHOLD * num_members
        if not is_skewed or num_pairs > prev_num_pairs / 2:
            if is_skewed and overlap:
                remaining = keep(
                    _split_skewed_buckets(remaining, contents, overlap, keep)
                )
                remaining = remaining.join(
                    _find_buckets_to_search(remaining, keep), "bucket"
                )
            remaining = keep(remaining.join(contents.select("node", "sketch"), "node"))
            return merge_matches(groups, _pairs_across_groups(remaining, may_link))
        pivot_pairs = _with_pivots(remaining, keep)
        prev_num_pairs = num_pairs


def _with_pivots(members: DataFrame, keep: Materializer) -> DataFrame:
    """Pair each non-pivot member with its bucket's pivot, returned as ``other``."""
    # Order by a single number, because a struct would force a sort-based aggregation.
    order = col("rank") + F.hash("node") / 2**33
    pivot_aggs = min_by("node", order).alias("other"), min_by("group", order).alias(
        "other_group"
    )
    pivots = members.groupBy("bucket").agg(*pivot_aggs, count("*").alias("size"))
    pivots = keep(pivots.filter("size > 1").drop("size"))
    members = members.select("bucket", "node", "rank", "group")
    return keep(members.join(pivots, "bucket").filter("node != other"))


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return multi-group buckets with their largest group and number of cross-group pairs."""
    return (
        members.groupBy("bucket", "group")
        .agg(count("*").cast("double").alias("n"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(n, group)).group AS largest"),
            expr("sum(n) AS size"),
            expr("(sum(n) * sum(n) - sum(n * n)) / 2 AS open_pairs"),
            expr("count(*) > 1 AS divided"),
        )
        .filter("divided")
    )


def _find_buckets_to_search(members: DataFrame, keep: Materializer) -> DataFrame:
    """Return multi-group buckets with ``farthest``, the max ``reach`` outside the largest group."""
    probes = members.join(keep(_find_multi_group_buckets(members)), "bucket").filter(
        "group != largest"
    )
    return keep(
        probes.groupBy("bucket", "largest", "size").agg(
            F.max("reach").alias("farthest")
        )
    )


def _split_skewed_buckets(
    members: DataFrame,
    contents: DataFrame,
    overlap: TokenOverlapBounds,
    keep: Materializer,
) -> DataFrame:
    """Return the members with each skewed bucket split into one sub-bucket per rare token.

    Uses prefix filtering (Xiao et al., 2008): under a global token order, the first token that two
    matching nodes share is preceded by at most as many tokens as the other node can be missing.
    Rare tokens sort first, so shared boilerplate sorts last. The later that token appears, the
    shorter the match must be, which gives the member's maximum match length, ``reach``.
    """
    is_skewed = col("open_pairs") > _PAIRS_PER_MEMBER_THRESHOLD * col("size")
    skewed = members.filter(is_skewed).select("bucket", "node", "group")
    if overlap.pooled:
        skewed = keep(skewed.withColumn("bucket", lit(0)).distinct())
    length = (
        (size(overlap.tokens) if overlap.reach else lit(0)).cast("long").alias("length")
    )
    max_match_length = (
        overlap.reach(col("length"), col("rarer")) if overlap.reach else lit(0)
    )
    bounds = (
        length,
        overlap.lacking.alias("lacking"),
        overlap.lacking_in_longer.alias("in_longer"),
    )
    skewed_contents = contents.join(skewed.select("node").distinct(), "node")
    tokens = keep(
        skewed_contents.select("node", *bounds, explode(overlap.tokens).alias("token"))
    )
    token_rank = (
        row_number().over(Window.partitionBy("node").orderBy("count", "token")) - 1
    )
    prefix_tokens = (
        tokens.join(keep(tokens.groupBy("token").count()), "token")
        .withColumn("rarer", token_rank)
        .filter("count > 1 AND rarer <= lacking")
        .withColumn("reach", max_match_length)
    )
    rebucketed = keep(
        skewed.join(prefix_tokens, "node").withColumn(
            "bucket", xxhash64("bucket", "token")
        )
    )
    # The shorter node of a matching pair must satisfy the tighter bound.
    candidate_buckets = rebucketed.filter("rarer <= in_longer").groupBy("bucket")
    candidate_buckets = keep(candidate_buckets.agg(F.min("length").alias("shortest")))
    columns = [*skewed.columns, "length", "reach"]
    split = (
        rebucketed.join(candidate_buckets, "bucket")
        .filter("shortest <= reach")
        .select(*columns)
    )
    unsplit = members.filter(~is_skewed)
    if overlap.pooled:
        # Two pooled nodes are compared in the pool, so make them fail the length filter elsewhere.
        unsplit = unsplit.join(
            skewed.selectExpr("node", "true AS in_pool"), "node", "left"
        )
        in_pool = isnotnull("in_pool").cast("int")
        unsplit = unsplit.withColumns({"length": in_pool, "reach": 1 - in_pool})
    return unsplit.select(*columns).union(split)


def _pairs_across_groups(members: DataFrame, may_link: PairPredicate) -> DataFrame:
    """Generate the cross-group candidate pairs within each bucket.

    Every such pair has a member outside the bucket's largest group, so only those act as probes.
    """
    num_tiles = ceil(col("size") / _MEMBERS_PER_TILE)
    all_tiles = explode(sequence(lit(0), num_tiles - 1)).alias("tile")
    columns = "group", "length", "reach", "sketch"
    probes = members.filter("group != largest")
    probes = probes.select("bucket", all_tiles, "node", *columns, "largest")
    node_tile = pmod(xxhash64("node"), num_tiles)
    others = members.filter("length <= farthest").select(
        "bucket", node_tile, "node", *columns
    )
    others = others.toDF(
        "bucket", "tile", "other", *(f"other_{name}" for name in columns)
    )
    length_filter = expr("other_length <= reach AND length <= other_reach")
    canonical_order = expr("other_group = largest OR group < other_group")
    prefilter = may_link(col("sketch"), col("other_sketch"))
    return probes.join(others, ["bucket", "tile"]).filter(
        length_filter & canonical_order & prefilter
    )


def merge_groups(groups: DataFrame, edges: DataFrame, keep: Materializer) -> DataFrame:
    """Merge the groups connected by the two columns of ``edges``; return ``node`` and ``group``.

    Uses graph contraction: each group takes the label with the smallest hash among itself and its
    neighbours, and self-loops are dropped. Hash order is random, so even a chain shrinks by a
    constant factor per iteration. The final labels are then propagated from the last iteration back
    to the first, so each iteration processes only the active groups and nodes are relabelled once.
    """
    edges, mappings = edges.toDF("a", "b"), [groups]
    while not edges.isEmpty():
        endpoints = (f"struct(xxhash64({end}) AS hash, {end} AS name)" for end in "ab")
        min_endpoint = f"least({', '.join(endpoints)})"
        candidates = edges.selectExpr(
            "explode(array(a, b)) AS group", f"{min_endpoint} AS best"
        )
        new_labels = keep(
            candidates.groupBy("group").agg(expr("min(best).name AS name"))
        )
        mappings.append(new_labels.toDF("node", "group"))
        for _ in ("a", "b"):
            edges = edges.join(new_labels.toDF("a", "name"), "a").selectExpr(
                "b AS a", "name AS b"
            )
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = keep(edges.distinct())
    final_labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(final_labels.toDF("group", "name"), "group", "left")
        final_labels = keep(joined.selectExpr("node", "coalesce(name, group) AS group"))
    return final_labels
