"""Test pivot-based linking and graph contraction against an all-pairs comparison per bucket."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, lit, size
from pyspark.sql.types import ArrayType

from sealbook.llm.corpus import workspace
from sealbook.llm.linking import (
    TokenOverlapBounds,
    find_connected_components,
    merge_groups,
)
from sealbook.model import LONG, struct_of
from sealbook.session import local_frame
from tests.llm.corpora import reference_components
from tests.support.compare import group_rows, collect_rows


def run_grouping(spark, members, reach):
    """Link nodes at most ``reach`` apart; return the components and peak materialized row count."""
    row_counts = []
    with workspace(spark) as materialize:

        def materialize_and_count(df):
            row_counts.append((df := materialize(df)).count())
            return df

        components_df = find_connected_components(
            local_frame(
                spark, members, struct_of(bucket=LONG, node=LONG, rank=LONG)
            ).coalesce(2),
            lambda nodes_df: nodes_df.selectExpr(
                "node", "node AS sketch", "node AS content"
            ),
            lambda left, right: F.abs(left - right) <= 2 * reach,
            lambda left, right: F.abs(left - right) <= reach,
            materialize_and_count,
        )
        groups = group_rows(collect_rows(components_df), "group")
    return {frozenset(row["node"] for row in rows) for _, rows in groups}, max(
        row_counts
    )


def test_connects_chains_not_linked_to_any_pivot(spark):
    rng = Random(1)
    nodes = rng.sample(range(3_000), 700)
    members = [(node // 2_700, node, rng.randrange(3)) for node in nodes]
    expected = reference_components(
        nodes, lambda a, b: abs(a - b) <= 6 and a // 2_700 == b // 2_700
    )
    assert run_grouping(spark, members, reach=6)[0] == set(
        map(frozenset, expected.values())
    )


def test_large_component_with_outlier_pivot_takes_linear_work(spark):
    members = [(0, -(10**6), 0), *((0, node, 1) for node in range(5_000))]
    groups, max_rows = run_grouping(spark, members, reach=5_000)
    assert sorted(map(len, groups)) == [1, 5_000]
    assert max_rows <= len(members)


def test_splits_large_bucket_with_shared_template_without_losing_edges(spark):
    # Each set has 20 common tokens plus 6 more. It matches sets missing at most 5 of its tokens.
    extra_tokens = {
        node: Random(node).sample(range(20, 50_000), 6) for node in range(1_500)
    }
    rows = [(node, [*range(20), *tokens]) for node, tokens in extra_tokens.items()]
    token_sets_df = local_frame(
        spark, rows, struct_of(node=LONG, content=ArrayType(LONG))
    )
    row_counts = []
    with workspace(spark) as materialize:

        def materialize_and_count(df):
            row_counts.append((df := materialize(df)).count())
            return df

        components_df = find_connected_components(
            token_sets_df.coalesce(2).selectExpr("0L AS bucket", "node", "0 AS rank"),
            lambda nodes_df: nodes_df.join(token_sets_df, "node").withColumn(
                "sketch", lit(0)
            ),
            lambda left, right: left == right,
            lambda left, right: size(array_except(left, right)) <= 5,
            materialize_and_count,
            TokenOverlapBounds(col("content"), lit(5), lit(5)),
        )
        groups = group_rows(collect_rows(components_df), "group")
    expected = reference_components(
        extra_tokens, lambda a, b: not set(extra_tokens[a]).isdisjoint(extra_tokens[b])
    )
    assert {frozenset(row["node"] for row in rows) for _, rows in groups} == set(
        map(frozenset, expected.values())
    )
    assert max(row_counts) <= 26 * len(extra_tokens)


def test_relabels_nodes_with_one_join_regardless_of_chain_length(spark):
    groups_df = spark.range(5_000).selectExpr("id AS node", "id AS group")
    edges_df = spark.range(60).selectExpr("id", "id + 1")
    join_counts = []
    with workspace(spark) as materialize:

        def materialize_and_count_joins(df):
            if (materialized_df := materialize(df)).count() == 5_000:
                join_counts.append(
                    df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
                )
            return materialized_df

        merged = group_rows(
            collect_rows(
                merge_groups(groups_df, edges_df, materialize_and_count_joins)
            ),
            "group",
        )
    components = sorted(sorted(row["node"] for row in rows) for _, rows in merged)
    assert components == [list(range(61)), *([node] for node in range(61, 5_000))]
    assert sum(join_counts) == 1
