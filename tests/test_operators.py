"""Tests for generic operators: correct results and balanced partitions under key skew."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    last,
    median,
    rank,
    spark_partition_id,
    struct,
)

from sealbook.model import LONG, TEXT, TEXT_ARRAY, struct_of
from sealbook.operators.distinct import (
    find_hot_slots,
    deduplicate_by_range,
    distinct_rows,
)
from sealbook.operators.graphs import connected_components, find_roots, page_rank
from sealbook.operators.joins import find_hot_keys, salted_join, apply_bloom_filter
from sealbook.operators.pruning import prune_to_batch_slots
from sealbook.operators.ranking import median_seconds, rank_descending
from sealbook.operators.sequences import as_of_join, add_previous_values
from sealbook.session import local_frame
from tests.support.compare import assert_same_rows, group_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 120,000 rows, half of them with key 0."""
    return spark.range(120_000).selectExpr(
        "id * 7 AS slot", "if(id % 2 = 0, 0, id % 1001) AS key"
    )


@pytest.fixture
def fixed_partitions(configure, no_broadcast):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)


def compute_largest_share(df, count_column):
    sizes = df.groupBy(spark_partition_id()).agg(count(count_column)).collect()
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


def test_distinct_rows_respects_value_boundaries(spark):
    rows = [("a,1", "b", []), ("a", "1,b", []), ("", None, []), (None, "", [])]
    rows += [
        ("", "", ["a,b"]),
        ("", "", ["a", "b"]),
        ("", "", [""]),
        ("", "", []),
        ("", "", None),
    ]
    df = local_frame(spark, rows * 3, struct_of(x=TEXT, y=TEXT, z=TEXT_ARRAY))
    assert distinct_rows(df, "x").count() == len(rows)


@pytest.mark.parametrize("span", [1, 50, 10**9])
def test_add_previous_values_matches_per_key_window(spark, span):
    df = spark.range(3_000).selectExpr(
        "id",
        "id % 7 AS key",
        "hash(id) % 400 AS slot",
        "if(id % 41 = 0, id, NULL) AS rare",
    )
    key_window = Window.partitionBy("key").orderBy("slot", "id")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    values = {"last_rare": col("rare"), "last_id": col("id")}
    expected_df = df.withColumns(
        {n: last(v, True).over(preceding) for n, v in values.items()}
    )
    assert_same_rows(
        add_previous_values(df, ["key"], struct("slot", "id"), values, span=span),
        expected_df,
    )


def test_add_previous_values_spreads_hot_key_across_partitions(
    skewed, fixed_partitions
):
    result_df = add_previous_values(
        skewed, ["key"], col("slot"), {"before": col("slot")}
    )
    assert compute_largest_share(result_df, "before") < 0.15


def test_add_previous_values_spreads_one_hour_burst_across_partitions(
    spark, fixed_partitions
):
    burst_df = spark.range(50_000).selectExpr("id", "0 AS key", "id % 9000 AS slot")
    result_df = add_previous_values(
        burst_df, ["key"], struct("slot", "id"), {"before": col("id")}
    )
    assert compute_largest_share(result_df, "before") < 0.2


def test_duplicate_counts_match_with_and_without_hot_slots(skewed):
    df = skewed.selectExpr("key AS slot", "slot % 3 AS value")
    assert (find_hot_slots(df, 60_060), find_hot_slots(df, 60_059)) == ([], [0])
    expected_df = df.groupBy("slot", "value").count().toDF("slot", "value", "copies")
    for hot_slots in ([], [0]):
        assert_same_rows(deduplicate_by_range(df, ["slot"], hot_slots), expected_df)


def test_find_hot_keys_keeps_most_frequent_key_when_capped(spark):
    df = spark.range(130_000).selectExpr("least(id div 40000, 2) AS key")
    assert find_hot_keys(df, "key", most=1).first().key == 2


def test_median_is_exact_across_hour_buckets(spark):
    df = spark.range(46).selectExpr(
        "int(sqrt(id)) AS key", "abs(hash(id div 2)) % 20000 AS wait"
    )
    expected_df = df.groupBy("key").agg(median("wait").alias("median"))
    assert_same_rows(median_seconds(df, "key", "wait"), expected_df)


def test_as_of_join_matches_versions_at_or_before_slot(spark):
    events = [("a", 4), ("a", 5), ("a", 99_999), ("b", 5)]
    events = local_frame(spark, events, struct_of(key=TEXT, slot=LONG))
    versions = [("a", 5, "first"), ("a", 100_000, "second")]
    versions = local_frame(spark, versions, struct_of(key=TEXT, slot=LONG, value=TEXT))
    joined_df = as_of_join(events, versions, "key", "value")
    actual = {(key, slot): value for key, slot, value in joined_df.collect()}
    assert actual == {
        ("a", 4): None,
        ("a", 5): "first",
        ("a", 99_999): "first",
        ("b", 5): None,
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    spark, skewed, fixed_partitions, how
):
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    salted_df = salted_join(skewed, lookup_df, "key", spread_by="slot", how=how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and unsalted_df.exceptAll(salted_df).isEmpty()
    )
    assert (
        compute_largest_share(salted_df, "value")
        < 0.3
        < compute_largest_share(unsalted_df, "value")
    )


def test_rank_descending_matches_global_window_rank(spark, no_broadcast):
    df = spark.range(5_000).selectExpr(
        "id", "if(id % 3 = 0, 0D, exp(id % 700 / 90)) AS score"
    )
    expected_df = df.withColumn("place", rank().over(Window.orderBy(desc("score"))))
    assert_same_rows(rank_descending(df, "score", "id", "place"), expected_df)


def test_pruning_skips_slots_between_late_and_recent_rows(spark):
    stored_df = spark.range(0, 100_000_000, 10_000).toDF("slot")
    batch_df = stored_df.filter("slot = 10000 OR slot >= 99980000")
    assert_same_rows(prune_to_batch_slots(batch_df, stored_df), batch_df)
    assert (
        prune_to_batch_slots(stored_df.filter("slot < 50000000"), stored_df).count()
        == 5_000
    )
    assert prune_to_batch_slots(stored_df, stored_df).count() == stored_df.count()
    multi_day_df = stored_df.filter("slot NOT BETWEEN 40000000 AND 50000000")
    assert prune_to_batch_slots(multi_day_df, stored_df).count() == multi_day_df.count()
    sparse_df = spark.range(20_000).selectExpr("id * 1000000 AS slot")
    assert (
        prune_to_batch_slots(sparse_df.filter("slot > 0"), sparse_df).count() == 19_999
    )
    assert prune_to_batch_slots(stored_df.limit(0), stored_df).isEmpty()


def test_connected_components_span_arrow_batches(spark, configure, no_broadcast):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", 300)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    nodes = Random(1).sample([f"n{n}" for n in range(400)], 400)
    chain_a = nodes[:250]
    chain_b = nodes[250:300]
    star = nodes[300:]
    edges = [
        *zip(chain_a, chain_a[1:]),
        *zip(chain_b[1:], chain_b),
        *((star[0], leaf) for leaf in star),
    ]
    components_df = connected_components(
        local_frame(spark, edges * 2, struct_of(src=TEXT, dst=TEXT))
    )
    members = (
        sorted(r["node"] for r in rows)
        for _, rows in group_rows(collect_rows(components_df), "component")
    )
    assert sorted(members) == sorted(map(sorted, (chain_a, chain_b, star)))


def test_find_roots_handles_deep_chains_missing_parents_and_cycles(spark):
    chain = [("c0", None), *((f"c{n + 1}", f"c{n}") for n in range(70))]
    cycles = [("self", "self"), ("p", "q"), ("q", "p"), ("tail", "q")]
    other_edges = [("x", "unlisted"), ("y", "x"), *cycles]
    roots_df = find_roots(
        local_frame(spark, chain + other_edges, struct_of(node=TEXT, parent=TEXT))
    )
    expected = {f"c{n}": ("c0", n) for n in range(71)}
    expected |= {"x": ("unlisted", 1), "y": ("unlisted", 2)}
    expected |= dict.fromkeys(["self", "p", "q", "tail"], (None, None))
    assert {node: (root, depth) for node, root, depth in roots_df.collect()} == expected


@pytest.mark.parametrize(("iterations", "score_of_a"), [(1, 0.375), (2, 0.40625)])
def test_page_rank_matches_hand_computed_scores_for_single_edge(
    spark, no_broadcast, iterations, score_of_a
):
    edges_df = local_frame(spark, [("a", "b")] * 2, struct_of(src=TEXT, dst=TEXT))
    scores = dict(
        page_rank(edges_df, iterations, damping=0.5).select("node", "score").collect()
    )
    assert scores == pytest.approx({"a": score_of_a, "b": 1 - score_of_a})


def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, no_broadcast
):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    for num_words, max_matches in ((1 << 20, 1_010), (64, 8_000), (1, 20_000)):
        matched_ids = [
            row.id for row in apply_bloom_filter(df, keys_df, "id", num_words).collect()
        ]
        assert set(range(0, 20_000, 20)) <= set(matched_ids)
        assert len(set(matched_ids)) == len(matched_ids) <= max_matches
