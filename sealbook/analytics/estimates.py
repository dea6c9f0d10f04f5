"""Approximate statistics that use bounded-size sketches to avoid shuffling every value.

Rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, percentile_approx

from sealbook.functions.claims import claim_size
from sealbook.sources.ledger import LedgerSource, open_ledger

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def approx_claim_size_quantiles(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the exact maximum claim size per schema."""
    quantiles = percentile_approx(claim_size(), [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY)
    return (
        open_ledger(spark, source)
        .issues.groupBy("schema_pda")
        .agg(
            count("*").alias("issues"),
            quantiles.alias("sizes"),
            F.max(claim_size()).alias("max_claim_size"),
        )
        .selectExpr(
            "schema_pda",
            "issues",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
            "max_claim_size",
        )
    )


def frequent_recipients(
    spark: SparkSession, source: LedgerSource, one_in: int = 200
) -> DataFrame:
    """Return the wallets that received at least ``1 / one_in`` of all attestation tokens.

    The first pass uses a frequent-items sketch to find at most ``2 * one_in`` candidates, with no
    false negatives. The second counts each candidate exactly and all other wallets as one group.
    """
    tokens = (
        open_ledger(spark, source)
        .token_issues.filter("recipient != ''")
        .select("recipient")
    )
    frequent_items = tokens.freqItems(["recipient"], support=1 / (2 * one_in))
    candidates = broadcast(
        frequent_items.selectExpr("explode(recipient_freqItems) AS candidate")
    )
    counts = (
        tokens.join(candidates, col("recipient") == col("candidate"), "left")
        .groupBy(col("candidate").alias("recipient"))
        .agg(count("*").alias("approx_tokens"))
    )
    with_total = counts.withColumn(
        "total_tokens", F.sum("approx_tokens").over(Window.partitionBy())
    )
    return with_total.filter(
        f"recipient IS NOT NULL AND approx_tokens * {one_in} >= total_tokens"
    )
