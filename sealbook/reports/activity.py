"""Activity reports: daily time series and the latest attestation rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr

from sealbook import model
from sealbook.functions.measures import percentage
from sealbook.functions.times import days_before, utc_date
from sealbook.sources.ledger import LedgerSource, open_ledger


def daily_activity(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Creations, issues, tokenizations and closes per day over the whole ledger."""
    instructions = open_ledger(spark, source).stacked("timestamp", "instruction_type")
    counts = _counts_like(
        credentials_created=model.CREATE_CREDENTIAL,
        schemas_created=model.CREATE_SCHEMA,
        regular_attestations=model.ISSUE_PLAIN,
        tokenized_attestations=model.ISSUE_TOKEN,
        schemas_tokenized=model.TOKENIZE_SCHEMA,
        closures="close%",
    )
    by_date = instructions.groupBy(utc_date().alias("date"))
    return by_date.agg(*counts, count("*").alias("total_activity")).orderBy(
        desc("date")
    )


def recent_activity(
    spark: SparkSession,
    source: LedgerSource,
    as_of: datetime | None = None,
    days: int = 30,
    top: int = 10,
) -> DataFrame:
    """Issues and closes on the latest active days of the last month.

    The lookback window starts ``days`` times 24 hours before ``as_of``, which defaults to the
    latest attestation timestamp.
    """
    attestations = open_ledger(spark, source).attestations
    cutoff = days_before(as_of, attestations, days)
    counts = _counts_like(
        regular_attestations=model.ISSUE_PLAIN,
        tokenized_attestations=model.ISSUE_TOKEN,
        closed_attestations="close%",
    )
    return (
        attestations.filter(col("timestamp") >= cutoff)
        .groupBy(utc_date().alias("date"))
        .agg(*counts, count("*").alias("total_attestation_instructions"))
        .orderBy(desc("date"))
        .limit(top)
    )


def closure_patterns(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Closes per day, plain against tokenized."""
    counts = _counts_like(
        regular_closed=model.CLOSE_PLAIN, tokenized_closed=model.CLOSE_TOKEN
    )
    return (
        open_ledger(spark, source)
        .closes.groupBy(utc_date().alias("closure_date"))
        .agg(count("*").alias("attestations_closed"), *counts)
        .withColumn(
            "tokenized_closure_rate",
            percentage("tokenized_closed", "attestations_closed"),
        )
        .orderBy(desc("closure_date"))
    )


def latest_attestations(
    spark: SparkSession, source: LedgerSource, top: int = 10
) -> DataFrame:
    """The latest rows of the attestations table, including closes, with full claim data."""
    columns = (
        "timestamp",
        "credential_pda",
        "schema_pda",
        "authority",
        "claim_data",
        "expiry",
    )
    attestations = open_ledger(spark, source).attestations.select("slot", *columns)
    return attestations.orderBy(desc("slot"), *columns).limit(top)


def _counts_like(**patterns: str) -> list[Column]:
    """Build one named count per LIKE pattern, counting rows whose instruction type matches."""
    return [
        expr(f"count_if(instruction_type LIKE '{p}') AS {n}")
        for n, p in patterns.items()
    ]
