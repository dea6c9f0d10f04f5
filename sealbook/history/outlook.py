"""Upcoming expiries, signer exposure and survival analysis for attestations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    product,
)

from sealbook.functions.measures import count_addresses, count_tokenized
from sealbook.functions.times import DAY, as_of_seconds, utc_date
from sealbook.history.holdings import get_open_attestations
from sealbook.model import CREDENTIALS
from sealbook.operators.joins import salted_join
from sealbook.sources.ledger import LedgerSource, open_ledger


def upcoming_expiries(
    spark: SparkSession,
    source: LedgerSource,
    as_of: datetime | None = None,
    days: int = 30,
) -> DataFrame:
    """Count open attestations that are about to expire, by expiry date and schema.

    Covers ``days`` * 24 hours after ``as_of``, which defaults to the latest attestation row's time.
    """
    ledger = open_ledger(spark, source)
    return (
        get_open_attestations(
            ledger, "schema_pda", "authority", "expiry", "is_tokenized"
        )
        .withColumn("now", as_of_seconds(as_of, ledger.attestations))
        .filter(f"expiry > greatest(now, 0) AND expiry <= now + {days * DAY}")
        .groupBy(
            utc_date("timestamp_seconds(expiry)").alias("expiry_date"), "schema_pda"
        )
        .agg(
            count("*").alias("expiring"),
            count_tokenized().alias("tokenized"),
            count_addresses("authority").alias("issuers"),
        )
    )


def signer_exposure(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """For each signing key, count the credentials that list it and the open attestations it signed.

    ``unlisted_attestations`` counts the open attestations whose credential no longer lists the
    key, or never did. These are the ones to review after a key is revoked.
    """
    ledger = open_ledger(spark, source)
    current_signers = (
        ledger.credentials.filter("credential_pda != ''")
        .groupBy("credential_pda")
        .agg(F.max(CREDENTIALS.order(through="signers")).alias("last"))
        .selectExpr("credential_pda", "explode(array_distinct(last.signers)) AS signer")
        .withColumn("is_listed", lit(True))
    )
    signed_counts = (
        get_open_attestations(ledger, "credential_pda", "authority")
        .groupBy("credential_pda", col("authority").alias("signer"))
        .agg(count("*").alias("signed"))
    )
    return (
        current_signers.join(signed_counts, ["credential_pda", "signer"], "full")
        .fillna({"is_listed": False, "signed": 0})
        .filter("signer != ''")
        .groupBy("signer")
        .agg(
            count_if("is_listed").alias("credentials"),
            F.sum("signed").alias("open_attestations"),
            expr("sum(if(is_listed, 0, signed)) AS unlisted_attestations"),
        )
    )


def attestation_survival(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Compute Kaplan-Meier survival curves by age in days for plain and tokenized attestations.

    A lifetime runs from an address's first issue event to its first close at or after that time.
    Averaging only closed attestations would underestimate lifetimes, so open attestations are
    right-censored: they count as ``at_risk`` up to their current age. Each curve has one row per
    age with at least one close.
    """
    ledger = open_ledger(spark, source)
    first_issue_expr = expr(
        "min(struct(unix_seconds(timestamp) AS issued, is_tokenized)) AS first"
    )
    first_issues = (
        ledger.issues.filter("attestation_pda != ''")
        .groupBy("attestation_pda")
        .agg(first_issue_expr)
    )
    closes = ledger.closes.selectExpr(
        "attestation_pda", "unix_seconds(timestamp) AS closed"
    )
    later_closes = salted_join(
        closes.distinct(),
        first_issues,
        "attestation_pda",
        spread_by="closed",
        sized_like=closes,
    ).filter("closed >= first.issued")
    first_closes = later_closes.groupBy("attestation_pda").agg(
        F.min("closed").alias("closed")
    )
    counts_by_age = (
        first_issues.join(first_closes, "attestation_pda", "left")
        .withColumn(
            "seen", coalesce("closed", as_of_seconds(None, ledger.attestations))
        )
        .groupBy(
            "first.is_tokenized",
            expr(f"int((seen - first.issued) div {DAY}) AS age_days"),
        )
        .agg(count("*").alias("leaving"), count("closed").alias("closed"))
    )
    # Each window partition has only one row per day of age.
    cohort_window = Window.partitionBy("is_tokenized")
    at_risk = F.sum("leaving").over(cohort_window.orderBy(desc("age_days")))
    survival = product(expr("1 - closed / at_risk")).over(
        cohort_window.orderBy("age_days")
    )
    return (
        counts_by_age.select(
            "is_tokenized", "age_days", at_risk.alias("at_risk"), "closed"
        )
        .filter("closed > 0")
        .withColumn("survival", survival)
    )
