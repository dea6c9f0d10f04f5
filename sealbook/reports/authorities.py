"""Reports on the credentials, schemas and attestations created by each authority."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, count, count_distinct, desc, expr

from sealbook.functions.measures import count_addresses
from sealbook.operators.ranking import rank_descending
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger

_RATIOS = {
    "schemas_per_credential": "schemas_managed / credentials_controlled",
    "attestations_per_schema": "attestations_issued / schemas_managed",
}


def top_authorities(
    spark: SparkSession, source: LedgerSource, top: int = 10
) -> DataFrame:
    """The authorities that created the most credentials."""
    return (
        open_ledger(spark, source)
        .created_credentials.groupBy("authority")
        .agg(
            count("*").alias("total_credentials"),
            count_distinct("name").alias("unique_credential_names"),
            F.min("timestamp").alias("first_created"),
            F.max("timestamp").alias("last_created"),
        )
        .orderBy(desc("total_credentials"), "authority")
        .limit(top)
    )


def authority_overview(
    spark: SparkSession, source: LedgerSource, top: int = 10
) -> DataFrame:
    """The busiest authorities, with their credentials, schemas, attestations and their ratios."""
    sort_cols = map(
        desc, ("attestations_issued", "schemas_managed", "credentials_controlled")
    )
    return (
        _count_addresses_by_authority(open_ledger(spark, source))
        .withColumns({name: expr(ratio) for name, ratio in _RATIOS.items()})
        .orderBy(*sort_cols, "authority")
        .limit(top)
    )


def authority_ecosystem(
    spark: SparkSession, source: LedgerSource, top: int = 10
) -> DataFrame:
    """The authorities with the most distinct attestations, with their credentials and schemas."""
    return (
        _count_addresses_by_authority(open_ledger(spark, source))
        .toDF("authority", "credentials", "schemas", "attestations")
        .orderBy(desc("attestations"), "authority")
        .limit(top)
    )


def authority_influence(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Every authority's influence score, from its credentials, schemas and attestations."""
    return (
        _count_addresses_by_authority(open_ledger(spark, source))
        .withColumns({name: bround(expr(ratio), 2) for name, ratio in _RATIOS.items()})
        .withColumn("influence_score", _influence_score())
        .orderBy(desc("influence_score"))
    )


def authority_influence_clean(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """All authorities ranked by influence, excluding empty addresses.

    Authorities with equal rounded scores share a rank.
    """
    address_counts = _count_addresses_by_authority(
        open_ledger(spark, source), count_empty=False
    ).filter("authority != ''")
    scored = materialize(
        address_counts.withColumn("influence_score", _influence_score())
    )
    return rank_descending(
        scored, "influence_score", identity="authority", name="influence_rank"
    )


def _influence_score() -> Column:
    score = (
        "credentials_controlled * ln(schemas_managed + 1) * ln(attestations_issued + 1)"
    )
    return bround(expr(score), 2)


def _count_addresses_by_authority(
    ledger: Ledger, count_empty: bool = True
) -> DataFrame:
    """Count distinct addresses per authority across credential, schema and attestation creations.

    Credential rows are padded with '' for the schema and attestation, and schema rows for the
    attestation. The standard reports count '' as an address, so their counts are never 0.
    """
    address_cols = ("authority", "credential_pda", "schema_pda", "attestation_pda")
    creations = (
        ledger.issues.select(*address_cols)
        .union(ledger.created_schemas.selectExpr(*address_cols[:3], "''"))
        .union(ledger.created_credentials.selectExpr(*address_cols[:2], "''", "''"))
    )
    count_fn = count_distinct if count_empty else count_addresses
    return creations.groupBy("authority").agg(
        count_fn("credential_pda").alias("credentials_controlled"),
        count_fn("schema_pda").alias("schemas_managed"),
        count_fn("attestation_pda").alias("attestations_issued"),
    )
