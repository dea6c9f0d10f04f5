"""Reports on tokenized attestations: their tokens, recipients and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_diff,
    desc,
    expr,
    struct,
)

from sealbook.functions.times import coalesce_to_epoch, utc_date
from sealbook.model import ISSUE_TOKEN, has_type_sql
from sealbook.operators.joins import make_salted_joiner
from sealbook.reports.claim_figures import aggregate_claim_metrics
from sealbook.reports.schemas import named_schemas
from sealbook.sources.ledger import LedgerSource, open_ledger

_TOKEN = ("token_name", "token_symbol")
_IS_NAMED_TOKEN = f"{has_type_sql(ISSUE_TOKEN)} AND token_name != ''"


def tokenized_analysis(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return volume, recipient, schema and mint space metrics per token name and symbol."""
    return (
        open_ledger(spark, source)
        .attestations.filter(_IS_NAMED_TOKEN)
        .groupBy(*_TOKEN)
        .agg(
            count("*").alias("attestation_count"),
            count_distinct("recipient").alias("unique_recipients"),
            count_distinct("schema_pda").alias("schemas_used"),
            avg("mint_account_space").alias("avg_mint_space"),
            F.min("timestamp").alias("first_tokenized"),
            F.max("timestamp").alias("last_tokenized"),
        )
        .orderBy(desc("attestation_count"))
    )


def tokenized_recipients(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return recipient, mint and claim metrics per schema name and token.

    Schemas that share a name are grouped together. Additive metrics are pre-aggregated per schema
    before the join to schema names. Distinct counts are not additive across schemas, so only the
    columns they need are joined at row level, with hot schemas salted.
    """
    ledger = open_ledger(spark, source)
    tokens_df = ledger.attestations.filter(_IS_NAMED_TOKEN)
    join_names = make_salted_joiner(
        named_schemas(ledger), "schema_pda", sized_like=tokens_df
    )
    group_cols = ["schema_name", *_TOKEN]
    metrics = ("issues", "bytes", "token_sample", "first", "last")
    per_schema_df = aggregate_claim_metrics(
        ledger, ["schema_pda", *_TOKEN], metrics, where=_IS_NAMED_TOKEN
    )
    volumes_df = (
        join_names(per_schema_df, struct(*_TOKEN))
        .groupBy(*group_cols)
        .agg(
            expr("sum(issues * copies) AS tokenized_attestations"),
            expr(
                "sum(double(bytes) * copies) / sum(issues * copies) AS avg_claim_size"
            ),
            F.max("token_sample").alias("sample_claim_data"),
            F.min("first").alias("first_issued"),
            F.max("last").alias("last_issued"),
        )
    )
    recipients_df = tokens_df.select(
        "schema_pda", *_TOKEN, "slot", "recipient", "attestation_mint"
    )
    distinct_counts_df = (
        join_names(recipients_df, struct("slot", "attestation_mint"))
        .groupBy(*group_cols)
        .agg(
            count_distinct("recipient").alias("unique_recipients"),
            count_distinct("attestation_mint").alias("unique_mints"),
        )
    )
    return (
        volumes_df.join(distinct_counts_df, group_cols)
        .select(
            *group_cols,
            "tokenized_attestations",
            "unique_recipients",
            "unique_mints",
            "avg_claim_size",
            "sample_claim_data",
            "first_issued",
            "last_issued",
        )
        .orderBy(desc("tokenized_attestations"))
    )


def tokenization_impact(
    spark: SparkSession, source: LedgerSource, pad_unused: bool = True
) -> DataFrame:
    """Return token counts, recipient counts and days of activity for each tokenized schema.

    With ``pad_unused``, a schema with no tokens counts one placeholder dated at the Unix epoch, so
    it reports counts of 1 and negative days. Otherwise its counts are 0 and its days are null.
    """
    ledger = open_ledger(spark, source)
    tokenizations_df = ledger.tokenization.groupBy(
        "schema_pda", "max_size", "timestamp"
    ).count()
    token_stats_df = (
        ledger.attestations.filter("is_tokenized = 1")
        .groupBy("schema_pda")
        .agg(
            count("*").alias("tokens"),
            count_distinct("recipient").alias("recipients"),
            count_distinct("attestation_mint").alias("mints"),
            F.max("timestamp").alias("latest"),
        )
    )
    default_count = int(pad_unused)
    return (
        tokenizations_df.join(named_schemas(ledger), "schema_pda")
        .join(token_stats_df, "schema_pda", "left")
        .withColumn(
            "latest", coalesce_to_epoch("latest") if pad_unused else col("latest")
        )
        .withColumn(
            "days_of_activity", date_diff(utc_date("latest"), utc_date("timestamp"))
        )
        .selectExpr(
            "schema_pda",
            "schema_name",
            "max_size AS token_max_size",
            f"coalesce(tokens, {default_count}) * copies * count AS tokenized_attestations_created",
            f"coalesce(recipients, {default_count}) AS unique_token_recipients",
            f"coalesce(mints, {default_count}) AS unique_token_mints",
            "timestamp AS tokenization_date",
            "days_of_activity",
        )
        .orderBy(desc("tokenized_attestations_created"))
    )
