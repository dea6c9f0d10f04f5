"""Reports on the content of issued claims: formats, sizes, subjects and validity periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, expr

from sealbook.functions import claims
from sealbook.functions.measures import count_tokenized, percentage
from sealbook.functions.times import DAY, as_of_seconds
from sealbook.operators.ranking import top_n_per_key
from sealbook.reports.claim_figures import COMMON_KEYS, aggregate_claim_metrics
from sealbook.reports.schemas import FIELD_LIST, named_schemas
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger

# Field name substrings that classify a schema as identity-related or employment-related.
IDENTITY_KEYWORDS = ("name", "id", "document", "birth", "nationality", "gender")
PROFESSIONAL_KEYWORDS = ("company", "position", "job", "career", "work", "employment")


def attestation_data_inspection(
    spark: SparkSession, source: LedgerSource, top: int = 15
) -> DataFrame:
    """Return the most recently issued claims with their schema name, size and format."""
    ledger = open_ledger(spark, source)
    schemas_df = ledger.created_schemas.selectExpr("schema_pda", "name AS schema_name")

    # If ``top`` known schemas each have an issuance at or after a cutoff, no older row can be in
    # the result. Computing the cutoff reads only two columns and avoids scanning older claims.
    cutoff_df = (
        ledger.issues.groupBy("schema_pda")
        .agg(F.max("timestamp").alias("newest"), F.min("timestamp").alias("oldest"))
        .join(schemas_df, "schema_pda", "left_semi")
        .orderBy(desc("newest"))
        .limit(top)
        .agg(expr(f"if(count(*) = {top}, min(newest), min(oldest))"))
    )
    recent_df = ledger.issues.filter(col("timestamp") >= cutoff_df.scalar()).select(
        "schema_pda",
        "attestation_pda",
        "authority",
        claims.claim_sample().alias("claim_sample"),
        claims.claim_size().alias("claim_length"),
        claims.claim_format().alias("data_format"),
        "expiry",
        "is_tokenized",
        "timestamp",
    )
    # Only the first ``top`` issuances and names per schema can qualify, so prune before joining.
    sort_keys = (desc("timestamp"), "attestation_pda")
    output_cols = recent_df.columns[1:]
    issues_df = top_n_per_key(recent_df, "schema_pda", [*sort_keys, *output_cols], top)
    names_df = top_n_per_key(schemas_df, "schema_pda", ["schema_name"], top)
    joined_df = issues_df.join(names_df, "schema_pda").select(
        "schema_name", *output_cols
    )
    return joined_df.orderBy(*sort_keys, *joined_df.columns).limit(top)


def content_analysis_by_schema(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return claim size statistics and counts of JSON and hex claims per schema."""
    ledger = open_ledger(spark, source)
    metrics = ("issues", "bytes", "min_size", "max_size", "json_claims", "hex_claims")
    metrics_df = aggregate_claim_metrics(ledger, ["schema_pda"], metrics)
    return (
        metrics_df.join(
            named_schemas(ledger, f"{FIELD_LIST} AS expected_fields"), "schema_pda"
        )
        .withColumn("json_percentage", percentage("json_claims", "issues"))
        .selectExpr(
            "schema_name",
            "issues * copies AS total_attestations",
            "bytes / issues AS avg_claim_size",
            "min_size AS min_claim_size",
            "max_size AS max_claim_size",
            "json_claims * copies AS json_format_count",
            "hex_claims * copies AS hex_format_count",
            "json_percentage",
            "expected_fields",
        )
        .orderBy(desc("total_attestations"))
    )


def identity_attestations(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return usage metrics for schemas whose field names suggest identity verification."""
    ledger = open_ledger(spark, source)
    usage_df = aggregate_claim_metrics(
        ledger, ["schema_pda"], ("issues", "tokenized", "bytes", "first", "last")
    )
    return (
        usage_df.join(
            _find_schemas_by_keywords(ledger, IDENTITY_KEYWORDS), "schema_pda"
        )
        .selectExpr(
            "schema_name",
            "issues * copies AS identity_attestations",
            "fields AS identity_fields",
            "tokenized * copies AS tokenized_identities",
            "bytes / issues AS avg_identity_data_size",
            "first AS first_identity_attestation",
            "last AS latest_identity_attestation",
        )
        .orderBy(desc("identity_attestations"))
    )


def professional_attestations(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return usage metrics for schemas whose field names suggest work or employment."""
    ledger = open_ledger(spark, source)
    usage_df = ledger.issues.groupBy("schema_pda").agg(
        count("*").alias("issues"),
        count_tokenized().alias("tokenized"),
        count_distinct("authority").alias("issuing_authorities"),
        (avg(claims.validity_seconds()) / DAY).alias("avg_validity_days"),
    )
    return (
        usage_df.join(
            _find_schemas_by_keywords(ledger, PROFESSIONAL_KEYWORDS), "schema_pda"
        )
        .selectExpr(
            "schema_name",
            "issues * copies AS professional_attestations",
            "fields AS professional_fields",
            "tokenized * copies AS tokenized_professional",
            "issuing_authorities",
            "avg_validity_days",
        )
        .orderBy(desc("professional_attestations"))
    )


def data_size_complexity(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return issuance counts and tokenization rates for the four claim size classes."""
    ledger = open_ledger(spark, source)
    return (
        aggregate_claim_metrics(
            ledger, ["size_class", "schema_pda"], ("issues", "bytes", "tokenized")
        )
        .groupBy(col("size_class").alias("data_size_category"))
        .agg(
            F.sum("issues").alias("attestation_count"),
            expr("sum(bytes) / sum(issues) AS avg_size"),
            F.sum("tokenized").alias("tokenized_count"),
            count("*").alias("unique_schemas"),
        )
        .withColumn(
            "tokenization_rate", percentage("tokenized_count", "attestation_count")
        )
        .orderBy("avg_size")
    )


def expiry_patterns(
    spark: SparkSession, source: LedgerSource, as_of: datetime | None = None
) -> DataFrame:
    """Return non-expiring, valid and expired attestation counts and validity periods per schema.

    Expiry is evaluated at ``as_of``, which defaults to the latest attestation timestamp. Close
    instructions do not affect validity.
    """
    ledger = open_ledger(spark, source)
    issues_df = ledger.issues.select(
        "schema_pda",
        "expiry",
        claims.validity_seconds().alias("validity"),
        claims.is_expired_at(as_of_seconds(as_of, ledger.attestations)).alias(
            "is_expired"
        ),
    )
    expiry_stats_df = issues_df.groupBy("schema_pda").agg(
        expr("count(*) AS issues"),
        expr("count_if(expiry = 0) AS permanent"),
        expr("count_if(expiry > 0) AS limited"),
        expr("count_if(is_expired) AS ended"),
        expr(f"avg(validity) / {DAY} AS avg_validity_days"),
        expr(f"min(validity) / {DAY} AS min_validity_days"),
        expr(f"max(validity) / {DAY} AS max_validity_days"),
    )
    return (
        expiry_stats_df.join(named_schemas(ledger), "schema_pda")
        .selectExpr(
            "schema_name",
            "issues * copies AS total_attestations",
            "permanent * copies AS never_expires",
            "(limited - ended) * copies AS currently_valid",
            "ended * copies AS expired",
            "avg_validity_days",
            "min_validity_days",
            "max_validity_days",
        )
        .orderBy(desc("total_attestations"))
    )


def claim_data_patterns(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Count the JSON claims containing each of six common keys per schema, with a sample claim.

    A key matches if it appears in double quotes anywhere in the claim text.
    """
    ledger = open_ledger(spark, source)
    metrics = ("json_claims", "json_sample", *(f"with_{key}" for key in COMMON_KEYS))
    return (
        aggregate_claim_metrics(
            ledger, ["schema_pda"], metrics, where="json_claims > 0"
        )
        .join(named_schemas(ledger), "schema_pda")
        .selectExpr(
            "schema_name",
            "json_claims * copies AS json_attestations",
            *(f"with_{key} * copies AS contains_{key}" for key in COMMON_KEYS),
            "json_sample AS sample_json_data",
        )
        .orderBy(desc("json_attestations"))
    )


def _find_schemas_by_keywords(ledger: Ledger, keywords: Sequence[str]) -> DataFrame:
    """Return the named schemas whose field names contain any keyword, with a ``fields`` column."""
    schemas_df = named_schemas(ledger, f"{FIELD_LIST} AS fields")
    return schemas_df.filter(
        " OR ".join(f"contains(fields, '{keyword}')" for keyword in keywords)
    )
