"""Reports on schema structure and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from sealbook.functions.measures import count_tokenized, percentage
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger

# SQL expressions that describe a schema's structure.
FIELD_COUNT = "size(field_names)"
FIELD_LIST = "array_join(field_names, ', ')"
LAYOUT_BYTES = "octet_length(layout_buffer) / 2"


def named_schemas(ledger: Ledger, *extra_exprs: str) -> DataFrame:
    """Return each created ``schema_pda`` with its ``schema_name`` and row count (``copies``).

    The reports are defined as a join of issuances to schema creation rows, so a creation row stored
    three times triples the counts. That row-level join is never executed. Issuances are first
    aggregated per schema, which also avoids skew from hot schemas, and counts are then multiplied
    by ``copies``. ``extra_exprs`` are additional SQL expressions to select from the creation row.
    """
    schemas_df = ledger.created_schemas.selectExpr(
        "schema_pda", "name AS schema_name", *extra_exprs
    )
    return schemas_df.groupBy(*schemas_df.columns).agg(count("*").alias("copies"))


def complex_schemas(
    spark: SparkSession, source: LedgerSource, top: int = 10
) -> DataFrame:
    """Return the top schemas by field count, then by layout size."""
    return (
        open_ledger(spark, source)
        .created_schemas.selectExpr(
            "name",
            f"{FIELD_COUNT} AS field_count",
            f"{LAYOUT_BYTES} AS layout_size_bytes",
            f"{FIELD_LIST} AS fields",
            "timestamp AS created_at",
        )
        .orderBy(
            desc("field_count"),
            desc("layout_size_bytes"),
            "created_at",
            "name",
            "fields",
        )
        .limit(top)
    )


def schema_performance(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return issuance volume and tokenization rate per schema name and credential."""
    ledger = open_ledger(spark, source)
    usage_df = ledger.issues.groupBy("schema_pda").agg(
        count("*").alias("issues"),
        count_tokenized().alias("tokenized"),
        count_if(col("is_tokenized") == 0).alias("regular"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    return (
        usage_df.join(named_schemas(ledger, "credential_pda"), "schema_pda")
        .groupBy("schema_name", "credential_pda")
        .agg(
            expr("sum(issues * copies) AS total_attestations"),
            expr("sum(tokenized * copies) AS tokenized_count"),
            expr("sum(regular * copies) AS regular_count"),
            percentage("tokenized_count", "total_attestations").alias(
                "tokenization_rate"
            ),
            F.min("first").alias("first_attestation"),
            F.max("last").alias("last_attestation"),
        )
        .orderBy(desc("total_attestations"))
    )


def schema_complexity(
    spark: SparkSession, source: LedgerSource, pad_unused: bool = True
) -> DataFrame:
    """Return the field count, layout size and usage of every created schema.

    With ``pad_unused``, a schema with no issuances counts one placeholder and reports 1, not 0.
    """
    ledger = open_ledger(spark, source)
    usage_df = ledger.issues.groupBy("schema_pda").agg(
        count("*").alias("issues"), count_tokenized().alias("tokenized")
    )
    schemas_df = named_schemas(
        ledger,
        f"{FIELD_COUNT} AS field_count",
        f"{LAYOUT_BYTES} AS layout_size_bytes",
        f"{FIELD_LIST} AS field_structure",
    )
    return (
        schemas_df.join(usage_df, "schema_pda", "left")
        .selectExpr(
            "schema_name",
            "field_count",
            "layout_size_bytes",
            f"coalesce(issues, {int(pad_unused)}) * copies AS total_attestations",
            "coalesce(tokenized, 0) * copies AS tokenized_attestations",
            """CASE
                WHEN field_count > 0 THEN bround(total_attestations / field_count, 2)
                WHEN total_attestations > 0 THEN double('Infinity')
            END AS attestations_per_field""",
            "field_structure",
        )
        .orderBy(desc("total_attestations"))
    )
