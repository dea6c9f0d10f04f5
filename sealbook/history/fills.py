"""Forward-fill missing values in change and close events from earlier rows of the same address.

Values are never taken from later rows, and duplicate rows are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, unix_seconds, when

from sealbook import model
from sealbook.functions.claims import is_expired_at
from sealbook.functions.times import seconds_between
from sealbook.model import (
    CREDENTIALS,
    SCHEMA_DEFINITION_TYPES,
    SCHEMAS,
    has_type_column,
)
from sealbook.operators.distinct import distinct_rows
from sealbook.operators.ledger_order import last_rows
from sealbook.operators.sequences import as_of_join, add_previous_values
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import LedgerSource, open_ledger


def fill_credential_history(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return each credential row with its forward-filled name and previous signers."""
    credentials = (
        open_ledger(spark, source).credentials.filter("credential_pda != ''").distinct()
    )
    name_at_creation = when(has_type_column(model.CREATE_CREDENTIAL), col("name"))
    previous_exprs = {
        "earlier_name": name_at_creation,
        "earlier_signers": col("signers"),
    }
    return add_previous_values(
        credentials, ["credential_pda"], CREDENTIALS.order(), previous_exprs
    ).select(
        *CREDENTIALS.columns[:6],
        coalesce(name_at_creation, "earlier_name", lit("")).alias("name"),
        "signers",
        coalesce("earlier_signers", array()).alias("previous_signers"),
    )


def fill_schema_history(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return each schema row with the full resulting state and the previous values.

    A definition resets the full state, so a new version inherits nothing from the previous one.
    """
    schemas = open_ledger(spark, source).schemas.filter("schema_pda != ''").distinct()
    changes = {
        "shape": when(
            has_type_column(*SCHEMA_DEFINITION_TYPES),
            struct("name", "layout_buffer", "field_names"),
        ),
        "text": when(
            has_type_column(*SCHEMA_DEFINITION_TYPES, model.CHANGE_DESCRIPTION),
            col("description"),
        ),
        "status": when(
            has_type_column(*SCHEMA_DEFINITION_TYPES, model.CHANGE_STATUS),
            col("is_paused"),
        ),
    }
    previous_exprs = {f"old_{name}": change for name, change in changes.items()}
    filled_exprs = {
        name: coalesce(change, f"old_{name}") for name, change in changes.items()
    }
    return (
        add_previous_values(schemas, ["schema_pda"], SCHEMAS.order(), previous_exprs)
        .withColumns(filled_exprs)
        .selectExpr(
            *SCHEMAS.columns[:5],
            "coalesce(shape.name, '') AS name",
            "coalesce(text, '') AS description",
            "coalesce(old_text, '') AS previous_description",
            "coalesce(shape.layout_buffer, '') AS layout_buffer",
            "coalesce(shape.field_names, array()) AS field_names",
            "coalesce(status, 0) AS is_paused",
            "coalesce(old_status, 0) AS previous_status",
        )
    )


def fill_close_schema(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Enrich each close event with the schema, issue time and lifetime of the closed attestation.

    Each close is matched to the latest issue event for its address at or before its slot.
    """
    ledger = open_ledger(spark, source)
    close_columns = ("slot", "transaction_hash", "attestation_pda", "timestamp")
    closes = materialize(
        distinct_rows(ledger.closes, *close_columns).select(*close_columns)
    )
    key_columns = ("attestation_pda", "slot")
    detail_columns = ("schema_pda", "timestamp", "expiry")
    issues = last_rows(
        ledger.issues.filter("attestation_pda != ''"), key_columns, detail_columns
    )
    issues = materialize(
        issues.select(*key_columns, struct(*detail_columns).alias("issue"))
    )
    return as_of_join(closes, issues, "attestation_pda", "issue").select(
        "slot",
        "transaction_hash",
        "attestation_pda",
        col("timestamp").alias("closed_at"),
        coalesce("issue.schema_pda", lit("")).alias("schema_pda"),
        col("issue.timestamp").alias("issued_at"),
        seconds_between("issue.timestamp", "timestamp").alias("lifetime_seconds"),
        is_expired_at(unix_seconds("timestamp"), "issue.expiry").alias("was_expired"),
    )
