"""Audit issuance by unauthorized signers or under paused schemas.

Exact duplicate rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct

from sealbook.history.signers import get_signer_history
from sealbook.model import CHANGE_STATUS, SCHEMAS, has_type_column
from sealbook.operators.distinct import distinct_rows
from sealbook.operators.sequences import as_of_join, add_previous_values, to_intervals
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger


def unauthorized_issues(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Count issues whose signer was not authorized at the time, per credential and signer.

    The reason is 'no_credential' if the credential had no signer list yet, else 'not_a_signer'.
    """
    ledger = open_ledger(spark, source)
    signer_lists = get_signer_history(ledger).withColumn("list_slot", col("slot"))
    authorized = signer_lists.select(
        "credential_pda", "list_slot", explode("signers").alias("authority")
    )
    issues = _count_issues_per_slot(ledger, "credential_pda", "authority")
    aggregations = (
        F.sum("issues").alias("issues"),
        F.min("first_slot").alias("first_slot"),
        F.max("last_slot").alias("last_slot"),
    )
    # The as-of join adds only the active list's slot. Membership is checked once per signer and list.
    return (
        as_of_join(issues, signer_lists, "credential_pda", "list_slot")
        .withColumns({"first_slot": col("slot"), "last_slot": col("slot")})
        .groupBy(*authorized.columns)
        .agg(*aggregations)
        .join(authorized, authorized.columns, "left_anti")
        .withColumn(
            "reason", expr("if(list_slot IS NULL, 'no_credential', 'not_a_signer')")
        )
        .groupBy("credential_pda", "authority", "reason")
        .agg(*aggregations)
    )


def paused_schema_issues(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return each interval in which a schema was paused, with the issue count strictly inside it.

    ``resumed_slot`` is null for a schema that is still paused.
    """
    ledger = open_ledger(spark, source)
    statuses = (
        ledger.schemas.filter(
            has_type_column(CHANGE_STATUS) & (col("schema_pda") != "")
        )
        .groupBy("schema_pda", "slot")
        .agg(
            (F.max(SCHEMAS.order(through="is_paused"))["is_paused"] == 1).alias(
                "paused"
            )
        )
    )
    with_previous = add_previous_values(
        statuses, ["schema_pda"], col("slot"), {"was_paused": col("paused")}
    )
    transitions = materialize(
        with_previous.filter("paused != coalesce(was_paused, false)")
    )

    issues = _count_issues_per_slot(ledger, "schema_pda")
    transition_lookup = transitions.withColumn("switch", struct("slot", "paused"))
    issue_counts = (
        as_of_join(issues, transition_lookup, "schema_pda", "switch")
        .filter("switch.paused AND slot > switch.slot")
        .groupBy("schema_pda", col("switch.slot").alias("from_slot"))
        .agg(F.sum("issues").alias("issues"))
    )
    pause_intervals = to_intervals(transitions, ["schema_pda"], is_on="paused")
    return pause_intervals.join(
        issue_counts, ["schema_pda", "from_slot"], "left"
    ).selectExpr(
        "schema_pda",
        "from_slot AS paused_slot",
        "to_slot AS resumed_slot",
        "coalesce(issues, 0) AS issues",
    )


def _count_issues_per_slot(ledger: Ledger, *columns: str) -> DataFrame:
    issues = distinct_rows(ledger.issues, *columns, "slot")
    return issues.groupBy(*columns, "slot").agg(count("*").alias("issues"))
