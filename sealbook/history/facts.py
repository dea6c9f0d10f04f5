"""Denormalized fact table of issue events and their point-in-time context, for ad-hoc queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, struct, when

from sealbook.functions.times import utc_date
from sealbook.model import (
    CHANGE_DESCRIPTION,
    CREDENTIALS,
    SCHEMA_DEFINITION_TYPES,
    SCHEMAS,
    TOKENIZATION,
    has_type_column,
)
from sealbook.operators.distinct import (
    find_hot_slots,
    deduplicate_by_range,
    distinct_rows,
)
from sealbook.operators.sequences import as_of_join
from sealbook.sinks.editions import publish_snapshot
from sealbook.sinks.folders import scratch, work_folder
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger

_CONTEXT_KEYS = ("slot", "credential_pda", "schema_pda")
_CONTEXT_COLUMNS = ("credential", "definition", "description", "token_group")
_FACTS_SCHEMA = (
    "issue_date date, slot long, attestation_pda string, credential_pda string, schema_pda string, "
    "authority string, recipient string, claim_data string, expiry long, is_tokenized int, "
    "credential_name string, credential_owner string, schema_name string, "
    "field_names array<string>, schema_description string, group_mint string, group_max_size long"
)


def publish_issue_facts(
    spark: SparkSession, source: LedgerSource, output: str | None = None
) -> DataFrame:
    """Publish each distinct issue event with its credential, schema and token group as of its slot.

    Each snapshot is a ``<number>.<digest>`` directory in ``output``, partitioned by ``issue_date``;
    the highest number is current. A snapshot becomes visible only after its row count is validated
    against the ledger. Reruns write nothing if the ledger is unchanged.
    """
    ledger = open_ledger(spark, source)
    output_dir = output or work_folder(spark, "issue-facts")
    write = partial(_write_facts, ledger)
    inputs = (
        ledger.issues,
        ledger.created_credentials,
        ledger.schemas,
        ledger.tokenization,
    )
    return publish_snapshot(
        output_dir, _FACTS_SCHEMA, inputs, write, like=distinct_rows(ledger.issues)
    )


def _write_facts(ledger: Ledger, path: str) -> None:
    """Write the fact table, resolving context on key columns so claims are shuffled only once."""
    issues = ledger.issues
    with scratch(issues.sparkSession) as materialize:
        lookup = materialize(issues.select(*_CONTEXT_KEYS).distinct())
        lookup = materialize(
            as_of_join(
                lookup,
                _get_credential_history(ledger),
                "credential_pda",
                _CONTEXT_COLUMNS[0],
            )
        )
        lookup = as_of_join(
            lookup, _get_schema_changes(ledger), "schema_pda", *_CONTEXT_COLUMNS[1:]
        )
        contexts = materialize(
            lookup.select(*_CONTEXT_KEYS, struct(*_CONTEXT_COLUMNS).alias("context"))
        )

        combined = issues.unionByName(contexts, allowMissingColumns=True)
        facts = (
            deduplicate_by_range(combined, _CONTEXT_KEYS, find_hot_slots(issues))
            .withColumn(
                "context",
                first("context", True).over(Window.partitionBy(*_CONTEXT_KEYS)),
            )
            .filter("attestation_pda IS NOT NULL")
            .withColumns(
                {
                    "issue_date": utc_date(),
                    "credential_name": col("context.credential.name"),
                    "credential_owner": col("context.credential.authority"),
                    "schema_name": col("context.definition.name"),
                    "field_names": col("context.definition.field_names"),
                    "schema_description": col("context.description"),
                    "group_mint": col("context.token_group.mint_pda"),
                    "group_max_size": col("context.token_group.max_size"),
                }
            )
            .select(*(column.split()[0] for column in _FACTS_SCHEMA.split(", ")))
        )
        sorted_facts = facts.sortWithinPartitions("issue_date", "slot")
        sorted_facts.write.partitionBy("issue_date").parquet(path)


def _get_credential_history(ledger: Ledger) -> DataFrame:
    creations = ledger.created_credentials.filter("credential_pda != ''")
    sort_key = CREDENTIALS.order(through="name")
    latest_per_slot = creations.groupBy("credential_pda", "slot").agg(
        F.max(sort_key).alias("c")
    )
    return latest_per_slot.withColumn("credential", struct("c.name", "c.authority"))


def _get_schema_changes(ledger: Ledger) -> DataFrame:
    """Return the latest value of each attribute per schema and slot, or null if not set in that slot."""
    schema_updates = ledger.schemas.filter(
        has_type_column(*SCHEMA_DEFINITION_TYPES, CHANGE_DESCRIPTION)
    ).select(
        "schema_pda",
        "slot",
        when(
            has_type_column(*SCHEMA_DEFINITION_TYPES), SCHEMAS.order("field_names")
        ).alias("shape"),
        SCHEMAS.order("description").alias("text"),
    )
    token_group = TOKENIZATION.order("max_size").alias("tokens")
    updates = schema_updates.unionByName(
        ledger.tokenization.select("schema_pda", "slot", token_group), True
    )
    return (
        updates.filter("schema_pda != ''")
        .groupBy("schema_pda", "slot")
        .agg(*(F.max(column).alias(column) for column in ("shape", "text", "tokens")))
        .selectExpr(
            "schema_pda",
            "slot",
            "if(shape IS NULL, NULL, struct(shape.name, shape.field_names)) AS definition",
            "text.description",
            "if(tokens IS NULL, NULL, struct(tokens.mint_pda, tokens.max_size)) AS token_group",
        )
    )
