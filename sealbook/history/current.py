"""Current-state tables for credentials, schemas and attestations, maintained by upserts.

Each value is stored in a struct whose leading fields are its position in ledger order. Merging
keeps the maximum struct, so a late or replayed batch can never overwrite a newer value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from sealbook import model
from sealbook.functions.claims import is_expired_at
from sealbook.functions.times import unix_time
from sealbook.ingest.decode import decode_blocks, select_table_records
from sealbook.ingest.store import LedgerStore
from sealbook.model import (
    ATTESTATIONS,
    CREDENTIALS,
    SCHEMA_DEFINITION_TYPES,
    SCHEMAS,
    TOKENIZATION,
    has_type_column,
)
from sealbook.operators.ledger_order import last_rows
from sealbook.sinks.folders import work_folder
from sealbook.sinks.merged_table import MergedTable, max_per_key
from sealbook.sources.blocks import read_blocks
from sealbook.sources.cursors import get_last_acked_slot, read_cursors
from sealbook.sources.ledger import LedgerSource, open_ledger
from sealbook.sources.replay import NUM_BATCHES, split_slot_ranges


class CurrentCredentials:
    """Current-state table with the owner, name and signers of each credential."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MergedTable(spark, root, max_per_key("credential_pda"))

    def merge(self, credentials: DataFrame) -> None:
        """Upsert a batch of rows from the credentials table."""
        updates = credentials.filter("credential_pda != ''").select(
            "credential_pda",
            CREDENTIALS.order(through="signers").alias("latest"),
            when(
                has_type_column(model.CREATE_CREDENTIAL), CREDENTIALS.order("name")
            ).alias("creation"),
        )
        self._table.merge(updates)

    def read(self) -> DataFrame:
        """Return one row per credential. Name and creation time are null until its creation is merged."""
        return self._table.read().selectExpr(
            "credential_pda",
            "latest.authority",
            "creation.name",
            "latest.signers",
            "creation.timestamp AS created_at",
            "latest.slot AS updated_slot",
        )


class CurrentSchemas:
    """Current-state table with the definition, description, status and token group of each schema."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MergedTable(spark, root, max_per_key("schema_pda"))

    def merge(self, schemas: DataFrame, tokenization: DataFrame) -> None:
        """Upsert a batch of rows from the schemas and tokenization tables."""

        def versioned_value(through: str, *change_types: str) -> Column:
            return when(
                has_type_column(*SCHEMA_DEFINITION_TYPES, *change_types),
                SCHEMAS.order(through),
            )

        schema_updates = schemas.select(
            "schema_pda",
            "slot",
            versioned_value("field_names").alias("definition"),
            versioned_value("description", model.CHANGE_DESCRIPTION).alias("text"),
            versioned_value("is_paused", model.CHANGE_STATUS).alias("status"),
        )
        token_updates = tokenization.select(
            "schema_pda", "slot", TOKENIZATION.order(through="max_size").alias("tokens")
        )
        updates = schema_updates.unionByName(token_updates, allowMissingColumns=True)
        self._table.merge(updates.filter("schema_pda != ''"))

    def read(self) -> DataFrame:
        """Return one row per schema. Each value is null until a row that sets it is merged."""
        return self._table.read().selectExpr(
            "schema_pda",
            "definition.credential_pda",
            "definition.name",
            "definition.field_names",
            "text.description",
            "status.is_paused",
            "tokens.mint_pda",
            "tokens.max_size",
            "slot AS updated_slot",
        )


class CurrentAttestations:
    """Current-state table with the status of each attestation: active, expired or closed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MergedTable(spark, root, max_per_key("attestation_pda"))

    def merge_ledger(self, lifecycle: DataFrame) -> None:
        """Upsert stored issue and close events. All rows of a slot must be in the same batch.

        Stored rows have no position within their slot, so ledger order is resolved here and a
        sentinel position is stored. This avoids storing claims, which can act as a tiebreaker.
        """
        position = expr("array(-1) AS place")
        detail_columns = ("schema_pda", "authority", "expiry")
        entry = struct(
            "slot", position, has_type_column(*model.CLOSE_TYPES).alias("closed")
        )
        issues = lifecycle.filter(has_type_column(*model.ISSUE_TYPES))
        issues = last_rows(issues, ["attestation_pda", "slot"], detail_columns).select(
            "attestation_pda", struct("slot", position, *detail_columns).alias("issue")
        )
        entries = lifecycle.select("attestation_pda", entry.alias("entry"))
        self._table.merge(entries.unionByName(issues, allowMissingColumns=True))

    def merge_blocks(self, blocks: DataFrame) -> None:
        """Upsert issue and close events from blocks, using on-chain execution order."""
        records = select_table_records(
            decode_blocks(blocks, [ATTESTATIONS]), ATTESTATIONS
        )
        call_path = (
            "CAST(array_remove(split(instruction_address, '[.]'), '') AS array<int>)"
        )
        position = expr(f"concat(array(transaction_index), {call_path}) AS place")
        issue = struct("slot", position, "schema_pda", "authority", "expiry")
        updates = records.filter("attestation_pda != ''").select(
            "attestation_pda",
            struct(
                "slot", position, has_type_column(*model.CLOSE_TYPES).alias("closed")
            ).alias("entry"),
            when(has_type_column(*model.ISSUE_TYPES), issue).alias("issue"),
        )
        self._table.merge(updates)

    def read(self, now: Column) -> DataFrame:
        """Return one row per address, with expiry evaluated at ``now`` (Unix seconds)."""
        is_expired = is_expired_at(now, "issue.expiry")
        status = when(col("entry.closed"), "closed").when(is_expired, "expired")
        return self._table.read().select(
            "attestation_pda",
            status.otherwise("active").alias("status"),
            "issue.schema_pda",
            "issue.authority",
            "issue.expiry",
            col("entry.slot").alias("updated_slot"),
        )


def upsert_current_credentials(
    spark: SparkSession,
    source: LedgerSource,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Build the current credentials table by upserting the ledger in batches."""
    credentials = open_ledger(spark, source).credentials
    table = CurrentCredentials(
        spark, output or work_folder(spark, "current-credentials")
    )
    for slot_range in split_slot_ranges(credentials, batches):
        table.merge(credentials.filter(slot_range.covers()))
    return table.read()


def upsert_current_schemas(
    spark: SparkSession,
    source: LedgerSource,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Build the current schemas table by upserting the ledger in batches."""
    ledger = open_ledger(spark, source)
    table = CurrentSchemas(spark, output or work_folder(spark, "current-schemas"))
    all_slots = ledger.stacked("slot", tables=(SCHEMAS, TOKENIZATION))
    for slot_range in split_slot_ranges(all_slots, batches):
        in_batch = slot_range.covers()
        table.merge(
            ledger.schemas.filter(in_batch), ledger.tokenization.filter(in_batch)
        )
    return table.read()


def upsert_attestation_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Build the attestation status table from acknowledged ledger rows, then upsert newer blocks.

    Expiry is evaluated at ``as_of``, which defaults to the latest block time. ``ledger`` optionally
    specifies a store or directory whose tables and cursor are used instead of those in ``source``.
    """
    store = LedgerStore(spark, ledger or source)
    cursor = (
        store.cursor()
        if store.exists()
        else get_last_acked_slot(read_cursors(spark, store.root))
    )
    blocks = read_blocks(spark, source)
    table = CurrentAttestations(
        spark, output or work_folder(spark, "current-attestations")
    )
    table.merge_ledger(
        open_ledger(spark, store.root).lifecycle.filter(f"slot <= {cursor}")
    )
    table.merge_blocks(blocks.filter(f"slot > {cursor}"))
    latest_block_time = blocks.agg(F.max("block_time")).scalar()
    return table.read(
        lit(unix_time(as_of)).cast("long") if as_of else latest_block_time
    )
