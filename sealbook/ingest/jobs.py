"""Batch ingest jobs.

Each job reads tables from a read-only ``source`` directory, writes its tables to ``output``
(by default a new path in the shared directory) and returns a result read back from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from sealbook import model
from sealbook.functions.measures import count_addresses
from sealbook.functions.times import utc_date
from sealbook.ingest.decode import (
    INSTRUCTION_KEY,
    get_committed_instructions,
    decode_instructions,
    undecodable,
)
from sealbook.ingest.load import backfill, import_ledger, ingest, resume
from sealbook.ingest.store import QUARANTINE, LedgerStore
from sealbook.model import (
    ALL_SLOTS,
    FIRST_SLOT,
    INDEXED_SLOTS,
    PROGRAM_ID,
    SlotRange,
    Table,
)
from sealbook.sinks.batches import BatchedTables
from sealbook.sinks.folders import work_folder
from sealbook.sources.blocks import read_blocks
from sealbook.sources.cursors import PIPE_ID, read_cursors
from sealbook.sources.ledger import open_ledger

# A backfill without a last slot covers the first 195 days.
DEFAULT_BACKFILL_END = FIRST_SLOT + 195 * 24 * model.SLOTS_PER_HOUR


def ingest_blocks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_slot: int = FIRST_SLOT,
    last_slot: int | None = None,
    program_id: str = PROGRAM_ID,
) -> DataFrame:
    """Ingest pending blocks into the five tables and summarize the stored records by type."""
    store = LedgerStore(spark, output or work_folder(spark, "ledger"))
    ingest(
        store,
        read_blocks(spark, source),
        SlotRange(first_slot, last_slot),
        PIPE_ID,
        program_id,
    )
    return (
        store.records()
        .groupBy("table_name", "instruction_type")
        .agg(
            count("*").alias("records"),
            count_addresses("transaction_hash").alias("transactions"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            F.max("timestamp").alias("latest_timestamp"),
        )
    )


def sink_table(
    spark: SparkSession, source: str, table: Table, output: str | None = None
) -> DataFrame:
    """Ingest into a single table of a store and return its rows with their instruction keys.

    The job uses its own cursor, keyed by the table name, and leaves other tables unchanged.
    """
    store = LedgerStore(spark, output or work_folder(spark, table.label), [table])
    ingest(store, read_blocks(spark, source), pipe_id=table.name)
    return store.read(table.name).selectExpr(*INSTRUCTION_KEY, *table.columns[1:])


def sink_credentials(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode credential creations and signer changes into the credentials table."""
    return sink_table(spark, source, model.CREDENTIALS, output)


def sink_schemas(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode schema creations and status, description and version changes into the schemas table."""
    return sink_table(spark, source, model.SCHEMAS, output)


def sink_attestations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode issuances and closures into the attestations table, with claims as JSON text or hex."""
    return sink_table(spark, source, model.ATTESTATIONS, output)


def sink_tokenization(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode schema tokenizations into the tokenization table."""
    return sink_table(spark, source, model.TOKENIZATION, output)


def sink_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Record the program's emitted events in the events table."""
    return sink_table(spark, source, model.EVENTS, output)


def catch_up_shared_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    head_start: int = DEFAULT_BACKFILL_END,
) -> DataFrame:
    """Incrementally load a shared store in stages and return each table's row counts per stage.

    Credentials and attestations load first, up to slot ``head_start``, followed by schemas. A full
    ingest then brings all five tables up to date. Finally, each per-table job runs to confirm
    that nothing is left to load.
    """
    root = output or work_folder(spark, "ledger")
    blocks = read_blocks(spark, source)
    stages = (
        (
            SlotRange(FIRST_SLOT, head_start),
            [[model.CREDENTIALS], [model.ATTESTATIONS]],
        ),
        (INDEXED_SLOTS, [[model.SCHEMAS]]),
        (INDEXED_SLOTS, [model.TABLES]),
        (INDEXED_SLOTS, [[table] for table in model.TABLES]),
    )
    table_stats = []
    for stage, (slot_range, table_groups) in enumerate(stages, start=1):
        for tables in table_groups:
            pipe_id = tables[0].name if len(tables) == 1 else PIPE_ID
            ingest(LedgerStore(spark, root, tables), blocks, slot_range, pipe_id)
        ledger = open_ledger(spark, root)
        for table in model.TABLES:
            key_exprs = f"{stage} AS stage", f"'{table.name}' AS table_name"
            table_stats.append(
                ledger[table].selectExpr(
                    *key_exprs, "count(*) AS n", "max(slot) AS last"
                )
            )

    previous_count = lag("n", default=0).over(
        Window.partitionBy("table_name").orderBy("stage")
    )
    return (
        reduce(DataFrame.unionByName, table_stats)
        .select("stage", "table_name", "n", col("n") - previous_count, "last")
        .toDF("stage", "table_name", "total_rows", "added_rows", "latest_slot")
    )


def quarantine_instructions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a table of the program's instructions that cannot be decoded, with the reason.

    Finds the rows that ingest would quarantine without running it. Only those rows are shuffled.
    The reasons are 'empty_data', 'unknown_type', 'truncated' and 'out_of_range'.
    """
    instructions = get_committed_instructions(
        read_blocks(spark, source).filter(INDEXED_SLOTS.covers())
    )
    rejected = undecodable(decode_instructions(instructions)).distinct()
    sink = BatchedTables(spark, output or work_folder(spark, QUARANTINE))
    sink.create({QUARANTINE: rejected.schema})
    sink.publish(
        "scan",
        {QUARANTINE: rejected.sortWithinPartitions(*INSTRUCTION_KEY)},
        replaces=ALL_SLOTS,
    )
    return sink.read(QUARANTINE)


def sync_store(store: LedgerStore, source: str, pipe_id: str = PIPE_ID) -> int:
    """Import the source ledger if the store is new, then resume ingest from the source blocks.

    Returns the cursor that ingest resumed from.
    """
    spark = store.spark
    import_ledger(store, open_ledger(spark, source), read_cursors(spark, source))
    return resume(store, read_blocks(spark, source), pipe_id)


def resume_from_cursor(
    spark: SparkSession, source: str, output: str | None = None, pipe_id: str = PIPE_ID
) -> DataFrame:
    """Resume ingest on a copy of the ledger and compare each table's row counts with the source."""
    store = LedgerStore(spark, output or work_folder(spark, "ledger"))
    sync_store(store, source, pipe_id)
    source_ledger = open_ledger(spark, source)

    def compare_row_counts(table: Table) -> DataFrame:
        before = source_ledger[table].selectExpr(
            "NULL AS slot", "NULL AS transaction_index"
        )
        after = store.read(table.name).select("slot", "transaction_index")
        return after.unionByName(before).selectExpr(
            f"'{table.name}' AS table_name",
            "count_if(slot IS NULL) AS source_rows",
            "count(transaction_index) AS appended_rows",
            "count(slot) AS total_rows",
            "max(slot) AS latest_slot",
        )

    return reduce(
        DataFrame.unionByName, map(compare_row_counts, store.tables)
    ).selectExpr(
        "table_name",
        "total_rows - appended_rows AS kept_rows",
        "source_rows - (total_rows - appended_rows) AS removed_rows",
        "appended_rows",
        "total_rows",
        "latest_slot",
        f"bigint({store.cursor(pipe_id)}) AS new_cursor",
    )


def backfill_slot_range(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_slot: int = FIRST_SLOT,
    last_slot: int = DEFAULT_BACKFILL_END,
) -> DataFrame:
    """Backfill a slot range on a copy of the ledger and return row counts by table and day."""
    store = LedgerStore(spark, output or work_folder(spark, "ledger"))
    import_ledger(store, open_ledger(spark, source))
    backfill(store, read_blocks(spark, source), SlotRange(first_slot, last_slot))
    return (
        store.records()
        .groupBy("table_name", utc_date().alias("date"))
        .agg(
            count("*").alias("total_rows"),
            count("transaction_index").alias("backfilled_rows"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
    )
