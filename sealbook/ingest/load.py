"""Write operations on a ledger store: ingest blocks, import an existing ledger, resume and backfill.

The cost of each operation is proportional to the rows it adds or replaces, and each is safe to
retry after a crash at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr, lit, spark_partition_id

from sealbook.ingest.decode import (
    INSTRUCTION_KEY,
    UNKNOWN,
    decode_blocks,
    select_table_records,
    undecodable,
)
from sealbook.ingest.layouts import get_table_layouts
from sealbook.ingest.store import (
    LINEAGE_SCHEMA,
    QUARANTINE,
    STORED_SLOTS,
    LedgerStore,
    RowsByTable,
    table_mask,
)
from sealbook.model import (
    INDEXED_SLOTS,
    PROGRAM_ID,
    SlotRange,
    Table,
    has_type_sql,
    has_type_column,
)
from sealbook.operators.pruning import prune_to_batch_slots
from sealbook.sinks.folders import scratch
from sealbook.sources.cursors import CURSOR_TABLE, PIPE_ID
from sealbook.sources.ledger import Ledger

log = logging.getLogger(__name__)


def ingest(
    store: LedgerStore,
    blocks: DataFrame,
    slot_range: SlotRange = INDEXED_SLOTS,
    pipe_id: str = PIPE_ID,
    program_id: str = PROGRAM_ID,
) -> int:
    """Ingest the blocks in range that are new to the store and return the number of new blocks.

    Late, duplicate and out-of-order blocks are safe because the store tracks every ingested slot
    per table. The highest new slot is acknowledged even if its block has no records.
    """
    blocks = blocks.filter(slot_range.covers())
    decode = partial(decode_blocks, program_id=program_id)
    return ingest_from(store, blocks, blocks, decode, pipe_id)


def ingest_from(
    store: LedgerStore,
    slots: DataFrame,
    encoded: DataFrame,
    decode: Callable[[DataFrame, Sequence[Table]], DataFrame],
    pipe_id: str,
) -> int:
    """Ingest blocks in any format, given their ``slots``, ``encoded`` rows and a ``decode`` function."""
    store.create()
    target_mask = table_mask(store.tables)
    with scratch(store.spark) as materialize:
        incoming_slots = materialize(_get_incoming_slots(store, slots))
        # Safe to collect: there is at most one group per combination of tables.
        aggregations = count("*").alias("size"), F.max("slot").alias("newest")
        slot_groups = incoming_slots.groupBy("held_by").agg(*aggregations).collect()
        pending_groups = [
            group for group in slot_groups if target_mask & ~group.held_by
        ]

        def decode_for_missing_tables(ingested_mask: int) -> DataFrame:
            other_slots = incoming_slots.filter(f"held_by != {ingested_mask}")
            group_rows = (
                encoded.join(other_slots, "slot", "left_anti")
                if len(slot_groups) > 1
                else encoded
            )
            missing_tables = [
                table
                for table in store.tables
                if not table_mask([table]) & ingested_mask
            ]
            decoded = decode(group_rows, missing_tables)
            # Unknown instruction types were already quarantined by the first job to ingest the slot.
            return (
                decoded.filter(~has_type_column(UNKNOWN)) if ingested_mask else decoded
            )

        max_slot = max((group.newest for group in pending_groups), default=None)
        if pending_groups:
            decoded_by_mask = {
                group.held_by: materialize(decode_for_missing_tables(group.held_by))
                for group in pending_groups
            }
            rows_by_table = _route_to_tables(
                decoded_by_mask,
                incoming_slots.filter(f"{target_mask} & ~held_by != 0"),
                store,
            )
            store.append(
                "ingest", rows_by_table, store.acknowledgement(pipe_id, max_slot)
            )
    new_block_count = sum(group.size for group in pending_groups)
    log.info("%s: %d new blocks up to slot %s", store.root, new_block_count, max_slot)
    return new_block_count


def import_ledger(
    store: LedgerStore, ledger: Ledger, cursors: DataFrame | None = None
) -> None:
    """Copy an external ledger, including duplicates, into an empty store. No-op if already imported."""
    store.create()
    if store.has_batch("import"):
        return
    if not store.is_empty():
        raise ValueError(f"cannot import into {store.root}: it already holds a ledger")
    null_lineage = {
        column.name: lit(None).cast(column.dataType) for column in LINEAGE_SCHEMA
    }
    tables = {
        t.name: _repartition_by_slot_range(ledger[t].withColumns(null_lineage), t)
        for t in store.tables
    }
    slots = ledger.stacked("slot", tables=store.tables).select("slot").distinct()
    cursor_rows = None if cursors is None else {CURSOR_TABLE: cursors}
    store.append(
        "import", {**tables, STORED_SLOTS: _with_table_mask(slots, store)}, cursor_rows
    )


def resume(
    store: LedgerStore,
    blocks: DataFrame,
    pipe_id: str = PIPE_ID,
    program_id: str = PROGRAM_ID,
) -> int:
    """Roll back unacknowledged rows, ingest blocks after this job's cursor, and return that cursor.

    A table's high-water mark is this job's cursor, or higher if another job has ingested further.
    Rows above it were written but never acknowledged, so they may belong to a partial batch.
    """
    store.create()
    cursor = store.cursor(pipe_id)
    watermarks = store.high_water()
    _roll_back(
        store,
        {table: max(cursor, watermarks.get(table, cursor)) for table in store.tables},
    )
    ingest(store, blocks, SlotRange(cursor + 1), pipe_id, program_id)
    return cursor


def backfill(
    store: LedgerStore,
    blocks: DataFrame,
    slot_range: SlotRange,
    program_id: str = PROGRAM_ID,
    label: str = "backfill",
) -> None:
    """For each slot in range that has a block, overwrite the stored rows with the block's records.

    The cursor is not updated.
    """
    store.create()
    blocks = blocks.filter(slot_range.covers())
    with scratch(store.spark) as materialize:
        decoded = materialize(decode_blocks(blocks, store.tables, program_id))
        replace_slots(
            store, decoded, materialize(blocks.select("slot").distinct()), label
        )


def replace_slots(
    store: LedgerStore, decoded: DataFrame, slots: DataFrame, label: str
) -> None:
    """Overwrite the given slots with their decoded instructions."""
    store.replace(label, slots, _route_to_tables({0: decoded}, slots, store))


def consolidate(store: LedgerStore) -> None:
    """Compact the store into a single batch of large files in slot order, without changing any rows.

    Readers open one directory per batch, so run this periodically on stores with streaming writes.
    """
    tables = {
        table.name: _repartition_by_slot_range(store.read(table.name), table)
        for table in store.tables
    }
    for name, range_cols in ((QUARANTINE, INSTRUCTION_KEY), (STORED_SLOTS, ["slot"])):
        tables[name] = store.read(name).repartitionByRange(*range_cols)
    store.rewrite("consolidate", tables)


def _repartition_by_slot_range(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition so each file covers one slot range of one type. Duplicates may span files."""
    range_cols = "instruction_type", "slot", table.key, "transaction_hash", "split"
    return (
        df.withColumn("split", spark_partition_id())
        .repartitionByRange(*range_cols)
        .drop("split")
    )


def _roll_back(store: LedgerStore, watermarks: Mapping[Table, int]) -> None:
    """Delete each table's rows above its high-water mark so those slots can be re-ingested."""

    def read_above_min_watermark(name: str) -> DataFrame:
        return store.read(name).filter(f"slot > {min(watermarks.values())}")

    def within_watermark_sql(table: Table) -> str:
        types = (layout.instruction_type for layout in get_table_layouts([table]))
        return f"{has_type_sql(UNKNOWN, *types)} AND slot <= {watermarks[table]}"

    rollback_mask = " | ".join(
        f"if(slot > {watermark}, {table_mask([t])}, 0)"
        for t, watermark in watermarks.items()
    )
    affected = read_above_min_watermark(STORED_SLOTS).filter(
        f"held_by & ({rollback_mask}) != 0"
    )
    if affected.isEmpty():
        return
    log.warning("%s: dropping rows that no job has acknowledged", store.root)
    retained = {
        table.name: read_above_min_watermark(table.name).filter(
            f"slot <= {watermarks[table]}"
        )
        for table in watermarks
    }
    retained[QUARANTINE] = read_above_min_watermark(QUARANTINE).filter(
        " OR ".join(map(within_watermark_sql, watermarks))
    )
    updated_slots = read_above_min_watermark(STORED_SLOTS).withColumn(
        "held_by", expr(f"held_by & ~({rollback_mask})")
    )
    retained[STORED_SLOTS] = updated_slots.filter("held_by != 0")
    with scratch(store.spark) as materialize:
        slots = materialize(affected.select("slot").distinct())
        replacements = {
            name: df.join(slots, "slot", "left_semi") for name, df in retained.items()
        }
        store.replace("rollback", slots, replacements)


def _get_incoming_slots(store: LedgerStore, blocks: DataFrame) -> DataFrame:
    """Return the blocks' distinct slots with a ``held_by`` bitmask of tables that already have each."""
    slot_masks = blocks.selectExpr("slot", "0 AS held_by")
    if not store.is_empty():
        slot_masks = slot_masks.unionByName(
            prune_to_batch_slots(blocks, store.read(STORED_SLOTS))
        )
    merged = slot_masks.groupBy("slot").agg(bit_or("held_by"), F.min("held_by") == 0)
    return (
        merged.toDF("slot", "held_by", "is_offered")
        .filter("is_offered")
        .drop("is_offered")
    )


def _with_table_mask(slots: DataFrame, store: LedgerStore) -> DataFrame:
    return slots.selectExpr("slot", f"{table_mask(store.tables)} AS held_by")


def _route_to_tables(
    decoded_by_mask: Mapping[int, DataFrame], slots: DataFrame, store: LedgerStore
) -> RowsByTable:
    """Split decoded rows by target table. Each input was decoded for the tables not in its mask."""
    dfs_by_table = {
        QUARANTINE: list(map(undecodable, decoded_by_mask.values())),
        STORED_SLOTS: [_with_table_mask(slots, store)],
    }
    for table in store.tables:
        table_inputs = (
            decoded
            for ingested_mask, decoded in decoded_by_mask.items()
            if not table_mask([table]) & ingested_mask
        )
        records = [select_table_records(decoded, table) for decoded in table_inputs]
        dfs_by_table[table.name] = records or [store.read(table.name).limit(0)]
    return {
        name: reduce(DataFrame.unionByName, dfs) for name, dfs in dfs_by_table.items()
    }
