"""Flatten blocks into an instruction landing table so each ingest scans only the rows it needs.

In a block, the program ID and first byte are nested in an array, which prevents predicate pushdown,
so reading blocks reads every program's payload. Landing explodes them once for all readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    substring,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import StructType

from sealbook.functions.times import fits_timestamp
from sealbook.ingest.decode import (
    DOTTED_ADDRESS,
    FOREIGN,
    INSTRUCTION_KEY,
    decode_signed,
    instruction_type,
    explode_calls_with_signatures,
)
from sealbook.ingest.layouts import get_table_layouts
from sealbook.ingest.load import ingest_from
from sealbook.ingest.store import QUARANTINE, LedgerStore
from sealbook.model import (
    INDEXED_SLOTS,
    LONG,
    PROGRAM_ID,
    TABLES,
    TEXT,
    SlotRange,
    Table,
    struct_of,
)
from sealbook.operators.pruning import prune_to_batch_slots
from sealbook.sinks.batches import BatchedTables, partitioned_by
from sealbook.sinks.folders import scratch, work_folder
from sealbook.sources.blocks import BLOCK_SCHEMA, read_blocks
from sealbook.sources.cursors import PIPE_ID

_INSTRUCTIONS = "instructions"
_SLOTS = "landed_slots"
_LANDING_SCHEMA = StructType(
    [
        *struct_of(slot=LONG, block_time=LONG),
        *BLOCK_SCHEMA["instructions"].dataType.elementType,
        *struct_of(transaction_hash=TEXT, first_byte=TEXT, shelf=TEXT),
    ]
)


def is_selected(
    tables: Sequence[Table] = TABLES,
    slot_range: SlotRange = INDEXED_SLOTS,
    program_id: str = PROGRAM_ID,
) -> Column:
    """Build the scan predicate for the landed instructions that an ingest into ``tables`` reads."""
    layouts = get_table_layouts(tables)
    partition_values = [layout.instruction_type for layout in layouts]
    return (
        col("shelf").isin(partition_values if program_id == PROGRAM_ID else [FOREIGN])
        & (col("program_id") == program_id)
        & col("first_byte").isin([f"{layout.first_byte:02x}" for layout in layouts])
        & col("is_committed")
        & slot_range.covers()
    )


class InstructionTable:
    """Landing table with one row per instruction, including its transaction signature.

    The table is partitioned by ``shelf``: one partition per attestation instruction type, and one
    shared by all other programs, since their number is unbounded. Each file covers a slot range and
    is sorted by program and first byte, so its statistics allow data skipping on all three.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._stored = BatchedTables(spark, root)

    def land(self, blocks: DataFrame) -> None:
        """Append the instructions of blocks that have not been landed yet, in a single commit."""
        sink = self._stored
        slot_schema = struct_of(slot=LONG)
        sink.create(
            {
                _INSTRUCTIONS: partitioned_by(_LANDING_SCHEMA, "shelf"),
                _SLOTS: slot_schema,
            }
        )
        with scratch(sink.spark) as materialize:
            if sink.history():
                existing_slots = prune_to_batch_slots(
                    blocks, sink.read(_SLOTS)
                ).intersect(blocks.select("slot"))
                if not (existing_slots := materialize(existing_slots)).isEmpty():
                    blocks = blocks.join(existing_slots, "slot", "anti")
            if (new_slots := materialize(blocks.select("slot").distinct())).isEmpty():
                return
            partition_col = when(
                col("program_id") == PROGRAM_ID, instruction_type()
            ).otherwise(FOREIGN)
            instructions = (
                explode_calls_with_signatures(blocks, col("instructions"))
                .withColumns(
                    {
                        "first_byte": _as_hex(substring("data", 1, 1)),
                        "shelf": partition_col,
                    }
                )
                .sortWithinPartitions("shelf", "program_id", "first_byte", "slot")
            )
            sink.publish("land", {_INSTRUCTIONS: instructions, _SLOTS: new_slots})

    def read(self) -> DataFrame:
        return self._stored.read(_INSTRUCTIONS)

    def ingest_into(
        self,
        store: LedgerStore,
        slot_range: SlotRange = INDEXED_SLOTS,
        pipe_id: str = PIPE_ID,
        program_id: str = PROGRAM_ID,
    ) -> int:
        """Ingest from this table, reading only the relevant rows and decoding without a shuffle.

        Instructions of an unknown type are never read, so they stay here and are not quarantined.
        """
        selected = self.read().filter(is_selected(store.tables, slot_range, program_id))
        landed_slots = self._stored.read(_SLOTS).filter(slot_range.covers())
        return ingest_from(store, landed_slots, selected, decode_signed, pipe_id)


def land_instructions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Land all instructions in a flat table, ingest from it, and return each with its outcome.

    Writes the ``instructions`` and ``ledger`` directories under ``output``. The outcome is 'stored',
    'quarantined', or 'skipped' for an instruction that ingest did not read.
    """
    output_dir = output or work_folder(spark, "landing")
    landing_table = InstructionTable(spark, f"{output_dir}/instructions")
    store = LedgerStore(spark, f"{output_dir}/ledger")
    landing_table.land(read_blocks(spark, source))
    landing_table.ingest_into(store)

    landed = landing_table.read().withColumn(
        "instruction_address", expr(DOTTED_ADDRESS)
    )
    rejected = store.read(QUARANTINE).selectExpr(
        *INSTRUCTION_KEY, "'quarantined' AS outcome"
    )
    selected = landed.filter(is_selected()).join(
        rejected, list(INSTRUCTION_KEY), "left"
    )
    skipped = landed.filter(~is_selected().eqNullSafe(True)).withColumn(
        "outcome", lit("skipped")
    )
    timestamp = when(
        expr(fits_timestamp("block_time")), timestamp_seconds("block_time")
    )
    return selected.unionByName(skipped).select(
        *INSTRUCTION_KEY,
        timestamp.alias("timestamp"),
        "transaction_hash",
        "program_id",
        "accounts",
        expr("is_committed IS TRUE AS committed"),
        "first_byte",
        _as_hex(col("data")).alias("data_hex"),
        expr("coalesce(outcome, 'stored') AS outcome"),
    )


def _as_hex(data: Column) -> Column:
    return coalesce(lower(F.hex(data)), lit(""))
