"""Exploratory queries over raw blocks that run without ingesting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    expr,
    lit,
    size,
    substring_index,
    when,
)

from sealbook.functions import wire
from sealbook.functions.measures import count_addresses
from sealbook.ingest.decode import (
    DOTTED_ADDRESS,
    FOREIGN,
    INSTRUCTION_KEY,
    account_sql,
    get_committed_instructions,
    decode_instructions,
    instruction_type,
)
from sealbook.model import CLOSE_TYPES, EMIT_EVENT, INDEXED_SLOTS, PROGRAM_ID
from sealbook.sources.blocks import explode_instructions, read_blocks

# Event data layout: 1 type byte, 7 tag bytes and 1 kind byte, then the schema address and the claim.
_EVENT_BOUNDS = wire.field_bounds(
    "data", 9, "array(0, 1)", {0: wire.ADDRESS, 1: wire.BYTES}
)
_CLOSED_ACCOUNT_INDEX = 3


def instruction_census(
    spark: SparkSession, source: str, program_id: str = PROGRAM_ID
) -> DataFrame:
    """Count the feed's instructions, transactions and bytes by program, type and commit status.

    Only the first byte is decoded. Instructions of other programs have the type 'foreign'.
    """
    type_col = when(col("program_id") == program_id, instruction_type()).otherwise(
        FOREIGN
    )
    instructions = explode_instructions(read_blocks(spark, source)).select(
        *INSTRUCTION_KEY,
        expr("coalesce(program_id, '') AS program_id"),
        type_col.alias("instruction_type"),
        expr("is_committed IS TRUE AS committed"),
        expr("coalesce(length(data), 0) AS data_bytes"),
    )
    return (
        instructions.distinct()
        .groupBy("program_id", "instruction_type", "committed")
        .agg(
            count("*").alias("instructions"),
            count_if(size("instruction_address") > 1).alias("inner_instructions"),
            count_distinct("slot", "transaction_index").alias("transactions"),
            F.sum("data_bytes").alias("data_bytes"),
        )
    )


def calling_programs(
    spark: SparkSession, source: str, program_id: str = PROGRAM_ID
) -> DataFrame:
    """Count records, transactions and credentials by calling program and instruction type.

    A record is ``direct`` if its transaction calls the attestation program itself. Otherwise its
    ``entry_program`` is the program of its top-level instruction, or '' if that is not in the block.
    ``share`` is the fraction of the type's records. Instruction payloads are not shuffled.
    """
    blocks = read_blocks(spark, source).filter(INDEXED_SLOTS.covers())
    records = (
        decode_instructions(get_committed_instructions(blocks, program_id))
        .filter("reason IS NULL")
        .selectExpr(
            *INSTRUCTION_KEY,
            "instruction_type",
            f"{account_sql('credential_pda')} AS credential_pda",
        )
        .distinct()
        .withColumn("entry", substring_index("instruction_address", ".", 1))
        .withColumn("direct", col("entry") == col("instruction_address"))
    )
    has_inner_call = exists(
        "instructions",
        lambda call: (call.program_id == program_id)
        & (size(call.instruction_address) > 1),
    )
    top_level_calls = (
        explode_instructions(blocks.filter(has_inner_call))
        .filter("size(instruction_address) = 1")
        .selectExpr(
            "slot", "transaction_index", f"{DOTTED_ADDRESS} AS entry", "program_id"
        )
        .distinct()
    )
    entry_program = coalesce(when(col("direct"), program_id), "program_id", lit(""))
    total_per_type = F.sum("records").over(Window.partitionBy("instruction_type"))
    return (
        records.join(top_level_calls, ["slot", "transaction_index", "entry"], "left")
        .groupBy(entry_program.alias("entry_program"), "direct", "instruction_type")
        .agg(
            count("*").alias("records"),
            count_distinct("slot", "transaction_index").alias("transactions"),
            count_addresses("credential_pda").alias("credentials"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
        .withColumn("share", col("records") / total_per_type)
    )


def decode_close_events(
    spark: SparkSession, source: str, program_id: str = PROGRAM_ID
) -> DataFrame:
    """Decode the schema and claim of each emitted event and join it to the closed attestation.

    Schema and claim are null if the event data is truncated. The attestation is null unless the
    calling instruction is a close.
    """
    blocks = read_blocks(spark, source).filter(INDEXED_SLOTS.covers())
    instructions = explode_instructions(blocks).filter(col("program_id") == program_id)
    events = instructions.filter(
        col("is_committed") & (instruction_type() == EMIT_EVENT)
    )
    closes = instructions.filter(instruction_type().isin(*CLOSE_TYPES)).selectExpr(
        "slot",
        "transaction_index",
        "instruction_address AS caller",
        f"get(accounts, {_CLOSED_ACCOUNT_INDEX}) AS attestation_pda",
    )
    payloads = (
        events.select(*INSTRUCTION_KEY, "data")
        .distinct()
        .withColumn("bounds", expr(_EVENT_BOUNDS))
        .withColumn(
            "whole", expr("if(element_at(bounds, -1) <= length(data), data, NULL)")
        )
        .selectExpr(
            *INSTRUCTION_KEY,
            "slice(instruction_address, 1, greatest(size(instruction_address) - 1, 0)) AS caller",
            f"{wire.field_bytes('whole', 'bounds', 0)} AS schema_field",
            f"{wire.field_bytes('whole', 'bounds', 1)} AS claim_field",
        )
    )
    return payloads.join(
        closes.distinct(), ["slot", "transaction_index", "caller"], "left"
    ).select(
        "slot",
        "transaction_index",
        expr(DOTTED_ADDRESS).alias("instruction_address"),
        wire.ADDRESS.value("schema_field").alias("schema_pda"),
        wire.BYTES.value("claim_field").alias("claim_hex"),
        "attestation_pda",
    )
