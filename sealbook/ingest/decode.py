"""Decode blocks into typed records in a single pass over the program's instructions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from sealbook.functions import wire
from sealbook.functions.base58 import from_base58
from sealbook.functions.times import fits_timestamp
from sealbook.ingest.layouts import LAYOUTS, InstructionLayout, get_table_layouts
from sealbook.model import (
    CLOSE_TOKEN,
    ISSUE_TOKEN,
    PROGRAM_ID,
    TABLES,
    Table,
    has_type_sql,
    has_type_column,
)
from sealbook.operators.distinct import find_hot_slots, deduplicate_by_range
from sealbook.sources.blocks import explode_instructions

UNKNOWN = "unknown"
FOREIGN = "foreign"

_TYPICAL_COPY_COUNT = 16

# Columns that uniquely identify an on-chain instruction.
INSTRUCTION_KEY = ("slot", "transaction_index", "instruction_address")

# SQL that formats an instruction's call path as a dotted string, such as '2.0'.
DOTTED_ADDRESS = "array_join(CAST(instruction_address AS array<string>), '.')"


def decode_blocks(
    blocks: DataFrame, tables: Sequence[Table] = TABLES, program_id: str = PROGRAM_ID
) -> DataFrame:
    """Deduplicate and decode the program's committed instructions, adding ``transaction_hash``.

    Pass the result to ``select_table_records`` for valid records and ``undecodable`` for rejected
    instructions. Instructions that belong to tables not in ``tables`` are excluded.
    """
    excluded_layouts = [layout for layout in LAYOUTS if layout.table not in tables]
    call_type = blocks.schema["instructions"].dataType.elementType
    is_binary = call_type["data"].dataType == BinaryType()
    excluded_discriminators = [
        bytes([layout.first_byte]) for layout in excluded_layouts if is_binary
    ]

    def should_decode(call: Column) -> Column:
        is_excluded = (
            substring(call.data, 1, 1).isin(excluded_discriminators).eqNullSafe(True)
        )
        return (call.program_id == program_id) & call.is_committed & ~is_excluded

    return decode_signed(
        explode_calls_with_signatures(blocks, F.filter("instructions", should_decode)),
        tables,
    )


def explode_calls_with_signatures(blocks: DataFrame, calls: Column) -> DataFrame:
    """Explode ``calls`` into one row per call, with slot, block time and ``transaction_hash``.

    Blocks are exploded before the shuffle, so a very large block is distributed across many tasks.
    A single range shuffle then deduplicates repeated blocks, co-locates each transaction's
    signature with its instructions, and gives each partition a contiguous slot range, matching
    the layout in which the tables are written.
    """
    exploded = _build_call_and_signature_rows(blocks.withColumn("calls", calls))
    transaction_key = ("slot", "transaction_index")
    signature = F.max("transaction_hash").over(Window.partitionBy(*transaction_key))
    return (
        deduplicate_by_range(
            exploded, transaction_key, find_hot_slots(blocks, _TYPICAL_COPY_COUNT)
        )
        .withColumn("transaction_hash", coalesce(signature, lit("")))
        .filter("call IS NOT NULL")
        .select("slot", "block_time", "call.*", "transaction_hash")
    )


def decode_signed(instructions: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Decode rows from ``explode_calls_with_signatures``, excluding those for other tables."""
    excluded_types = (
        layout.instruction_type for layout in LAYOUTS if layout.table not in tables
    )
    return decode_instructions(
        _with_instruction_type(instructions).filter(~has_type_column(*excluded_types)),
        get_table_layouts(tables),
    )


def _build_call_and_signature_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per element of ``calls``, plus a signature row for each call's transaction.

    When calls and signatures are sorted together by transaction, each required signature
    immediately follows one of its calls.
    """
    entries_sql = """sort_array(concat(
        transform(calls, c -> struct(c.transaction_index, string(NULL) AS transaction_hash)),
        transform(coalesce(transactions, array()),
            t -> struct(t.transaction_index, get(t.signatures, 0) AS transaction_hash))))"""
    signatures_sql = """filter(entries, (entry, n) -> entry.transaction_hash IS NOT NULL
        AND entry.transaction_index = get(entries, n - 1).transaction_index)"""
    rows_sql = f"""concat(
        transform(calls, c -> struct(c.transaction_index, NULL AS transaction_hash, c AS call)),
        transform({signatures_sql}, s -> struct(s.transaction_index, s.transaction_hash, NULL AS call)))"""
    with_entries = blocks.withColumn("entries", expr(entries_sql))
    return with_entries.selectExpr("slot", "block_time", f"inline({rows_sql})")


def get_committed_instructions(
    blocks: DataFrame, program_id: str = PROGRAM_ID
) -> DataFrame:
    """Return the program's committed instructions from every block row, with ``instruction_type``."""
    is_committed_program_call = (col("program_id") == program_id) & col("is_committed")
    return _with_instruction_type(
        explode_instructions(blocks).filter(is_committed_program_call)
    )


def _with_instruction_type(instructions: DataFrame) -> DataFrame:
    """Add ``instruction_type`` and decode Base58 ``data``, moving invalid text to ``unreadable``."""
    df = instructions.drop("program_id", "is_committed")
    if df.schema["data"].dataType == BinaryType():
        df = df.selectExpr("*", "binary(NULL) AS unreadable")
    else:
        df = df.withColumnRenamed("data", "text").withColumn(
            "data", from_base58("text")
        )
        df = df.selectExpr("*", "if(data IS NULL, binary(text), NULL) AS unreadable")
    return df.drop("text").withColumn("instruction_type", instruction_type())


def instruction_type() -> Column:
    """Map the first byte of ``data`` to its instruction type, or 'unknown' if unrecognized or missing."""
    cases = (
        f"WHEN X'{layout.first_byte:02X}' THEN '{layout.instruction_type}'"
        for layout in LAYOUTS
    )
    return expr(f"CASE substring(data, 1, 1) {' '.join(cases)} ELSE '{UNKNOWN}' END")


def decode_instructions(
    instructions: DataFrame, layouts: Sequence[InstructionLayout] = LAYOUTS
) -> DataFrame:
    """Decode each instruction's ``data`` into one column per field, without a shuffle.

    Malformed data never raises an error. An instruction that does not match its layout gets a
    ``reason`` and retains its raw data as ``data_hex``; both are null for valid records.
    """
    fields = {
        name: wire_type
        for layout in layouts
        for name, wire_type in layout.fields.items()
    }
    wire_types = list(dict.fromkeys(fields.values()))
    type_codes = _case_by_layout(
        (
            layout,
            f"array({', '.join(str(wire_types.index(wire_type)) for wire_type in layout.fields.values())})",
        )
        for layout in layouts
    )
    # Compute the bounds in a generator (explode) so a later filter does not recompute them per use.
    bounds = wire.field_bounds("data", 1, type_codes, dict(enumerate(wire_types)))
    is_complete = "element_at(bounds, -1) <= length(data)"

    def field_bytes_sql(name: str) -> str:
        slice_sql = _case_by_layout(
            (
                layout,
                wire.field_bytes("data", "bounds", list(layout.fields).index(name)),
            )
            for layout in layouts
            if name in layout.fields
        )
        return f"if({is_complete}, {slice_sql}, NULL) AS {name}"

    overflow_checks = "".join(
        f" OR {name} < 0" for name, wire_type in fields.items() if wire_type is wire.U64
    )
    return (
        instructions.selectExpr("*", f"explode(array({bounds})) AS bounds")
        .selectExpr("*", *map(field_bytes_sql, fields))
        .withColumns(
            {name: wire_type.value(name) for name, wire_type in fields.items()}
        )
        .selectExpr(
            "* EXCEPT (instruction_address, block_time, data, unreadable, bounds)",
            f"{DOTTED_ADDRESS} AS instruction_address",
            "length(data) AS data_bytes",
            f"""CASE
                WHEN unreadable IS NOT NULL THEN 'not_base58'
                WHEN data IS NULL OR length(data) = 0 THEN 'empty_data'
                WHEN instruction_type = '{UNKNOWN}' THEN 'unknown_type'
                WHEN NOT ({is_complete}) THEN 'truncated'
                WHEN NOT {fits_timestamp("block_time")}{overflow_checks} THEN 'out_of_range'
            END AS reason""",
            "if(reason IS NULL, timestamp_seconds(block_time), NULL) AS timestamp",
            "if(reason IS NULL, NULL, lower(hex(coalesce(data, unreadable, X'')))) AS data_hex",
        )
    )


def select_table_records(decoded: DataFrame, table: Table) -> DataFrame:
    """Select the valid decoded records for ``table``: its columns, followed by lineage columns."""
    layouts = get_table_layouts([table])

    def value_sql(name: str) -> str:
        if any(name in layout.accounts for layout in layouts):
            return account_sql(name, layouts)
        if name == "is_tokenized":
            return has_type_sql(ISSUE_TOKEN, CLOSE_TOKEN)
        return name if any(name in layout.fields for layout in layouts) else "NULL"

    def cast_with_default(field: StructField) -> str:
        default_sql = {StringType: "''", ArrayType: "array()"}.get(
            type(field.dataType), "0"
        )
        cast_sql = f"CAST({value_sql(field.name)} AS {field.dataType.simpleString()})"
        return f"coalesce({cast_sql}, {default_sql}) AS {field.name}"

    type_filter = has_type_sql(*(layout.instruction_type for layout in layouts))
    return decoded.filter(f"{type_filter} AND reason IS NULL").selectExpr(
        *table.columns[:4],
        *map(cast_with_default, table.schema[4:]),
        *INSTRUCTION_KEY[1:],
        "data_bytes",
    )


def account_sql(name: str, layouts: Sequence[InstructionLayout] = LAYOUTS) -> str:
    """Build SQL that returns the named account in an instruction's layout, or null if absent."""
    matching_layouts = (layout for layout in layouts if name in layout.accounts)
    return _case_by_layout(
        (layout, f"get(accounts, {layout.accounts[name]})")
        for layout in matching_layouts
    )


def undecodable(decoded: DataFrame) -> DataFrame:
    """Return the instructions that failed to decode, with the reason and their raw data as hex."""
    rejected = decoded.filter("reason IS NOT NULL")
    return rejected.selectExpr(
        *INSTRUCTION_KEY, "instruction_type", "reason", "data_hex"
    )


def _case_by_layout(expressions: Iterable[tuple[InstructionLayout, str]]) -> str:
    """Build a SQL CASE that selects the expression for the row's layout, or null if there is none."""
    types_by_expr = defaultdict(list)
    for layout, expression in expressions:
        types_by_expr[expression].append(layout.instruction_type)
    cases = (
        f"WHEN {has_type_sql(*type_names)} THEN {expression}"
        for expression, type_names in types_by_expr.items()
    )
    return f"CASE {' '.join(cases)} END"
