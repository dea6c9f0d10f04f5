"""Read and parse the raw block feed: one JSON document per line, some of which may be invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import ArrayType, BooleanType, VariantType

from sealbook.functions.strict_json import with_json_object
from sealbook.model import INT, LONG, TEXT, struct_of
from sealbook.sources.blocks import block_schema
from sealbook.sources.ledger import BYTES_PER_BATCH, file_stream, table_path

LINE_SCHEMA = struct_of(line_id=LONG, line=TEXT)
FEED_BLOCK_SCHEMA = block_schema(data_type=TEXT)

# Spark coerces any JSON value into a string column, so string fields are read as variants, which
# preserve the original type. The fields of each array element follow the order in ``block_schema``.
_VARIANT = VariantType()
_FEED_JSON_SCHEMA = struct_of(
    header=struct_of(number=LONG, hash=_VARIANT, timestamp=LONG),
    transactions=ArrayType(
        struct_of(transactionIndex=INT, signatures=ArrayType(_VARIANT))
    ),
    instructions=ArrayType(
        struct_of(
            transactionIndex=INT,
            instructionAddress=ArrayType(INT),
            programId=_VARIANT,
            accounts=ArrayType(_VARIANT),
            data=_VARIANT,
            isCommitted=BooleanType(),
        )
    ),
)


def read_block_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``block_lines`` table: each raw line with its arrival sequence number."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(folder, "block_lines"))


def stream_text(
    spark: SparkSession, landing_path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream lines from text files as they arrive in a landing folder."""
    return file_stream(spark, bytes_per_batch).text(landing_path)


def parse_block_lines(lines: DataFrame) -> DataFrame:
    """Parse each line independently, without a shuffle.

    Returns ``line_id``, a ``status`` of 'blank', 'invalid' or 'ok', the raw ``line`` if invalid,
    and the ``FEED_BLOCK_SCHEMA`` columns, which are null unless the status is 'ok'. Instruction
    data never invalidates a line: a non-string value is passed through as JSON with a 'json:'
    prefix, so that ingest quarantines only that instruction.
    """
    has_type_mismatch = f"""{_is_non_string_sql("json.header.hash")}
        OR exists(json.transactions, t -> exists(t.signatures, s -> {_is_non_string_sql("s")}))
        OR exists(json.instructions, i ->
            {_is_non_string_sql("i.programId")} OR exists(i.accounts, a -> {_is_non_string_sql("a")}))"""
    status = F.expr(rf"""CASE
        WHEN line IS NULL OR line RLIKE r'\A[ \t\r\n]*+\z' THEN 'blank'
        WHEN json.header.number IS NOT NULL
            AND json.header.timestamp IS NOT NULL
            AND ({has_type_mismatch}) IS NOT TRUE THEN 'ok'
        ELSE 'invalid'
    END""")
    instructions = f"""transform(json.instructions, i -> struct(
        i.transactionIndex, i.instructionAddress, i.programId, i.accounts,
        if({_is_non_string_sql("i.data")}, 'json:' || to_json(i.data), string(i.data)), i.isCommitted))"""
    header = (f"json.header.{key}" for key in ("number", "hash", "timestamp"))
    block_columns = (
        when(F.expr("status = 'ok'"), F.expr(expr).cast(field.dataType)).alias(
            field.name
        )
        for expr, field in zip(
            (*header, "json.transactions", instructions), FEED_BLOCK_SCHEMA
        )
    )
    return (
        with_json_object(lines, "line", _FEED_JSON_SCHEMA)
        .withColumn("status", status)
        .select(
            "line_id",
            "status",
            F.expr("if(status = 'invalid', line, NULL) AS line"),
            *block_columns,
        )
    )


def _is_non_string_sql(variant: str) -> str:
    return f"schema_of_variant({variant}) NOT IN ('STRING', 'VOID')"
