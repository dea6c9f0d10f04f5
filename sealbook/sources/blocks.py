"""Schema and readers for chain blocks, with their nested transactions and instructions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DataType, StructType

from sealbook.model import INT, LONG, TEXT, TEXT_ARRAY, struct_of
from sealbook.sources.ledger import BYTES_PER_BATCH, file_stream, table_path

# Table names for blocks awaiting ingestion and blocks refetched for ledger reconciliation.
PENDING_BLOCKS = "chain_blocks"
ARCHIVE_BLOCKS = "archive_blocks"


def block_schema(data_type: DataType) -> StructType:
    """Return the block schema. Instruction data is binary, or a base58 string in the raw feed."""
    transaction = struct_of(transaction_index=INT, signatures=TEXT_ARRAY)
    instruction = struct_of(
        transaction_index=INT,
        instruction_address=ArrayType(INT),
        program_id=TEXT,
        accounts=TEXT_ARRAY,
        data=data_type,
        is_committed=BooleanType(),
    )
    return struct_of(
        slot=LONG,
        block_hash=TEXT,
        block_time=LONG,
        transactions=ArrayType(transaction),
        instructions=ArrayType(instruction),
    )


BLOCK_SCHEMA = block_schema(BinaryType())


def read_blocks(
    spark: SparkSession, folder: str, table: str = PENDING_BLOCKS
) -> DataFrame:
    """Read a block table from a folder. The result may contain duplicate blocks."""
    return spark.read.schema(BLOCK_SCHEMA).parquet(table_path(folder, table))


def stream_blocks(
    spark: SparkSession, landing_path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream blocks from Parquet files as they arrive in a landing folder."""
    return (
        file_stream(spark, bytes_per_batch).schema(BLOCK_SCHEMA).parquet(landing_path)
    )


def explode_instructions(blocks: DataFrame) -> DataFrame:
    """Explode each block row into one row per instruction, with the block's slot and time."""
    exploded = blocks.select(
        "slot", "block_time", explode("instructions").alias("instruction")
    )
    return exploded.select("slot", "block_time", "instruction.*")
