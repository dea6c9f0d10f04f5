"""Export and import the ledger as JSON Lines: one folder per table, one JSON object per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sealbook.model import TABLES, Table
from sealbook.session import run_concurrently
from sealbook.sources.ledger import Ledger


def write_json_lines(spark: SparkSession, ledger: Ledger, folder: str) -> None:
    """Write the five tables with ISO 8601 UTC timestamps. Their paths must not already exist."""

    def write_table(table: Table) -> None:
        ledger[table].write.option("timeZone", "UTC").json(f"{folder}/{table.name}")

    run_concurrently(spark, write_table, TABLES)


def read_json_lines(spark: SparkSession, folder: str) -> Ledger:
    """Read an exported ledger. Timestamps default to UTC, and malformed lines raise an error."""

    def read_table(table: Table) -> DataFrame:
        reader = spark.read.schema(table.schema).options(
            timeZone="UTC", mode="FAILFAST"
        )
        return reader.json(f"{folder}/{table.name}")

    return Ledger(read_table)
