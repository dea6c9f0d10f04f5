"""Rewrite the ledger to a new location, either deduplicated or as JSON lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from sealbook.model import LONG, TABLES, TEXT, Table, struct_of
from sealbook.operators.distinct import (
    COPIES,
    find_hot_slots,
    deduplicate_by_range,
    fingerprint,
)
from sealbook.session import local_frame, run_concurrently
from sealbook.sinks.folders import scratch, work_folder
from sealbook.sources.json_lines import read_json_lines, write_json_lines
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger, table_path

_COMPACTION_REPORT_SCHEMA = struct_of(
    table_name=TEXT,
    rows_before=LONG,
    rows_after=LONG,
    repeated_rows=LONG,
    max_copies=LONG,
)


def compact_ledger(
    spark: SparkSession, source: LedgerSource, output: str | None = None
) -> DataFrame:
    """Write the five ledger tables to a new folder with exact duplicates removed.

    A single shuffle deduplicates the rows, counts the duplicates and range-partitions by slot.
    Files are sorted by slot and key column to enable data skipping on slot range scans. Returns the
    number of rows read and written per table.
    """
    ledger = open_ledger(spark, source)
    output_dir = output or work_folder(spark, "compacted")

    def compact_table(table: Table) -> tuple[str, int, int, int, int]:
        path = table_path(output_dir, table.name)
        sort_cols = ("slot", table.key)
        with scratch(spark) as materialize:
            deduped_df = materialize(
                deduplicate_by_range(
                    ledger[table], sort_cols, find_hot_slots(ledger[table])
                )
            )
            deduped_df.drop(COPIES).sortWithinPartitions(*sort_cols).write.parquet(path)
            agg_exprs = F.sum(COPIES), count_if(col(COPIES) > 1), F.max(COPIES)
            rows_before, repeated_rows, max_copies = deduped_df.agg(*agg_exprs).first()
        rows_after = spark.read.schema(table.schema).parquet(path).count()
        return table.name, rows_before or 0, rows_after, repeated_rows, max_copies or 0

    return local_frame(
        spark, run_concurrently(spark, compact_table, TABLES), _COMPACTION_REPORT_SCHEMA
    )


def find_differing_tables(left: Ledger, right: Ledger) -> list[str]:
    """Return the names of tables whose rows or duplicate counts differ between two ledgers."""
    signed_dfs = (
        ledger[table].select(
            lit(table.name).alias("table_name"),
            fingerprint(table.schema).alias("row"),
            lit(sign).alias("sign"),
        )
        for table in TABLES
        for ledger, sign in ((left, 1), (right, -1))
    )
    count_diff_df = (
        reduce(DataFrame.unionByName, signed_dfs)
        .groupBy("table_name", "row")
        .sum("sign")
    )
    mismatched_df = (
        count_diff_df.filter("`sum(sign)` != 0").select("table_name").distinct()
    )
    return sorted(row.table_name for row in mismatched_df.collect())


def json_lines_roundtrip(
    spark: SparkSession, source: LedgerSource, output: str | None = None
) -> DataFrame:
    """Export the ledger as JSON lines, verify the round trip and return its attestations."""
    ledger = open_ledger(spark, source)
    output_dir = output or work_folder(spark, "export")
    write_json_lines(spark, ledger, output_dir)
    reloaded = read_json_lines(spark, output_dir)
    if differing_tables := find_differing_tables(ledger, reloaded):
        raise RuntimeError(
            f"the export in {output_dir} differs from its source in {differing_tables}"
        )
    return reloaded.attestations
