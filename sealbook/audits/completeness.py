"""Ledger completeness checks: missing values, orphan references and slot gaps."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, floor, lag

from sealbook import model
from sealbook.model import (
    ATTESTATIONS,
    CREDENTIALS,
    SCHEMAS,
    TABLES,
    Table,
    has_type_sql,
)
from sealbook.sinks.folders import work_folder
from sealbook.sources.blocks import read_blocks
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger


@dataclass(frozen=True)
class CompletenessRule:
    """A data quality rule: no row matching ``checks`` may match the SQL predicate ``violation``."""

    name: str
    violation: str
    checks: str = "true"

    @property
    def fails(self) -> str:
        return f"({self.checks}) AND ({self.violation})"


_TABLE_RULES = {
    SCHEMAS: [
        CompletenessRule(
            "layout_mismatch",
            "octet_length(layout_buffer) != 2 * size(field_names)",
            has_type_sql(*model.SCHEMA_DEFINITION_TYPES),
        )
    ],
    ATTESTATIONS: [
        CompletenessRule(
            "expired_at_issue",
            "expiry != 0 AND expiry <= unix_seconds(timestamp)",
            has_type_sql(*model.ISSUE_TYPES),
        ),
        CompletenessRule(
            "missing_recipient", "recipient = ''", has_type_sql(model.ISSUE_TOKEN)
        ),
    ],
}

# Maps each address kind to its table and the instruction types that create it.
_CREATION_TYPES = {
    "credential": (CREDENTIALS, (model.CREATE_CREDENTIAL,)),
    "schema": (SCHEMAS, model.SCHEMA_DEFINITION_TYPES),
    "attestation": (ATTESTATIONS, model.ISSUE_TYPES),
}


def get_table_rules(table: Table) -> list[CompletenessRule]:
    """Return the completeness rules for a table."""
    return [
        CompletenessRule("missing_hash", "transaction_hash = ''"),
        CompletenessRule("missing_key", f"{table.key} = ''"),
        *_TABLE_RULES.get(table, []),
    ]


def failing_rows(ledger: Ledger) -> DataFrame:
    """Return one row per ledger row and violated rule, with the full row as JSON in ``record``."""

    def find_table_violations(table: Table) -> DataFrame:
        rules = get_table_rules(table)
        failed_rules_sql = ", ".join(
            f"if({rule.fails}, '{rule.name}', NULL)" for rule in rules
        )
        return (
            ledger[table]
            .filter(" OR ".join(rule.fails for rule in rules))
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"explode(array_compact(array({failed_rules_sql}))) AS rule",
                "slot",
                f"to_json(struct({', '.join(table.columns)}), map('timeZone', 'UTC')) AS record",
            )
        )

    return reduce(DataFrame.unionByName, map(find_table_violations, TABLES))


def validate_ledger(
    spark: SparkSession, source: LedgerSource, output: str | None = None
) -> DataFrame:
    """Count checked and failing rows per table and rule, and write failing rows to ``output``."""
    ledger = open_ledger(spark, source)
    failing_rows(ledger).write.parquet(output or work_folder(spark, "failing-rows"))

    def summarize_table(table: Table) -> DataFrame:
        stats_sql = ", ".join(
            f"""struct(
                '{table.name}' AS table_name,
                '{rule.name}' AS rule,
                count_if({rule.checks}) AS checked_rows,
                count_if({rule.fails}) AS failing_rows,
                max(if({rule.fails}, slot, NULL)) AS latest_failing_slot)"""
            for rule in get_table_rules(table)
        )
        return (
            ledger[table]
            .selectExpr(f"array({stats_sql}) AS rules")
            .selectExpr("inline(rules)")
        )

    return reduce(DataFrame.unionByName, map(summarize_table, TABLES))


def orphan_references(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Find credentials, schemas and attestations that are referenced but have no creation record.

    References and creations are aggregated together instead of joined, avoiding skew on hot keys.
    """
    ledger = open_ledger(spark, source)

    def extract_references(table: Table) -> DataFrame:
        entries = [
            f"'{kind}', {parent_table.key}, {has_type_sql(*creation_types) if table == parent_table else 'false'}"
            for kind, (parent_table, creation_types) in _CREATION_TYPES.items()
            if parent_table.key in table.columns
        ]
        unpivot_sql = (
            f"stack({len(entries)}, {', '.join(entries)}) AS (kind, address, creates)"
        )
        return ledger[table].selectExpr("slot", unpivot_sql)

    referencing_tables = (table for table in TABLES if table != model.EVENTS)
    return (
        reduce(DataFrame.unionByName, map(extract_references, referencing_tables))
        .filter("address != ''")
        .groupBy("kind", "address")
        .agg(
            bool_or("creates").alias("is_created"),
            count("*").alias("referring_rows"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
        .filter("NOT is_created")
        .drop("is_created")
    )


def ledger_slot_gaps(
    spark: SparkSession,
    source: str,
    longer_than: int = model.SLOTS_PER_HOUR,
    ledger: LedgerSource | None = None,
) -> DataFrame:
    """Find long gaps between ledger rows (over an hour by default) and count their pending blocks.

    Pass ``ledger`` to check another store or directory instead of the source's own tables.
    """
    stored_slots = open_ledger(spark, ledger or source).stacked("slot")
    return find_slot_gaps(stored_slots, read_blocks(spark, source), longer_than)


def find_slot_gaps(
    stored_slots: DataFrame, blocks: DataFrame, longer_than: int
) -> DataFrame:
    """Find consecutive stored slots more than ``longer_than`` apart and count the blocks between.

    Such a gap cannot fit within a bucket of that many slots, so each bucket is aggregated to its
    first and last slot and its block counts. The windows then run on one row per bucket: 8,760 per
    year by default.
    """
    bucket = floor(col("slot") / longer_than).alias("span")
    bounds = stored_slots.groupBy(bucket).agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    bucket_stats = (
        bounds.join(blocks.select(bucket, "slot").distinct(), "span", "full")
        .groupBy("span", "first", "last")
        .agg(
            count("slot").alias("blocks"),
            expr("count_if(slot >= first) AS from_first"),
            expr("count_if(slot > last) AS past_last"),
        )
    )
    bucket_window = Window.orderBy("span")
    blocks_through_last = col("blocks_so_far") - col("past_last")
    return (
        bucket_stats.withColumn("blocks_so_far", F.sum("blocks").over(bucket_window))
        .filter("first IS NOT NULL")
        .withColumn("after_slot", lag("last").over(bucket_window))
        .withColumn("blocks_before_gap", lag(blocks_through_last).over(bucket_window))
        .filter(col("first") - col("after_slot") > longer_than)
        .selectExpr(
            "after_slot",
            "first AS before_slot",
            "first - after_slot - 1 AS missing_slots",
            "blocks_so_far - from_first - blocks_before_gap AS waiting_blocks",
        )
    )
