"""Hourly counts of credentials created, schemas created and attestations issued.

Summaries are stored as additive counts, so each batch is aggregated independently without
rescanning earlier rows, and a late row simply increments its event-time hour.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from sealbook import model
from sealbook.functions.times import utc_date, utc_hour
from sealbook.model import LONG, TEXT, TIME, Table, has_type_column, struct_of
from sealbook.operators.distinct import contents_of
from sealbook.sinks.folders import work_folder
from sealbook.sinks.merged_table import MergedTable
from sealbook.sources.ledger import WEIGHT, LedgerSource, open_ledger, source_label
from sealbook.sources.replay import NUM_BATCHES, split_slot_ranges


@dataclass(frozen=True)
class HourlySummary:
    """Row counts for the given instruction types per UTC hour and ``key``."""

    name: str
    table: Table
    instruction_types: tuple[str, ...]
    key: str
    counts: Mapping[str, str]
    """Maps each count column to its SQL predicate. The first entry counts all rows."""

    @property
    def schema(self) -> StructType:
        return struct_of(
            hour=TIME, **{self.key: TEXT}, **dict.fromkeys(self.counts, LONG)
        )

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the count deltas for each matching ledger row; a ``weight`` of -1 retracts it."""
        weight = f"bigint({WEIGHT})" if WEIGHT in df.columns else "1L"
        deltas = (
            f"if({cond}, {weight}, 0L) AS {name}" for name, cond in self.counts.items()
        )
        filtered_df = df.filter(has_type_column(*self.instruction_types))
        return filtered_df.select(
            utc_hour().alias("hour"), self.key, *map(expr, deltas)
        )

    def combine(self, changes: DataFrame) -> DataFrame:
        """Sum deltas or stored counts by hour and key, dropping groups with all-zero counts."""
        sums = (F.sum(name).alias(name) for name in self.counts)
        not_empty = " OR ".join(f"{name} != 0" for name in self.counts)
        return changes.groupBy("hour", self.key).agg(*sums).filter(not_empty)

    def query(self, source: str) -> str:
        """Return ``combine`` as a SQL query, given its ``FROM`` and ``WHERE`` clauses."""
        sums = ", ".join(f"sum({name}) AS {name}" for name in self.counts)
        subquery = f"SELECT hour, {self.key}, {sums} {source} GROUP BY hour, {self.key}"
        return f"SELECT * FROM ({subquery}) WHERE {next(iter(self.counts))} != 0"

    def stored_in(self, spark: SparkSession, folder: str) -> MergedTable:
        """Return the table that stores this summary under ``folder``."""
        return MergedTable(spark, f"{folder}/{self.name}", self.combine)


CREDENTIALS_CREATED = HourlySummary(
    "credentials_summary",
    model.CREDENTIALS,
    (model.CREATE_CREDENTIAL,),
    "authority",
    {"total_credentials": "true"},
)
SCHEMAS_CREATED = HourlySummary(
    "schemas_summary",
    model.SCHEMAS,
    (model.CREATE_SCHEMA,),
    "credential_pda",
    {"total_schemas": "true", "active_schemas": "is_paused = 0"},
)
ATTESTATIONS_ISSUED = HourlySummary(
    "attestations_hourly_summary",
    model.ATTESTATIONS,
    model.ISSUE_TYPES,
    "schema_pda",
    {"total_issued": "true", "tokenized_count": "is_tokenized = 1"},
)
SUMMARIES = (CREDENTIALS_CREATED, SCHEMAS_CREATED, ATTESTATIONS_ISSUED)


def add_to_summary(
    spark: SparkSession,
    summary: HourlySummary,
    source: LedgerSource,
    output: str | None,
    label: str | None,
) -> DataFrame:
    """Merge the source's rows into the summary stored under ``output`` and return the full summary.

    ``label`` is the batch's idempotency key and defaults to the source's label. Reusing it with
    the same rows is a no-op. Different rows are rejected, since some may already be counted.
    """
    summary_table = summary.stored_in(spark, output or work_folder(spark, "summaries"))
    changes = summary.changes(open_ledger(spark, source)[summary.table])
    summary_table.merge(changes, label or source_label(source), contents_of(changes))
    return summary_table.read()


def credentials_summary(
    spark: SparkSession,
    source: LedgerSource,
    output: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Count credentials created per hour and authority."""
    return add_to_summary(spark, CREDENTIALS_CREATED, source, output, label)


def schemas_summary(
    spark: SparkSession,
    source: LedgerSource,
    output: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Count schemas created per hour and credential, and how many started unpaused."""
    return add_to_summary(spark, SCHEMAS_CREATED, source, output, label)


def attestations_hourly_summary(
    spark: SparkSession,
    source: LedgerSource,
    output: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Count attestations issued per hour and schema, and how many were tokenized."""
    return add_to_summary(spark, ATTESTATIONS_ISSUED, source, output, label)


def daily_issues(hourly_df: DataFrame) -> DataFrame:
    """Roll up hourly counts to totals, active hours and the hourly peak per UTC date and schema."""
    return hourly_df.groupBy(utc_date("hour").alias("date"), "schema_pda").agg(
        F.sum("total_issued").alias("total_issued"),
        F.sum("tokenized_count").alias("tokenized_count"),
        count("*").alias("active_hours"),
        F.max("total_issued").alias("peak_hour_issued"),
    )


def merge_summary_to_daily(
    spark: SparkSession,
    source: LedgerSource,
    output: str | None = None,
    label: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Build the hourly issue summary incrementally, then roll it up to daily metrics."""
    issues = open_ledger(spark, source).issues
    summary_table = ATTESTATIONS_ISSUED.stored_in(
        spark, output or work_folder(spark, "summaries")
    )
    # Batch boundaries depend on the entire input, so a retry must see all rows unchanged.
    input_df = issues.select("slot", "timestamp", "schema_pda", "is_tokenized")
    label = label or source_label(source)
    fingerprint = f"{batches}-{contents_of(input_df)}"
    for i, slots in enumerate(split_slot_ranges(issues, batches)):
        changes = ATTESTATIONS_ISSUED.changes(issues.filter(slots.covers()))
        summary_table.merge(changes, f"{label}-{i}" if i else label, fingerprint)
    return daily_issues(summary_table.read())
