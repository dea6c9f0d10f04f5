"""Storage for ingest output: ledger tables, hourly summaries, quarantine and cursors."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from sealbook.model import ALL_SLOTS, INT, LONG, TABLES, TEXT, Table, struct_of
from sealbook.operators.pruning import (
    buckets_around,
    prune_to_buckets,
    prune_to_batch_slots,
)
from sealbook.session import local_frame
from sealbook.sinks.batches import BatchedTables, partition_columns, partitioned_by
from sealbook.sinks.external import (
    register_batch_partitions,
    create_or_replace_view,
    to_sql_literal,
)
from sealbook.sinks.folders import Folder, scratch
from sealbook.sources.cursors import (
    CURSOR_SCHEMA,
    CURSOR_TABLE,
    PIPE_ID,
    acknowledgement,
    get_last_acked_slot,
)
from sealbook.sources.ledger import WEIGHT, change_schema
from sealbook.summaries.hourly import SUMMARIES, HourlySummary

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
STORED_SLOTS = "stored_slots"
HIGH_WATER_MARK = "high_water"

RowsByTable = Mapping[str, DataFrame]

# Lineage columns, appended after a table's own columns. They are null for imported rows.
LINEAGE_SCHEMA = struct_of(
    transaction_index=INT, instruction_address=TEXT, data_bytes=INT
)

_SLOT_MASK_SCHEMA = struct_of(slot=LONG, held_by=INT)
_QUARANTINE_SCHEMA = struct_of(
    slot=LONG,
    transaction_index=INT,
    instruction_address=TEXT,
    instruction_type=TEXT,
    reason=TEXT,
    data_hex=TEXT,
)


def table_mask(tables: Sequence[Table]) -> int:
    """Encode a set of ledger tables as a bitmask with one bit per table."""
    return sum(1 << TABLES.index(table) for table in tables)


class LedgerStore:
    """A ledger stored under one root directory. Commits are atomic across all of its tables.

    ``tables`` can restrict a job to a subset of the five ledger tables. Jobs with different subsets
    can share a root, because the store tracks which tables have ingested each slot, and each
    table's high-water mark across all jobs.

    Ledger tables are partitioned by instruction type, and each file is sorted by slot and key.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: Sequence[Table] = TABLES
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = tuple(tables)
        self._summaries = [
            summary for summary in SUMMARIES if summary.table in self.tables
        ]
        self._stored = BatchedTables(spark, root)

    def create(self) -> None:
        """Create the ledger, summary and metadata tables if they do not exist."""
        schemas = {
            table.name: StructType([*table.schema, *LINEAGE_SCHEMA])
            for table in self.tables
        }
        self._stored.extend(
            {
                **{
                    name: partitioned_by(schema, "instruction_type")
                    for name, schema in schemas.items()
                },
                **{table.change_log: change_schema(table) for table in self.tables},
                **{summary.name: summary.schema for summary in self._summaries},
                QUARANTINE: _QUARANTINE_SCHEMA,
                STORED_SLOTS: _SLOT_MASK_SCHEMA,
                HIGH_WATER_MARK: _SLOT_MASK_SCHEMA,
                CURSOR_TABLE: CURSOR_SCHEMA,
            }
        )

    def exists(self) -> bool:
        return self._stored.exists()

    def present_tables(self) -> list[Table]:
        """Return the ledger tables that any job has created under the root."""
        schemas = self._stored.schemas
        return [table for table in TABLES if table.name in schemas]

    def version(self) -> int:
        """Return the number of published batches."""
        return len(self._stored.history())

    def is_empty(self) -> bool:
        return not self.version()

    def has_batch(self, label: str) -> bool:
        return self._stored.has(label)

    def read(self, name: str) -> DataFrame:
        """Read a ledger table (with ``LINEAGE_SCHEMA`` columns), the quarantine or stored slots."""
        return self._stored.read(name)

    def records(self) -> DataFrame:
        """Union the ledger tables: common and lineage columns, ``table_name``, ``record_key``."""
        batches = self._stored.current()
        table_dfs = (
            self._stored.read(table.name, batches).selectExpr(
                "slot",
                "transaction_index",
                "instruction_address",
                *table.columns[1:4],
                f"'{table.name}' AS table_name",
                f"{table.key} AS record_key",
                "data_bytes",
            )
            for table in self.tables
        )
        return reduce(DataFrame.unionByName, table_dfs)

    def summary(self, summary: HourlySummary) -> DataFrame:
        return summary.combine(self._stored.read(summary.name, as_log=True))

    def cursors(self) -> DataFrame:
        """Return the full acknowledgement log for all jobs."""
        return self._stored.read(CURSOR_TABLE, as_log=True)

    def cursor(self, pipe_id: str = PIPE_ID) -> int:
        return get_last_acked_slot(self.cursors(), pipe_id)

    def high_water(self) -> dict[Table, int]:
        """Return the highest slot acknowledged by any job, for each table that has one."""
        max_exprs = (
            f"max(if(held_by & {table_mask([table])} = 0, NULL, slot))"
            for table in TABLES
        )
        slots = (
            self._stored.read(HIGH_WATER_MARK, as_log=True)
            .selectExpr(*max_exprs)
            .first()
        )
        return {
            table: slot
            for table, slot in zip(TABLES, slots, strict=True)
            if slot is not None
        }

    def acknowledgement(self, pipe_id: str, slot: int) -> RowsByTable:
        """Build the rows recording that a job has processed ``self.tables`` up to ``slot``."""
        high_water_df = local_frame(
            self.spark, [(slot, table_mask(self.tables))], _SLOT_MASK_SCHEMA
        )
        return {
            CURSOR_TABLE: acknowledgement(self.spark, pipe_id, slot),
            HIGH_WATER_MARK: high_water_df,
        }

    def register_views(self) -> None:
        """Register the tables, summaries, quarantine and cursors as temporary views."""
        existing_tables = self.present_tables()
        for name in (*(table.name for table in existing_tables), QUARANTINE):
            self.read(name).createOrReplaceTempView(name)
        for summary in (
            summary for summary in SUMMARIES if summary.table in existing_tables
        ):
            self.summary(summary).createOrReplaceTempView(summary.name)
        self.cursors().createOrReplaceTempView(CURSOR_TABLE)

    def register(self, namespace: str) -> None:
        """Register the ledger tables and summaries as persistent views in a catalog namespace.

        Any session using that catalog can then query them in SQL. The views read tables in
        ``<namespace>_files``, whose partitions point to the store's directories. Every later commit
        refreshes the views. Registering is idempotent and catches up on any missed commits.
        """
        if not re.fullmatch(r"[a-z]\w*", namespace, re.ASCII):
            raise ValueError(
                f"a namespace takes only letters, digits and '_': {namespace!r}"
            )
        self.create()
        catalog = self.spark.catalog
        files_namespace = f"{namespace}_files"
        root_path = self._stored.folder.path
        if catalog.databaseExists(files_namespace):
            has_conflict = catalog.getDatabase(files_namespace).description != root_path
        else:
            names = (f"{namespace}.{table.name}" for table in (*TABLES, *SUMMARIES))
            has_conflict = any(map(catalog.tableExists, names))
        if has_conflict:
            raise ValueError(
                f"the namespace {namespace} holds other tables than those of {root_path}"
            )
        for name in (namespace, files_namespace):
            clauses = f"COMMENT {to_sql_literal(root_path)} LOCATION {to_sql_literal(f'{root_path}/_catalog/homes/{name}')}"
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} {clauses}")
        self._stored.folder.make(f"_catalog/namespaces/{namespace}")
        self._update_catalog()

    def append(
        self, label: str, table_dfs: RowsByTable, final_dfs: RowsByTable | None = None
    ) -> None:
        """Append rows and update the summaries. ``final_dfs`` are written after all other rows."""
        summary_dfs = {
            s.name: s.combine(s.changes(table_dfs[s.table.name]))
            for s in self._summaries
        }
        self._stored.publish(
            label, self._in_order(table_dfs) | summary_dfs, final_dfs or {}
        )
        self._update_catalog()

    def replace(self, label: str, slots_df: DataFrame, table_dfs: RowsByTable) -> None:
        """Overwrite the given slots with the given rows in a single commit.

        Only buckets covering target slots that are already stored are rewritten. For up to a few
        thousand slots, however scattered, each slot is its own bucket, and backfilling an outage is
        a plain append. Summaries are updated, and net changes are logged for downstream streams.
        """
        with scratch(self.spark) as checkpoint:
            stored_slots_df = prune_to_batch_slots(slots_df, self.read(STORED_SLOTS))
            buckets = buckets_around(
                checkpoint(stored_slots_df.join(slots_df, "slot", "left_semi"))
            )
        if not buckets.numbers:
            return self.append(label, table_dfs)

        self._require_all_tables()
        output_dfs, change_dfs = {}, {}
        for name, new_df in table_dfs.items():
            old_df, output_dfs[name] = (
                prune_to_buckets(self.read(name), buckets),
                new_df,
            )
            if buckets.bits:
                output_dfs[name] = old_df.join(
                    slots_df, "slot", "left_anti"
                ).unionByName(new_df)
                old_df = old_df.join(slots_df, "slot", "left_semi")
            inserts_df = new_df.withColumn(WEIGHT, lit(1))
            change_dfs[name] = old_df.withColumn(WEIGHT, lit(-1)).unionByName(
                inserts_df
            )
        log_dfs = {
            table.change_log: _compute_net_changes(change_dfs[table.name], table)
            for table in self.tables
        }
        summary_dfs = {
            s.name: s.combine(s.changes(change_dfs[s.table.name]))
            for s in self._summaries
        }
        self._stored.publish(
            label, self._in_order(output_dfs) | log_dfs | summary_dfs, replaces=buckets
        )
        self._update_catalog()

    def rewrite(self, label: str, table_dfs: RowsByTable) -> None:
        """Rewrite all current rows, in the given layout, as one batch that supersedes the rest."""
        self._require_all_tables()
        self.create()
        summary_dfs = {
            summary.name: self.summary(summary) for summary in self._summaries
        }
        log_dfs = {
            name: self._stored.read(name, as_log=True)
            for name in (CURSOR_TABLE, HIGH_WATER_MARK)
        }
        self._stored.publish(
            label, self._in_order(table_dfs) | summary_dfs | log_dfs, replaces=ALL_SLOTS
        )
        self._update_catalog()

    def _update_catalog(self) -> None:
        if not self._stored.folder.has(namespaces_dir := "_catalog/namespaces"):
            return
        for namespace in Folder(
            self.spark, self._stored.folder / namespaces_dir
        ).names():
            if self.spark.catalog.databaseExists(namespace):
                self._update_namespace(namespace)
            else:
                log.warning(
                    "%s: this session has no namespace %s to update",
                    self.root,
                    namespace,
                )

    def _update_namespace(self, namespace: str) -> None:
        def register_source(name: str, as_log: bool = False) -> str:
            return register_batch_partitions(
                self._stored, name, f"{namespace}_files.{name}", as_log
            )

        existing_tables = self.present_tables()
        views = {
            t.name: f"SELECT {', '.join(t.columns)} {register_source(t.name)}"
            for t in existing_tables
        }
        for summary in (
            summary for summary in SUMMARIES if summary.table in existing_tables
        ):
            views[summary.name] = summary.query(
                register_source(summary.name, as_log=True)
            )
        for name, query in views.items():
            create_or_replace_view(self.spark, f"{namespace}.{name}", query)

    def _in_order(self, table_dfs: RowsByTable) -> dict[str, DataFrame]:
        """Sort ledger tables within partitions so each output file is ordered by slot and key."""
        sorted_dfs = dict(table_dfs)
        schemas = self._stored.schemas
        for table in self.tables:
            sort_columns = *partition_columns(schemas[table.name]), "slot", table.key
            sorted_dfs[table.name] = table_dfs[table.name].sortWithinPartitions(
                *sort_columns
            )
        return sorted_dfs

    def _require_all_tables(self) -> None:
        if missing := [
            table.name for table in self.present_tables() if table not in self.tables
        ]:
            raise ValueError(
                f"replacing rows in {self.root} must include its tables {missing}"
            )


def _compute_net_changes(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return the weighted rows left after cancelling identical delete and insert pairs."""
    net_df = changes_df.groupBy(*table.columns).agg(
        F.sum(WEIGHT).cast("int").alias("net")
    )
    return net_df.withColumn(
        WEIGHT, expr("explode(array_repeat(int(sign(net)), abs(net)))")
    )
