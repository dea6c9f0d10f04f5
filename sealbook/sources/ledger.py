"""Readers for the five ledger tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from sealbook import model
from sealbook.model import Table, has_type_column
from sealbook.session import local_frame
from sealbook.sinks.batches import BatchedTables

BYTES_PER_BATCH = 16 << 30

# In a store's changelog, 1 marks an inserted row and -1 a deleted row.
WEIGHT = "weight"


class Ledger:
    """The five ledger tables as DataFrames, each opened lazily on first access."""

    def __init__(self, read_table: Callable[[Table], DataFrame]) -> None:
        self._read = cache(read_table)

    @staticmethod
    def of(tables: Mapping[Table, DataFrame]) -> Ledger:
        """Build a ledger from existing DataFrames, such as catalog tables."""
        return Ledger(tables.__getitem__)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    @property
    def credentials(self) -> DataFrame:
        return self[model.CREDENTIALS]

    @property
    def schemas(self) -> DataFrame:
        return self[model.SCHEMAS]

    @property
    def attestations(self) -> DataFrame:
        return self[model.ATTESTATIONS]

    @property
    def tokenization(self) -> DataFrame:
        return self[model.TOKENIZATION]

    @property
    def events(self) -> DataFrame:
        return self[model.EVENTS]

    @property
    def issues(self) -> DataFrame:
        """The rows that issue a plain or tokenized attestation."""
        return self.attestations.filter(has_type_column(*model.ISSUE_TYPES))

    @property
    def token_issues(self) -> DataFrame:
        return self.attestations.filter(has_type_column(model.ISSUE_TOKEN))

    @property
    def closes(self) -> DataFrame:
        return self.attestations.filter(has_type_column(*model.CLOSE_TYPES))

    @property
    def lifecycle(self) -> DataFrame:
        """The issue and close rows with a non-empty attestation address."""
        has_pda = col("attestation_pda") != ""
        return self.attestations.filter(
            has_type_column(*model.ISSUE_TYPES, *model.CLOSE_TYPES) & has_pda
        )

    @property
    def created_credentials(self) -> DataFrame:
        return self.credentials.filter(has_type_column(model.CREATE_CREDENTIAL))

    @property
    def created_schemas(self) -> DataFrame:
        return self.schemas.filter(has_type_column(model.CREATE_SCHEMA))

    @property
    def definitions(self) -> DataFrame:
        """The rows that define the fields of a schema address: creations and new versions."""
        return self.schemas.filter(has_type_column(*model.SCHEMA_DEFINITION_TYPES))

    def first_definitions(self, *columns: str) -> DataFrame:
        """Return ``columns`` from the first definition of each ``schema_pda`` in ledger order."""
        sort_key = model.SCHEMAS.order(
            through=max(columns, key=model.SCHEMAS.columns.index)
        )
        first_df = self.definitions.groupBy("schema_pda").agg(
            F.min(sort_key).alias("first")
        )
        return first_df.select("schema_pda", *(f"first.{column}" for column in columns))

    def stacked(
        self, *columns: str, tables: Iterable[Table] = model.TABLES
    ) -> DataFrame:
        """Union ``columns`` across ``tables``, adding each table's label as ``table_name``."""
        dfs = (
            self[t].selectExpr(f"'{t.label}' AS table_name", *columns) for t in tables
        )
        return reduce(DataFrame.unionByName, dfs)


LedgerSource = str | Ledger


def table_path(folder: str, name: str) -> str:
    """Return the path of a plain Parquet table in ``folder``; it may be a file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def source_label(source: LedgerSource) -> str:
    """Return a source's batch label: unique per folder, but shared by all ``Ledger`` instances."""
    if isinstance(source, Ledger):
        return "ledger"
    return f"folder-{sha256(str(source).rstrip('/').encode()).hexdigest()[:16]}"


def open_ledger(spark: SparkSession, source: LedgerSource) -> Ledger:
    """Open a ledger from a folder of plain Parquet tables or from a store written by ingest.

    A store is read as a snapshot: batches published after this call are not visible in any table.
    Tables that do not exist in the store yet are returned as empty DataFrames.
    """
    if isinstance(source, Ledger):
        return source
    store = BatchedTables(spark, source)
    if not store.exists():
        return Ledger(
            lambda t: spark.read.schema(t.schema).parquet(table_path(source, t.name))
        )
    batches = store.current()
    stored_schemas = store.schemas

    def read_table(table: Table) -> DataFrame:
        if table.name not in stored_schemas:
            return local_frame(spark, [], table.schema)
        return store.read(table.name, batches).selectExpr(*table.columns)

    return Ledger(read_table)


def change_schema(table: Table) -> StructType:
    return StructType([*table.schema, StructField(WEIGHT, model.INT)])


def file_stream(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that reads files in place, oldest first.

    Each micro-batch is capped at ``bytes_per_batch`` but always includes at least one file.
    """
    # By default, Spark would skip a file that lands with a modification time over a week old.
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def register_views(spark: SparkSession, source: LedgerSource) -> None:
    """Register the five tables as temporary views under their table names."""
    ledger = open_ledger(spark, source)
    for table in model.TABLES:
        ledger[table].createOrReplaceTempView(table.name)
