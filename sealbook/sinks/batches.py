"""Groups of Parquet tables that are committed together in atomic batches.

A batch is written to a staging directory and then renamed into place::

    <root>/_tables.json                                  the declared schemas
    <root>/_tables.2.<table>.json                        schemas of tables added as of batch 2
    <root>/00000001.history.add/<table>/part-*.parquet
    <root>/00000002.backfill.replace_100_200/<table>/<partition>=<value>/...
    <root>/00000003.repair.replace_buckets/_buckets.json the slot buckets the batch overwrites

The rename is the commit: readers see all tables of a batch or none, and a failed run leaves only
a staging directory that readers ignore. A batch appends rows, overwrites some slots of all earlier
batches, or compacts the most recent batches. Committed files are never modified or deleted.

Each root supports one writer at a time and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from sealbook.model import ALL_SLOTS, SlotBuckets, SlotRange
from sealbook.session import run_concurrently
from sealbook.sinks.folders import Folder

SCHEMA_FILE = "_tables.json"
STAGING = "_staging"

_BUCKETS_FILE = "_buckets.json"
_PARTITION = "partition"

_LABEL_PATTERN = r"[\w-]+"
_OPERATION_PATTERN = r"add|fold_(\d+)|replace_(-?\d*)_(-?\d*)|replace_buckets"
_BATCH_NAME = re.compile(rf"(\d+)\.({_LABEL_PATTERN})\.(?:{_OPERATION_PATTERN})")
_FILE_NAME = re.compile(
    rf"/{_BATCH_NAME.pattern}/(?P<table>\w+)/(?:\w+=[^/]*/)?[^/]+\Z"
)
_SCHEMA_NAME = re.compile(r"_tables(?:\.(\d+)\.\w+)?\.json")


def partitioned_by(schema: StructType, column: str) -> StructType:
    """Return the schema with ``column`` marked as the partition column within each batch."""
    partition_field = StructField(
        column, schema[column].dataType, metadata={_PARTITION: True}
    )
    return StructType(
        [partition_field if field.name == column else field for field in schema]
    )


def partition_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.metadata.get(_PARTITION)]


def parquet_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader whose partition discovery works across multiple batch directories."""
    return spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)


@dataclass(frozen=True)
class Batch:
    """A committed batch. Its directory name encodes all its metadata except the bucket list."""

    number: int
    label: str
    replaces: SlotRange | SlotBuckets | None
    folds_from: int | None = None

    @property
    def name(self) -> str:
        operation = f"fold_{self.folds_from}" if self.folds_from else "add"
        if isinstance(self.replaces, SlotBuckets):
            operation = "replace_buckets"
        elif self.replaces:
            bounds = (self.replaces.first, self.replaces.last)
            operation = "replace_" + "_".join(
                "" if slot is None else str(slot) for slot in bounds
            )
        return f"{self.number:08d}.{self.label}.{operation}"

    @staticmethod
    def named(
        name: str, load_buckets: Callable[[str], SlotBuckets] | None = None
    ) -> Batch | None:
        if not (match := _BATCH_NAME.fullmatch(name)):
            return None
        if name.endswith(".replace_buckets"):
            return Batch(int(match[1]), match[2], load_buckets(name))
        folds_from, *bounds = (
            int(digits) if digits else None for digits in match.groups()[2:]
        )
        replaces = None if match[4] is None else SlotRange(*bounds)
        return Batch(int(match[1]), match[2], replaces, folds_from)


class BatchedTables:
    """A group of batch-committed tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self._schemas_in = cache(self._read_schemas)
        self._buckets_of = cache(self._read_buckets)

    @staticmethod
    def place_of(file_path: str) -> tuple[int, str]:
        """Parse the batch number and table name from a data file path."""
        match = _FILE_NAME.search(file_path)
        return int(match[1]), match["table"]

    def exists(self) -> bool:
        return self.folder.has(SCHEMA_FILE)

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create the tables if the root is new; raise if its tables or schemas do not match."""
        if not self.exists():
            self._declare(schemas, SCHEMA_FILE)
        if _schema_strings(self.schemas) != _schema_strings(schemas):
            raise ValueError(
                f"{self.folder.path} holds other tables: {_schema_strings(self.schemas)}"
            )

    def extend(self, schemas: Mapping[str, StructType]) -> None:
        """Create any of the given tables that are missing.

        An existing root must already contain at least one of them, with matching schemas.
        """
        if not self.exists():
            return self.create(schemas)
        existing = _schema_strings(self.schemas)
        requested = _schema_strings(schemas)
        common = existing.keys() & requested.keys()
        if not common or any(existing[name] != requested[name] for name in common):
            raise ValueError(f"{self.folder.path} holds other tables: {existing}")
        if missing := {
            name: schema for name, schema in schemas.items() if name not in existing
        }:
            self._declare(
                missing,
                f"_tables.{_next_batch_number(self.history())}.{min(missing)}.json",
            )

    @property
    def schemas(self) -> dict[str, StructType]:
        return {name: schema for name, (schema, _) in self._declared().items()}

    def history(self) -> list[Batch]:
        """Return all committed batches, oldest first."""
        parsed = (Batch.named(name, self._buckets_of) for name in self.folder.names())
        return [batch for batch in parsed if batch]

    def current(self) -> list[Batch]:
        """Return the active batches: those not superseded by a full overwrite or compaction."""
        batches: list[Batch] = []
        for batch in self.history():
            if first_superseded := (
                1 if batch.replaces == ALL_SLOTS else batch.folds_from
            ):
                batches = [
                    earlier for earlier in batches if earlier.number < first_superseded
                ]
            batches.append(batch)
        return batches

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has ever been committed."""
        return any(batch.label == label for batch in self.history())

    def read(
        self, table: str, batches: Sequence[Batch] | None = None, as_log: bool = False
    ) -> DataFrame:
        """Read a table's latest snapshot, or the one given by an earlier result of ``current``.

        With ``as_log``, partial slot overwrites are treated as appends and remove no rows.
        """
        batches = self.current() if batches is None else batches
        overwrite_indices = (
            i for i, batch in enumerate(batches) if batch.replaces and not as_log
        )
        start = max(overwrite_indices, default=0)
        df = self._files_of(table, batches[start:])
        if start == 0:
            return df
        earlier_df = self.read(table, batches[:start]).filter(
            ~batches[start].replaces.covers()
        )
        return earlier_df.unionByName(df)

    def folders_of(self, table: str, batches: Sequence[Batch]) -> dict[int, str]:
        """Return the table's directories in the given batches, keyed by batch number."""
        return self._folders(table, self._declared()[table][1], batches)

    def last_rewrite(self) -> int:
        """Return the batch number of the latest full overwrite, or 0 if there is none."""
        return max(
            (b.number for b in self.history() if b.replaces == ALL_SLOTS), default=0
        )

    def publish(
        self,
        label: str,
        *steps: Mapping[str, DataFrame],
        replaces: SlotRange | SlotBuckets | None = None,
        folds_from: int | None = None,
    ) -> None:
        """Write one batch and commit it.

        Each step maps table names to DataFrames. Steps run sequentially, and the tables within a
        step are written concurrently. Tables absent from every step get no rows. With
        ``folds_from``, the new batch supersedes the batch of that number and all later ones.
        """
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a batch label takes only letters, digits, '_' and '-': {label!r}"
            )
        staging_dir = f"{STAGING}/{uuid4().hex}"
        history = self.history()
        schemas = self.schemas

        def write_table(entry: tuple[str, DataFrame]) -> None:
            table, df = entry
            writer = df.selectExpr(*schemas[table].fieldNames()).write
            partition_cols = partition_columns(schemas[table]) or None
            writer.parquet(
                self.folder / f"{staging_dir}/{table}", partitionBy=partition_cols
            )

        for step in steps:
            run_concurrently(self.spark, write_table, step.items())
        for table in set(schemas).difference(*steps):
            self.folder.make(f"{staging_dir}/{table}")
        if isinstance(replaces, SlotBuckets):
            self.folder.write_text(
                f"{staging_dir}/{_BUCKETS_FILE}", json.dumps(astuple(replaces))
            )
        if self.history() != history:
            raise RuntimeError(
                f"another job wrote to {self.folder.path}; nothing was committed"
            )
        self.folder.rename(
            staging_dir,
            Batch(_next_batch_number(history), label, replaces, folds_from).name,
        )

    def consolidate(self, tables: Mapping[str, DataFrame], *sort_cols: str) -> None:
        """Replace all batches with ``tables``, range-partitioned and sorted by ``sort_cols``.

        Each table uses only the sort columns it contains.
        """

        def cluster_by_range(df: DataFrame) -> DataFrame:
            cols = [column for column in sort_cols if column in df.columns]
            return (
                df.repartitionByRange(*cols).sortWithinPartitions(*cols) if cols else df
            )

        clustered_tables = {name: cluster_by_range(df) for name, df in tables.items()}
        self.publish("consolidate", clustered_tables, replaces=ALL_SLOTS)

    def _declare(self, schemas: Mapping[str, StructType], file_name: str) -> None:
        schemas_json = {
            name: schema.toNullable().jsonValue() for name, schema in schemas.items()
        }
        self.folder.write_text(
            staging_file := f"{STAGING}/{uuid4().hex}", json.dumps(schemas_json)
        )
        self.folder.rename(staging_file, file_name)

    def _read_schemas(self, file_name: str) -> dict[str, StructType]:
        schemas_json = json.loads(self.folder.read_text(file_name))
        return {
            name: StructType.fromJson(schema) for name, schema in schemas_json.items()
        }

    def _read_buckets(self, batch_name: str) -> SlotBuckets:
        bits, bucket_ids = json.loads(
            self.folder.read_text(f"{batch_name}/{_BUCKETS_FILE}")
        )
        return SlotBuckets(bits, tuple(bucket_ids))

    def _declared(self) -> dict[str, tuple[StructType, int]]:
        """Return each table's schema and the number of the first batch that includes it."""
        return {
            name: (schema, int(match[1] or 1))
            for match in filter(None, map(_SCHEMA_NAME.fullmatch, self.folder.names()))
            for name, schema in self._schemas_in(match[0]).items()
        }

    def _folders(
        self, table: str, min_batch: int, batches: Sequence[Batch]
    ) -> dict[int, str]:
        return {
            b.number: self.folder / f"{b.name}/{table}"
            for b in batches
            if b.number >= min_batch
        }

    def _files_of(self, table: str, batches: Sequence[Batch]) -> DataFrame:
        schema, min_batch = self._declared()[table]
        paths = self._folders(table, min_batch, batches).values()
        df = parquet_reader(self.spark, schema).parquet(*paths)
        return df.selectExpr(*schema.names) if partition_columns(schema) else df


def _next_batch_number(history: Sequence[Batch]) -> int:
    return history[-1].number + 1 if history else 1


def _schema_strings(schemas: Mapping[str, StructType]) -> dict[str, str]:
    return {name: schema.simpleString() for name, schema in schemas.items()}
