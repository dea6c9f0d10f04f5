"""External tables in the session catalog. Dropping one does not delete its data files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sealbook.sinks.batches import BatchedTables, partition_columns
from sealbook.sinks.folders import Folder

_MAX_BUCKETS = 64


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_batch_partitions(
    store: BatchedTables, table: str, name: str, as_log: bool = False
) -> str:
    """Register each active batch of ``table`` as a partition of the catalog table ``name``.

    Returns the ``FROM`` and ``WHERE`` clauses that select the current snapshot. They are pinned to
    the latest batch, so a view built on them does not change until it is redefined.
    """
    spark = store.spark
    schema = store.schemas[table]
    batches = store.current()
    partition_cols = partition_columns(schema)
    if not spark.catalog.tableExists(name):
        store.folder.make(table_dir := f"_catalog/tables/{table}")
        spark.sql(f"""CREATE TABLE {name} ({schema.toDDL()}, batch INT) USING parquet
            PARTITIONED BY ({", ".join(["batch", *partition_cols])})
            LOCATION {to_sql_literal(store.folder / table_dir)}""")
    existing_partitions = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    add_clauses = []
    for batch_number, path in store.folders_of(table, batches).items():
        subdirs = (
            (entry for entry in Folder(spark, path).names() if "=" in entry)
            if partition_cols
            else [""]
        )
        for subdir in subdirs:
            if f"batch={batch_number}/{subdir}".rstrip("/") not in existing_partitions:
                values = [
                    f"{column} = {to_sql_literal(subdir.partition('=')[2])}"
                    for column in partition_cols
                ]
                spec = ", ".join([f"batch = {batch_number}", *values])
                add_clauses.append(
                    f"PARTITION ({spec}) LOCATION {to_sql_literal(f'{path}/{subdir}')}"
                )
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(add_clauses)}")

    predicates = [
        (
            f"batch BETWEEN {batches[0].number} AND {batches[-1].number}"
            if batches
            else "false"
        )
    ]
    overwrites = () if as_log else (batch for batch in batches[1:] if batch.replaces)
    predicates += (
        f"(batch >= {batch.number} OR NOT ({batch.replaces.sql}))"
        for batch in overwrites
    )
    return f"FROM {name} WHERE {' AND '.join(predicates)}"


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a persistent view, or atomically replace its query if it already exists."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-bucketed by ``key``, so joins on that key do not shuffle it."""

    spark: SparkSession
    name: str
    key: str
    buckets: int

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one file per bucket. A failed run may leave a partial write."""
        bucketed_df = df.select(*self.read().columns).repartition(
            self.buckets, self.key
        )
        bucketed_df.write.insertInto(self.name)


@contextmanager
def bucketed_table(
    spark: SparkSession, path: str, schema: StructType, key: str, order: str
) -> Iterator[BucketedTable]:
    """Open or create the table at ``path``, bucketed by ``key`` and sorted by ``order``.

    Spark only honours bucketing for catalog tables, so the table is registered for the duration of
    the context. The bucket count is derived from the shuffle partitions at creation and then fixed.
    """
    folder = Folder(spark, path)
    name = f"sealbook_{uuid4().hex}"
    if not folder.names():
        folder.make(
            str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS))
        )
    (num_buckets,) = folder.names()
    spark.sql(f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet
        CLUSTERED BY ({key}) SORTED BY ({order}) INTO {num_buckets} BUCKETS
        LOCATION {to_sql_literal(folder / num_buckets)}""")
    try:
        yield BucketedTable(spark, name, key, int(num_buckets))
    finally:
        spark.sql(f"DROP TABLE {name}")
