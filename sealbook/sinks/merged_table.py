"""A stored table with one row per key, updated by merging batches of changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sealbook.model import ALL_SLOTS
from sealbook.sinks.batches import Batch, BatchedTables

Combine = Callable[[DataFrame], DataFrame]

_ROWS = "rows"
_TOMBSTONES = "voided"
_HOLDING = "__holding_"
_TOMBSTONE_SUFFIX = "__voiding"


class MergedTable:
    """A plain Parquet table that supports upserts.

    ``combine`` aggregates any mix of stored rows and changes into the table's rows, keeping the
    same columns. It must be commutative and associative (sums, maxima, unions), so the result does
    not depend on how the input is batched or ordered.

    A small table is rewritten on every batch. For a large table that would cost far more than the
    batch itself, so the aggregated changes are stored as deltas and merged on read. The deltas are
    compacted into the base table once they reach ``compaction_ratio`` times its size. Until then,
    whenever ``max_pending`` deltas accumulate, the smaller ones are compacted together.

    If the table has a ``key`` column, a batch can also carry tombstones that delete all earlier
    rows for some keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Combine,
        small_table_bytes: int = 128 << 20,
        max_pending: int = 256,
        key: str | None = None,
        compaction_ratio: int = 1,
    ) -> None:
        self._stored = BatchedTables(spark, root)
        self._combine = combine
        self._small_bytes = small_table_bytes
        self._max_pending = max_pending
        self._key = key
        self._growth = compaction_ratio

    @property
    def root(self) -> str:
        return self._stored.folder.path

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist."""
        tombstone_schemas = (
            {_TOMBSTONES: StructType([schema[self._key]])} if self._key else {}
        )
        self._stored.create({_ROWS: schema, **tombstone_schemas})

    def merge(
        self,
        changes: DataFrame,
        label: str | None = None,
        fingerprint: str = "",
        voids: DataFrame | None = None,
    ) -> None:
        """Upsert ``changes``, first deleting any existing rows for the keys in ``voids``.

        Non-idempotent changes, such as counts, need a ``label``: merging the same label again is a
        no-op. An optional ``fingerprint`` identifies the batch's rows, so that reusing a label with
        different rows raises an error instead of silently dropping them.
        """
        self.create(changes.schema)
        name = _HOLDING.join(filter(None, (label or "merge", fingerprint)))
        for existing in (
            batch.label.removesuffix(_TOMBSTONE_SUFFIX)
            for batch in self._stored.history()
        ):
            if existing.partition(_HOLDING)[0] == label:
                if existing == name:
                    return
                raise ValueError(
                    f"{self.root} already took other rows as {label!r}; "
                    "pass only new rows, with a new label"
                )

        batches = self._stored.current()
        to_compact = batches[self._first_to_fold(batches) :]
        existing_df = self._rows_of(to_compact)
        tombstones = [
            self._stored.read(_TOMBSTONES, [batch])
            for batch in to_compact
            if _is_tombstone_batch(batch)
        ]
        if voids is not None:
            existing_df = existing_df.join(voids, self._key, "anti")
            tombstones.append(voids.select(self._key))
        tables = {_ROWS: self._combine(changes.unionByName(existing_df))}
        if to_compact == batches:
            return self._stored.publish(name, tables, replaces=ALL_SLOTS)
        if tombstones:
            name, tables[_TOMBSTONES] = (
                name + _TOMBSTONE_SUFFIX,
                reduce(DataFrame.union, tombstones).distinct(),
            )
        self._stored.publish(
            name, tables, folds_from=to_compact[0].number if to_compact else None
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the table's rows. ``key_filter`` runs first, so excluded keys are not merged."""
        batches = self._stored.current()
        df = key_filter(self._rows_of(batches))
        return self._combine(df) if len(batches) > 1 else df

    def _rows_of(self, batches: Sequence[Batch]) -> DataFrame:
        """Read ``batches``, excluding rows deleted by a later tombstone among them."""
        start = max(
            (i for i, batch in enumerate(batches) if _is_tombstone_batch(batch)),
            default=0,
        )
        df = self._stored.read(_ROWS, batches[start:])
        if start == 0:
            return df
        tombstones = self._stored.read(_TOMBSTONES, [batches[start]])
        return df.unionByName(
            self._rows_of(batches[:start]).join(tombstones, self._key, "anti")
        )

    def _first_to_fold(self, batches: Sequence[Batch]) -> int:
        """Return the index where compaction starts; earlier batches are left unchanged."""
        sizes = [self._stored.folder.size(batch.name) for batch in batches]
        if sum(sizes) <= self._small_bytes or sum(sizes[1:]) >= self._growth * sizes[0]:
            return 0
        if len(sizes) <= self._max_pending:
            return len(sizes)
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        return next(candidates, len(sizes) - 1)


def _is_tombstone_batch(batch: Batch) -> bool:
    return batch.label.endswith(_TOMBSTONE_SUFFIX)


def max_per_key(*keys: str) -> Combine:
    """Return a ``combine`` function that takes the per-key maximum of every non-key column."""

    def combine(df: DataFrame) -> DataFrame:
        value_columns = [column for column in df.columns if column not in keys]
        return df.groupBy(*keys).agg(
            *(F.max(column).alias(column) for column in value_columns)
        )

    return combine
