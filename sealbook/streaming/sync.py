"""Ingest the block feed incrementally by slot, tracking progress in an acknowledgement log."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sealbook.ingest.load import ingest
from sealbook.ingest.store import QUARANTINE, LedgerStore
from sealbook.model import FIRST_SLOT, INT, LONG, SLOTS_PER_HOUR, SlotRange, struct_of
from sealbook.session import local_frame
from sealbook.sinks.batches import BatchedTables
from sealbook.sinks.folders import work_folder
from sealbook.sources.blocks import read_blocks
from sealbook.streaming.ranges import RangeStream
from sealbook.streaming.runs import with_retries

SLOTS_PER_BATCH = 10 * 24 * SLOTS_PER_HOUR

_ACK_LOG = "acknowledgements"
_RANGE_SCHEMA = struct_of(
    first_slot=LONG, acked_slot=LONG, blocks=LONG, block_time=LONG
)
_COUNTS_SCHEMA = struct_of(records=LONG, quarantined=LONG, total_records=LONG)
_LOG_ENTRY_SCHEMA = StructType(
    [*struct_of(batch_number=INT), *_RANGE_SCHEMA, *_COUNTS_SCHEMA]
)


class RestartDrill(Exception):
    """Raised to simulate a worst-case crash: after a batch is written but before it is logged."""


class SlotSync:
    """Ingests a source's blocks in ascending slot ranges, regardless of file boundaries.

    Each batch reads its range in place using predicate pushdown. The offset is a slot, so blocks
    that arrive late with a lower slot are skipped; load those with ``ingest`` or ``backfill``.
    """

    def __init__(
        self, store: LedgerStore, source: str, width: int = SLOTS_PER_BATCH
    ) -> None:
        if width < 1:
            raise ValueError("a batch needs at least one slot")
        self._store = store
        self._source = source
        self._width = width
        self._log = BatchedTables(store.spark, f"{store.root}/sync")

    def follow(self, every: str | None = None, drill: bool = False) -> StreamingQuery:
        """Resume after the last acknowledged slot, at the interval ``every`` or until caught up.

        With ``drill``, the first batch raises ``RestartDrill`` and fails the query.
        """
        self._store.create()
        self._log.create({_ACK_LOG: _LOG_ENTRY_SCHEMA})
        stream = RangeStream(self._store.spark, self._log.folder.path, _RANGE_SCHEMA)
        last_planned_slot = max(
            (row.acked_slot for row in stream.announced()), default=FIRST_SLOT - 1
        )

        def plan_batches() -> list[list[Row]]:
            nonlocal last_planned_slot
            ranges = self._ranges_after(last_planned_slot)
            last_planned_slot = ranges[-1].acked_slot if ranges else last_planned_slot
            return [[row] for row in ranges]

        stream.announce(plan_batches())
        return stream.start(
            lambda rows, _: self._take(*rows, drill), plan_batches, every
        )

    def read(self) -> DataFrame:
        """Return one log row per batch, with its lag behind the latest logged block time."""
        log = self._log.read(_ACK_LOG)
        lag_seconds = log.agg(F.max("block_time")).scalar() - col("block_time")
        return log.withColumn("seconds_behind", lag_seconds).drop("block_time")

    def _ranges_after(self, slot: int) -> list[Row]:
        """Return one row per slot range that contains a block after ``slot``, in slot order."""
        slot_bounds = F.min("slot"), F.max("slot")
        return sorted(
            read_blocks(self._store.spark, self._source)
            .filter(f"slot > {slot}")
            .groupBy(expr(f"(slot - {FIRST_SLOT}) div {self._width} AS range"))
            .agg(*slot_bounds, count_distinct("slot"), F.max("block_time"))
            .drop("range")
            .toDF(*_RANGE_SCHEMA.names)
            .collect()
        )

    def _take(self, batch: Row, drill: bool) -> None:
        if self._log.has(label := f"slot-{batch.acked_slot}"):
            return
        store = self._store
        slots = SlotRange(batch.first_slot, batch.acked_slot)
        ingest(store, read_blocks(store.spark, self._source), slots)
        if drill:
            raise RestartDrill

        # Read the counts from the store, so they stay the same if the batch was already ingested.
        records = store.records().selectExpr(
            f"{slots.sql} AS is_own", "true AS is_record"
        )
        rejected = (
            store.read(QUARANTINE).filter(slots.covers()).selectExpr("true", "false")
        )
        predicates = ("is_own AND is_record", "NOT is_record", "is_record")
        counts = (
            records.union(rejected)
            .selectExpr(*(f"count_if({p})" for p in predicates))
            .first()
        )
        entry = len(self._log.history()) + 1, *batch, *counts
        self._log.publish(
            label, {_ACK_LOG: local_frame(store.spark, [entry], _LOG_ENTRY_SCHEMA)}
        )


def stream_sync_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    width: int = SLOTS_PER_BATCH,
    drill: bool = True,
) -> DataFrame:
    """Ingest the block feed in slot ranges and return the acknowledgement log.

    With ``drill``, the job first tests crash recovery by injecting a failure between a batch's
    writes and its acknowledgement. This costs one extra pass over the first batch's slots.
    """
    sync = SlotSync(
        LedgerStore(spark, output or work_folder(spark, "ledger")), source, width
    )
    if drill:
        try:
            sync.follow(drill=True).awaitTermination()
        except StreamingQueryException as exc:
            if RestartDrill.__name__ not in str(exc):
                raise
    with_retries(lambda: sync.follow().awaitTermination())
    return sync.read()
