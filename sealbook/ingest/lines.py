"""Jobs that validate, deduplicate and ingest the feed's landed JSON lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, monotonically_increasing_id
from pyspark.sql.types import StructType

from sealbook.functions.times import fits_timestamp
from sealbook.ingest.load import backfill, ingest
from sealbook.ingest.store import LedgerStore
from sealbook.model import (
    FIRST_SLOT,
    INT,
    LONG,
    PROGRAM_ID,
    TEXT,
    TIME,
    SlotRange,
    struct_of,
)
from sealbook.operators.pruning import prune_to_batch_slots
from sealbook.sinks.batches import BatchedTables
from sealbook.sinks.folders import scratch, work_folder
from sealbook.sources.block_lines import (
    FEED_BLOCK_SCHEMA,
    LINE_SCHEMA,
    parse_block_lines,
    read_block_lines,
)
from sealbook.sources.cursors import PIPE_ID

FEED = "feed"
BLOCKS = "blocks"
INVALID_LINES = "invalid_lines"
LINE_STATUS = "line_status"
DISPLACED_LINES = "displaced_lines"

_TABLE_SCHEMAS = {
    BLOCKS: StructType([*FEED_BLOCK_SCHEMA, LINE_SCHEMA["line_id"]]),
    DISPLACED_LINES: struct_of(line_id=LONG, slot=LONG),
    INVALID_LINES: LINE_SCHEMA,
    LINE_STATUS: struct_of(
        line_id=LONG, status=TEXT, slot=LONG, timestamp=TIME, instruction_count=INT
    ),
}


def split_block_lines(lines: DataFrame, output: str) -> BatchedTables:
    """Parse the lines once and write the typed ``blocks``, ``invalid_lines`` and ``line_status``.

    Later runs with the same output process only unseen lines, regardless of ID order. If the input
    has no ``line_id`` column, IDs are generated above the current maximum.

    Valid lines are deduplicated by slot: the lowest ``line_id`` is accepted, even if it arrives in a
    later run, and the rest are marked 'repeat'. Duplicates are detected using only slot and line ID
    and removed with an anti join, so block payloads are never aggregated. Read the result with
    ``get_line_statuses`` and ``get_accepted_blocks``.
    """
    feed = BatchedTables(lines.sparkSession, output)
    feed.create(_TABLE_SCHEMAS)
    with scratch(lines.sparkSession) as materialize:
        parsed = materialize(
            parse_block_lines(_filter_unprocessed_lines(lines, feed, materialize))
        )
        valid = parsed.filter("status = 'ok'")
        candidates = valid.selectExpr("line_id", "slot", "true AS is_new")
        if feed.history():
            accepted = prune_to_batch_slots(valid, get_accepted_blocks(feed))
            candidates = candidates.union(
                accepted.selectExpr("line_id", "slot", "false")
            )
        min_line_ids = candidates.groupBy("slot").agg(F.min("line_id").alias("line_id"))
        duplicates = materialize(candidates.join(min_line_ids, "line_id", "left_anti"))

        flagged = parsed.join(
            duplicates.selectExpr("line_id", "'repeat' AS lost"), "line_id", "left"
        )
        statuses = flagged.selectExpr(
            "line_id",
            "coalesce(lost, status) AS status",
            "slot",
            f"if({fits_timestamp('block_time')}, timestamp_seconds(block_time), NULL) AS timestamp",
            "if(slot IS NULL, NULL, coalesce(array_size(instructions), 0)) AS instruction_count",
        )
        tables = {
            BLOCKS: valid.join(duplicates, "line_id", "left_anti"),
            DISPLACED_LINES: duplicates.filter("NOT is_new"),
            INVALID_LINES: parsed.filter("status = 'invalid'"),
            LINE_STATUS: statuses,
        }
        feed.publish("lines", tables)
    return feed


def get_line_statuses(feed: BatchedTables) -> DataFrame:
    """Return the current status of every line, marking superseded lines as 'repeat'."""
    statuses = feed.read(LINE_STATUS)
    displaced = feed.read(DISPLACED_LINES)
    flagged = statuses.join(
        displaced.selectExpr("line_id", "'repeat' AS lost"), "line_id", "left"
    )
    return flagged.withColumn("status", coalesce("lost", "status")).drop("lost")


def get_accepted_blocks(feed: BatchedTables) -> DataFrame:
    """Return the block and ``line_id`` of each slot's 'ok' line."""
    blocks = feed.read(BLOCKS)
    displaced = feed.read(DISPLACED_LINES)
    return (
        blocks
        if displaced.isEmpty()
        else blocks.join(displaced, "line_id", "left_anti")
    )


def _filter_unprocessed_lines(
    lines: DataFrame, feed: BatchedTables, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return lines with no status yet. Late lines are found by ID to avoid shuffling processed text."""
    processed_ids = feed.read(LINE_STATUS).select("line_id")
    last_id = processed_ids.agg(F.max("line_id")).first()[0] if feed.history() else None
    if "line_id" not in lines.columns:
        return lines.withColumn(
            "line_id", monotonically_increasing_id() + (last_id or 0) + 1
        )
    if last_id is None:
        return lines
    newer = lines.filter(f"line_id > {last_id}")
    older = lines.filter(f"line_id <= {last_id}")
    late_ids = materialize(
        older.select("line_id").join(processed_ids, "line_id", "left_anti")
    )
    return (
        newer
        if late_ids.isEmpty()
        else newer.unionByName(older.join(late_ids, "line_id", "left_semi"))
    )


def parse_feed_blocks(raw_lines: DataFrame, store: LedgerStore) -> DataFrame:
    """Parse feed lines read with ``spark.read.text`` and return the blocks to ingest.

    The lines are recorded in the store's ``feed``. Returns the first block ever seen for each slot,
    even if this batch only has duplicates of it, so a run that failed before ingest can be retried.
    """
    feed = split_block_lines(raw_lines.toDF("line"), f"{store.root}/{FEED}")
    batch_slots = feed.read(LINE_STATUS, feed.history()[-1:]).select("slot").dropna()
    return prune_to_batch_slots(batch_slots, get_accepted_blocks(feed)).join(
        batch_slots.distinct(), "slot", "left_semi"
    )


def validate_block_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split landed lines into typed blocks and a quarantine, and return the status of every line.

    The status is 'blank', 'invalid', 'repeat' or 'ok'. Out-of-range timestamps are null.
    """
    lines = read_block_lines(spark, source)
    return get_line_statuses(
        split_block_lines(lines, output or work_folder(spark, "feed"))
    )


def ingest_block_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_slot: int = FIRST_SLOT,
    last_slot: int | None = None,
    program_id: str = PROGRAM_ID,
) -> DataFrame:
    """Ingest blocks from landed lines into the five tables and return one row per stored record.

    The typed blocks and the invalid lines are stored in ``feed`` under the store's root. If a
    late-arriving line supersedes a slot's accepted line, that slot's records are overwritten.
    """
    store = LedgerStore(spark, output or work_folder(spark, "ledger"))
    feed = split_block_lines(read_block_lines(spark, source), f"{store.root}/{FEED}")
    blocks = get_accepted_blocks(feed)
    slot_range = SlotRange(first_slot, last_slot)
    ingest(store, blocks, slot_range, PIPE_ID, program_id)

    displaced = feed.read(DISPLACED_LINES)
    if (count := displaced.count()) and not store.has_batch(
        label := f"displaced-{count}"
    ):
        backfill(
            store,
            blocks.join(displaced, "slot", "left_semi"),
            slot_range,
            program_id,
            label,
        )
    return store.records()
