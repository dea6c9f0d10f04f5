"""Streaming ingestion of blocks into a ledger store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sealbook.ingest.lines import parse_feed_blocks
from sealbook.ingest.load import ingest
from sealbook.ingest.store import LedgerStore
from sealbook.model import INDEXED_SLOTS, PROGRAM_ID, SlotRange
from sealbook.sinks.folders import Folder, work_folder
from sealbook.sources.blocks import BLOCK_SCHEMA, PENDING_BLOCKS
from sealbook.sources.cursors import PIPE_ID
from sealbook.sources.feeds import LEAST_BATCHES, Feed, Piece
from sealbook.sources.ledger import BYTES_PER_BATCH, table_path
from sealbook.streaming.ranges import follow_feed
from sealbook.streaming.runs import cached, start, with_retries


def start_ingest(
    blocks: DataFrame,
    store: LedgerStore,
    every: str | None = None,
    slots: SlotRange = INDEXED_SLOTS,
    pipe_id: str = PIPE_ID,
    program_id: str = PROGRAM_ID,
    as_text: bool = False,
) -> StreamingQuery:
    """Ingest a block stream, updating the five tables, three summaries, quarantine and cursor.

    Each micro-batch runs a regular batch ingest, which skips slots already in the store. This
    makes it idempotent for both blocks redelivered by the feed and batches retried by Spark.
    With ``as_text``, the stream contains the feed's raw JSON lines instead of parsed blocks.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = parse_feed_blocks(batch_df, store) if as_text else batch_df
        ingest(store, parsed_df, slots, pipe_id, program_id)

    store.create()
    return start(blocks, store.root, cached(ingest_batch), every)


def follow_blocks(
    path: str,
    store: LedgerStore,
    every: str | None = None,
    slots: SlotRange = INDEXED_SLOTS,
    pipe_id: str = PIPE_ID,
    program_id: str = PROGRAM_ID,
    bytes_per_batch: int = BYTES_PER_BATCH,
    batches: int = LEAST_BATCHES,
    stop_after: int | None = None,
) -> StreamingQuery:
    """Like ``start_ingest``, for Parquet blocks at ``path``. A file may be split across batches."""
    parent = Folder(store.spark, f"{path}/..") / ""
    feed = Feed(store.spark, parent, {PENDING_BLOCKS: (path, BLOCK_SCHEMA)})

    def ingest_batch(splits: list[Piece], _: int) -> None:
        ingest(store, feed.read(PENDING_BLOCKS, splits), slots, pipe_id, program_id)

    store.create()
    return follow_feed(
        feed, store.root, ingest_batch, every, bytes_per_batch, batches, stop_after
    )


def stream_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    batches: int = LEAST_BATCHES,
) -> DataFrame:
    """Stream unacknowledged blocks into a store and return the stored records.

    The first run stops after one batch. The second resumes from the checkpoint to ingest the rest.
    """
    store = LedgerStore(spark, output or work_folder(spark, "ledger"))
    path = table_path(source, PENDING_BLOCKS)
    start_query = partial(follow_blocks, path, store, bytes_per_batch=bytes_per_batch)
    with_retries(lambda: start_query(batches=batches, stop_after=1).awaitTermination())
    with_retries(lambda: start_query(batches=batches - 1).awaitTermination())
    return store.records().drop("data_bytes")
