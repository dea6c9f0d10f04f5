"""Ingest job cursors: each row acknowledges that a job has processed everything up to a slot."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sealbook.model import FIRST_SLOT, LONG, TEXT, TIME, struct_of
from sealbook.session import local_frame
from sealbook.sources.ledger import table_path

CURSOR_SCHEMA = struct_of(pipe_id=TEXT, slot=LONG, acked_at=TIME)
CURSOR_TABLE = "sync_cursor"
PIPE_ID = "attestations"


def read_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``sync_cursor`` table, which holds the cursors of all jobs."""
    return spark.read.schema(CURSOR_SCHEMA).parquet(table_path(folder, CURSOR_TABLE))


def get_last_acked_slot(cursors: DataFrame, pipe_id: str = PIPE_ID) -> int:
    """Return a job's highest acknowledged slot, or ``FIRST_SLOT - 1`` if there is none."""
    slot = cursors.filter(col("pipe_id") == pipe_id).agg(F.max("slot")).first()[0]
    return FIRST_SLOT - 1 if slot is None else slot


def acknowledgement(spark: SparkSession, pipe_id: str, slot: int) -> DataFrame:
    """Build a cursor row that records a job's progress up to and including ``slot``."""
    now = datetime.now(timezone.utc).replace(microsecond=0)
    return local_frame(spark, [(pipe_id, slot, now)], CURSOR_SCHEMA)
