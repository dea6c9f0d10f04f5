"""Replay stored tables through the incremental jobs in batches.

This bootstraps a job's state from historical data using the same code that later updates it.
Every row is delivered unchanged and exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sealbook.model import SlotRange

NUM_BATCHES = 3


def split_slot_ranges(df: DataFrame, num_ranges: int = NUM_BATCHES) -> list[SlotRange]:
    """Return equal-width slot ranges that together cover all rows of ``df``."""
    min_slot, max_slot = df.selectExpr(
        "ifnull(min(slot), 0)", "ifnull(max(slot), 0)"
    ).first()
    width = (max_slot - min_slot) // num_ranges + 1
    return [
        SlotRange(min_slot + i * width, min_slot + (i + 1) * width - 1)
        for i in range(num_ranges)
    ]
