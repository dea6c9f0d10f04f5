"""Scan pruning that limits reads of a large table to the slots relevant to a small batch."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from sealbook.model import SLOTS_PER_HOUR, SlotBuckets

MAX_BUCKETS = 2_048

_MAX_RANGES = 256
_MAX_BUCKET_RANGES = 16
_MAX_PERIODS = 16_384


def prune_to_batch_slots(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter ``stored`` to ranges covering the batch's slots. Other slots may be included.

    The scan filter has one range for each day in the batch, so a late-arriving row adds at most one
    day to the scan, not all the time since. If there are too many ranges, the closest are merged.
    """
    return stored.filter(
        _build_range_predicate(
            _collect_slot_ranges(batch, 24 * SLOTS_PER_HOUR), _MAX_RANGES
        )
    )


def buckets_around(
    slots: DataFrame, most: int = MAX_BUCKETS, bits: int = 0
) -> SlotBuckets:
    """Cover the slots with up to ``most`` buckets, widening them from 2^``bits`` as needed."""
    bucket_rows = slots.select(shiftright("slot", bits)).distinct().take(most + 1)
    if len(bucket_rows) > most:
        return buckets_around(slots, most, bits + 3)
    return SlotBuckets(bits, tuple(sorted(bucket for (bucket,) in bucket_rows)))


def prune_to_buckets(stored: DataFrame, buckets: SlotBuckets) -> DataFrame:
    """Filter ``stored`` to the given buckets, with a scan filter that skips the widest gaps."""
    return stored.filter(
        _build_range_predicate(buckets.ends, _MAX_BUCKET_RANGES)
    ).filter(buckets.covers())


def _build_range_predicate(ranges: Sequence[tuple[int, int]], most: int) -> str:
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = sorted({0, *gap_indices[: most - 1], len(ranges)})
    clauses = (
        f"slot BETWEEN {ranges[a][0]} AND {ranges[b - 1][1]}"
        for a, b in pairwise(splits)
    )
    return " OR ".join(clauses) or "false"


def _collect_slot_ranges(batch: DataFrame, period: int) -> list[tuple[int, int]]:
    """Collect the min and max slot per period, using longer periods if there are too many."""
    bounds = batch.groupBy(expr(f"slot div {period}")).agg(F.min("slot"), F.max("slot"))
    ranges = sorted((first, last) for _, first, last in bounds.take(_MAX_PERIODS + 1))
    return (
        ranges
        if len(ranges) <= _MAX_PERIODS
        else _collect_slot_ranges(batch, period * 64)
    )
