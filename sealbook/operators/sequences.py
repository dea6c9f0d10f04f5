"""Skew-resistant lag, as-of join and interval operators over each key's history.

A window partitioned by key alone sends a hot key to a single task. Here each key's history is split
into spans of slots. Windows run within a span, and one pre-aggregated row per span carries the
state forward, so a window partition holds at most one span of a key or one row per span. A span is
one minute by default, which splits even a short burst yet gives only half a million spans a year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, floor, last, lit, max_by, struct, when

from sealbook.model import SLOTS_PER_HOUR


def add_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    values: dict[str, Column],
    position: Column | str = "slot",
    span: int = SLOTS_PER_HOUR // 60,
) -> DataFrame:
    """Add a column per entry of ``values`` with its last non-null value in the key's earlier rows.

    ``order_by`` must be non-null, must sort by ``position`` first, and may tie only between rows
    without values. A new column is null where no earlier row has a value.
    """
    temp_cols = {name: f"_own_{name}" for name in values}
    position = col(position) if isinstance(position, str) else position
    with_spans = df.select(
        "*",
        floor(position / span).alias("_span"),
        order_by.alias("_order"),
        *(value.alias(temp_cols[name]) for name, value in values.items()),
    )

    def last_in_span(column: str) -> Column:
        return max_by(column, when(col(column).isNotNull(), col("_order"))).alias(
            column
        )

    def lag_non_null(
        column: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Seed each span with one extra row of values from earlier spans. Its null _order sorts first.
    span_keys = [*keys, "_span"]
    seed_rows = (
        with_spans.groupBy(*span_keys)
        .agg(*map(last_in_span, temp_cols.values()))
        .select(
            *span_keys,
            *(lag_non_null(c, keys, "_span").alias(c) for c in temp_cols.values()),
        )
        .dropna(how="all", subset=list(temp_cols.values()))
    )
    return (
        with_spans.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: lag_non_null(temp_cols[name], span_keys, "_order")
                for name in values
            }
        )
        .filter("_order IS NOT NULL")
        .drop("_span", "_order", *temp_cols.values())
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, *value_cols: str
) -> DataFrame:
    """Add the latest ``value_cols`` from ``versions`` for each row's key, at or before its slot.

    ``versions`` has one row per key and slot, where null leaves a value unchanged. The inputs are
    unioned and forward-filled, which avoids pairing every row with every version.
    """
    versions = versions.select(key, "slot", *value_cols, lit(False).alias("_is_row"))
    timeline = df.withColumn("_is_row", lit(True)).unionByName(versions, True)
    values = {name: col(name) for name in value_cols}
    filled = add_previous_values(timeline, [key], struct("slot", "_is_row"), values)
    return filled.filter("_is_row").drop("_is_row")


def to_intervals(transitions: DataFrame, keys: Sequence[str], is_on: str) -> DataFrame:
    """Convert alternating on/off rows, one per key and slot, to ``from_slot`` and ``to_slot``.

    ``to_slot`` is null for an interval that is still open.
    """
    negated_slot = -col("slot")
    with_end = add_previous_values(
        transitions, keys, negated_slot, {"to_slot": col("slot")}, position=negated_slot
    )
    return with_end.filter(is_on).select(
        *keys, col("slot").alias("from_slot"), "to_slot"
    )
