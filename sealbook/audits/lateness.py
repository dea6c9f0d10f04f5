"""Measure late-arriving feed rows to help choose a watermark delay for hourly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_seconds

from sealbook.functions.times import DAY, HOUR, period_number
from sealbook.model import (
    INT,
    ISSUE_TYPES,
    LONG,
    TEXT,
    TIME,
    has_type_column,
    struct_of,
)
from sealbook.operators.joins import salted_join
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import table_path

# Attestation rows as received by a feed consumer. Each delivery arrived in full before any
# delivery with a higher number.
RECEIVED_SCHEMA = struct_of(
    feed_id=LONG, delivery=INT, timestamp=TIME, instruction_type=TEXT
)
RECEIVED_TABLE = "attestation_feed"

DELAYS_SECONDS = (0, HOUR // 4, HOUR, 2 * HOUR, 6 * HOUR, DAY, 7 * DAY, 30 * DAY)


def allowed_delay_tradeoff(spark: SparkSession, source: str) -> DataFrame:
    """Count, per candidate delay, the issues that would arrive after their hourly window closed.

    A window closes once a delivery contains an issue at least the delay past the window's end. Use
    this to choose the watermark delay for ``stream_hourly_finalized``. Rows are not deduplicated.
    """
    feed = spark.read.schema(RECEIVED_SCHEMA).parquet(
        table_path(source, RECEIVED_TABLE)
    )
    hourly_counts = materialize(
        feed.filter(has_type_column(*ISSUE_TYPES))
        .groupBy("delivery", period_number("timestamp", HOUR).alias("hour"))
        .agg(
            count("*").alias("issues"), unix_seconds(F.max("timestamp")).alias("newest")
        )
    )
    # The unpartitioned window runs on only one row per delivery.
    prior_deliveries = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_times = hourly_counts.groupBy("delivery").agg(
        F.max(F.max("newest")).over(prior_deliveries).alias("seen")
    )

    def build_metrics_sql(delay_seconds: int) -> str:
        is_late_sql = f"seen - (hour + 1) * {HOUR} >= {delay_seconds}"
        return f"""struct({delay_seconds} AS allowed_delay,
            coalesce(sum(if({is_late_sql}, issues, 0)), 0) AS late_issues,
            sum(if({is_late_sql}, issues, 0)) / sum(issues) AS late_share)"""

    joined = salted_join(hourly_counts, max_event_times, "delivery", spread_by="hour")
    metrics = joined.selectExpr(
        f"array({', '.join(map(build_metrics_sql, DELAYS_SECONDS))}) AS delays"
    )
    return metrics.selectExpr("inline(delays)")
