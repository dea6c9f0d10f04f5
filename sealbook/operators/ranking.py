"""Ranking operators that avoid sorting a whole table or hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, expr, floor, log1p

from sealbook.functions.times import HOUR
from sealbook.operators.joins import salted_join

# A double is always below e^710, so there are at most 710 times this many bands.
_BANDS_PER_E_FOLD = 32


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark applies the per-key limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def rank_descending(
    df: DataFrame, score_col: str, identity: str, name: str
) -> DataFrame:
    """Add the rank column ``name``: 1 plus the number of rows with a higher score.

    Scores must be non-negative. Rows are counted per distinct score, and scores are grouped into
    logarithmic bands, so only the band totals go through a single task. ``identity`` is used to
    salt rows with the same score.
    """
    band = floor(log1p(score_col) * _BANDS_PER_E_FOLD).alias("_band")
    score_counts = df.groupBy(band, score_col).agg(count("*").alias("_rows"))

    def count_preceding(window: WindowSpec, alias: str) -> Column:
        return (F.sum("_rows").over(window) - col("_rows")).alias(alias)

    band_offsets = (
        score_counts.groupBy("_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select("_band", count_preceding(Window.orderBy(desc("_band")), "_above"))
    )
    offset_in_band = count_preceding(
        Window.partitionBy("_band").orderBy(desc(score_col)), "_within"
    )
    ranks = (
        score_counts.select("_band", score_col, offset_in_band)
        .join(broadcast(band_offsets), "_band")
        .select(score_col, expr("_above + _within + 1").alias(name))
    )
    return salted_join(df, ranks, score_col, spread_by=identity).select(
        *df.columns, name
    )


def median_seconds(df: DataFrame, key: str, seconds_col: str) -> DataFrame:
    """Compute the exact ``median`` duration per key, averaging the middle two for an even count.

    The hourly buckets containing the median are found first, so each window partition has at most
    one row per hour of duration, or one row per second of a single hour.
    """
    counts = df.groupBy(
        key, floor(col(seconds_col) / HOUR).alias("hour"), seconds_col
    ).count()
    # True if the row positions in (upto - count, upto] include one of the two middle rows.
    contains_median = "upto >= (total + 1) div 2 AND upto - count <= total div 2"
    median_hours = (
        counts.groupBy(key, "hour")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(Window.partitionBy(key)))
        .withColumn(
            "upto", F.sum("count").over(Window.partitionBy(key).orderBy("hour"))
        )
        .filter(contains_median)
        .selectExpr(key, "hour", "total", "upto - count AS before")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(key, "hour").orderBy(seconds_col)
    )
    candidates = counts.join(median_hours, [key, "hour"]).withColumn(
        "upto", col("before") + running_count
    )
    return (
        candidates.filter(contains_median)
        .groupBy(key)
        .agg(avg(seconds_col).alias("median"))
    )
