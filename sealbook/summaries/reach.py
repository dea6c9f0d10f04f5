"""Estimate distinct attestations, issuers and recipients for any date range from daily sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_agg, hll_union_agg, lit

from sealbook.functions.measures import null_if_empty
from sealbook.functions.times import utc_date
from sealbook.operators.distinct import contents_of
from sealbook.sinks.folders import work_folder
from sealbook.sinks.merged_table import MergedTable
from sealbook.sources.ledger import LedgerSource, open_ledger, source_label

# HyperLogLog with 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8 percent.
_LOG2_REGISTERS = 14
_SKETCHES = {
    "addresses": "attestation_pda",
    "issuers": "authority",
    "recipients": "recipient",
}


class DailyReach:
    """A stored table with the issue count and three HyperLogLog sketches per UTC day."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MergedTable(spark, root, lambda df: _merge_sketches(df, "date"))

    def add(self, issues: DataFrame, label: str) -> None:
        """Merge a batch of issues. Reusing a label is a no-op if the rows match, else an error."""
        sketches = (
            hll_sketch_agg(null_if_empty(column), _LOG2_REGISTERS).alias(name)
            for name, column in _SKETCHES.items()
        )
        by_date = issues.groupBy(utc_date().alias("date"))
        fingerprint = contents_of(issues.select("timestamp", *_SKETCHES.values()))
        self._table.merge(
            by_date.agg(count("*").alias("issues"), *sketches), label, fingerprint
        )

    def by_month(self) -> DataFrame:
        """Return estimates per ``period``: 'YYYY-MM' for each month and 'all' for the total."""
        daily_df = self._table.read()
        month = expr("format_string('%04d-%02d', year(date), month(date)) AS period")
        periods_df = _merge_sketches(daily_df, month).unionByName(
            _merge_sketches(daily_df).withColumn("period", lit("all"))
        )
        estimates = (
            f"hll_sketch_estimate({name}) AS approx_{name}" for name in _SKETCHES
        )
        return periods_df.selectExpr(
            "period", "coalesce(issues, 0) AS issues", *estimates
        )


def approx_monthly_reach(
    spark: SparkSession,
    source: LedgerSource,
    output: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Estimate distinct attestations, issuers and recipients per month and overall."""
    reach = DailyReach(spark, output or work_folder(spark, "daily-reach"))
    reach.add(open_ledger(spark, source).issues, label or source_label(source))
    return reach.by_month()


def _merge_sketches(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    unions = (hll_union_agg(name).alias(name) for name in _SKETCHES)
    return summaries.groupBy(*keys).agg(F.sum("issues").alias("issues"), *unions)
