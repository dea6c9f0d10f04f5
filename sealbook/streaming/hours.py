"""Streaming hourly counts that either always accept late rows or are finalized by a watermark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from sealbook.functions.times import HOUR, period_number
from sealbook.model import ATTESTATIONS, CREDENTIALS, LONG, SCHEMAS, struct_of
from sealbook.sinks.batches import BatchedTables
from sealbook.sinks.folders import scratch
from sealbook.sinks.merged_table import MergedTable
from sealbook.sources.feeds import LEAST_BATCHES
from sealbook.sources.ledger import BYTES_PER_BATCH, WEIGHT, Ledger, change_schema
from sealbook.streaming.job import LedgerStream
from sealbook.streaming.runs import batch_label
from sealbook.summaries.hourly import ATTESTATIONS_ISSUED, SUMMARIES, HourlySummary

ALLOWED_LATENESS = 2 * HOUR


class HourlySummaries(LedgerStream):
    """The three hourly summaries in one table. Late rows always count in their event-time hour.

    ``flagged`` counts unpaused schemas and tokenized issues, and is null for credentials. Rows
    deleted by a backfill or rollback are retracted, and empty groups are dropped.
    """

    reads = (CREDENTIALS, SCHEMAS, ATTESTATIONS)

    def create(self, empty_ledger: Ledger) -> None:
        self._table().create(self._changes(empty_ledger).schema)

    def apply(self, batch: Ledger, batch_id: int) -> None:
        self._table().merge(self._changes(batch), batch_label(batch_id))

    def read(self) -> DataFrame:
        return self._table().read()

    @staticmethod
    def _changes(ledger: Ledger) -> DataFrame:
        def get_changes(summary: HourlySummary) -> DataFrame:
            total, flagged, *_ = *summary.counts, "bigint(NULL)"
            return summary.changes(ledger[summary.table]).selectExpr(
                f"'{summary.table.label}' AS summary",
                "hour",
                f"{summary.key} AS group_key",
                f"{total} AS total",
                f"{flagged} AS flagged",
            )

        return reduce(DataFrame.unionByName, map(get_changes, SUMMARIES))

    def _table(self) -> MergedTable:
        def sum_counts(counts: DataFrame) -> DataFrame:
            sums = counts.groupBy("summary", "hour", "group_key").sum(
                "total", "flagged"
            )
            return sums.toDF(*counts.columns).filter("total != 0 OR flagged != 0")

        return MergedTable(self.spark, self.root, sum_counts)


class FinalizedHours(LedgerStream):
    """Issue counts per hour and schema, emitted once and never updated.

    An hourly window closes on the first issue at least ``allowed_delay`` seconds past its end.
    Issues that arrive for it afterwards are stored in full in a late-data table. Spark's watermark
    advances only between micro-batches, so this job tracks its own, which advances per arrival.
    The result therefore depends on row order, but not on file or batch boundaries.

    An issue deleted from the ledger is retracted from its window if that is still open. Otherwise
    the retraction goes to the late-data table, as a correction for downstream consumers.
    """

    reads = (ATTESTATIONS,)
    needs_arrivals = True

    # Watermark state: ``arrival`` closed all windows up to and including hour ``number``.
    _CLOCK = struct_of(number=LONG, arrival=LONG)

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        allowed_delay: int = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, root)
        self._allowed_delay = allowed_delay
        self._stored = BatchedTables(spark, self.root)

    def create(self, empty_ledger: Ledger) -> None:
        schemas = dict.fromkeys(("hours", "open"), ATTESTATIONS_ISSUED.schema)
        self._stored.create(
            schemas | {"late": change_schema(ATTESTATIONS), "clock": self._CLOCK}
        )

    def apply(self, batch: Ledger, batch_id: int) -> None:
        if self._stored.has(label := batch_label(batch_id)):
            return
        issues = batch.issues.withColumn("number", period_number("timestamp", HOUR))
        # Emit the windows closed by an arrival only after all of its rows have been counted.
        last_complete_arrival = batch.attestations.selectExpr(
            "max(arrival - int(more_to_come))"
        ).first()[0]
        with scratch(self.spark) as materialize:
            closings = materialize(self._closings(issues))
            last_final_hour = (
                closings.filter(f"closed_by <= {last_complete_arrival}")
                .agg(F.max("number"))
                .scalar()
            )
            joined_df = issues.join(broadcast(closings), "number")
            is_late = expr("(arrival > closed_by) IS TRUE")
            on_time = ATTESTATIONS_ISSUED.changes(joined_df.filter(~is_late))
            counts = materialize(
                ATTESTATIONS_ISSUED.combine(on_time.unionByName(self.open_hours()))
            )
            is_final = (period_number("hour", HOUR) <= last_final_hour).eqNullSafe(True)
            last_closed = F.max("number").alias("number"), F.max("closed_by").alias(
                "arrival"
            )
            watermark = (
                closings.dropna()
                .groupBy(col("closed_by") <= last_complete_arrival)
                .agg(*last_closed)
            )
            tables = {
                "hours": counts.filter(is_final),
                "open": counts.filter(~is_final),
            }
            self._stored.publish(
                label, tables | {"late": joined_df.filter(is_late), "clock": watermark}
            )

    def finalized_hours(self) -> DataFrame:
        """Return the emitted counts, one row per hour and schema."""
        return self._stored.read("hours")

    def late_issues(self) -> DataFrame:
        """Return issues that arrived after their window closed."""
        return self._stored.read("late").filter(f"{WEIGHT} > 0").drop(WEIGHT)

    def withdrawn_issues(self) -> DataFrame:
        """Return issues deleted from the ledger after their window closed, with a weight of -1."""
        return self._stored.read("late").filter(f"{WEIGHT} < 0")

    def open_hours(self) -> DataFrame:
        """Return the running counts for windows that are not yet finalized."""
        return self._stored.read("open", self._stored.history()[-1:])

    def read(self) -> DataFrame:
        """Return counts by ``status``. Every issue is either 'finalized', 'late' or 'open'.

        Negative counts under 'withdrawn' offset issues deleted from closed windows, so the totals
        reconcile with the ledger.
        """

        def count_issues(issues: DataFrame) -> DataFrame:
            return ATTESTATIONS_ISSUED.combine(ATTESTATIONS_ISSUED.changes(issues))

        counts_by_status = {
            "finalized": self.finalized_hours(),
            "late": count_issues(self.late_issues()),
            "withdrawn": count_issues(self.withdrawn_issues()),
            "open": self.open_hours(),
        }
        dfs = (
            df.withColumn("status", lit(status))
            for status, df in counts_by_status.items()
        )
        return reduce(DataFrame.unionByName, dfs)

    def consolidate(self) -> None:
        if len(batches := self._stored.current()) > 1:
            logs = {name: self._stored.read(name) for name in ("hours", "late")}
            state = {
                name: self._stored.read(name, batches[-1:])
                for name in ("open", "clock")
            }
            self._stored.consolidate(
                logs | state, "hour", "slot", "schema_pda", ATTESTATIONS.key
            )

    def _closings(self, issues: DataFrame) -> DataFrame:
        """Map each hour ``number`` to the arrival that closed it (``closed_by``), or null if open.

        There is at most one row per calendar hour, which bounds the size of the unpartitioned
        window and of the broadcast.
        """
        closed_hour = (
            f"floor((unix_seconds(timestamp) - {self._allowed_delay}) / {HOUR}) - 1"
        )
        earliest_arrival = F.min(F.min("arrival")).over(Window.orderBy(desc("number")))
        return (
            issues.selectExpr(
                f"stack(2, {closed_hour}, arrival, number, NULL) AS (number, arrival)"
            )
            .unionByName(self._stored.read("clock", self._stored.history()[-1:]))
            .groupBy("number")
            .agg(earliest_arrival.alias("closed_by"))
        )


def stream_hourly_summaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    batches: int = LEAST_BATCHES,
) -> DataFrame:
    """Update the three hourly summaries from streams; late rows count in their event-time hour."""
    return HourlySummaries(spark, output).catch_up(source, bytes_per_batch, batches)


def stream_hourly_finalized(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    batches: int = LEAST_BATCHES,
    allowed_delay: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Emit each hour's issue counts once, after ``allowed_delay``; store late issues separately."""
    return FinalizedHours(spark, output, allowed_delay).catch_up(
        source, bytes_per_batch, batches
    )
