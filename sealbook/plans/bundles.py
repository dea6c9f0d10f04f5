"""Running several reports as one job, and delivering each with its title and explanation."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sealbook.model import INT, LONG, TEXT, struct_of
from sealbook.reports import activity, authorities, content, health, schemas, tokens
from sealbook.reports.claim_figures import SummedClaims
from sealbook.session import local_frame, run_concurrently
from sealbook.sinks.folders import Folder, work_folder
from sealbook.sinks.text import format_text_table
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger

log = logging.getLogger(__name__)

Report = Callable[[SparkSession, LedgerSource], DataFrame]


@dataclass(frozen=True)
class Bundle:
    """Reports that are run together."""

    name: str
    reports: Sequence[Report]
    shown_rows: int | None = None
    """How many rows of each report are displayed. What is stored is never capped."""

    prepare: Callable[[Ledger], Ledger] | None = None
    """Work that is done once for several of the reports. It changes no result."""


HEALTH_CHECK = Bundle(
    "health_check_bundle",
    (
        health.table_status,
        health.data_summary,
        health.instruction_distribution,
        authorities.top_authorities,
        schemas.complex_schemas,
        activity.recent_activity,
        authorities.authority_overview,
        health.data_freshness,
    ),
    shown_rows=10,
)
ECOSYSTEM = Bundle(
    "ecosystem_bundle",
    (
        schemas.schema_performance,
        tokens.tokenized_analysis,
        authorities.authority_influence,
        schemas.schema_complexity,
        activity.daily_activity,
        activity.closure_patterns,
        tokens.tokenization_impact,
    ),
)
CONTENT = Bundle(
    "content_bundle",
    (
        content.attestation_data_inspection,
        content.content_analysis_by_schema,
        content.identity_attestations,
        content.professional_attestations,
        content.data_size_complexity,
        content.expiry_patterns,
        content.claim_data_patterns,
        tokens.tokenized_recipients,
    ),
    prepare=SummedClaims,
)
BUNDLES = (HEALTH_CHECK, ECOSYSTEM, CONTENT)

_OVERVIEW_SCHEMA = struct_of(
    report=TEXT, bundle=TEXT, report_number=INT, row_count=LONG
)


@dataclass(frozen=True)
class Delivery:
    """What became of one report: its stored rows, or the error that it failed with."""

    bundle: Bundle
    report: Report
    path: str
    rows: DataFrame | None = None
    row_count: int | None = None
    error: Exception | None = None

    @property
    def name(self) -> str:
        return self.report.__name__

    def heading(self) -> str:
        """The report's title, its one-line explanation, and where its rows are or why not."""
        title = self.name.replace("_", " ").capitalize()
        explanation = (inspect.getdoc(self.report) or title).splitlines()[0]
        if self.error:
            return f"=== {title} ===\n{explanation}\nFAILED: {self.name}: {self.error}"
        return f"=== {title} ===\n{explanation}\n{self.row_count} rows in {self.path}"

    def display(self, shown_rows: int | None) -> str:
        """The heading, then the first ``shown_rows`` rows and how many more there are."""
        lines = [self.heading()]
        if self.rows is not None and shown_rows:
            lines += format_text_table(self.rows, shown_rows)
            if self.row_count > shown_rows:
                lines.append(f"... and {self.row_count - shown_rows} more rows")
        return "\n".join(lines)


def run_bundle(
    spark: SparkSession, bundle: Bundle, source: LedgerSource, output: str | None = None
) -> list[Delivery]:
    """Run a bundle's reports on one state of the ledger, and deliver them to a new folder.

    Each report's rows are stored in full under its name. ``contents.txt`` and the log give every
    title and explanation, and the first rows if the bundle has a display cap. Reports start and are
    delivered in order but share the cluster. One that fails is named, and the others still run.
    """
    ledger = _prepare_ledger(bundle, open_ledger(spark, source))
    folder = Folder(spark, output or work_folder(spark, bundle.name))

    def deliver(report: Report) -> tuple[Delivery, str]:
        path = folder / report.__name__
        try:
            result = report(spark, ledger)
            result.write.parquet(path)
            stored = spark.read.schema(result.schema).parquet(path)
            delivery = Delivery(
                bundle, report, path, _restore_write_order(stored), stored.count()
            )
        except Exception as error:
            log.exception("report %s failed", report.__name__)
            delivery = Delivery(bundle, report, path, error=error)
        return delivery, delivery.display(bundle.shown_rows)

    deliveries, texts = zip(
        *run_concurrently(spark, deliver, bundle.reports), strict=True
    )
    contents = "\n\n".join(texts)
    folder.write_text("contents.txt", contents + "\n")
    log.info("%s\n%s", bundle.name, contents)
    return list(deliveries)


def build_overview(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """One row per report, with its place in its bundle. ``row_count`` is null if it failed."""
    rows = (
        (
            each.name,
            each.bundle.name,
            each.bundle.reports.index(each.report) + 1,
            each.row_count,
        )
        for each in deliveries
    )
    return local_frame(spark, rows, _OVERVIEW_SCHEMA)


def health_check_bundle(
    spark: SparkSession, source: LedgerSource, output: str | None = None
) -> DataFrame:
    """Run the eight health and overview reports; return how many rows each has, and shows."""
    return build_overview(
        spark, run_bundle(spark, HEALTH_CHECK, source, output)
    ).selectExpr(
        "* EXCEPT (bundle)",
        f"if(row_count IS NULL, NULL, least(row_count, {HEALTH_CHECK.shown_rows})) AS shown_rows",
        "row_count - shown_rows AS more_rows",
    )


def ecosystem_bundle(
    spark: SparkSession, source: LedgerSource, output: str | None = None
) -> DataFrame:
    """Run the seven ecosystem reports; return how many rows each delivered."""
    return build_overview(spark, run_bundle(spark, ECOSYSTEM, source, output)).drop(
        "bundle"
    )


def content_bundle(
    spark: SparkSession, source: LedgerSource, output: str | None = None
) -> DataFrame:
    """Run the eight reports on attestation content; return how many rows each delivered."""
    return build_overview(spark, run_bundle(spark, CONTENT, source, output)).drop(
        "bundle"
    )


def _prepare_ledger(bundle: Bundle, ledger: Ledger) -> Ledger:
    try:
        return bundle.prepare(ledger) if bundle.prepare else ledger
    except Exception:
        log.exception(
            "the shared work of %s failed, so each report runs on its own", bundle.name
        )
        return ledger


def _restore_write_order(stored: DataFrame) -> DataFrame:
    """Part files are numbered in the order of a sorted result, but are not read in that order."""
    return stored.orderBy("_metadata.file_name", "_metadata.row_index")
