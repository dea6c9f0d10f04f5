"""Report tests beyond row comparisons: ordering, parameters, written output and bundles."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta

import pytest

from sealbook.audits.completeness import validate_ledger
from sealbook.model import TOKENIZATION, TOKENIZE_SCHEMA
from sealbook.plans import bundles
from sealbook.reports import activity, content, schemas, tokens
from tests.support import made_up
from tests.support.compare import read_table, collect_rows
from tests.support.made_up import DAY, START
from tests.support.plain_chain import to_utc_datetime

BUNDLE_ORDER = {
    "health_check_bundle": """table_status data_summary instruction_distribution top_authorities
        complex_schemas recent_activity authority_overview data_freshness""",
    "ecosystem_bundle": """schema_performance tokenized_analysis authority_influence
        schema_complexity daily_activity closure_patterns tokenization_impact""",
    "content_bundle": """attestation_data_inspection content_analysis_by_schema
        identity_attestations professional_attestations data_size_complexity expiry_patterns
        claim_data_patterns tokenized_recipients""",
}


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """Write a ledger with one schema used by two attestations and one unused, tokenized schema."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("small"),
        schemas_raw=[
            made_up.schema(0, n, name=n, field_names=["x"]) for n in ("used", "unused")
        ],
        attestations_raw=[
            made_up.issue(0, "A", schema_pda="used", expiry=START + 100),
            made_up.issue(DAY, "B", schema_pda="used"),
        ],
        tokenization_raw=[made_up.make_row(TOKENIZATION, TOKENIZE_SCHEMA, 0, "unused")],
    )


@pytest.mark.parametrize(("second", "expired"), [(99, 0), (100, 1)])
def test_attestation_is_expired_at_exact_expiry_time(spark, small, second, expired):
    (row,) = collect_rows(
        content.expiry_patterns(
            spark, small, to_utc_datetime(START + second).replace(tzinfo=None)
        )
    )
    assert row["never_expires"] == 1
    assert (row["currently_valid"], row["expired"]) == (1 - expired, expired)


@pytest.mark.parametrize(("second", "active_days"), [(0, 2), (1, 1)])
def test_recent_activity_lookback_is_exactly_thirty_days(
    spark, small, second, active_days
):
    as_of = to_utc_datetime(START + second) + timedelta(30)
    assert activity.recent_activity(spark, small, as_of).count() == active_days


def test_unused_schemas_show_zero_without_padding(spark, small):
    usage = collect_rows(schemas.schema_complexity(spark, small, pad_unused=False))
    totals = [(row["schema_name"], row["total_attestations"]) for row in usage]
    assert totals == [("used", 2), ("unused", 0)]
    (impact,) = collect_rows(tokens.tokenization_impact(spark, small, pad_unused=False))
    assert (impact["tokenized_attestations_created"], impact["days_of_activity"]) == (
        0,
        None,
    )


def test_violations_are_written_with_full_record_and_rule(spark, tangled, tmp_path):
    summary_rows = collect_rows(
        validate_ledger(spark, tangled, str(tmp_path / "failing.parquet"))
    )
    violations = read_table(str(tmp_path), "failing")
    counts = Counter((row["table_name"], row["rule"]) for row in violations)
    assert counts == Counter(
        {(row["table_name"], row["rule"]): row["failing_rows"] for row in summary_rows}
    )
    missing_hash_records = (
        json.loads(row["record"]) for row in violations if row["rule"] == "missing_hash"
    )
    assert {record["transaction_hash"] for record in missing_hash_records} == {""}


def test_bundle_records_failed_report_and_continues(spark, sample, tmp_path, configure):
    # This function's name and docstring appear in the bundle output asserted below.
    def broken(spark, source):
        """A made-up report that cannot run."""
        return spark.table("no_such_table")

    configure("spark.sql.adaptive.enabled", False)
    bundle = bundles.Bundle("trial", (broken, activity.daily_activity), shown_rows=3)
    failed, succeeded = bundles.run_bundle(spark, bundle, sample, str(tmp_path))
    assert failed.error and failed.row_count is None

    contents = (tmp_path / "contents.txt").read_text()
    assert contents.startswith(
        "=== Broken ===\nA made-up report that cannot run.\nFAILED: broken:"
    )
    *preview_lines, footer = contents.splitlines()[-4:]
    days = [
        str(row["date"]) for row in collect_rows(activity.daily_activity(spark, sample))
    ]
    assert [line.split()[0] for line in preview_lines] == days[:3]
    assert footer == f"... and {succeeded.row_count - 3} more rows"


def test_missing_table_fails_reports_without_aborting_bundle(spark, tmp_path):
    results = bundles.run_bundle(spark, bundles.CONTENT, str(tmp_path))
    assert [bool(result.error) for result in results] == [True] * 8
