"""Every job that runs from a session and a source folder, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from sealbook.analytics import (
    adoption,
    claims,
    closure_risk,
    estimates,
    networks,
    segments,
)
from sealbook.audits import completeness, issuance, lateness, reconciliation, rewrites
from sealbook.history import (
    current,
    facts,
    fills,
    holdings,
    masking,
    outlook,
    signers,
    versions,
)
from sealbook.ingest import inspection, jobs, landing, lines
from sealbook.plans import bundles, full_run
from sealbook.reports import activity, authorities, content, health, schemas, tokens
from sealbook.streaming import attestations, blocks, hours, monitors, sync
from sealbook.streaming.job import LedgerStream
from sealbook.summaries import hourly, reach

Job = Callable[..., DataFrame]

_JOBS: tuple[Job, ...] = (
    jobs.ingest_blocks,
    jobs.sink_credentials,
    jobs.sink_schemas,
    jobs.sink_attestations,
    jobs.sink_tokenization,
    jobs.sink_events,
    jobs.quarantine_instructions,
    jobs.resume_from_cursor,
    jobs.backfill_slot_range,
    jobs.catch_up_shared_store,
    lines.validate_block_lines,
    lines.ingest_block_lines,
    landing.land_instructions,
    inspection.instruction_census,
    inspection.calling_programs,
    inspection.decode_close_events,
    hourly.credentials_summary,
    hourly.schemas_summary,
    hourly.attestations_hourly_summary,
    hourly.merge_summary_to_daily,
    reach.approx_monthly_reach,
    health.table_status,
    health.data_summary,
    health.instruction_distribution,
    health.instruction_distribution_core,
    health.data_freshness,
    activity.daily_activity,
    activity.recent_activity,
    activity.closure_patterns,
    activity.latest_attestations,
    authorities.top_authorities,
    authorities.authority_overview,
    authorities.authority_ecosystem,
    authorities.authority_influence,
    authorities.authority_influence_clean,
    schemas.complex_schemas,
    schemas.schema_performance,
    schemas.schema_complexity,
    content.attestation_data_inspection,
    content.content_analysis_by_schema,
    content.identity_attestations,
    content.professional_attestations,
    content.data_size_complexity,
    content.expiry_patterns,
    content.claim_data_patterns,
    tokens.tokenized_analysis,
    tokens.tokenized_recipients,
    tokens.tokenization_impact,
    bundles.health_check_bundle,
    bundles.ecosystem_bundle,
    bundles.content_bundle,
    full_run.ingest_then_full_analytics,
    full_run.ingest_then_audit,
    full_run.stream_follow_backfills,
    full_run.stream_retract_corrections,
    full_run.publish_sql_catalog,
    fills.fill_credential_history,
    fills.fill_schema_history,
    fills.fill_close_schema,
    signers.signer_intervals,
    holdings.token_supply,
    holdings.recipient_holdings,
    holdings.daily_live_attestations,
    outlook.upcoming_expiries,
    outlook.signer_exposure,
    outlook.attestation_survival,
    current.upsert_current_credentials,
    current.upsert_current_schemas,
    current.upsert_attestation_status,
    versions.schema_field_changes,
    facts.publish_issue_facts,
    masking.publish_masked_issues,
    completeness.validate_ledger,
    completeness.orphan_references,
    completeness.ledger_slot_gaps,
    issuance.unauthorized_issues,
    issuance.paused_schema_issues,
    lateness.allowed_delay_tradeoff,
    reconciliation.reconcile_with_blocks,
    reconciliation.repair_ledger,
    rewrites.compact_ledger,
    rewrites.json_lines_roundtrip,
    adoption.schema_adoption,
    adoption.growth_trend,
    adoption.hierarchy_rollup,
    adoption.issuer_retention,
    adoption.tokenization_funnel,
    adoption.complexity_usage_fit,
    claims.claim_json_fields,
    claims.claim_binary_fields,
    claims.sample_claims_by_schema,
    networks.schema_version_lineage,
    networks.credential_networks,
    networks.authority_trust_rank,
    estimates.approx_claim_size_quantiles,
    estimates.frequent_recipients,
    closure_risk.closure_risk_model,
    segments.authority_segments,
    segments.schema_use_cases,
    blocks.stream_ingest,
    sync.stream_sync_log,
    hours.stream_hourly_summaries,
    hours.stream_hourly_finalized,
    attestations.stream_dedup_replay,
    attestations.stream_attestation_status,
    attestations.stream_close_event_match,
    monitors.stream_table_status,
    monitors.stream_schema_performance,
    monitors.stream_issuance_bursts,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _JOBS}

# The streaming jobs that can follow a growing ledger.
STREAMING_JOBS: dict[str, type[LedgerStream]] = {
    "hourly_summaries": hours.HourlySummaries,
    "finalized_hours": hours.FinalizedHours,
    "distinct_attestations": attestations.DistinctAttestations,
    "attestation_status": attestations.AttestationStatus,
    "close_event_match": attestations.CloseEventMatch,
    "table_monitor": monitors.TableMonitor,
    "schema_volumes": monitors.SchemaVolumes,
    "issuance_bursts": monitors.IssuanceBursts,
}


def describe(job: Job) -> str:
    """What a job does, in one line."""
    return inspect.getdoc(job).splitlines()[0]


def defining_sql(job: Job) -> str | None:
    """A plain DuckDB query for the same rows, which the tests hold the job to; None without one."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    statement = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return statement.read_text(encoding="utf-8") if statement.is_file() else None
