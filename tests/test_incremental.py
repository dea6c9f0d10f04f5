"""Tests that incremental results are independent of batch boundaries, arrival order and crashes."""

from __future__ import annotations

import os
from collections import Counter
from functools import partial
from math import inf

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from sealbook.catalog import STREAMING_JOBS, JOBS, defining_sql
from sealbook.history.current import CurrentCredentials, CurrentSchemas
from sealbook.ingest.load import backfill, consolidate, import_ledger, ingest
from sealbook.ingest.store import LedgerStore
from sealbook.model import ATTESTATIONS, FIRST_SLOT, ISSUE_TYPES, SCHEMAS, TABLES
from sealbook.sinks.batches import BatchedTables
from sealbook.sources.blocks import read_blocks
from sealbook.sources.ledger import open_ledger
from sealbook.streaming.hours import FinalizedHours, stream_hourly_finalized
from sealbook.summaries.hourly import ATTESTATIONS_ISSUED
from tests.support import made_up
from tests.support.compare import assert_same_rows, read_table, collect_rows, run_sql

SECONDS_PER_HOUR = 3_600


def run_defining_sql(job, source_dir):
    return run_sql(source_dir, defining_sql(JOBS[job])).to_pylist()


def land(source_dir, table, file_index, rows):
    made_up.write_table(
        source_dir / f"{table.name}.parquet" / f"{file_index}.parquet", table.name, rows
    )


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail a job once, after its second batch is written but before Spark commits it."""
    original_publish = BatchedTables.publish
    crashes = []

    def publish_then_fail(tables, label, *args, **kwargs):
        original_publish(tables, label, *args, **kwargs)
        if label == "batch-1" and not crashes:
            crashes.append(label)
            raise OSError("made-up crash")

    monkeypatch.setattr(BatchedTables, "publish", publish_then_fail)
    yield
    assert crashes


@pytest.mark.parametrize(
    ("follower", "job"),
    [
        ("hourly_summaries", "stream_hourly_summaries"),
    ],
)
def test_results_are_unaffected_by_out_of_order_batches_and_crash(
    spark, tangled, tmp_path, crash_after_second_batch, follower, job
):
    for table in STREAMING_JOBS[follower].reads:
        rows = sorted(read_table(tangled, table.name), key=lambda row: -row["slot"])
        third = len(rows) // 3
        for file_index, batch in enumerate(
            (rows[:third], rows[third:-third], rows[-third:])
        ):
            land(tmp_path, table, file_index, batch)
    if SCHEMAS not in STREAMING_JOBS[follower].reads:
        land(tmp_path, SCHEMAS, 0, read_table(tangled, SCHEMAS.name))

    run_job = partial(JOBS[job], spark, str(tmp_path), str(tmp_path / "result"))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_job()
    assert_same_rows(run_job(), run_defining_sql(job, tangled))


def test_issues_are_counted_once_across_finalized_late_and_open_windows(spark, source):
    counts_df = stream_hourly_finalized(spark, source)
    expected = run_defining_sql("attestations_hourly_summary", source)
    assert_same_rows(ATTESTATIONS_ISSUED.combine(counts_df), expected)
    emitted = Counter(
        (row["hour"], row["schema_pda"], row["status"])
        for row in collect_rows(counts_df)
    )
    assert set(emitted.values()) <= {1}

    watermark, expected_late = -inf, Counter()
    for row in read_table(source, ATTESTATIONS.name):
        if row["instruction_type"] in ISSUE_TYPES:
            hour = row["timestamp"].replace(minute=0, second=0)
            expected_late[hour, row["schema_pda"]] += (
                hour.timestamp() + SECONDS_PER_HOUR <= watermark
            )
            watermark = max(
                watermark, row["timestamp"].timestamp() - 2 * SECONDS_PER_HOUR
            )
    actual_late = Counter()
    for row in collect_rows(counts_df):
        if row["status"] == "late":
            actual_late[row["hour"], row["schema_pda"]] = row["total_issued"]
        else:
            assert (row["status"] == "open") == (
                row["hour"].timestamp() + SECONDS_PER_HOUR > watermark
            )
    assert actual_late == expected_late
    assert expected_late.total() or not expected


def test_watermark_does_not_advance_within_a_commit(spark, tmp_path):
    rows = [
        make_row(n * 5 * SECONDS_PER_HOUR, "A")
        for n in range(3)
        for make_row in (made_up.issue, made_up.token)
    ]
    tables = {"attestations_raw": rows, "chain_blocks": [made_up.issue_block(7)]}
    source = made_up.write_tables(tmp_path / "source", **tables)
    store = LedgerStore(spark, str(tmp_path / "with space"), [ATTESTATIONS])
    import_ledger(store, open_ledger(spark, source))
    ingest(store, read_blocks(spark, source))
    counts_df = (
        stream_hourly_finalized(spark, store.root).groupBy("status").sum("total_issued")
    )
    assert dict(counts_df.collect()) == {"finalized": 4, "open": 2, "late": 1}


def test_back_to_back_batches_do_not_drop_issues(spark, tangled, tmp_path, configure):
    rows = read_table(tangled, ATTESTATIONS.name)
    for file_index in range(4):
        land(tmp_path, ATTESTATIONS, file_index, rows[file_index::4])
    run_job = partial(stream_hourly_finalized, spark, str(tmp_path))
    counts_df = run_job(batches=3)
    assert not counts_df.filter("status = 'late'").isEmpty()
    expected = run_defining_sql("attestations_hourly_summary", tangled)
    assert_same_rows(ATTESTATIONS_ISSUED.combine(counts_df), expected)

    configure("spark.sql.files.maxPartitionBytes", 8_000)
    assert_same_rows(run_job(batches=1), counts_df)
    long_delay_df = stream_hourly_finalized(
        spark, tangled, allowed_delay=1_000 * made_up.DAY
    )
    assert long_delay_df.filter("status != 'open'").isEmpty()


@pytest.mark.parametrize(
    "job", ["attestations_hourly_summary", "merge_summary_to_daily"]
)
def test_merges_new_batch_and_rejects_modified_replay(spark, tangled, tmp_path, job):
    rows = read_table(tangled, ATTESTATIONS.name)
    output = str(tmp_path / "summary")

    def run_batch(name, batch):
        source_dir = made_up.write_tables(tmp_path / name, attestations_raw=batch)
        return JOBS[job](spark, source_dir, output)

    run_batch("first", rows[::2])
    run_batch("second", rows[1::2])
    assert_same_rows(
        run_batch("first", rows[::2][::-1]), run_defining_sql(job, tangled)
    )
    with pytest.raises(ValueError, match="already took other rows"):
        run_batch("first", rows)


def test_late_and_retried_batches_do_not_overwrite_newer_values(
    spark, tangled, tmp_path
):
    ledger = open_ledger(spark, tangled)
    credentials = CurrentCredentials(spark, str(tmp_path / "credentials"))
    schemas = CurrentSchemas(spark, str(tmp_path / "schemas"))
    is_newer = expr(f"(slot, authority) > (bigint({FIRST_SLOT + 3_600}), 'K2')")
    for predicate in (is_newer, ~is_newer, ~is_newer):
        credentials.merge(ledger.credentials.filter(predicate))
        schemas.merge(
            ledger.schemas.filter(predicate), ledger.tokenization.filter(predicate)
        )
    assert_same_rows(
        credentials.read(), run_defining_sql("upsert_current_credentials", tangled)
    )
    assert_same_rows(
        schemas.read(), run_defining_sql("upsert_current_schemas", tangled)
    )
