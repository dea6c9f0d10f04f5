"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from sealbook.catalog import JOBS
from sealbook.cli import main
from sealbook.ingest.lines import FEED, INVALID_LINES
from sealbook.ingest.store import LedgerStore
from sealbook.model import FIRST_SLOT
from sealbook.sinks.batches import BatchedTables
from tests.support import made_up, plain_chain
from tests.support.compare import read_table
from tests.support.stores import assert_store_matches


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_list_prints_every_job_with_description(run):
    lines = run("list")
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize(
    ("setting", "message"), [("tops=3", "no parameter"), ("top=few", "type int")]
)
def test_invalid_setting_exits_with_error_message(run, sample, setting, message):
    with pytest.raises(SystemExit, match=message):
        run("run", "top_authorities", sample, setting)


def test_sql_queries_parquet_tables(run, sample):
    event_count = len(read_table(sample, "events_raw"))
    assert run("sql", sample, "SELECT count(*) AS n FROM events_raw") == [
        "n",
        str(event_count),
    ]


def test_block_ingestion_and_reporting_end_to_end(spark, run, tmp_path):
    blocks_dir = tmp_path / "blocks"
    store_dir = tmp_path / "store"
    blocks = [made_up.issue_block(second) for second in range(5)]
    made_up.write_table(blocks_dir / "0.parquet", "chain_blocks", blocks)

    def count_stored_issuances():
        return int(
            run("sql", store_dir, "SELECT count(*) AS n FROM attestations_raw")[1]
        )

    third_slot_args = ("--first-slot", FIRST_SLOT + 2, "--last-slot", FIRST_SLOT + 2)
    assert run("ingest", blocks_dir, store_dir, *third_slot_args) == ["1 new blocks"]
    assert run("resume", blocks_dir, store_dir) == [
        f"resumed after slot {FIRST_SLOT + 2}"
    ]
    run("backfill", blocks_dir, store_dir, "--last-slot", FIRST_SLOT)
    assert count_stored_issuances() == 4
    run("register", store_dir, "from_the_command_line")
    run("stream", blocks_dir, store_dir)
    run("consolidate", store_dir)
    assert (
        spark.newSession().table("from_the_command_line.attestations_raw").count() == 5
    )
    assert count_stored_issuances() == 5
    assert run(
        "sql", store_dir, "SELECT total_issued FROM attestations_hourly_summary"
    )[1:] == ["5"]
    assert (
        sum(
            line.startswith("=== ") for line in run("bundle", store_dir, "health_check")
        )
        == 8
    )


def test_ingests_and_streams_jsonl_feed_files(spark, run, tmp_path):
    landing_dir = tmp_path / "landing"
    store = LedgerStore(spark, str(tmp_path / "store"))
    landing_dir.mkdir()
    first, second, third = map(made_up.issue_block, (1, 2, 3))
    # The first file has a synthetic error line; the second has a conflicting copy of the first block.
    (landing_dir / "0.jsonl").write_text(f"{made_up.as_line(first)}\ngateway busy\n")
    assert run("ingest", landing_dir, store.root, "--lines") == ["1 new blocks"]
    invalid_df = BatchedTables(spark, f"{store.root}/{FEED}").read(INVALID_LINES)
    assert [row.line for row in invalid_df.collect()] == ["gateway busy"]

    next_batch = (third, first | {"instructions": []}, second, second)
    (landing_dir / "1.jsonl").write_text("\n".join(map(made_up.as_line, next_batch)))
    run("stream", landing_dir, store.root, "--lines")
    assert_store_matches(store, plain_chain.decode([first, second, third])[0])
