"""Tests that ingest job output matches a byte-by-byte reference decoder on the same blocks."""

from __future__ import annotations

import re
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest

from sealbook.analytics.claims import claim_json_fields
from sealbook.history.current import upsert_attestation_status
from sealbook.ingest import jobs, lines
from sealbook.ingest.inspection import (
    calling_programs,
    decode_close_events,
    instruction_census,
)
from sealbook.ingest.landing import InstructionTable, is_selected, land_instructions
from sealbook.ingest.load import resume
from sealbook.ingest.store import QUARANTINE, LedgerStore
from sealbook.model import (
    ATTESTATIONS,
    CLOSE_TYPES,
    FIRST_SLOT,
    ISSUE_TYPES,
    PROGRAM_ID,
    TABLES,
)
from sealbook.sinks.batches import BatchedTables
from sealbook.sources.blocks import read_blocks
from sealbook.streaming.blocks import stream_ingest
from sealbook.streaming.sync import stream_sync_log
from tests.support import made_up, plain_chain
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    select_columns,
    read_table,
)
from tests.support.made_up import as_line
from tests.support.stores import (
    assert_store_matches,
    read_cursor_slot,
    read_ledger_rows,
)

POSITION_COLUMNS = ["slot", "transaction_index", "instruction_address"]
RECORD_COLUMNS = [
    *POSITION_COLUMNS,
    "timestamp",
    "instruction_type",
    "transaction_hash",
    "table_name",
    "record_key",
]


@pytest.fixture
def blocks(source):
    return read_table(source, "chain_blocks")


@pytest.fixture
def store(spark, tmp_path):
    return LedgerStore(spark, str(tmp_path / "store"))


def chain_order(record):
    call_path = map(int, record["instruction_address"].split("."))
    return record["slot"], record["transaction_index"], *call_path


def stringify_row(row, table):
    return tuple(str(row[column]) for column in table.columns)


def get_slot_bounds(rows):
    return {
        "first_slot": min(r["slot"] for r in rows),
        "last_slot": max(r["slot"] for r in rows),
    }


def test_ingest_blocks(spark, source, blocks, store):
    records, quarantined = plain_chain.decode(blocks)
    expected = [
        key
        | get_slot_bounds(rows)
        | {
            "records": len(rows),
            "transactions": len({row["transaction_hash"] for row in rows} - {""}),
            "latest_timestamp": max(row["timestamp"] for row in rows),
        }
        for key, rows in group_rows(records, "table_name", "instruction_type")
    ]
    assert_same_rows(jobs.ingest_blocks(spark, source, store.root), expected)
    assert_store_matches(store, records)
    assert_same_rows(store.read(QUARANTINE), quarantined)
    assert store.cursor() == max(
        (block["slot"] for block in blocks), default=FIRST_SLOT - 1
    )
    assert_same_rows(jobs.ingest_blocks(spark, source, store.root), expected)


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.label)
def test_single_table_sinks(spark, source, blocks, table):
    records = [
        row for row in plain_chain.decode(blocks)[0] if row["table_name"] == table.name
    ]
    stored_df = getattr(jobs, f"sink_{table.label}")(spark, source)
    assert stored_df.columns == POSITION_COLUMNS + table.columns[1:]
    assert_same_rows(stored_df, select_columns(records, stored_df.columns))


def test_all_table_sinks_share_one_store(spark, tangled, store):
    for table in TABLES[::-1]:
        jobs.sink_table(spark, tangled, table, store.root)
    records, quarantined = plain_chain.decode(read_table(tangled, "chain_blocks"))
    jobs.ingest_blocks(spark, tangled, store.root)
    resume(store, read_blocks(spark, tangled).limit(0))
    assert store.version() == len(TABLES)
    assert_store_matches(store, records)
    assert_same_rows(store.read(QUARANTINE), quarantined)


def test_catch_up_shared_store(spark, source, blocks, store):
    records, quarantined = plain_chain.decode(blocks)
    early_rows = [row for row in records if row["slot"] <= 387_755_788]
    stage1_rows = [
        row
        for row in early_rows
        if row["table_name"] in ("credentials_raw", "attestations_raw")
    ]
    stage2_rows = stage1_rows + [
        row for row in records if row["table_name"] == "schemas_raw"
    ]

    def get_expected_stats(stage, name):
        snapshots = ([], stage1_rows, stage2_rows, records, records)[
            stage - 1 : stage + 1
        ]
        before, after = (
            [r["slot"] for r in rows if r["table_name"] == name] for rows in snapshots
        )
        counts = {"total_rows": len(after), "added_rows": len(after) - len(before)}
        return counts | {
            "stage": stage,
            "table_name": name,
            "latest_slot": max(after, default=None),
        }

    expected = [
        get_expected_stats(stage, table.name)
        for stage in (1, 2, 3, 4)
        for table in TABLES
    ]
    assert_same_rows(jobs.catch_up_shared_store(spark, source, store.root), expected)
    assert_store_matches(store, records)
    assert_same_rows(store.read(QUARANTINE), quarantined)


def test_quarantine_instructions(spark, source, blocks):
    assert_same_rows(
        jobs.quarantine_instructions(spark, source), plain_chain.decode(blocks)[1]
    )


def test_fixture_covers_all_instruction_types_and_quarantine_reasons(tangled):
    records, quarantined = plain_chain.decode(read_table(tangled, "chain_blocks"))
    assert len({row["instruction_type"] for row in records}) == 12
    reasons = {row["reason"] for row in quarantined}
    assert reasons == {"empty_data", "unknown_type", "truncated", "out_of_range"}


def test_stream_ingest(spark, source, blocks, store):
    records, quarantined = plain_chain.decode(blocks)
    assert_same_rows(
        stream_ingest(spark, source, store.root),
        select_columns(records, RECORD_COLUMNS),
    )
    assert len(list(Path(store.root).glob("_checkpoint/commits/[0-9]"))) == (
        3 if blocks else 0
    )
    assert_store_matches(store, records)
    assert_same_rows(store.read(QUARANTINE), quarantined)


def test_stream_sync_log(spark, source, blocks, store):
    by_offset = {
        block["slot"] - FIRST_SLOT: block
        for block in blocks
        if block["slot"] >= FIRST_SLOT
    }
    bucketed = [
        by_offset[offset] | {"range": offset // 2_160_000}
        for offset in sorted(by_offset)
    ]
    expected = []
    total = 0
    latest_time = max((block["block_time"] for block in bucketed), default=0)
    for batch_number, (_, batch) in enumerate(group_rows(bucketed, "range"), start=1):
        record_count, quarantined_count = map(len, plain_chain.decode(batch))
        expected.append(
            {
                "batch_number": batch_number,
                "first_slot": batch[0]["slot"],
                "acked_slot": batch[-1]["slot"],
                "blocks": len(batch),
                "records": record_count,
                "quarantined": quarantined_count,
                "total_records": (total := total + record_count),
                "seconds_behind": latest_time
                - max(block["block_time"] for block in batch),
            }
        )
    for _ in range(2):
        assert_same_rows(stream_sync_log(spark, source, store.root), expected)
    assert store.version() == len(expected)
    assert_store_matches(store, plain_chain.decode(blocks)[0])


def test_land_instructions(spark, source, blocks, tmp_path):
    records, quarantined = plain_chain.decode(blocks)
    quarantined = [row for row in quarantined if row["instruction_type"] != "unknown"]
    outcomes = {
        itemgetter(*POSITION_COLUMNS)(row): outcome
        for outcome, rows in (("stored", records), ("quarantined", quarantined))
        for row in rows
    }

    def to_landing_row(call):
        position = plain_chain.get_instruction_position(call)
        data_hex = (call["data"] or b"").hex()
        fields = {
            "committed": bool(call["is_committed"]),
            "first_byte": data_hex[:2],
            "data_hex": data_hex,
        }
        return (
            call
            | position
            | fields
            | {"outcome": outcomes.get(tuple(position.values()), "skipped")}
        )

    for _ in range(2):
        actual_df = land_instructions(spark, source, str(tmp_path))
    assert_same_rows(
        actual_df,
        select_columns(
            map(to_landing_row, plain_chain.extract_instructions(blocks)),
            actual_df.columns,
        ),
    )
    assert_store_matches(store := LedgerStore(spark, str(tmp_path / "ledger")), records)
    assert_same_rows(store.read(QUARANTINE), quarantined)


def test_landing_appends_only_new_blocks_and_filters_are_pushed_down(
    spark, tangled, tmp_path, capsys, configure
):
    table = InstructionTable(spark, str(tmp_path))
    blocks_df = read_blocks(spark, tangled)
    table.land(blocks_df.filter("slot % 2 = 0"))
    table.land(blocks_df)
    instructions = plain_chain.extract_instructions(read_table(tangled, "chain_blocks"))
    assert table.read().count() == len(instructions)

    configure("spark.sql.maxMetadataStringLength", 2_000)
    table.read().filter(is_selected([ATTESTATIONS])).explain("formatted")
    plan = capsys.readouterr().out
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert f"EqualTo(program_id,{PROGRAM_ID})" in pushed_filters
    assert "In(first_byte, [06,07,0a,0b])" in pushed_filters
    assert "PartitionFilters: [shelf" in plan


def test_calling_programs(spark, source, blocks):
    calls = plain_chain.extract_instructions(blocks)
    programs = {
        tuple(plain_chain.get_instruction_position(call).values()): call["program_id"]
        for call in calls
    }
    records = plain_chain.decode(blocks)[0]
    for row in records:
        outer_index, *inner_path = row["instruction_address"].split(".")
        program = programs.get((row["slot"], row["transaction_index"], outer_index))
        row |= {"direct": not inner_path, "entry_program": program or ""}
    counts_by_type = Counter(row["instruction_type"] for row in records)
    expected = [
        key
        | get_slot_bounds(rows)
        | {
            "records": len(rows),
            "transactions": len(
                {(row["slot"], row["transaction_index"]) for row in rows}
            ),
            "credentials": len({row.get("credential_pda", "") for row in rows} - {""}),
            "share": len(rows) / counts_by_type[key["instruction_type"]],
        }
        for key, rows in group_rows(
            records, "entry_program", "direct", "instruction_type"
        )
    ]
    assert_same_rows(calling_programs(spark, source), expected)


def test_resume_from_cursor(spark, source, blocks, store):
    cursor = read_cursor_slot(source)
    existing = read_ledger_rows(source)
    retained = [row for row in existing if row["slot"] <= cursor]
    appended, quarantined = plain_chain.decode(blocks, first=cursor + 1)
    new_cursor = max([cursor, *(block["slot"] for block in blocks)])

    def get_expected_stats(name):
        existing_slots, retained_slots, appended_slots = (
            [row["slot"] for row in rows if row["table_name"] == name]
            for rows in (existing, retained, appended)
        )
        return {
            "table_name": name,
            "kept_rows": len(retained_slots),
            "removed_rows": len(existing_slots) - len(retained_slots),
            "appended_rows": len(appended_slots),
            "total_rows": len(retained_slots + appended_slots),
            "latest_slot": max(retained_slots + appended_slots, default=None),
            "new_cursor": new_cursor,
        }

    expected = [get_expected_stats(table.name) for table in TABLES]
    for _ in range(2):
        assert_same_rows(jobs.resume_from_cursor(spark, source, store.root), expected)
    assert_store_matches(store, retained + appended)
    assert_same_rows(store.read(QUARANTINE), quarantined)
    other_cursors = [
        row
        for row in read_table(source, "sync_cursor")
        if row["pipe_id"] != "attestations"
    ]
    assert_same_rows(store.cursors().filter("pipe_id != 'attestations'"), other_cursors)


def test_backfill_slot_range(spark, source, blocks, store):
    last_slot = 387_755_788
    replaced_slots = {
        block["slot"] for block in blocks if FIRST_SLOT <= block["slot"] <= last_slot
    }
    records, quarantined = plain_chain.decode(blocks, last=last_slot)
    merged = [
        row for row in read_ledger_rows(source) if row["slot"] not in replaced_slots
    ] + records
    rows_with_date = [row | {"date": row["timestamp"].date()} for row in merged]
    expected = [
        key
        | get_slot_bounds(rows)
        | {
            "total_rows": len(rows),
            "backfilled_rows": sum("data_bytes" in row for row in rows),
        }
        for key, rows in group_rows(rows_with_date, "table_name", "date")
    ]
    assert_same_rows(jobs.backfill_slot_range(spark, source, store.root), expected)
    assert_store_matches(store, merged)
    assert_same_rows(store.read(QUARANTINE), quarantined)


def test_block_with_out_of_range_timestamp_is_quarantined(spark, tmp_path):
    block = made_up.issue_block(1) | {"block_time": 2**62}
    source = made_up.write_tables(
        tmp_path,
        chain_blocks=[block],
        block_lines=[{"line_id": 1, "line": as_line(block)}],
        attestations_raw=[made_up.issue(-1, "A", expiry=2**61)],
    )
    assert jobs.sink_attestations(spark, source).isEmpty()
    assert jobs.quarantine_instructions(spark, source).first().reason == "out_of_range"
    assert upsert_attestation_status(spark, source).first().status == "expired"
    (line,) = lines.validate_block_lines(spark, source).collect()
    assert (line.status, line.slot, line.timestamp) == ("ok", block["slot"], None)


def test_accepts_json_with_deep_nesting_and_long_numbers(spark, tmp_path):
    # Synthetic edge cases, each exceeding a limit of Spark's or Python's JSON parser.
    values = [
        "9" * 1_200,
        "[" * 1_200 + "]" * 1_200,
        '{"a":' * 20_000 + "0" + "}" * 20_000,
    ]
    claims = [f'{{"key":{value},"none":null}}' for value in values]
    claims += [r'{"\ud800":1,"\ud801":2,"\ud83c\udf3f":3}']
    accounts = ["payer", "signer", "C", "S", "A"]
    blocks = [
        made_up.make_block(
            n,
            [
                made_up.make_instruction(
                    made_up.encode_issue_data(claim.encode()), [0], accounts
                )
            ],
        )
        for n, claim in enumerate([*claims, claims[2][:-1]])
    ]
    raw_lines = [
        as_line(made_up.issue_block(n)).replace("[{}]", v) for n, v in enumerate(values)
    ]
    raw_lines += [raw_lines[1].replace("[]", "[,]")]
    source = made_up.write_tables(
        tmp_path,
        chain_blocks=blocks,
        block_lines=[{"line_id": n, "line": text} for n, text in enumerate(raw_lines)],
        attestations_raw=[made_up.issue(0, "A", claim_data=claim) for claim in claims],
    )
    stored_rows = jobs.sink_attestations(spark, source).orderBy("slot").collect()
    assert [row.claim_data for row in stored_rows] == [
        *claims,
        claims[2][:-1].encode().hex(),
    ]
    statuses = lines.validate_block_lines(spark, source).orderBy("line_id").collect()
    assert [row.status for row in statuses] == ["ok", "ok", "ok", "invalid"]
    assert lines.ingest_block_lines(spark, source).count() == 3
    field_counts = {
        row.field_name: row[-2:] for row in claim_json_fields(spark, source).collect()
    }
    escaped_field_counts = dict.fromkeys([r"\ud800", r"\ud801", "🌿"], (1, 0))
    assert field_counts == {"key": (3, 0), "none": (3, 3), **escaped_field_counts}


def test_validate_block_lines(spark, source, tmp_path):
    raw_lines = read_table(source, "block_lines")
    parsed = plain_chain.parse_lines(raw_lines)
    expected = [
        {
            "line_id": line_id,
            "status": status,
            "slot": block and block["slot"],
            "timestamp": block and plain_chain.to_utc_datetime(block["block_time"]),
            "instruction_count": block and len(block["instructions"] or []),
        }
        for line_id, status, block in parsed
    ]
    assert_same_rows(lines.validate_block_lines(spark, source, str(tmp_path)), expected)

    tables = BatchedTables(spark, str(tmp_path))
    invalid_ids = {line_id for line_id, status, _ in parsed if status == "invalid"}
    invalid_lines = [row for row in raw_lines if row["line_id"] in invalid_ids]
    assert_same_rows(tables.read(lines.INVALID_LINES), invalid_lines)
    accepted_df = lines.get_accepted_blocks(tables).drop("block_hash", "line_id")
    assert_same_rows(
        accepted_df,
        select_columns(
            (b for _, status, b in parsed if status == "ok"), accepted_df.columns
        ),
    )


def test_ingest_block_lines(spark, source, store):
    parsed = plain_chain.parse_lines(read_table(source, "block_lines"))
    records, quarantined = plain_chain.decode(
        b for _, status, b in parsed if status == "ok"
    )
    stored_df = lines.ingest_block_lines(spark, source, store.root)
    assert_same_rows(
        stored_df, select_columns(records, [*RECORD_COLUMNS, "data_bytes"])
    )
    assert_store_matches(store, records)
    assert_same_rows(store.read(QUARANTINE), quarantined)


def test_non_string_data_quarantines_instruction_without_rejecting_line(
    spark, store, tmp_path
):
    # Synthetic corrupt data: read as a base58 string, 8 would decode to a close instruction.
    block = made_up.make_block(
        1,
        [
            made_up.make_instruction(b"\x07", [0], []),
            made_up.make_instruction(8, [1], []),
        ],
    )
    source = made_up.write_tables(
        tmp_path, block_lines=[{"line_id": 1, "line": as_line(block)}]
    )
    assert lines.ingest_block_lines(spark, source, store.root).count() == 1
    (rejected,) = store.read(QUARANTINE).collect()
    assert (rejected.reason, bytes.fromhex(rejected.data_hex)) == (
        "not_base58",
        b"json:8",
    )


@pytest.mark.parametrize(
    "early", [slice(55), slice(55, None)], ids=["low first", "high first"]
)
def test_block_lines_are_ingested_incrementally(spark, tangled, store, tmp_path, early):
    raw_lines = read_table(tangled, "block_lines")
    initial_source = made_up.write_tables(
        tmp_path / "earlier", block_lines=raw_lines[early]
    )
    lines.ingest_block_lines(spark, initial_source, store.root)
    stored_df = lines.ingest_block_lines(spark, tangled, store.root)

    parsed = plain_chain.parse_lines(raw_lines)
    records, _ = plain_chain.decode(
        block for _, status, block in parsed if status == "ok"
    )
    assert_same_rows(stored_df, select_columns(records, stored_df.columns))
    statuses_df = lines.get_line_statuses(BatchedTables(spark, f"{store.root}/feed"))
    expected = [{"line_id": line_id, "status": status} for line_id, status, _ in parsed]
    assert_same_rows(statuses_df.select("line_id", "status"), expected)


def test_instruction_census(spark, source, blocks):
    def classify_instruction(call):
        instruction_type = plain_chain.INSTRUCTION_FORMATS.get(
            (call["data"] or [None])[0], ["unknown"]
        )[0]
        return call | {
            "instruction_type": (
                instruction_type if call["program_id"] == PROGRAM_ID else "foreign"
            ),
            "program_id": call["program_id"] or "",
            "committed": bool(call["is_committed"]),
        }

    calls = map(classify_instruction, plain_chain.extract_instructions(blocks))
    expected = [
        key
        | {
            "instructions": len(rows),
            "inner_instructions": sum(
                len(row["instruction_address"]) > 1 for row in rows
            ),
            "transactions": len(
                Counter((row["slot"], row["transaction_index"]) for row in rows)
            ),
            "data_bytes": sum(len(row["data"] or b"") for row in rows),
        }
        for key, rows in group_rows(
            calls, "program_id", "instruction_type", "committed"
        )
    ]
    assert_same_rows(instruction_census(spark, source), expected)


def test_decode_close_events(spark, source, blocks):
    program_calls = {
        (call["slot"], call["transaction_index"], *call["instruction_address"]): call
        for call in plain_chain.extract_instructions(blocks)
        if call["program_id"] == PROGRAM_ID
        and call["slot"] >= FIRST_SLOT
        and call["data"]
    }

    def decode_event(position, event):
        reader = plain_chain.ByteReader(event["data"][9:])
        try:
            payload = {"schema_pda": reader.address(), "claim_hex": reader.hex()}
        except EOFError:
            payload = {"schema_pda": None, "claim_hex": None}
        caller = program_calls.get(position[:-1])
        accounts = (
            caller and caller["data"][0] in (0x07, 0x0B) and caller["accounts"] or []
        )
        closed_pda = accounts[3] if len(accounts) > 3 else None
        return (
            plain_chain.get_instruction_position(event)
            | payload
            | {"attestation_pda": closed_pda}
        )

    committed = (
        (position, call)
        for position, call in program_calls.items()
        if call["is_committed"]
    )
    events = [
        (position, call) for position, call in committed if call["data"][0] == 0xE4
    ]
    assert_same_rows(
        decode_close_events(spark, source), [decode_event(*event) for event in events]
    )


def test_upsert_attestation_status(spark, source, blocks, tmp_path):
    cursor = read_cursor_slot(source)
    as_of = max((block["block_time"] for block in blocks), default=0)
    stored_rows = sorted(
        (row for row in read_table(source, ATTESTATIONS.name) if row["slot"] <= cursor),
        key=lambda row: (
            row["slot"],
            row["instruction_type"] in CLOSE_TYPES,
            *row.values(),
        ),
    )
    decoded_rows = sorted(
        (
            row
            for row in plain_chain.decode(blocks, cursor + 1)[0]
            if "attestation_pda" in row
        ),
        key=chain_order,
    )

    def get_expected_status(history):
        issue = next(
            (
                row
                for row in reversed(history)
                if row["instruction_type"] in ISSUE_TYPES
            ),
            {},
        )
        status = "closed" if issue is not history[-1] else "active"
        if status == "active" and 0 < issue["expiry"] <= as_of:
            status = "expired"
        values = {
            column: issue.get(column)
            for column in ("schema_pda", "authority", "expiry")
        }
        return values | {"status": status, "updated_slot": history[-1]["slot"]}

    rows_with_pda = (
        row for row in stored_rows + decoded_rows if row["attestation_pda"]
    )
    histories = group_rows(rows_with_pda, "attestation_pda")
    expected = [key | get_expected_status(history) for key, history in histories]
    for _ in range(2):
        assert_same_rows(
            upsert_attestation_status(spark, source, str(tmp_path)), expected
        )
