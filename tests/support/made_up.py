"""Test data builders. All addresses, credentials, claims and corrupt records are synthetic."""

from __future__ import annotations

import json
import struct
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sealbook import model
from sealbook.audits.lateness import RECEIVED_SCHEMA
from sealbook.model import FIRST_SLOT, PROGRAM_ID, TABLES, Table
from sealbook.sources.block_lines import LINE_SCHEMA
from sealbook.sources.blocks import BLOCK_SCHEMA
from sealbook.sources.cursors import CURSOR_SCHEMA
from tests.support.plain_chain import (
    INSTRUCTION_FORMATS,
    Row,
    to_utc_datetime,
    base58,
    blank_row,
)

# Unix timestamp of the first slot in the test data: 2025-03-01 00:00:00 UTC.
START = 1_740_787_200
DAY = 86_400

SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    "chain_blocks": BLOCK_SCHEMA,
    "archive_blocks": BLOCK_SCHEMA,
    "attestation_feed": RECEIVED_SCHEMA,
    "block_lines": LINE_SCHEMA,
    "sync_cursor": CURSOR_SCHEMA,
}


def write_table(path: Path, table_name: str, rows: list[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(source_dir: Path, **tables: list[Row]) -> str:
    """Write all source tables as Parquet and return the directory; omitted tables are empty."""
    for name in SCHEMAS.keys() | tables.keys():
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def make_row(
    table: Table, instruction_type: str, second: int, key: str, **values: Any
) -> Row:
    """Build a ledger row with its timestamp and slot both offset from the start by ``second``."""
    common = {
        "slot": FIRST_SLOT + second,
        "timestamp": to_utc_datetime(START + second),
        table.key: key,
    }
    common |= {"instruction_type": instruction_type, "transaction_hash": f"tx{second}"}
    return blank_row(table) | common | values


def issue(second: int, address: str, **values: Any) -> Row:
    return make_row(model.ATTESTATIONS, model.ISSUE_PLAIN, second, address, **values)


def token(second: int, address: str, **values: Any) -> Row:
    return make_row(
        model.ATTESTATIONS, model.ISSUE_TOKEN, second, address, is_tokenized=1, **values
    )


def close(second: int, address: str, **values: Any) -> Row:
    return make_row(model.ATTESTATIONS, model.CLOSE_PLAIN, second, address, **values)


def schema(second: int, address: str, **values: Any) -> Row:
    return make_row(model.SCHEMAS, model.CREATE_SCHEMA, second, address, **values)


def sized(octets: bytes) -> bytes:
    return struct.pack("<I", len(octets)) + octets


def encode_issue_data(
    claim: bytes = b"{}", expiry: int = 0, nonce: bytes = bytes(32)
) -> bytes:
    return b"\x06" + nonce + sized(claim) + struct.pack("<q", expiry)


def make_instruction(
    data: bytes | None, address: list[int], accounts: list[str] | None, **values: Any
) -> Row:
    """Build a committed program instruction in transaction 0; ``values`` override the defaults."""
    instruction = {
        "transaction_index": 0,
        "instruction_address": address,
        "program_id": PROGRAM_ID,
    }
    return (
        instruction
        | {"accounts": accounts, "data": data, "is_committed": True}
        | values
    )


def make_block(second: int, instruction_rows: list[Row] | None, **values: Any) -> Row:
    header = {
        "slot": FIRST_SLOT + second,
        "block_hash": f"h{second}",
        "block_time": START + second,
    }
    transactions = [{"transaction_index": 0, "signatures": [f"tx{second}"]}]
    return (
        header
        | {"transactions": transactions, "instructions": instruction_rows}
        | values
    )


def issue_block(second: int) -> Row:
    """Build a block that issues one attestation under schema 'S'."""
    return make_block(
        second,
        [
            make_instruction(
                encode_issue_data(), [0], ["payer", "signer", "C", "S", f"A{second}"]
            )
        ],
    )


def as_line(made: Row) -> str:
    """Serialize a block as a JSON line in the feed's format."""

    def to_camel_case_keys(entries: list[Row] | None) -> list[Row] | None:
        return entries and [
            {
                key[0] + key.title().replace("_", "")[1:]: value
                for key, value in entry.items()
            }
            for entry in entries
        ]

    header = {
        "number": made["slot"],
        "hash": made["block_hash"],
        "timestamp": made["block_time"],
    }
    arrays = {
        name: to_camel_case_keys(made[name])
        for name in ("instructions", "transactions")
    }
    return json.dumps({**arrays, "header": header, "unknown": [{}]}, default=base58)


JSON_CLAIMS = [
    '{"id": 1, "name": null}',
    '{"name":"Zoë","name":null,"a.b":{"date":null}}',
    '{"n\\u0061me":null,"name":"null","":[]}',
    '{"company":"' + "é🌿" * 200 + '"}',
    '{"address": "verification"} \n',
    "{}",
    " [1]",
    "1234",
    "-0.5e+3",
    '"text"',
    "null",
]
MALFORMED_CLAIMS = [
    "",
    "{",
    '{"id":1} x',
    '{"id":1},{"id":2}',
    '{"id":1}]',
    "{'id':1}",
    '{"id":NaN}',
    '{"id":01}',
    '{"id":1,}',
    '{"id":"\t"}',
    '\ufeff{"id":1}',
    "-Infinity",
    "ab\n",
    "ABCD",
    "abc",
    "x" * 100,
    "x" * 500,
]
_PACKED_CLAIMS = [
    sized("Zoë".encode()) + b"\x02",
    sized(b"") + b"\x00",
    sized(b"\xff") + b"\x01",
    sized(b"long") + b"\x01\x01",
    b"\xff\xff\xff\xff\x01",
    struct.pack("<BHIq", 255, 65_535, 2**32 - 1, -(2**63)),
    struct.pack("<BHIq", 1, 2, 3, 2**63 - 1),
    b"\x07",
]
_SCHEMA_LAYOUTS = [
    ("0c0a", ["name", "JobTitle"]),
    ("0c0a", ["name", "name"]),
    ("00010208", ["id", "a.b", "größe", "network"]),
    ("0C0A", ["company", "ID"]),
    ("63", ["provider"]),
    ("000", ["x"]),
    ("", []),
]
_TIME_OFFSETS = [
    0,
    1,
    1_801,
    3_599,
    3_600,
    3_602,
    12_602,
    21_603,
    DAY - 1,
    DAY,
    5 * DAY,
    40 * DAY,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate low-cardinality tables that exercise most tie-breaking and empty-value rules."""
    rng = Random(seed)

    def pick(*choices: Any) -> Any:
        return rng.choice(choices)

    def gen_address(prefix: str, count: int) -> str:
        return pick("", prefix.lower() + "0", *(f"{prefix}{n}" for n in range(count)))

    def gen_name() -> str:
        return pick("", "Pass", "pass", "Pass ", "～", "🌿", 'two\nlines, "quoted"')

    def gen_base_row(table: Table, key: str) -> Row:
        instruction_types = [
            name
            for name, label, *_ in INSTRUCTION_FORMATS.values()
            if label == table.label
        ]
        row = make_row(
            table,
            pick(*instruction_types),
            pick(*_TIME_OFFSETS),
            key,
            transaction_hash=gen_address("T", 1),
        )
        common = {
            "authority": gen_address("K", 5),
            "credential_pda": gen_address("C", 8),
        }
        return row | {
            c: value for c, value in common.items() if c in row and c != table.key
        }

    def gen_credential() -> Row:
        signers = [gen_address("K", 5) for _ in range(pick(0, 1, 2, 4))]
        return gen_base_row(model.CREDENTIALS, gen_address("C", 7)) | {
            "name": gen_name(),
            "signers": signers,
        }

    def gen_schema() -> Row:
        layout, fields = pick(*_SCHEMA_LAYOUTS)
        row = gen_base_row(model.SCHEMAS, gen_address("S", 14)) | {
            "name": gen_name(),
            "description": gen_name(),
        }
        row |= {"layout_buffer": layout, "field_names": fields, "is_paused": pick(0, 1)}
        return row | {"existing_schema_pda": gen_address("S", 16)}

    def gen_attestation() -> Row:
        row = gen_base_row(model.ATTESTATIONS, gen_address("A", pick(2, 150)))
        row["is_tokenized"] = int("Tokenized" in row["instruction_type"])
        if row["instruction_type"] in model.CLOSE_TYPES:
            return row
        row["schema_pda"] = (
            gen_address("S", pick(2, 12)) if pick(*range(20)) else "undefined"
        )
        row["claim_data"] = pick(
            pick(*JSON_CLAIMS), pick(*MALFORMED_CLAIMS), pick(*_PACKED_CLAIMS).hex()
        )
        row["expiry"] = pick(
            0,
            -1,
            2**63 - 1,
            START + DAY + 1,
            *(START + offset for offset in _TIME_OFFSETS[-4:]),
        )
        if row["is_tokenized"]:
            row |= {
                "token_name": gen_name(),
                "token_symbol": gen_name(),
                "recipient": gen_address("K", 12),
            }
            row |= {
                "attestation_mint": gen_address("M", 9),
                "mint_account_space": pick(0, 65_535),
            }
        return row

    def gen_tokenization() -> Row:
        mint_fields = {
            "mint_pda": gen_address("M", 2),
            "max_size": pick(0, 1, 2**63 - 1),
        }
        return gen_base_row(model.TOKENIZATION, gen_address("S", 16)) | mint_fields

    def gen_field(field_type: str) -> bytes:
        if field_type in ("addresses", "texts"):
            count = pick(0, 1, 3)
            element_type = {"addresses": "address", "texts": "text"}[field_type]
            declared_count = pick(*[count] * 8, count + 1, 2**31, 2**32 - 1)
            return struct.pack("<I", declared_count) + b"".join(
                gen_field(element_type) for _ in range(count)
            )
        return {
            "address": pick(bytes(32), b"\xff" * 32, bytes(3) + rng.randbytes(29)),
            "text": sized(pick(gen_name().encode(), b"\xed\xa0\x80 \xf0\x9f", b" \0 ")),
            "hex": pick(*[sized(rng.randbytes(pick(0, 3)))] * 8, b"\xff\xff\xff\xff"),
            "claim": sized(
                pick(pick(*JSON_CLAIMS, *MALFORMED_CLAIMS).encode(), b'"\xff"', b"\xff")
            ),
            "flag": pick(b"\0", b"\1", b"\x80"),
            "u16": rng.randbytes(2),
            "u64": struct.pack("<Q", pick(0, 2**63 - 1, 2**63, 2**64 - 1)),
            "i64": struct.pack("<q", pick(0, -1, -(2**63), 2**63 - 1, START + DAY)),
        }[field_type]

    def gen_instruction_data() -> bytes | None:
        discriminator = pick(*INSTRUCTION_FORMATS, 0x06, 0x07, 0xE4)
        body = b"".join(
            gen_field(spec.split(":")[1])
            for spec in INSTRUCTION_FORMATS[discriminator][3].split()
        )
        if discriminator == 0xE4:
            body = bytes(8) + gen_field("address") + gen_field("hex")
        payload = bytes([discriminator]) + body
        return pick(
            *[payload] * 8,
            payload + b"rest",
            payload[:-1],
            payload[:3],
            b"\x08" + body,
            b"",
            None,
        )

    def gen_block(second: int) -> Row:
        instructions = [
            make_instruction(
                gen_instruction_data(),
                instruction_address,
                pick(
                    None,
                    *(
                        [gen_address("A", 20) for _ in range(n)]
                        for n in (0, 3, 11, 11, 11)
                    ),
                ),
                transaction_index=index,
                program_id=pick(*[PROGRAM_ID] * 10, PROGRAM_ID.upper(), None),
                is_committed=pick(*[True] * 10, False, None),
            )
            for index in (2, 10, 11)
            for instruction_address in rng.sample(
                [[2], [2, 0], [2, 1], [10], [10, 0], [2, 0, 0]], 5
            )
        ]
        transactions = [
            {
                "transaction_index": index,
                "signatures": pick(None, [], [f"T{index}", "second"]),
            }
            for index in (10, 0, 2)
        ]
        instructions = pick(*[instructions] * 10, [], None)
        transactions = pick(*[transactions] * 5, [], None)
        return make_block(second, instructions, transactions=transactions)

    def add_duplicates(rows: list[Row]) -> list[Row]:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    seconds = [
        -1,
        *_TIME_OFFSETS[::2],
        *rng.sample(range(4_000, 41 * DAY), 25),
        50_000_000,
    ]
    blocks = add_duplicates([gen_block(second) for second in dict.fromkeys(seconds)])
    valid_lines = [as_line(block) for block in blocks]
    header = f'{{"header":{{"number":{FIRST_SLOT + 7},"timestamp":{START}}}'
    lines = [
        *valid_lines,
        *(line.replace('"data": "', '"data": "0', 9) for line in valid_lines[:8]),
        *(
            valid_lines[0] + suffix
            for suffix in (" \n", " x", "," + valid_lines[1], "]")
        ),
        *(
            f'{header},"instructions":{value}}}'
            for value in ("null", "{}", '[{"accounts":[1]}]')
        ),
        header + "}",
        *(
            header.replace(str(START), timestamp) + "}"
            for timestamp in ("null", "1.0", '"1"', "true")
        ),
        *(None, "", " \t\r\n", " "),
        *("null", f"[{valid_lines[0]}]", valid_lines[0][:-1], '{"error":"busy"}'),
    ]
    cursors = [
        ("attestations", 3_600),
        ("attestations", 5),
        ("Attestations", DAY),
        ("other", DAY),
    ]
    return {
        "credentials_raw": add_duplicates([gen_credential() for _ in range(60)]),
        "schemas_raw": add_duplicates([gen_schema() for _ in range(160)]),
        "attestations_raw": add_duplicates([gen_attestation() for _ in range(900)]),
        "tokenization_raw": add_duplicates([gen_tokenization() for _ in range(40)]),
        "events_raw": add_duplicates(
            [gen_base_row(model.EVENTS, gen_address("E", 1)) for _ in range(20)]
        ),
        "chain_blocks": blocks,
        "block_lines": [
            {"line_id": n, "line": line} for n, line in enumerate(add_duplicates(lines))
        ],
        "sync_cursor": [
            {
                "pipe_id": pipe_id,
                "slot": FIRST_SLOT + second,
                "acked_at": to_utc_datetime(START + second),
            }
            for pipe_id, second in cursors
        ],
        "archive_blocks": add_duplicates(
            [gen_block(second) for second in (-2, 9, *_TIME_OFFSETS[1::2])]
        ),
        "attestation_feed": [
            gen_attestation() | {"feed_id": n, "delivery": n // 3} for n in range(60)
        ],
    }
