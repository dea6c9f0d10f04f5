"""Pure-Python reference decoders for the chain's formats, used to verify the Spark jobs."""

from __future__ import annotations

import io
import json
from collections.abc import Iterable
from datetime import datetime, timezone
from typing import Any

from sealbook.model import FIRST_SLOT, PROGRAM_ID, TABLES, Table

Row = dict[str, Any]

BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

_ISSUE_FORMAT = "nonce:address claim_data:claim expiry:i64"
# Discriminator byte -> (instruction type, table label, positional account names, data fields).
# A '-' marks an unused account.
INSTRUCTION_FORMATS = {
    0x00: (
        "createCredential",
        "credentials",
        "- credential_pda authority",
        "name:text signers:addresses",
    ),
    0x01: (
        "createSchema",
        "schemas",
        "- authority credential_pda schema_pda",
        "name:text description:text layout_buffer:hex field_names:texts",
    ),
    0x02: (
        "changeSchemaStatus",
        "schemas",
        "authority credential_pda schema_pda",
        "is_paused:flag",
    ),
    0x03: (
        "changeAuthorizedSigners",
        "credentials",
        "- authority credential_pda",
        "signers:addresses",
    ),
    0x04: (
        "changeSchemaDescription",
        "schemas",
        "- authority credential_pda schema_pda",
        "description:text",
    ),
    0x05: (
        "changeSchemaVersion",
        "schemas",
        "- authority credential_pda existing_schema_pda new_schema_pda",
        "layout_buffer:hex field_names:texts",
    ),
    0x06: (
        "createAttestation",
        "attestations",
        "- authority credential_pda schema_pda attestation_pda",
        _ISSUE_FORMAT,
    ),
    0x07: (
        "closeAttestation",
        "attestations",
        "- authority credential_pda attestation_pda",
        "",
    ),
    0x09: (
        "tokenizeSchema",
        "tokenization",
        "- authority credential_pda schema_pda mint_pda signer_pda",
        "max_size:u64",
    ),
    0x0A: (
        "createTokenizedAttestation",
        "attestations",
        "- authority credential_pda schema_pda attestation_pda - schema_mint attestation_mint - "
        "recipient_token_account recipient",
        f"{_ISSUE_FORMAT} token_name:text token_uri:text token_symbol:text mint_account_space:u16",
    ),
    0x0B: (
        "closeTokenizedAttestation",
        "attestations",
        "- authority credential_pda attestation_pda - - - attestation_mint",
        "",
    ),
    0xE4: ("emitEvent", "events", "event_authority", ""),
}


def base58(octets: bytes) -> str:
    number, text = int.from_bytes(octets, "big"), ""
    while number:
        number, digit = divmod(number, 58)
        text = BASE58_ALPHABET[digit] + text
    return "1" * (len(octets) - len(octets.lstrip(b"\0"))) + text


def base58_decode(text: str) -> bytes:
    number = 0
    for char in text:
        number = number * 58 + BASE58_ALPHABET.index(char)
    leading_zeros = len(text) - len(text.lstrip("1"))
    return bytes(leading_zeros) + number.to_bytes((number.bit_length() + 7) // 8, "big")


def parse_strict_json(text: str) -> Any:
    """Parse standard JSON; raise ValueError for anything else, including NaN and Infinity."""
    return json.loads(text, parse_constant=int)


def to_utc_datetime(epoch_seconds: int) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def blank_row(table: Table) -> Row:
    defaults = {"string": "", "array": []}
    return {
        column.name: defaults.get(column.dataType.typeName(), 0)
        for column in table.schema
    }


class ByteReader(io.BytesIO):
    """Sequential reader for binary fields. Raises EOFError on truncated input."""

    def take(self, count: int) -> bytes:
        if len(data := self.read(count)) < count:
            raise EOFError
        return data

    def number(self, width: int) -> int:
        return int.from_bytes(self.take(width), "little")

    def u16(self) -> int:
        return self.number(2)

    def u64(self) -> int:
        return self.number(8)

    def i64(self) -> int:
        return int.from_bytes(self.take(8), "little", signed=True)

    def flag(self) -> int:
        return int(self.number(1) != 0)

    def octets(self) -> bytes:
        return self.take(self.number(4))

    def hex(self) -> str:
        return self.octets().hex()

    def text(self) -> str:
        return self.octets().decode(errors="replace")

    def texts(self) -> list[str]:
        return [self.text() for _ in range(self.number(4))]

    def address(self) -> str:
        return base58(self.take(32))

    def addresses(self) -> list[str]:
        return [self.address() for _ in range(self.number(4))]

    def claim(self) -> str:
        data = self.octets()
        try:
            parse_strict_json(text := data.decode(errors="replace"))
        except ValueError:
            return data.hex()
        return text


def extract_instructions(blocks: Iterable[Row]) -> list[Row]:
    """Deduplicate blocks by slot and return each instruction with its slot, time and signature."""
    instructions = []
    for block in {block["slot"]: block for block in blocks}.values():
        signatures_by_tx = {
            t["transaction_index"]: t["signatures"] for t in block["transactions"] or []
        }
        for instruction in block["instructions"] or []:
            signatures = signatures_by_tx.get(instruction["transaction_index"]) or [""]
            block_fields = {
                "slot": block["slot"],
                "timestamp": to_utc_datetime(block["block_time"]),
            }
            instructions.append(
                {**instruction, **block_fields, "transaction_hash": signatures[0] or ""}
            )
    return instructions


def get_instruction_position(instruction: Row) -> Row:
    return {
        "slot": instruction["slot"],
        "transaction_index": instruction["transaction_index"],
        "instruction_address": ".".join(map(str, instruction["instruction_address"])),
    }


def decode(
    blocks: Iterable[Row], first: int = FIRST_SLOT, last: int = 2**63
) -> tuple[list[Row], list[Row]]:
    """Decode a slot range into valid records (tagged with ``table_name``) and quarantined rows."""
    results = [
        _decode_instruction(instruction)
        for instruction in extract_instructions(blocks)
        if instruction["program_id"] == PROGRAM_ID and instruction["is_committed"]
        if first <= instruction["slot"] <= last
    ]
    return [r for r in results if "reason" not in r], [
        r for r in results if "reason" in r
    ]


def _decode_instruction(instruction: Row) -> Row:
    data, type_name = instruction["data"] or b"", "unknown"

    def make_quarantine_row(reason: str) -> Row:
        return get_instruction_position(instruction) | {
            "instruction_type": type_name,
            "reason": reason,
            "data_hex": data.hex(),
        }

    if isinstance(data, str):
        if set(data) - set(BASE58_ALPHABET):
            data = data.encode()
            return make_quarantine_row("not_base58")
        data = base58_decode(data)
    if not data:
        return make_quarantine_row("empty_data")
    if data[0] not in INSTRUCTION_FORMATS:
        return make_quarantine_row("unknown_type")

    type_name, label, accounts, fields = INSTRUCTION_FORMATS[data[0]]
    table = next(table for table in TABLES if table.label == label)
    row = blank_row(table) | {
        a: v or "" for a, v in zip(accounts.split(), instruction["accounts"] or [])
    }
    reader = ByteReader(data[1:])
    try:
        for column, field_type in (field.split(":") for field in fields.split()):
            row[column] = getattr(reader, field_type)()
    except EOFError:
        return make_quarantine_row("truncated")
    if row.get("max_size", 0) >= 2**63:
        return make_quarantine_row("out_of_range")
    if type_name == "changeSchemaVersion":
        row["schema_pda"] = row["new_schema_pda"]
    if "Tokenized" in type_name:
        row["is_tokenized"] = 1
    row |= {
        "timestamp": instruction["timestamp"],
        "transaction_hash": instruction["transaction_hash"],
    }
    row |= {
        "instruction_type": type_name,
        "table_name": table.name,
        "record_key": row[table.key],
    }
    return row | get_instruction_position(instruction) | {"data_bytes": len(data)}


_LINE_SCHEMA = {
    "header": {"number": int, "hash": str, "timestamp": int},
    "transactions": [{"transactionIndex": int, "signatures": [str]}],
    "instructions": [
        {
            "programId": str,
            "transactionIndex": int,
            "instructionAddress": [int],
            "accounts": [str],
            "data": "anything",
            "isCommitted": bool,
        }
    ],
}


def _conform_to_schema(value: Any, schema: Any) -> Any:
    """Project a value onto the schema with snake_case keys; raise ValueError on a type mismatch."""
    if value is None:
        return None
    if schema == "anything":
        return value if isinstance(value, str) else f"json:{json.dumps(value)}"
    if type(value) is not (schema if isinstance(schema, type) else type(schema)):
        raise ValueError(value)
    if isinstance(schema, list):
        return [_conform_to_schema(element, schema[0]) for element in value]
    if isinstance(schema, dict):
        snake_case_keys = {
            key: "".join(f"_{c.lower()}" if c.isupper() else c for c in key)
            for key in schema
        }
        return {
            snake_case_keys[key]: _conform_to_schema(value.get(key), field_schema)
            for key, field_schema in schema.items()
        }
    return value


def parse_lines(lines: Iterable[Row]) -> list[tuple[int, str, Row | None]]:
    """Parse raw feed lines into ``(line_id, status, block)`` tuples."""
    parsed, seen_slots = [], set()
    for line_id, line in sorted((row["line_id"], row["line"] or "") for row in lines):
        try:
            block = _conform_to_schema(parse_strict_json(line), _LINE_SCHEMA)
            header = block["header"]
            block |= {
                "slot": int(header["number"]),
                "block_time": int(header["timestamp"]),
            }
        except (ValueError, TypeError):
            parsed.append(
                (line_id, "invalid" if line.strip(" \t\r\n") else "blank", None)
            )
            continue
        parsed.append(
            (line_id, "repeat" if block["slot"] in seen_slots else "ok", block)
        )
        seen_slots.add(block["slot"])
    return parsed
