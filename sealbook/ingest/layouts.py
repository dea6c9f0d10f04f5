"""Layouts of the attestation program's twelve instructions: discriminator, accounts and data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from sealbook import model
from sealbook.functions import wire
from sealbook.functions.wire import FieldType
from sealbook.model import Table


@dataclass(frozen=True)
class InstructionLayout:
    """Mapping from an instruction type to a table row. Unmapped columns are left blank."""

    first_byte: int
    instruction_type: str
    table: Table
    accounts: Mapping[str, int]
    """Column name to zero-based index in the instruction's account list."""

    fields: Mapping[str, FieldType] = field(default_factory=dict)
    """Column name to field type, in serialization order after the first byte."""


_AUTHORITY_ACCOUNTS = {"authority": 1, "credential_pda": 2}
_SCHEMA_ACCOUNTS = {**_AUTHORITY_ACCOUNTS, "schema_pda": 3}
_ISSUE_ACCOUNTS = {**_SCHEMA_ACCOUNTS, "attestation_pda": 4}
_CLOSE_ACCOUNTS = {**_AUTHORITY_ACCOUNTS, "attestation_pda": 3}
_STRUCTURE_FIELDS = {"layout_buffer": wire.BYTES, "field_names": wire.TEXT_LIST}
_ISSUE_FIELDS = {"nonce": wire.ADDRESS, "claim_data": wire.CLAIM, "expiry": wire.I64}

# The program's instruction layouts, ordered by discriminator (the first data byte).
LAYOUTS = (
    InstructionLayout(
        0x00,
        model.CREATE_CREDENTIAL,
        model.CREDENTIALS,
        {"credential_pda": 1, "authority": 2},
        {"name": wire.TEXT, "signers": wire.ADDRESS_LIST},
    ),
    InstructionLayout(
        0x01,
        model.CREATE_SCHEMA,
        model.SCHEMAS,
        _SCHEMA_ACCOUNTS,
        {"name": wire.TEXT, "description": wire.TEXT, **_STRUCTURE_FIELDS},
    ),
    InstructionLayout(
        0x02,
        model.CHANGE_STATUS,
        model.SCHEMAS,
        {"authority": 0, "credential_pda": 1, "schema_pda": 2},
        {"is_paused": wire.BOOL},
    ),
    InstructionLayout(
        0x03,
        model.CHANGE_SIGNERS,
        model.CREDENTIALS,
        _AUTHORITY_ACCOUNTS,
        {"signers": wire.ADDRESS_LIST},
    ),
    InstructionLayout(
        0x04,
        model.CHANGE_DESCRIPTION,
        model.SCHEMAS,
        _SCHEMA_ACCOUNTS,
        {"description": wire.TEXT},
    ),
    InstructionLayout(
        0x05,
        model.CHANGE_VERSION,
        model.SCHEMAS,
        {
            **_AUTHORITY_ACCOUNTS,
            "existing_schema_pda": 3,
            "new_schema_pda": 4,
            "schema_pda": 4,
        },
        _STRUCTURE_FIELDS,
    ),
    InstructionLayout(
        0x06, model.ISSUE_PLAIN, model.ATTESTATIONS, _ISSUE_ACCOUNTS, _ISSUE_FIELDS
    ),
    InstructionLayout(0x07, model.CLOSE_PLAIN, model.ATTESTATIONS, _CLOSE_ACCOUNTS),
    InstructionLayout(
        0x09,
        model.TOKENIZE_SCHEMA,
        model.TOKENIZATION,
        {**_SCHEMA_ACCOUNTS, "mint_pda": 4, "signer_pda": 5},
        {"max_size": wire.U64},
    ),
    InstructionLayout(
        0x0A,
        model.ISSUE_TOKEN,
        model.ATTESTATIONS,
        {
            **_ISSUE_ACCOUNTS,
            "schema_mint": 6,
            "attestation_mint": 7,
            "recipient_token_account": 9,
            "recipient": 10,
        },
        {
            **_ISSUE_FIELDS,
            "token_name": wire.TEXT,
            "token_uri": wire.TEXT,
            "token_symbol": wire.TEXT,
            "mint_account_space": wire.U16,
        },
    ),
    InstructionLayout(
        0x0B,
        model.CLOSE_TOKEN,
        model.ATTESTATIONS,
        {**_CLOSE_ACCOUNTS, "attestation_mint": 7},
    ),
    InstructionLayout(0xE4, model.EMIT_EVENT, model.EVENTS, {"event_authority": 0}),
)


def get_table_layouts(tables: Iterable[Table]) -> list[InstructionLayout]:
    """Return the layouts whose records are written to any of the given tables."""
    target_tables = set(tables)
    return [layout for layout in LAYOUTS if layout.table in target_tables]
