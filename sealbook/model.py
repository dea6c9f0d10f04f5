"""Schemas, instruction types and row ordering for the five ledger tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampType()
TEXT_ARRAY = ArrayType(TEXT)

# The attestation program's address and the first indexed slot.
PROGRAM_ID = "AttProgQ7vXk3mZr9TbYw2HcNd5FsJe8UgLp4RaVx6Ky"
FIRST_SLOT = 345_635_788

SLOTS_PER_HOUR = 9_000

CREATE_CREDENTIAL = "createCredential"
CHANGE_SIGNERS = "changeAuthorizedSigners"
CREATE_SCHEMA = "createSchema"
CHANGE_STATUS = "changeSchemaStatus"
CHANGE_DESCRIPTION = "changeSchemaDescription"
CHANGE_VERSION = "changeSchemaVersion"
ISSUE_PLAIN = "createAttestation"
ISSUE_TOKEN = "createTokenizedAttestation"
CLOSE_PLAIN = "closeAttestation"
CLOSE_TOKEN = "closeTokenizedAttestation"
TOKENIZE_SCHEMA = "tokenizeSchema"
EMIT_EVENT = "emitEvent"

ISSUE_TYPES = (ISSUE_PLAIN, ISSUE_TOKEN)
CLOSE_TYPES = (CLOSE_PLAIN, CLOSE_TOKEN)
SCHEMA_DEFINITION_TYPES = (CREATE_SCHEMA, CHANGE_VERSION)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def has_type_sql(*instruction_types: str) -> str:
    """Build a SQL predicate matching any of the given instruction types."""
    quoted_types = ", ".join(f"'{name}'" for name in instruction_types)
    return f"instruction_type IN ({quoted_types})" if quoted_types else "false"


def has_type_column(*instruction_types: str) -> Column:
    """Build a Column predicate matching any of the given instruction types."""
    return expr(has_type_sql(*instruction_types))


@dataclass(frozen=True)
class Table:
    """A ledger table definition. Missing values are '', 0 or an empty array, never null."""

    label: str
    schema: StructType = field(compare=False, repr=False)

    @property
    def name(self) -> str:
        return f"{self.label}_raw"

    @property
    def change_log(self) -> str:
        """Name of the change log that records the rows added or removed by replacements."""
        return f"{self.label}_changes"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """Name of the entity address column. Follows the four common columns and is not unique."""
        return self.columns[4]

    def order(self, through: str | None = None) -> Column:
        """Build a struct sort key that puts the rows of one key in ledger order.

        The ledger records no position within a slot, so rows sort by slot, then with address
        creations first, then by the remaining columns from left to right. A caller that reads no
        columns after ``through`` can omit them from the struct: they would only break ties between
        rows that are identical in the columns it reads.
        """
        end = self.columns.index(through) + 1 if through else None
        columns = [column for column in self.columns[1:end] if column != self.key]
        follows_creation = f"NOT (instruction_type LIKE 'create%' OR instruction_type = '{CHANGE_VERSION}')"
        return expr(
            f"struct(slot, {follows_creation} AS follows_creation, {', '.join(columns)})"
        )


def _table(label: str, **columns: DataType) -> Table:
    common = {
        "slot": LONG,
        "timestamp": TIME,
        "instruction_type": TEXT,
        "transaction_hash": TEXT,
    }
    return Table(label, struct_of(**common, **columns))


CREDENTIALS = _table(
    "credentials",
    credential_pda=TEXT,
    authority=TEXT,
    name=TEXT,
    signers=TEXT_ARRAY,
    previous_signers=TEXT_ARRAY,
)
SCHEMAS = _table(
    "schemas",
    schema_pda=TEXT,
    credential_pda=TEXT,
    authority=TEXT,
    name=TEXT,
    description=TEXT,
    previous_description=TEXT,
    layout_buffer=TEXT,
    field_names=TEXT_ARRAY,
    is_paused=INT,
    previous_status=INT,
    existing_schema_pda=TEXT,
    new_schema_pda=TEXT,
)
ATTESTATIONS = _table(
    "attestations",
    attestation_pda=TEXT,
    credential_pda=TEXT,
    schema_pda=TEXT,
    authority=TEXT,
    nonce=TEXT,
    claim_data=TEXT,
    expiry=LONG,
    is_tokenized=INT,
    token_name=TEXT,
    token_uri=TEXT,
    token_symbol=TEXT,
    mint_account_space=INT,
    attestation_mint=TEXT,
    schema_mint=TEXT,
    recipient=TEXT,
    recipient_token_account=TEXT,
)
TOKENIZATION = _table(
    "tokenization",
    schema_pda=TEXT,
    credential_pda=TEXT,
    authority=TEXT,
    mint_pda=TEXT,
    max_size=LONG,
    signer_pda=TEXT,
)
EVENTS = _table("events", event_authority=TEXT, event_data=TEXT)

TABLES = (CREDENTIALS, SCHEMAS, ATTESTATIONS, TOKENIZATION, EVENTS)


@dataclass(frozen=True)
class SlotRange:
    """An inclusive slot range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: int | None = None
    last: int | None = None

    def __post_init__(self) -> None:
        if self.first is not None and self.last is not None and self.first > self.last:
            raise ValueError(
                f"first slot {self.first} lies after last slot {self.last}"
            )

    @property
    def sql(self) -> str:
        bounds = ((">=", self.first), ("<=", self.last))
        predicates = [f"slot {op} {slot}" for op, slot in bounds if slot is not None]
        return " AND ".join(predicates) or "true"

    def covers(self) -> Column:
        """Return a slot range predicate that can be pushed down to the Parquet scan."""
        return expr(self.sql)


@dataclass(frozen=True)
class SlotBuckets:
    """A sparse set of buckets of 2^``bits`` slots each. A slot's bucket is ``slot >> bits``."""

    bits: int
    numbers: tuple[int, ...]

    @property
    def ends(self) -> list[tuple[int, int]]:
        """The first and last slot of each bucket."""
        return [
            (bucket << self.bits, (bucket + 1 << self.bits) - 1)
            for bucket in self.numbers
        ]

    @property
    def sql(self) -> str:
        return f"shiftright(slot, {self.bits}) IN ({', '.join(f'{n}L' for n in self.numbers)})"

    def covers(self) -> Column:
        return expr(self.sql)


ALL_SLOTS = SlotRange()
INDEXED_SLOTS = SlotRange(FIRST_SLOT)
