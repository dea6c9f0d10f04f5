"""Parse claims using the schema they were issued under.

Exact duplicate rows are counted once, and only the first definition of each schema is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    map_entries,
    reverse,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from sealbook.functions import claims, wire
from sealbook.functions.strict_json import with_json_object
from sealbook.model import TEXT
from sealbook.operators.distinct import FINGERPRINT, distinct_rows, fingerprint
from sealbook.operators.joins import salted_join
from sealbook.operators.ranking import top_n_per_key
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger

# One-byte type codes used in a schema's layout.
TEXT_TYPE_CODE = 0x0C
LAYOUT_TYPES = {
    0x00: wire.U8,
    0x01: wire.U16,
    0x02: wire.U32,
    0x08: wire.I64,
    0x0A: wire.BOOL,
    TEXT_TYPE_CODE: wire.TEXT,
}

_LOWER_HEX = "0-9a-f"
_ISSUE_COLUMNS = ("attestation_pda", "slot", "schema_pda")


def claim_json_fields(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Compare the top-level keys in each schema's JSON claims with its declared fields.

    A duplicate key is counted once, using its last value. Unpaired surrogates are shown escaped.
    """
    ledger = open_ledger(spark, source)
    key_counts = materialize(
        _count_json_keys(ledger.issues.filter(claims.looks_like_json()))
    )
    totals = key_counts.filter("field_name IS NULL").selectExpr(
        "schema_pda", "present_claims AS json_claims"
    )
    observed = key_counts.filter("field_name IS NOT NULL")
    declared = ledger.first_definitions("field_names").selectExpr(
        "schema_pda",
        "explode(array_distinct(field_names)) AS field_name",
        "true AS declared",
    )
    fields = observed.join(declared, ["schema_pda", "field_name"], "full")
    return salted_join(
        fields, totals, "schema_pda", "field_name", sized_like=observed
    ).selectExpr(
        "schema_pda",
        "field_name",
        "declared IS TRUE AS declared",
        "json_claims",
        "coalesce(present_claims, 0) AS present_claims",
        "coalesce(null_claims, 0) AS null_claims",
    )


def claim_binary_fields(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Decode hex claims using their schema's layout, returning one row per claim and field.

    A claim is dropped unless its fields consume exactly its bytes and all text is valid UTF-8.
    """
    ledger = open_ledger(spark, source)
    hex_issues = ledger.issues.filter(claims.is_hex("claim_data", _LOWER_HEX))
    payloads = distinct_rows(
        hex_issues, *_ISSUE_COLUMNS, unhex("claim_data").alias("data")
    )
    fields_sql = f"""transform(codes, (code, i) -> struct(
        code, field_names[i] AS name, {wire.field_bytes("data", "bounds", "i")} AS bytes))"""
    is_valid_sql = f"f -> f.code != {TEXT_TYPE_CODE} OR is_valid_utf8(string({wire.content('f.bytes')}))"
    decoded_values = (
        when(col("field.code") == code, wire_type.value("field.bytes").cast("string"))
        for code, wire_type in LAYOUT_TYPES.items()
    )
    return (
        salted_join(
            payloads,
            _get_schema_layouts(ledger),
            "schema_pda",
            FINGERPRINT,
            sized_like=ledger.issues,
        )
        .withColumn("bounds", expr(wire.field_bounds("data", 0, "codes", LAYOUT_TYPES)))
        .withColumn(
            "fields",
            expr(f"if(element_at(bounds, -1) = length(data), {fields_sql}, NULL)"),
        )
        .selectExpr(
            *_ISSUE_COLUMNS,
            f"posexplode(if(forall(fields, {is_valid_sql}), fields, NULL)) AS (field_index, field)",
        )
        .select(
            *_ISSUE_COLUMNS,
            "field_index",
            col("field.name").alias("field_name"),
            coalesce(*decoded_values).alias("field_value"),
        )
    )


def sample_claims_by_schema(
    spark: SparkSession, source: LedgerSource, per_schema: int = 5, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of each schema's claims.

    Issues are ranked by a seeded hash of the full row, so the same seed and rows always produce
    the same sample.
    """
    issues = open_ledger(spark, source).issues
    population = distinct_rows(
        issues, *_ISSUE_COLUMNS, claims.claim_sample().alias("claim_sample")
    )
    sizes = population.groupBy("schema_pda").agg(count("*").alias("population"))
    sort_keys = [xxhash64(lit(seed), FINGERPRINT), FINGERPRINT]
    sample = top_n_per_key(population, "schema_pda", sort_keys, per_schema).join(
        sizes, "schema_pda"
    )
    return sample.selectExpr(
        "schema_pda",
        "place AS sample_number",
        "population",
        "attestation_pda",
        "slot",
        "claim_sample",
    )


def _count_json_keys(issues: DataFrame) -> DataFrame:
    """Count, per schema and key, the valid JSON objects with that key and those where it is null.

    Each object is also counted once under a null key to produce the totals. Claims are parsed
    before the shuffle, so only their keys are shuffled.
    """
    hashed = issues.select(
        "schema_pda", "claim_data", fingerprint(issues.schema).alias("row")
    )
    entries = map_entries("json")
    reversed_entries = transform(
        reverse(entries),
        lambda entry: struct(entry.key, entry.value.isNull().alias("null")),
    )
    return (
        with_json_object(hashed, "claim_data", MapType(TEXT, TEXT))
        .select("schema_pda", "row", reversed_entries.alias("members"))
        .distinct()
        .selectExpr("schema_pda", "members.key AS keys", "members.null AS nulls")
        .selectExpr(
            "*", "explode(array_append(array_distinct(keys), NULL)) AS field_name"
        )
        .groupBy("schema_pda", "field_name")
        .agg(
            count("*").alias("present_claims"),
            expr(
                "count_if(get(nulls, array_position(keys, field_name) - 1)) AS null_claims"
            ),
        )
    )


def _get_schema_layouts(ledger: Ledger) -> DataFrame:
    """Return ``field_names`` and type ``codes`` for schemas with one layout byte per field."""
    type_code_sql = "int(conv(substring(layout_buffer, 2 * i + 1, 2), 16, 10))"
    return (
        ledger.first_definitions("layout_buffer", "field_names")
        .filter(claims.is_hex("layout_buffer", _LOWER_HEX))
        .filter("length(layout_buffer) = 2 * size(field_names)")
        .withColumn("codes", expr(f"transform(field_names, (_, i) -> {type_code_sql})"))
        .drop("layout_buffer")
    )
