"""Tests for column functions: base58, strict JSON, binary fields, UTC times and rounding."""

from __future__ import annotations

import struct
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BinaryType, LongType, MapType, StringType, StructType

from sealbook.functions import wire
from sealbook.functions.base58 import decode_texts, encode_addresses
from sealbook.functions.claims import claim_format
from sealbook.functions.measures import percentage
from sealbook.functions.strict_json import from_json_object, is_json, with_json_object
from sealbook.functions.times import utc_date, utc_hour
from sealbook.functions.words import words
from sealbook.model import LONG, TEXT, TIME, struct_of
from sealbook.session import local_frame
from tests.support.compare import collect_rows
from tests.support.made_up import MALFORMED_CLAIMS, JSON_CLAIMS, START, sized
from tests.support.plain_chain import to_utc_datetime, base58, base58_decode


def evaluate(spark, column, values, **schema):
    """Evaluate a column expression on each value, given the input column's name and type."""
    df = local_frame(spark, [(value,) for value in values], struct_of(**schema))
    return [row["result"] for row in collect_rows(df.select(column.alias("result")))]


@given(st.lists(st.binary(max_size=32).map(lambda raw: raw.rjust(32, b"\0"))))
@settings(deadline=None, database=None)
def test_encode_addresses_matches_reference_base58(addresses):
    assert encode_addresses(b"".join(addresses)).to_pylist() == list(
        map(base58, addresses)
    )


@given(st.lists(st.binary(max_size=300)))
@settings(deadline=None, database=None)
def test_base58_round_trip(values):
    assert decode_texts([base58(value).encode() for value in values]) == values


def test_base58_decode_handles_known_and_invalid_inputs():
    texts = [
        b"2NEpo7TZRRrLZSi2U",
        b"111",
        b"",
        None,
        b"0",
        b"1l",
        "é".encode(),
        b"z" * 4_096,
    ]
    expected = [
        b"Hello World!",
        bytes(3),
        b"",
        None,
        None,
        None,
        None,
        base58_decode("z" * 4_096),
    ]
    assert decode_texts(texts) == expected


def test_is_json_accepts_only_standard_json(spark):
    valid = [*JSON_CLAIMS, "9" * 5_000, "[" * 1_500 + "]" * 1_500]
    results = evaluate(
        spark, is_json(col("text")), [*valid, *MALFORMED_CLAIMS, None], text=TEXT
    )
    assert results == [True] * len(valid) + [False] * (len(MALFORMED_CLAIMS) + 1)


def test_from_json_object_rejects_wrapper_injection(spark):
    # Synthetic payloads that try to close the wrapper array early or add extra values to it.
    payloads = [
        '{"a":1}],"b":[{}',
        '{"a":1},{}]}',
        '{"a":1},null',
        '{"a":1,"b":[{}',
        "",
        "null",
    ]
    parsed = from_json_object("text", struct_of(a=LONG))
    results = evaluate(
        spark, parsed, [' {"b":[],"a":1} ', '{"a":"1"}', *payloads], text=TEXT
    )
    assert results == [{"a": 1}] + [None] * (1 + len(payloads))


def test_invalid_utf8_replacement_follows_unicode_standard(spark):
    payloads = [
        bytes(seq) for seq in product(b"A\x80\xa0\xc2\xe0\xed\xf0\xf4\xff", repeat=3)
    ]
    texts = evaluate(
        spark, wire.TEXT.value("field"), map(sized, payloads), field=BinaryType()
    )
    assert texts == [payload.decode(errors="replace") for payload in payloads]


@pytest.mark.parametrize("kind", [wire.TEXT, wire.TEXT_LIST, wire.ADDRESS_LIST])
def test_field_bounds_clamps_oversized_lengths_to_one_past_end(spark, kind):
    values = [
        struct.pack("<I", count) + bytes(8)
        for count in (9, 2**31 - 1, 2**31, 2**32 - 1)
    ]
    bounds = expr(wire.field_bounds("data", 0, "array(0, 1)", {0: kind, 1: wire.U8}))
    assert evaluate(spark, bounds, values, data=BinaryType()) == [[0, 13, 13]] * 4


def test_claim_format_classifies_by_pattern(spark):
    formats = {
        "{x": "JSON",
        "1234": "HEX",
        "aB": "HEX",
        "": "TEXT",
        "[1]": "TEXT",
        "abc\n": "TEXT",
    }
    assert evaluate(spark, claim_format(), formats, claim_data=TEXT) == list(
        formats.values()
    )


def test_dates_and_hours_use_utc(spark):
    times = [to_utc_datetime(START - 1), to_utc_datetime(START), to_utc_datetime(-1)]
    days = [date(2025, 2, 28), date(2025, 3, 1), date(1969, 12, 31)]
    assert evaluate(spark, utc_date(), times, timestamp=TIME) == days
    hours = [
        to_utc_datetime(START - 3_600),
        to_utc_datetime(START),
        to_utc_datetime(-3_600),
    ]
    assert evaluate(spark, utc_hour(), times, timestamp=TIME) == hours


def test_percentages_are_rounded_half_to_even(spark):
    percentages = evaluate(
        spark, percentage("part", "2000"), [1, 3, 245, 247], part=LONG
    )
    assert percentages == [0.0, 0.2, 12.2, 12.4]


def test_words_are_split_at_case_changes_and_punctuation(spark):
    tokens = evaluate(spark, words("text"), ["JobTitle größe_2.ID x", ""], text=TEXT)
    assert tokens == [["job", "title", "größe", "id"], []]


def test_long_json_keys_are_parsed_without_collisions(spark):
    # Synthetic keys at and just above the key length limit of Spark's JSON parser.
    keys = ["k" * 50_000, "k" * 50_001, "k" * 50_002, "🌿" * 25_001]
    text = "{" + "".join(f'"{key}":"{n}",' for n, key in enumerate(keys)) + '"slot":7}'
    df = spark.createDataFrame(
        [(0, text), (1, text[:-1])], "n int, text string"
    ).coalesce(1)

    def parse_with_schema(schema):
        return [
            row.json for row in sorted(with_json_object(df, "text", schema).collect())
        ]

    assert parse_with_schema(StructType().add("slot", LongType())) == [(7,), None]
    complete, truncated = parse_with_schema(MapType(StringType(), StringType()))
    assert sorted(complete.values()) == ["0", "1", "2", "3", "7"]
    assert complete[keys[0]] == "0" and truncated is None
