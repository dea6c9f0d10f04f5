"""Spark expressions that decode the field types of the program's binary wire format.

Fields are contiguous with no padding, integers are little-endian, and variable-length fields have a
u32 length or count prefix. A row is decoded in two steps: compute the field boundaries, then decode
the bytes between them. Offsets are zero-based and clamped to the data length plus one, so a
malicious length or count causes no extra work and only marks the row as truncated.

The expressions are built as SQL strings because they nest deeply, including inside lambdas.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, when

from sealbook.functions.base58 import ADDRESS_BYTES, to_addresses
from sealbook.functions.strict_json import is_json

PREFIX_BYTES = 4


@dataclass(frozen=True, eq=False)
class FieldType:
    """Expression builders for the size and decoded value of a binary field."""

    size: Callable[[str, str], str]
    """Build SQL for the field's length in bytes from the data and offset SQL expressions."""

    value: Callable[[str], Column]
    """Decode the field, given the name of a column that holds exactly the field's bytes."""


def field_bounds(
    data: str, start: int, type_codes: str, field_types: Mapping[int, FieldType]
) -> str:
    """Build SQL for the array of field boundaries: ``start``, then each field's end offset.

    ``type_codes`` is SQL for an array with one code per field, and ``field_types`` maps each code to
    its type. The last offset is the data length plus one for truncated data or an unknown code.
    """
    offset = "element_at(bounds, -1)"
    codes_by_size = defaultdict(list)
    for code, field_type in field_types.items():
        codes_by_size[field_type.size(data, offset)].append(str(code))
    when_clauses = (
        f"WHEN code IN ({', '.join(c)}) THEN {size}"
        for size, c in codes_by_size.items()
    )
    end = (
        _advance_offset(data, offset, f"CASE {' '.join(when_clauses)} END")
        if field_types
        else offset
    )
    return f"aggregate({type_codes}, array({start}), (bounds, code) -> concat(bounds, array({end})))"


def field_bytes(data: str, bounds: str, index: int | str) -> str:
    """Build SQL that extracts a field's bytes by zero-based index, using ``field_bounds`` offsets."""
    start = f"{bounds}[{index}]"
    end = f"{bounds}[{index} + 1]"
    return f"substring({data}, {start} + 1, {end} - {start})"


def content(field: str) -> str:
    """Build SQL that strips the length or count prefix from a field's bytes."""
    return f"substring({field}, {PREFIX_BYTES + 1})"


def _advance_offset(data: str, offset: str, size: str) -> str:
    return f"int(least({offset} + {size}, length({data}) + 1))"


def _read_integer(data: str, offset: str, width: int) -> str:
    """Build SQL that reads a little-endian integer: signed for eight bytes, unsigned for fewer."""
    octets = ", ".join(
        f"substring({data}, {offset} + {n}, 1)" for n in range(width, 0, -1)
    )
    return f"bigint(conv(hex(concat({octets})), 16, -10))"


def _read_length_prefix(data: str, offset: str) -> str:
    return _read_integer(data, offset, PREFIX_BYTES)


def _decode_utf8(octets: str) -> str:
    return f"make_valid_utf8(string({octets}))"


def _fixed_width_type(width: int, decoder: Callable[[str], Column]) -> FieldType:
    return FieldType(lambda data, offset: str(width), decoder)


def _integer_type(width: int) -> FieldType:
    return _fixed_width_type(
        width, lambda field: expr(_read_integer(field, "0", width))
    )


def _prefixed_size(data: str, offset: str) -> str:
    return f"({PREFIX_BYTES} + {_read_length_prefix(data, offset)})"


def _address_list_size(data: str, offset: str) -> str:
    return f"({PREFIX_BYTES} + {ADDRESS_BYTES} * {_read_length_prefix(data, offset)})"


def _text_list_size(data: str, offset: str) -> str:
    # Cap the count at one more entry than the data could hold, which is enough to detect truncation.
    count = f"int(least({_read_length_prefix(data, offset)}, length({data}) div {PREFIX_BYTES} + 1))"
    next_offset = _advance_offset(data, "entry", _prefixed_size(data, "entry"))
    end = f"aggregate(array_repeat(0, {count}), {offset} + {PREFIX_BYTES}, (entry, _) -> {next_offset})"
    return f"({end} - {offset})"


def _decode_text_list(field: str) -> Column:
    length = f"int({_read_length_prefix(field, 'walk.entry')})"
    text = _decode_utf8(
        f"substring({field}, walk.entry + {PREFIX_BYTES + 1}, {length})"
    )
    return expr(f"""
        aggregate(
            array_repeat(0, int({_read_length_prefix(field, "0")})),
            struct({PREFIX_BYTES} AS entry, CAST(array() AS array<string>) AS texts),
            (walk, _) -> struct(
                walk.entry + {PREFIX_BYTES} + {length} AS entry,
                concat(walk.texts, array({text})) AS texts),
            walk -> walk.texts)
    """)


def _decode_text(field: str) -> Column:
    return expr(_decode_utf8(content(field)))


def _decode_as_hex(field: str) -> Column:
    return expr(f"lower(hex({content(field)}))")


def _decode_claim(field: str) -> Column:
    return when(is_json(_decode_text(field)), _decode_text(field)).otherwise(
        _decode_as_hex(field)
    )


U8 = _integer_type(1)
U16 = _integer_type(2)
U32 = _integer_type(4)
I64 = _integer_type(8)
U64 = _integer_type(8)
"""Spark has no unsigned type, so values of 2^63 or more wrap to negative."""

BOOL = _fixed_width_type(1, lambda field: expr(f"{field} != X'00'"))
ADDRESS = _fixed_width_type(ADDRESS_BYTES, lambda field: get(to_addresses(field), 0))
ADDRESS_LIST = FieldType(
    _address_list_size, lambda field: to_addresses(expr(content(field)))
)
TEXT = FieldType(_prefixed_size, _decode_text)
"""UTF-8 string, with invalid sequences replaced by U+FFFD."""

TEXT_LIST = FieldType(_text_list_size, _decode_text_list)
BYTES = FieldType(_prefixed_size, _decode_as_hex)
"""Raw bytes, returned as lowercase hex."""

CLAIM = FieldType(_prefixed_size, _decode_claim)
"""Raw bytes, returned as text if they are strict JSON and as lowercase hex otherwise."""
