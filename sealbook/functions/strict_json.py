"""Strict JSON parsing. By default, Spark also accepts NaN, single quotes and trailing content."""

import json
import re
import sys
from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Pickle this module by value so executors can run the UDFs without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUE_START = r'\A[ \t\r\n]*+[-0-9"\[{tfn]'
_SENTINEL = f"seal_{uuid4().hex}"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Maximum nesting depth and number length that Spark's JSON parser accepts.
_PARSER_LIMIT = 1_000
_MAX_RETAINED_DEPTH = 64

# Maximum key length that the parser accepts, in UTF-16 code units.
_MAX_KEY_LENGTH = 50_000

_SURROGATE = r"\\u[dD][89a-fA-F]"
_ESCAPE = re.compile(rf"\\u[dD][89abAB]..\\u[dD][c-fC-F]|({_SURROGATE})|\\.")
_TOKEN = re.compile(
    r"""[ \t\r\n]*+(
        (?P<mark>[][{}:,])
        | (?P<text>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)? | true | false | null
    )""",
    re.VERBOSE,
)
_VALUE_TOKENS = ("value", "[", "{")

# Maps decoded Python types to JSON type names; any other type is reported as null.
_TYPE_NAMES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def sanitize_json(text: str) -> str | None:
    """Rewrite JSON so Spark can parse it, or return None if it is not exactly one JSON value.

    The input is validated at every depth, but deeply nested containers are emptied and oversized
    numbers become 1e99. Unpaired surrogates in keys cannot be encoded as UTF-8, so they become
    literal escape text. Oversized keys are replaced with ``sha256:`` followed by their digest.
    """
    output_tokens = []
    bracket_stack = []
    expected = _VALUE_TOKENS
    pos = 0
    while match := _TOKEN.match(text, pos):
        token, pos = match[1], match.end()
        kind = match["mark"] or (
            "key" if match["text"] and "key" in expected else "value"
        )
        if kind not in expected:
            return None
        if kind in ("]", "}"):
            bracket_stack.pop()
        elif kind == "key":
            token = _sanitize_key(token)
        if len(bracket_stack) <= _MAX_RETAINED_DEPTH:
            output_tokens.append(
                token if match["text"] or len(token) < _PARSER_LIMIT else "1e99"
            )

        if kind in ("[", "{"):
            bracket_stack.append("]" if kind == "[" else "}")
            expected = (*_VALUE_TOKENS, "]") if kind == "[" else ("key", "}")
        elif kind in (",", ":"):
            expected = (
                ("key",) if (kind, bracket_stack[-1]) == (",", "}") else _VALUE_TOKENS
            )
        elif kind == "key":
            expected = (":",)
        else:
            expected = (",", bracket_stack[-1]) if bracket_stack else ()
    return None if expected or text[pos:].strip(" \t\r\n") else "".join(output_tokens)


def _sanitize_key(token: str) -> str:
    token = _ESCAPE.sub(lambda match: "\\" * bool(match[1]) + match[0], token)
    encoded = json.loads(token).encode("utf-16-le")
    return (
        token
        if len(encoded) <= 2 * _MAX_KEY_LENGTH
        else f'"sha256:{sha256(encoded).hexdigest()}"'
    )


def _sanitize_json_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and sanitize_json(text) for text in texts.to_pylist()], pa.string()
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _is_json_batch(texts: pa.Array) -> pa.Array:
    decode = json.JSONDecoder(parse_int=len, parse_constant=_reject_constant).decode

    def is_valid(text: str) -> bool:
        try:
            decode(text)
        except ValueError:
            return False
        except RecursionError:
            return sanitize_json(text) is not None
        return True

    return pa.array(
        [text is not None and is_valid(text) for text in texts.to_pylist()], pa.bool_()
    )


def _typed_keys_batch(texts: pa.Array) -> pa.Array:
    decode = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant).decode

    def extract_keys(text: str | None) -> list[bytes] | None:
        try:
            members = decode(text or "").items()
        except ValueError:
            return None
        except RecursionError:
            return extract_keys(sanitize_json(text))
        entries = (
            f"{key}:{_TYPE_NAMES.get(type(value), 'null')}" for key, value in members
        )
        return sorted(entry.encode(errors="backslashreplace") for entry in entries)

    return pa.array(
        [text and extract_keys(text) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def typed_keys(text: Column) -> Column:
    """Return a sorted array of 'key:type' entries for the top-level keys of a JSON object.

    Returns null unless the string is a JSON object with no leading whitespace. Duplicate keys take
    the type of their last value, and unpaired surrogates are escaped. Only strings that start with
    a brace are sent to the Python worker.
    """
    typed_keys_udf = arrow_udf(_typed_keys_batch, ArrayType(StringType()))
    return typed_keys_udf(when(text.startswith("{"), text))


def is_json(text: Column) -> Column:
    """Check whether the string is exactly one JSON value of any type. Returns false for null.

    Only strings that start like a JSON value are sent to the Python worker.
    """
    return arrow_udf(_is_json_batch, BooleanType())(
        when(text.rlike(_VALUE_START), text)
    )


def with_json_object(
    df: DataFrame, column: str, schema: StructType | MapType
) -> DataFrame:
    """Add a ``json`` column parsed with ``from_json_object``, working around Spark's parser limits.

    Only strings that may have hit a limit are sent to the Python worker, where ``sanitize_json``
    validates and rewrites them.
    """
    has_surrogate = col(column).contains("\\u") & col(column).rlike(_SURROGATE)
    needs_fallback = col("json").isNull() & (
        has_surrogate | (octet_length(column) > _PARSER_LIMIT)
    )
    return (
        df.withColumn("json", when(~has_surrogate, from_json_object(column, schema)))
        .withColumn(
            "_tamed",
            arrow_udf(_sanitize_json_batch, StringType())(
                when(needs_fallback, col(column))
            ),
        )
        .withColumn("json", coalesce("json", from_json_object("_tamed", schema)))
        .drop("_tamed")
    )


def from_json_object(column: str, schema: StructType | MapType) -> Column:
    """Parse the column, returning null unless it is exactly one JSON object matching ``schema``.

    Spark ignores anything after the first value. To detect trailing content, the input is wrapped
    in an array whose second element holds a random sentinel key. The sentinel appears at index 1
    only if the input was a single value with nothing after it.
    """
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema, StructField(_SENTINEL, StringType())])
        if is_struct
        else schema
    )
    wrapper_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_type))
        .add("malformed", StringType())
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), column, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    valid_results = F.filter(
        array(from_json(wrapped_json, wrapper_schema, _STRICT_OPTIONS)),
        lambda parsed: parsed["malformed"].isNull()
        & get(parsed[_SENTINEL], 1)[_SENTINEL].isNotNull(),
    )
    value = get(get(valid_results, 0)[_SENTINEL], 0)
    return value.dropFields(_SENTINEL) if is_struct else value
