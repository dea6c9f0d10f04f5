"""Arrow UDFs for base58 encoding and decoding, which Spark does not provide."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, StringType

# Pickle this module by value so executors can run the UDFs without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The 58 digits in ascending order.
ALPHABET = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
ADDRESS_BYTES = 32

_INVALID_DIGIT = 0xFF
_DIGIT_VALUES = bytes(
    ALPHABET.index(b) if b in ALPHABET else _INVALID_DIGIT for b in range(256)
)
_DIGITS_PER_STEP = 5
_DIVISION_STEPS = 9


def encode_addresses(packed: bytes) -> pa.Array:
    """Encode concatenated 32-byte addresses as base58 using vectorized long division."""
    octets = np.frombuffer(packed, np.uint8).reshape(-1, ADDRESS_BYTES)
    words = np.ascontiguousarray(octets.view(">u4").T, dtype=np.uint64)
    width = _DIVISION_STEPS * _DIGITS_PER_STEP
    divisor = 58**_DIGITS_PER_STEP
    digits = np.empty((len(octets), width), np.uint8)
    for end in range(width, 0, -_DIGITS_PER_STEP):
        remainder = np.zeros(len(octets), np.uint64)
        for word in words:
            word[:], remainder = np.divmod(remainder << 32 | word, divisor)
        for pos in range(end - 1, end - 1 - _DIGITS_PER_STEP, -1):
            remainder, digits[:, pos] = np.divmod(remainder, 58)

    # Base58 keeps one leading zero digit for each leading zero byte.
    starts = _count_leading_zeros(digits) - _count_leading_zeros(octets)
    chars = np.frombuffer(ALPHABET, np.uint8)[
        digits[np.arange(width) >= starts[:, None]]
    ]
    offsets = _lengths_to_offsets(width - starts)
    return pa.StringArray.from_buffers(
        len(octets), pa.py_buffer(offsets), pa.py_buffer(chars)
    )


def _count_leading_zeros(matrix: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate(matrix == 0, axis=1).sum(axis=1)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def decode_texts(texts: list[bytes | None]) -> list[bytes | None]:
    """Decode each base58 string to bytes, returning None for null or invalid entries.

    The digits are packed one per byte into a single integer, then adjacent groups are merged
    pairwise until one number remains. This takes O(log n) steps instead of one step per digit.
    """

    @cache
    def build_merge_steps(levels: int) -> list[tuple[int, int, int]]:
        steps = []
        for size in (1 << level for level in range(levels)):
            low_half_mask = (b"\x00" * size + b"\xff" * size) * (
                (1 << levels) // (2 * size)
            )
            steps.append((8 * size, int.from_bytes(low_half_mask, "big"), 58**size))
        return steps

    def decode(text: bytes) -> bytes | None:
        digits = text.translate(_DIGIT_VALUES).lstrip(b"\x00")
        if _INVALID_DIGIT in digits:
            return None
        number = int.from_bytes(digits, "big")
        for bits, mask, base in build_merge_steps(len(digits).bit_length()):
            number = (number >> bits & mask) * base + (number & mask)
        leading_zeros = len(text) - len(digits)
        return number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8, "big")

    return [None if text is None else decode(text) for text in texts]


def _encode_address_lists(values: pa.Array) -> pa.Array:
    packed = values.fill_null(b"").to_pylist()
    counts = np.fromiter(map(len, packed), np.int64, len(packed)) // ADDRESS_BYTES
    return pa.ListArray.from_arrays(
        _lengths_to_offsets(counts), encode_addresses(b"".join(packed))
    )


def _decode_batch(texts: pa.Array) -> pa.Array:
    return pa.array(decode_texts(texts.cast(pa.binary()).to_pylist()), pa.binary())


def to_addresses(packed: Column | str) -> Column:
    """Encode a binary column of whole addresses as a base58 array. Null gives an empty array."""
    return arrow_udf(_encode_address_lists, ArrayType(StringType()))(packed)


def from_base58(text: Column | str) -> Column:
    """Decode a base58 string of any length to binary, or null if it is not valid base58."""
    return arrow_udf(_decode_batch, BinaryType())(text)
