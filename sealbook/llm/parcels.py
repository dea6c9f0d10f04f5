"""Batched shuffling of many small fixed-width entries, such as one per word of a corpus.

One Spark row per entry would cost several times the entry's own size. Instead, all entries that a
block of text sends to a bucket are packed into a single row, with one binary value per field.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sealbook.llm.arrays import (
    from_binary,
    is_first_occurrence,
    is_duplicated,
    to_binary,
)

Entries = dict[str, np.ndarray]


class EntryCodec:
    """Packs and unpacks entries whose fields are given as names with NumPy dtypes."""

    def __init__(self, **fields: np.dtype | str) -> None:
        self.fields = fields
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in fields)])

    def pack(self, entries: Entries, bucket_ids: np.ndarray) -> pa.Table:
        """Pack entries into one row per non-empty bucket, preserving their order within it."""
        bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
        order = np.argsort(bucket_ids, kind="stable")
        sizes = np.bincount(bucket_ids)
        non_empty = np.flatnonzero(sizes)
        columns = {
            name: to_binary(
                entries[name].astype(dtype, copy=False).take(order), sizes[non_empty]
            )
            for name, dtype in self.fields.items()
        }
        return pa.table({"bucket": non_empty.astype(np.int32), **columns})

    def unpack(self, packed: pa.Table) -> Entries:
        return {
            name: from_binary(packed[name], dtype)
            for name, dtype in self.fields.items()
        }

    def pack_for_matching(self, entries: Entries, num_buckets: int) -> pa.Table:
        """Partition entries so that a ``key`` repeats in its bucket exactly when it is a duplicate.

        To avoid hot keys, each call sends at most three entries per key to its unsalted bucket. If
        there are more, two go there and the rest go to a salted bucket, where they match each other.
        """
        keys = entries["key"]
        overflow = np.flatnonzero(~is_first_occurrence(keys))
        overflow = overflow[~is_first_occurrence(keys[overflow])]
        overflow = overflow[is_duplicated(keys[overflow])]
        salted_keys = keys.copy()
        salted_keys[overflow] ^= keys.sum()
        return self.pack(entries, salted_keys % np.uint64(num_buckets))

    def unpack_matches(self, packed: pa.Table) -> Entries:
        """Return the entries with duplicate keys in one bucket from ``pack_for_matching``."""
        duplicate_indices = np.flatnonzero(
            is_duplicated(from_binary(packed["key"], self.fields["key"]))
        )
        return {
            name: from_binary(packed[name], dtype).take(duplicate_indices)
            for name, dtype in self.fields.items()
        }


def select(entries: Entries, indices: np.ndarray) -> Entries:
    return {name: values.take(indices) for name, values in entries.items()}
