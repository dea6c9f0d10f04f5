"""Substring deduplication: remove repeated passages from a corpus using prefix doubling.

A window can repeat only if both of its halves do, so all short windows are matched first. Each
subsequent level pairs repeated windows into candidates of twice the length, combines their
fingerprints, and matches only those candidates. Iteration stops at the target length or when no
candidates remain. Matching uses only fingerprints; texts are shuffled at most once, for removal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, arrow_udf, coalesce, col, lit

from sealbook.llm.arrays import (
    block_slices,
    combine,
    from_binary,
    hash_repeated_strings,
    offsets,
    parent_indices,
    concat_ranges,
    split_words,
    iter_text_blocks,
    window_hashes,
)
from sealbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    choose_bucket_count,
    doc_key,
    text_or_empty,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from sealbook.llm.parcels import Entries, EntryCodec, select
from sealbook.sinks.folders import materialize

MIN_WINDOW_LENGTH = 8

_TEXT_BYTES_PER_BUCKET = 16 << 20

# A window is identified by its document block and its offset in that block, 65,536 * page + word.
# Only ``key`` and ``word`` vary within a packed row, so the other fields compress well.
_WINDOWS = EntryCodec(key="u8", block="i8", page="u2", word="u2")

# Each block also emits one index row listing its documents and the offsets of their first words.
_BLOCK_INDEX_DTYPE = np.dtype(
    [("block", "i8"), ("place", "i8"), ("doc", "i8"), ("variant", "i8")]
)

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared by 64-bit fingerprint, without normalisation.
    All occurrences are removed, including the first and repeats within a single document. Each
    word is removed with its trailing whitespace. Adds or overwrites ``n_words``, ``n_removed`` and
    ``removed`` (the removed word ranges); all other columns are preserved.

    No rows are dropped. Null and empty texts have no words and are returned unchanged. Ids may be
    null or duplicated; a duplicate row counts as another occurrence. Texts are never truncated,
    and empty input produces empty output.
    """
    spans = find_repeated_spans(docs, window)
    joined = wrap_rows(docs, *doc_key()).join(spans, DOC_KEY_COLUMNS, "left")
    cleaned = arrow_udf(_remove_spans, "text string, n_words long")(
        "row.text", "removed"
    )
    removed = coalesce("removed", array().cast(_SPANS_TYPE))
    return unwrap_rows(
        joined.withColumn("cut", cleaned),
        text=coalesce("cut.text", "row.text"),
        n_words=col("cut.n_words"),
        n_removed=aggregate(
            removed, lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
        ),
        removed=removed,
    )


def level_lengths(window: int) -> list[int]:
    """Return each level's length up to ``window``: double the last, minus one if halves overlap."""
    if window < 1:
        raise ValueError("a window has at least one word")
    half = (window + 1) // 2
    return [*level_lengths(half), window] if half >= MIN_WINDOW_LENGTH else [window]


def find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the key of each document with repeated windows, and the word ranges they cover."""
    length, *next_lengths = level_lengths(window)
    num_buckets = choose_bucket_count(docs, _TEXT_BYTES_PER_BUCKET)
    with workspace(docs.sparkSession) as checkpoint:
        matched = checkpoint(
            _filter_repeated_windows(
                _generate_windows(docs, length, window, num_buckets), num_buckets
            )
        )
        repeated = matched.filter("listing IS NULL").drop("listing")
        for next_length in next_lengths:
            if repeated.isEmpty():
                break
            repeated = checkpoint(
                _filter_repeated_windows(
                    _extend_windows(repeated, next_length - length, num_buckets),
                    num_buckets,
                )
            )
            length = next_length

        index_by_bucket = matched.select("bucket", "listing").dropna().groupBy("bucket")
        spans = repeated.groupBy("bucket").cogroup(index_by_bucket)
        spans = spans.applyInArrow(
            lambda packed, index_rows: _merge_windows_into_spans(
                packed, index_rows, window
            ),
            f"doc long, variant long, removed {_SPANS_TYPE}",
        )
        return materialize(spans.dropDuplicates(DOC_KEY_COLUMNS))


def _generate_windows(
    docs: DataFrame, length: int, min_words: int, num_buckets: int
) -> DataFrame:
    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            iter_text_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            words, word_counts = split_words(block["text"])
            window_counts = np.where(
                word_counts >= min_words, word_counts - length + 1, 0
            )
            starts = concat_ranges(offsets(word_counts)[:-1], window_counts)
            keys = window_hashes(hash_repeated_strings(words), range(length))[starts]
            # Leave a one-position gap after each document so windows cannot extend into the next.
            offset = starts + parent_indices(window_counts)
            windows = {
                "block": np.full_like(offset, block_id),
                "page": offset >> 16,
                "word": offset,
            }
            packed = _WINDOWS.pack_for_matching({"key": keys, **windows}, num_buckets)

            doc_keys = block.select(DOC_KEY_COLUMNS).columns
            columns = (
                np.full_like(word_counts, block_id),
                offsets(word_counts + 1)[:-1],
                *doc_keys,
            )
            index_bytes = np.rec.fromarrays(columns, dtype=_BLOCK_INDEX_DTYPE).tobytes()
            index_row = pa.table(
                {
                    "bucket": _bucket_for_block(block_id, num_buckets),
                    "listing": [index_bytes],
                }
            )
            yield from pa.concat_tables(
                [packed, index_row], promote_options="default"
            ).to_batches()

    # Sort for determinism: a retried task must produce the same blocks and packed rows.
    texts = docs.select(*doc_key(), text_or_empty()).sortWithinPartitions(
        *DOC_KEY_COLUMNS
    )
    return texts.mapInArrow(emit_windows, f"{_WINDOWS.schema}, listing binary")


def _bucket_for_block(block_id: np.ndarray | int, num_buckets: int) -> np.ndarray:
    return (combine(block_id) % np.uint64(num_buckets)).astype(np.int32)


def _filter_repeated_windows(windows: DataFrame, num_buckets: int) -> DataFrame:
    """Keep the duplicates among windows bucketed by fingerprint, and rebucket them by block."""

    def filter_bucket(packed: pa.Table) -> pa.Table:
        matches = _WINDOWS.unpack_matches(packed)
        index_rows = packed.filter(packed["key"].is_null())
        repeated = _WINDOWS.pack(
            matches, _bucket_for_block(matches["block"], num_buckets)
        )
        return pa.concat_tables([repeated, index_rows], promote_options="default")

    return windows.groupBy("bucket").applyInArrow(filter_bucket, windows.schema)


def _extend_windows(repeated: DataFrame, shift: int, num_buckets: int) -> DataFrame:
    """Build longer windows from pairs of repeated windows that start ``shift`` words apart."""

    def extend_bucket(packed: pa.Table) -> pa.Table:
        windows = _WINDOWS.unpack(packed)
        positions = _positions(windows, np.unique(windows["block"]))
        positions = positions[order := np.argsort(positions)]
        right = np.searchsorted(positions, positions + shift).clip(
            max=len(positions) - 1
        )
        left = np.flatnonzero(positions[right] == positions + shift)
        extended = select(windows, order[left])
        extended["key"] = combine(extended["key"], windows["key"][order[right[left]]])
        return _WINDOWS.pack_for_matching(extended, num_buckets)

    return repeated.groupBy("bucket").applyInArrow(extend_bucket, _WINDOWS.schema)


def _positions(windows: Entries, block_ids: np.ndarray) -> np.ndarray:
    """Encode each window's position as its block's index in ``block_ids`` * 2^32 + its offset."""
    offset = windows["page"].astype(np.int64) << 16 | windows["word"]
    return np.searchsorted(block_ids, windows["block"]) << 32 | offset


def _merge_windows_into_spans(
    packed: pa.Table, index_rows: pa.Table, window: int
) -> pa.Table:
    """Merge overlapping windows into spans and group the spans by document."""
    docs = np.sort(from_binary(index_rows["listing"], _BLOCK_INDEX_DTYPE))
    block_ids, block_idx = np.unique(docs["block"], return_inverse=True)
    doc_starts = block_idx << 32 | docs["place"]

    positions = np.sort(_positions(_WINDOWS.unpack(packed), block_ids))
    is_span_start = np.diff(positions, prepend=-window - 1) > window
    starts = positions[is_span_start]
    ends = positions[np.roll(is_span_start, -1)] + window
    doc_idx = np.searchsorted(doc_starts, starts, side="right") - 1
    bounds = starts - doc_starts[doc_idx], ends - doc_starts[doc_idx]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    doc_idx, span_counts = np.unique(doc_idx, return_counts=True)
    removed = pa.ListArray.from_arrays(offsets(span_counts), spans)
    return pa.table(
        {**{name: docs[name][doc_idx] for name in DOC_KEY_COLUMNS}, "removed": removed}
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if unchanged) and its original word count."""
    cleaned_texts = [None] * len(texts)
    for row in np.flatnonzero(removed.is_valid()):
        text = texts[row].as_buffer().to_pybytes()
        words = _WORD_AND_SPACE.findall(text)
        for span in reversed(removed[row].as_py()):
            del words[span["start"] : span["end"]]
        cleaned_texts[row] = text[: len(text) - len(text.lstrip())] + b"".join(words)
    word_counts = [
        split_words(texts[block_slice])[1] for block_slice in block_slices(texts)
    ]
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        np.concatenate(word_counts),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words"])
