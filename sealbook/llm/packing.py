"""Pack documents into training sequences using online Sum-of-Squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares algorithm for bin packing", 2006) counts the
open sequences at each fill level and places each chunk so as to minimise the sum of the squared
counts. This keeps gaps of every size available, so most sequences end up exactly full. Documents
are hash-partitioned into groups of bounded size, which are packed independently. Within a group,
chunks are placed longest first, which needs only a quarter as much padding as placing them in
random order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from sealbook.llm.arrays import (
    ROW_BYTES,
    byte_lengths,
    from_binary,
    parent_indices,
    concat_ranges,
    to_binary,
)
from sealbook.llm.corpus import sanitize_texts
from sealbook.llm.tokens import ID_TYPE, tokenize
from sealbook.sinks.folders import materialize

_COPIES_PER_RUN = 4096
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    vocabulary: str | None = None,
    group_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence.

    A document consists of its token ids plus ``end_id``, ``doc_tokens`` in total. Only documents
    longer than ``capacity`` are split, into full sequences and a remainder. A chunk holds
    ``length`` ids beginning at ``start`` and is placed at ``offset`` in sequence ``sequence_id``.
    Sequence ids are unique but not consecutive. Each task holds about ``group_bytes`` of text at a
    time; larger groups need slightly less padding.

    The result is independent of row order and partitioning. A null or empty text yields only the
    end id. Every row is packed, including those with a null or duplicate id, and duplicate rows are
    spread across all groups. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    total_bytes, has_duplicates = _profile_documents(docs)
    num_groups = total_bytes // group_bytes + 1

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        doc_tokens = byte_lengths(group["ids"]).astype(np.int64) // ID_TYPE.itemsize
        chunk_counts = -(-doc_tokens // capacity)
        row = parent_indices(chunk_counts)
        start = concat_ranges(0, chunk_counts) * capacity
        length = np.minimum(doc_tokens[row] - start, capacity)
        order = np.argsort(-length, kind="stable")
        sequence, offset = np.empty((2, len(length)), np.int64)
        sequence[order], offset[order] = place_by_sum_of_squares(
            length[order], capacity
        )
        return pa.table(
            {
                "doc_id": group["doc_id"].take(row),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[row],
                "sequence_id": sequence * num_groups + group["group"][0].as_py(),
                "offset": offset,
                "ids": to_binary(from_binary(group["ids"], ID_TYPE), length),
            }
        )

    rows = tokenize(docs, end_id, vocabulary).withColumn(
        "draw", xxhash64("doc_id", "ids")
    )
    if has_duplicates:
        rows = _salt_duplicate_rows(materialize(rows))
    assigned_rows = rows.withColumn("group", pmod("draw", lit(num_groups)))
    return assigned_rows.groupBy("group").applyInArrow(pack_group, _PIECES_SCHEMA)


def _profile_documents(docs: DataFrame) -> tuple[int, bool]:
    """Return the total size in bytes and whether any rows share both id and text."""
    size = F.sum(octet_length("text") + ROW_BYTES).alias("size")
    is_duplicate = expr("count(*) > 1 AS copied")
    doc_stats = (
        sanitize_texts(docs).groupBy(xxhash64("doc_id", "text")).agg(size, is_duplicate)
    )
    total_bytes, has_duplicates = doc_stats.selectExpr(
        "sum(size)", "any(copied)"
    ).first()
    return total_bytes or 0, bool(has_duplicates)


def _salt_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Salt the ``draw`` hash so that each duplicate of a row gets its own value.

    Duplicates differ only in their order, which may change when a task is retried. To stay
    deterministic, they are counted and regenerated with an index, in batches spread across tasks.
    """
    duplicate_keys = materialize(
        rows.groupBy("draw").count().filter("count > 1").select("draw")
    )
    last_index = f"least(first + {_COPIES_PER_RUN}, count) - 1"
    salted_rows = (
        rows.join(duplicate_keys, "draw", "semi")
        .groupBy(*rows.columns)
        .count()
        .withColumn(
            "first", expr(f"explode(sequence(0L, count - 1, {_COPIES_PER_RUN}L))")
        )
        .repartition("draw", "first")
        .withColumn("copy", expr(f"explode(sequence(first, {last_index}))"))
        .select("doc_id", "ids", xxhash64("draw", "copy").alias("draw"))
    )
    return salted_rows.unionByName(rows.join(duplicate_keys, "draw", "anti"))


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each chunk a sequence and offset, in input order. Ties go to the fullest sequence."""
    counts = np.zeros(capacity + 1, np.int32)
    open_by_level: list[list[int]] = [[] for _ in counts]
    placements = np.empty((len(lengths), 2), np.int64)
    num_sequences = 0
    for chunk_index, length in enumerate(lengths.tolist()):
        # Removing a sequence from a level with n sequences changes the sum by 1 - 2n, and adding
        # one changes it by 1 + 2n. Empty and full sequences are not counted.
        max_level = capacity - length
        source_counts = counts[: max_level + 1]
        target_counts = counts[length:]
        delta = np.where(
            source_counts > 0, 2 * (target_counts - source_counts + 1), np.inf
        )
        delta[0] = 1 + 2 * target_counts[0]
        delta[max_level] -= 1
        level = max_level - int(delta[::-1].argmin())
        if level:
            sequence = open_by_level[level].pop()
            counts[level] -= 1
        else:
            sequence = num_sequences
            num_sequences = num_sequences + 1
        if level < max_level:
            open_by_level[level + length].append(sequence)
            counts[level + length] += 1
        placements[chunk_index] = sequence, level
    return placements[:, 0], placements[:, 1]


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each sequence's ``ids`` (padded to ``capacity``), ``length`` and chunk ``offsets``.

    A trainer needs the offsets to mask attention across document boundaries.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            "length",
            col("parts.offset").alias("offsets"),
        )
    )
