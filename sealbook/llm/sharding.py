"""Size-balanced shards that can be rebalanced with little data movement.

Each record is hashed into one of several thousand fixed *virtual slots*. Spark sums the bytes per
slot, and a small map assigns each slot to a shard. Rebalancing or changing the shard count updates
the map and stores it as a new version; only records in reassigned slots move.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from sealbook.llm.arrays import offsets, parent_indices
from sealbook.llm.corpus import text_or_empty, unwrap_rows, wrap_rows
from sealbook.sinks.folders import Folder

RECORD_OVERHEAD = 8

_ID_HASH_BITS = 31


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping. ``shard_of`` has an entry for each virtual slot.

    Records are assigned to slots by text hash, so identical texts share a shard. The exception is a
    hot text, whose duplicates alone exceed the target shard size. ``spread_texts`` holds the hashes
    of these texts (always fewer than the shard count), and their rows are salted with ``doc_id``.
    """

    version: int
    shards: int
    shard_of: list[int]
    spread_texts: list[int]

    def slot(self) -> Column:
        text_hash = xxhash64(text_or_empty())
        key = when(
            text_hash.isin(self.spread_texts), xxhash64(text_hash, "doc_id")
        ).otherwise(text_hash)
        return pmod(key, lit(len(self.shard_of))).cast("int")

    def shard(self) -> Column:
        return _array_lookup(self.shard_of, self.slot()).cast("int")

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots whose shard assignment differs from the ``previous`` version."""
        return np.flatnonzero(np.not_equal(self.shard_of, previous.shard_of)).tolist()


class SlotMapStore:
    """Immutable versions of a corpus's slot map, stored as JSON files under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return [int(stem) for stem in stems if stem.isdigit()]

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, defaulting to the latest."""
        if not (versions := self.versions()):
            raise FileNotFoundError(f"no slot map in {self._folder.path}")
        return SlotMap(
            **json.loads(self._folder.read_text(f"{version or versions[-1]:06}.json"))
        )

    def create(self, docs: DataFrame, shards: int, slots: int = 4096) -> SlotMap:
        """Store version 1, balanced for these documents. The number of slots never changes."""
        return self._publish(
            docs, SlotMap(1, shards, [-1] * slots, _find_hot_text_hashes(docs, shards))
        )

    def rebalance(
        self, docs: DataFrame, shards: int | None = None, tolerance: float = 0.01
    ) -> SlotMap:
        """Store a new version balanced for the current corpus, optionally changing the shard count.

        Slots move only until the largest and smallest shards differ by at most ``tolerance`` times
        the mean size, or until no single-slot move improves the balance.
        """
        latest = self.load()
        draft = replace(
            latest, version=latest.version + 1, shards=shards or latest.shards
        )
        return self._publish(docs, draft, tolerance)

    def _publish(
        self, docs: DataFrame, draft: SlotMap, tolerance: float = 0.0
    ) -> SlotMap:
        if not 0 < draft.shards <= len(draft.shard_of):
            raise ValueError(
                f"the number of shards must be from 1 to {len(draft.shard_of)}"
            )
        sizes = _sum_by_index(
            docs, draft.slot(), F.sum(_record_size()), len(draft.shard_of)
        )
        slot_to_shard = _rebalance_slots(
            np.array(draft.shard_of), sizes, draft.shards, tolerance
        )
        slot_map = replace(draft, shard_of=slot_to_shard.tolist())
        self._folder.write_text(
            temp_name := f"_{uuid4().hex}", json.dumps(asdict(slot_map))
        )
        self._folder.rename(temp_name, f"{slot_map.version:06}.json")
        return slot_map


def shard_manifest(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return the shard assignment and position of every row.

    The output has ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and
    ``position``. Positions start at 0 in each shard and are ordered by slot, then pseudorandomly by
    id hash, then by checksum. Text is not shuffled, and skewed slots are numbered across multiple
    tasks.

    Null text is treated as empty, and long texts are never split. Duplicate rows each get their own
    position. Other columns are ignored, and empty input returns no rows.
    """
    run_id, run_to_slot = _runs(docs, slot_map)
    run_to_shard = np.array(slot_map.shard_of)[run_to_slot]
    row_counts = _sum_by_index(docs, run_id, count("*"), len(run_to_shard))
    run_offsets = np.zeros_like(row_counts)
    for shard in range(slot_map.shards):
        run_offsets[run_to_shard == shard] = offsets(row_counts[run_to_shard == shard])[
            :-1
        ]

    run_window = Window.partitionBy("run").orderBy(
        _doc_id_hash(), "doc_id", "text_crc32", "size"
    )
    run_offset = _array_lookup(run_offsets.tolist(), col("run"))
    return (
        docs.select("doc_id", *_record_metadata_columns(slot_map), run_id.alias("run"))
        .withColumn(
            "shard", _array_lookup(slot_map.shard_of, col("virtual_slot")).cast("int")
        )
        .withColumn("position", run_offset + row_number().over(run_window) - 1)
        .drop("run")
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the rows as Parquet under ``path/shard=N/virtual_slot=M``, in manifest order.

    Each slot is a partition directory, so rebalancing moves whole directories. A skewed slot has
    several files, each in manifest order. Existing ``shard`` and ``virtual_slot`` columns are
    overwritten.
    """
    wrapped = wrap_rows(
        docs, slot_map.shard().alias("shard"), *_record_metadata_columns(slot_map)
    )
    partition_cols = ["shard", "virtual_slot"]
    (
        unwrap_rows(wrapped, **{name: col(name) for name in partition_cols})
        .repartition(_runs(docs, slot_map)[0])
        .sortWithinPartitions(
            *partition_cols,
            _doc_id_hash(),
            "doc_id",
            crc32(text_or_empty()),
            _record_size(),
        )
        .write.partitionBy(*partition_cols)
        .parquet(path)
    )


def _doc_id_hash() -> Column:
    return shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_HASH_BITS)


def _runs(docs: DataFrame, slot_map: SlotMap) -> tuple[Column, np.ndarray]:
    """Split each slot into id-hash ranges (runs) of up to about twice the mean rows per slot.

    Return a column with each row's run id, and an array mapping each run to its slot.
    """
    slot = slot_map.slot()
    row_counts = _sum_by_index(docs, slot, count("*"), len(slot_map.shard_of))
    n_runs = row_counts // int(2 * row_counts.mean() + 1) + 1
    run_index = shiftright(
        _doc_id_hash() * _array_lookup(n_runs.tolist(), slot), _ID_HASH_BITS
    )
    return (_array_lookup(offsets(n_runs).tolist(), slot) + run_index).cast(
        "int"
    ), parent_indices(n_runs)


def _record_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def _record_metadata_columns(slot_map: SlotMap) -> list[Column]:
    return [
        _record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        slot_map.slot().alias("virtual_slot"),
    ]


def _array_lookup(values: list[int], index: Column) -> Column:
    return from_json(lit(json.dumps(values)), "array<long>")[index]


def _sum_by_index(
    docs: DataFrame, index_col: Column, agg_expr: Column, length: int
) -> np.ndarray:
    """Group by ``index_col`` and collect ``agg_expr`` into a dense array of the given length."""
    totals = np.zeros(length, np.int64)
    for index, total in docs.groupBy(index_col.alias("number")).agg(agg_expr).collect():
        totals[index] = total
    return totals


def _find_hot_text_hashes(docs: DataFrame, shards: int) -> list[int]:
    """Return the hashes of duplicated texts whose total bytes exceed the mean shard size."""
    (total_bytes,) = docs.agg(F.sum(_record_size())).first()
    text_stats = docs.groupBy(xxhash64(text_or_empty()).alias("text_hash")).agg(
        count("*").alias("copies"), F.sum(_record_size()).alias("size")
    )
    hot_texts = text_stats.filter(
        f"copies > 1 AND size * {shards} > {total_bytes or 0}"
    )
    return sorted(row.text_hash for row in hot_texts.collect())


def _rebalance_slots(
    slot_to_shard: np.ndarray, sizes: np.ndarray, shards: int, tolerance: float
) -> np.ndarray:
    """Assign unassigned slots, largest first, then move slots to the least-loaded shard."""
    # Give empty slots a small weight so that they are also distributed, ready for future records.
    sizes = sizes + 1 / len(sizes)
    is_assigned = (slot_to_shard >= 0) & (slot_to_shard < shards)
    load = np.bincount(slot_to_shard[is_assigned], sizes[is_assigned], shards).astype(
        float
    )
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -sizes[slot]):
        slot_to_shard[slot] = load.argmin()
        load[slot_to_shard[slot]] += sizes[slot]

    while np.ptp(load) > tolerance * load.mean():
        # Greedily pick the move that most reduces the sum of squared loads.
        least_loaded = load.argmin()
        gain = sizes * (load[slot_to_shard] - load[least_loaded] - sizes)
        if gain[slot := gain.argmax()] < 1:
            break
        load[[slot_to_shard[slot], least_loaded]] += -sizes[slot], sizes[slot]
        slot_to_shard[slot] = least_loaded
    return slot_to_shard
