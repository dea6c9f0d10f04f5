"""Sharded storage for a tokenized corpus, supporting full reads and in-place search.

Each shard is a compressed, single-row Parquet file holding the bit planes of a wavelet matrix and
the ids and lengths of its documents. Spark writes and commits the files, so any storage it supports
can be used and an executor failure leaves no partially written shard. Queries also run in Spark,
shard by shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from sealbook.llm.arrays import byte_lengths, from_binary, offsets, to_binary
from sealbook.llm.corpus import choose_bucket_count, sanitize_texts
from sealbook.llm.tokens import ID_TYPE, BroadcastEncoder, encode_batches
from sealbook.llm.wavelet import BitPlane, WaveletMatrix

# A run is the range partition written by one task. Its start position is known only after all
# runs have been written.
_TEXT_BYTES_PER_RUN = 256 << 20
_MAX_RUNS = 1 << 20
_RUN_SCHEMA = "run int, run_start long"
_SHARD_SCHEMA = (
    "run int, start_in_run long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "planes array<binary>"
)


@dataclass(frozen=True)
class Shard:
    """A loaded shard. ``start`` is the total number of tokens in all preceding shards."""

    start: int
    doc_ids: pa.Array
    doc_tokens: np.ndarray
    matrix: WaveletMatrix

    def describe(self, positions: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        doc_offsets = offsets(self.doc_tokens)
        doc_idx = np.searchsorted(doc_offsets, positions, side="right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_idx),
            "offset": positions - doc_offsets[doc_idx],
        }


class TokenStore:
    """A tokenized corpus stored at ``path``. Positions are token offsets from the corpus start."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._shards = f"{path}/shards"
        self._runs = f"{path}/runs"

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        vocabulary_path: str | None = None,
        shard_tokens: int = 1 << 20,
    ) -> TokenStore:
        """Write each text's token ids followed by ``end_id``, in ascending ``doc_id`` order.

        The store must not already exist. A shard ends with the document that brings it to
        ``shard_tokens``, so a very long text produces an oversized shard. A null or empty text is
        stored as just ``end_id``. No rows are dropped: null ids sort first, and rows with the same
        id are ordered by text hash. Other columns are ignored, and empty input produces an empty
        store.
        """
        encoder = BroadcastEncoder(self._spark, vocabulary_path)
        bit_width = max(encoder.get().vocabulary_size - 1, end_id).bit_length()

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = 0
            for rows in _split_into_shards(
                encode_batches(batches, encoder, end_id), shard_tokens
            ):
                matrix = WaveletMatrix.of(from_binary(rows["ids"], ID_TYPE), bit_width)
                list_offsets = [0, len(rows)]
                yield pa.record_batch(
                    {
                        "start_in_run": [start],
                        "n_tokens": [matrix.length],
                        "doc_ids": pa.ListArray.from_arrays(
                            list_offsets, rows["doc_id"].combine_chunks()
                        ),
                        "doc_tokens": pa.ListArray.from_arrays(
                            list_offsets, _token_counts(rows)
                        ),
                        "planes": [[plane.packed for plane in matrix.planes]],
                    }
                )
                start += matrix.length

        sort_keys = ("doc_id", xxhash64("text"))
        (
            sanitize_texts(docs)
            .repartitionByRange(
                min(choose_bucket_count(docs, _TEXT_BYTES_PER_RUN), _MAX_RUNS),
                *sort_keys,
            )
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(build_shards, _SHARD_SCHEMA.removeprefix("run int, "))
            .select(spark_partition_id().alias("run"), "*")
            .write.options(maxRecordsPerFile=1, compression="zstd")
            .option("parquet.enable.dictionary", False)
            .parquet(self._shards)
        )
        runs = (
            self._read_shards().groupBy("run").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        run_start = F.sum("n_tokens").over(Window.orderBy("run")) - col("n_tokens")
        runs.select("run", run_start.alias("run_start")).write.parquet(self._runs)
        return self

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``."""

        def decode_documents(shard: Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + offsets(shard.doc_tokens)[:-1],
                "n_tokens": shard.doc_tokens,
                "ids": to_binary(
                    shard.matrix.decode().astype(ID_TYPE), shard.doc_tokens
                ),
            }

        return self._ask(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` and its document for each position in ``[start, stop)``."""

        def read_range(shard: Shard) -> dict:
            bounds = np.clip(
                [start - shard.start, stop - shard.start], 0, shard.matrix.length
            )
            positions = np.arange(*bounds)
            return {
                **shard.describe(positions),
                "token": shard.matrix.access(positions),
            }

        overlap_filter = f"start < {stop:d} AND start + n_tokens > {start:d}"
        return self._ask(
            read_range,
            "position long, doc_id long, offset long, token long",
            overlap_filter,
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token``. An empty store returns no rows."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> dict:
            counts = map(shard.matrix.count, unique_tokens.tolist())
            return {
                "token": unique_tokens,
                "occurrences": np.fromiter(counts, np.int64),
            }

        counts = self._ask(count_tokens, "token long, occurrences long")
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def find(self, phrase: Sequence[int]) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``offset`` of each phrase match within a document."""
        ids = [int(token) for token in phrase]
        if not ids:
            raise ValueError("a phrase has at least one token")

        def find_matches(shard: Shard) -> dict:
            matrix = shard.matrix
            doc_offsets = offsets(shard.doc_tokens)
            rarest_idx = int(np.argmin([matrix.count(token) for token in ids]))
            starts = matrix.occurrences(ids[rarest_idx]) - rarest_idx
            start_doc, end_doc = np.searchsorted(
                doc_offsets, [starts, starts + len(ids) - 1], side="right"
            )
            starts = starts[start_doc == end_doc]
            for i, token in enumerate(ids):
                if i != rarest_idx:
                    starts = starts[matrix.access(starts + i) == token]
            return shard.describe(starts)

        return self._ask(find_matches, "position long, doc_id long, offset long")

    def _read_shards(self) -> DataFrame:
        return self._spark.read.schema(_SHARD_SCHEMA).parquet(self._shards)

    def _ask(
        self, query_fn: Callable[[Shard], dict], schema: str, shard_filter: str = "true"
    ) -> DataFrame:
        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    length = row["n_tokens"].as_py()
                    planes = [
                        BitPlane(packed, length) for packed in row["planes"].as_py()
                    ]
                    doc_metadata = (
                        row["doc_ids"].values,
                        row["doc_tokens"].values.to_numpy(),
                    )
                    shard = Shard(
                        row["start"].as_py(), *doc_metadata, WaveletMatrix(planes)
                    )
                    yield pa.record_batch(query_fn(shard))

        runs = broadcast(self._spark.read.schema(_RUN_SCHEMA).parquet(self._runs))
        start = col("run_start") + col("start_in_run")
        shards = self._read_shards().join(runs, "run").withColumn("start", start)
        return shards.filter(shard_filter).mapInArrow(query_shards, schema)


def _token_counts(rows: pa.Table) -> np.ndarray:
    return byte_lengths(rows["ids"]).astype(np.int64) // ID_TYPE.itemsize


def _split_into_shards(
    blocks: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for block in blocks:
        rows = pa.Table.from_batches([*buffered, block])
        while (
            last_row := np.searchsorted(_token_counts(rows).cumsum(), shard_tokens)
        ) < len(rows):
            yield rows[: last_row + 1]
            rows = rows[last_row + 1 :]
        buffered = rows.to_batches() if len(rows) else []
    if buffered:
        yield pa.Table.from_batches(buffered)
