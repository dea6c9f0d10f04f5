"""An exact Jaccard similarity join of shingle sets, through parity sketches.

In a parity sketch every shingle flips one bit, chosen by its hash. Shared shingles cancel, so the
Hamming distance of two sketches is at most the size of the sets' symmetric difference. Sets that
link differ in at most ``d`` shingles, where ``d`` follows from the band that their size is in.

The band's sketch has more than ``d`` blocks, so by the pigeonhole principle linked sets agree in
whole blocks, and are joined on them. A block is 2^64 bits wide and held as the XOR of its shingles'
hashes, so unrelated sets do not meet by chance. A set offers only its ``d + 1`` rarest blocks: that
is still enough to meet each partner, and keeps common passages out of the join. Pairs that meet are
tested on the Hamming distance of a short, dense parity sketch, and then verified on the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from sealbook.llm.arrays import (
    byte_lengths,
    combine,
    from_binary,
    hash_repeated_strings,
    is_first_occurrence,
    offsets,
    parent_indices,
    concat_ranges,
    split_words,
    iter_text_blocks,
    to_binary,
    window_hashes,
    window_starts,
)
from sealbook.llm.corpus import (
    Materializer,
    choose_bucket_count,
    digest,
    text_or_empty,
    workspace,
    wrap_rows,
)
from sealbook.llm.linking import TokenOverlapBounds, find_connected_components
from sealbook.llm.parcels import Entries, EntryCodec
from sealbook.operators.joins import apply_bloom_filter
from sealbook.sinks.folders import materialize

_BAND_GROWTH = 1.5
_BLOCKS_PER_DIFFERENCE = 1.5
_EXTRA_BLOCKS = 8
_DENSE_WORDS = 8
_TEXT_BYTES_PER_BUCKET = 16 << 20

# ``node`` is a text's number, and ``spare`` how many of its blocks in the band it can hold back.
_BLOCK_CODEC = EntryCodec(key="u8", node="i8", band="i2", spare="i4")
_BLOCK_FIELDS = ("key", "band", "spare")

# A row's key. With the id in it, a group of copies does not meet in one task.
_ROW_KEY = ["node", "id"]


@dataclass(frozen=True)
class ShingleJoinConfig:
    """Sets of ``words``-word shingles link at a Jaccard similarity of ``threshold`` or more."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingle hashes of each text, and how many it has."""
        words, sizes = split_words(pc.ascii_lower(texts))
        filled = np.where(sizes > 0, np.maximum(sizes, self.words), 0)
        hashes = np.zeros(filled.sum(), np.uint64)
        hashes[concat_ranges(offsets(filled)[:-1], sizes)] = hash_repeated_strings(
            words
        )
        starts, counts = window_starts(filled, self.words)
        shingles = window_hashes(hashes, range(self.words))[starts]
        row = parent_indices(counts)
        distinct = is_first_occurrence(combine(row, shingles))
        return shingles[distinct], np.bincount(row[distinct], minlength=len(texts))

    def blocks(self, shingles: np.ndarray, sizes: np.ndarray) -> Entries:
        """The blocks of each set (``row``) in each band that it or a smaller partner can be in."""
        shared, whole = self.ratio
        edges = np.unique(np.ceil(_BAND_GROWTH ** np.arange(56)).astype(np.int64))
        lowest, own = np.searchsorted(
            edges, [-(-sizes * shared // whole), sizes], side="right"
        )
        bands = np.where(sizes > 0, own - lowest + 1, 0)
        row = parent_indices(bands)
        band = concat_ranges(lowest, bands)
        offered = (edges[band] - 1) * (whole - shared) // shared + 1
        widths = (
            np.ceil(offered * _BLOCKS_PER_DIFFERENCE).astype(np.int64) + _EXTRA_BLOCKS
        )
        starts = offsets(widths)[:-1]

        flips = shingles[concat_ranges(offsets(sizes)[row], sizes[row])]
        sketch = parent_indices(sizes[row])
        parity = np.zeros(widths.sum(), np.uint64)
        np.bitwise_xor.at(
            parity, starts[sketch] + flips.view(np.int64) % widths[sketch], flips
        )

        # Blank blocks count as the commonest of all, the last ones most, and are held back first.
        sketch = parent_indices(widths)
        blank = parity == 0
        blanks_before = offsets(blank)
        spare = widths - offered - np.diff(blanks_before[offsets(widths)])
        blank_rank = blanks_before[:-1] - blanks_before[starts][sketch]
        used = np.flatnonzero(~blank | (blank_rank < -spare[sketch]))
        sketch = sketch[used]
        key = combine(band[sketch], used - starts[sketch], parity[used])
        return {
            "key": key,
            "row": row[sketch],
            "band": band[sketch],
            "spare": spare[sketch],
        }

    def sketches_are_near(self, left: Column, right: Column) -> Column:
        shared, whole = self.ratio
        flipped = (left.bits[n].bitwiseXOR(right.bits[n]) for n in range(_DENSE_WORDS))
        hamming = sum(map(bit_count, flipped))
        difference = greatest(hamming, F.abs(left.size - right.size))
        return difference * (whole + shared) <= (left.size + right.size) * (
            whole - shared
        )

    def sets_are_near(self, left: Column, right: Column) -> Column:
        shared, whole = self.ratio
        common = F.size(array_intersect(left, right)).cast("long")
        return (
            common * (whole + shared)
            >= (F.size(left).cast("long") + F.size(right)) * shared
        )

    def overlap(self) -> TokenOverlapBounds:
        (shared, whole), size = self.ratio, "bigint(size(content))"
        bounds = (
            f"{size} * {whole - shared} div {total}"
            for total in (whole, whole + shared)
        )
        return TokenOverlapBounds(
            col("content"), *map(expr, bounds), self.largest_partner, pooled=True
        )

    def largest_partner(self, size: Column, lacking: Column) -> Column:
        """The greatest size of a set that links with one of ``size`` and lacks so many of it."""
        shared, whole = self.ratio
        return (
            call_function("div", (size - lacking) * (whole + shared), lit(shared))
            - size
        )


def jaccard_components(
    docs: DataFrame, join: ShingleJoinConfig = ShingleJoinConfig()
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, and ``component_id``, the least id that links reach.

    Words lie between ASCII white space, with A-Z in lower case. Shingles are compared by 64-bit
    hashes, and no link is missed. A text with fewer words than a shingle has them all as one. A
    null text, or one without words, has an empty set and links with nothing. Texts of any length
    are read whole. Rows of one id are judged apart, each by its own text. Rows without an id link
    as usual, and a component of only those has a null id. Other columns are ignored, and an empty
    table gives no rows.
    """
    rows = docs.select("doc_id", _text_digest()).join(
        _assign_components(docs, join), "node"
    )
    component = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return rows.select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, join: ShingleJoinConfig = ShingleJoinConfig()
) -> DataFrame:
    """One row of each component of ``jaccard_components``, unchanged: that with the least id.

    Of several texts under that id, the one with the least digest stays, and of rows that repeat
    id and text, any one. Rows without words link with nothing, so all of them stay.
    """
    doubtful = materialize(
        docs.groupBy(_text_digest(), _null_safe_id())
        .count()
        .join(_assign_components(docs, join).filter("n_shingles > 0"), "node")
        .withColumn("stays", expr("node = first_node AND id.doc_id <=> component_id"))
        .filter("NOT stays OR count > 1")
        .select(*_ROW_KEY, "stays")
    )
    rows = wrap_rows(docs, _text_digest(), _null_safe_id())
    repeated = doubtful.filter("stays")
    kept = rows.join(doubtful, _ROW_KEY, "anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(
            rows.join(materialize(repeated), _ROW_KEY, "semi").dropDuplicates(_ROW_KEY)
        )
    return kept.select("row.*")


def _text_digest() -> Column:
    return digest(text_or_empty()).alias("node")


def _null_safe_id() -> Column:
    """The id inside a struct, where null equals null."""
    return expr("struct(bigint(doc_id) AS doc_id) AS id")


def _assign_components(docs: DataFrame, join: ShingleJoinConfig) -> DataFrame:
    """Per distinct text (``node``): ``n_shingles``, and id and node of its component's first.

    Texts are sketched where they are read. Only those that meet another are fetched again. In
    between they go by numbers, which cost each block far fewer bytes than a digest would.
    """
    texts = docs.select(
        _text_digest().alias("digest"), _null_safe_id(), text_or_empty()
    )
    buckets = choose_bucket_count(docs, _TEXT_BYTES_PER_BUCKET)
    with workspace(docs.sparkSession) as keep:
        sketches = keep(
            _build_sketches(texts, join).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        sizes = sketches.drop(*_BLOCK_FIELDS)

        def sets_of(nodes: DataFrame) -> DataFrame:
            wanted = keep(
                sizes.join(nodes, "node").select("node", "digest", _null_safe_id())
            )
            found = apply_bloom_filter(texts, wanted, "digest").join(
                wanted, ["digest", "id"]
            )
            return _build_shingle_sets(found.dropDuplicates(["node"]), join)

        members = _select_candidate_blocks(
            keep(_find_shared_blocks(sketches, buckets)), keep
        )
        tests = join.sketches_are_near, join.sets_are_near
        groups = find_connected_components(
            members, sets_of, *tests, keep, join.overlap()
        )
        first = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest"))
        firsts = keep(
            groups.join(sizes, "node").groupBy("group").agg(first.alias("first"))
        )
        classes = sizes.join(groups.join(firsts, "group"), "node", "left")
        return materialize(
            classes.select(
                col("digest").alias("node"),
                "n_shingles",
                coalesce("first.doc_id", "doc_id").alias("component_id"),
                coalesce("first.digest", "digest").alias("first_node"),
            )
        )


def _build_sketches(texts: DataFrame, join: ShingleJoinConfig) -> DataFrame:
    """Per distinct text: its least ``doc_id``, ``n_shingles``, and the fields of its blocks."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, sizes = join.shingles(block["text"])
            entries = join.blocks(shingles, sizes)
            counts = np.bincount(entries["row"], minlength=len(sizes))
            typed = {
                name: entries[name].astype(_BLOCK_CODEC.fields[name])
                for name in _BLOCK_FIELDS
            }
            fields = {name: to_binary(values, counts) for name, values in typed.items()}
            names = {"digest": block["digest"], "doc_id": block["doc_id"]}
            yield pa.record_batch({**names, "n_shingles": sizes, **fields})

    schema = "digest binary, doc_id long, n_shingles long, key binary, band binary, spare binary"
    sketched = texts.select("digest", "id.doc_id", "text").mapInArrow(sketch, schema)
    alike = (F.first(name).alias(name) for name in ("n_shingles", *_BLOCK_FIELDS))
    return sketched.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *alike)


def _find_shared_blocks(sketches: DataFrame, buckets: int) -> DataFrame:
    """The blocks that several texts have. All others, the great majority, never become rows."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, column="key"):
            entries = {
                name: from_binary(block[name], _BLOCK_CODEC.fields[name])
                for name in _BLOCK_FIELDS
            }
            counts = byte_lengths(block["key"]) // entries["key"].itemsize
            entries["node"] = block["node"].to_numpy().repeat(counts)
            yield from _BLOCK_CODEC.pack_for_matching(entries, buckets).to_batches()

    def match(parcels: pa.Table) -> pa.Table:
        found = _BLOCK_CODEC.unpack_matches(parcels)
        bucket = found.pop("key").view(np.int64)
        return pa.table({"bucket": bucket, **found})

    # Stored rows come in the same order, and so make the same parcels, when a task is run again.
    parcels = sketches.select("node", *_BLOCK_FIELDS).mapInArrow(
        deal, _BLOCK_CODEC.schema
    )
    schema = "bucket long, node long, band short, spare int"
    return parcels.groupBy("bucket").applyInArrow(match, schema)


def _select_candidate_blocks(shared: DataFrame, keep: Materializer) -> DataFrame:
    """The shared blocks but each sketch's commonest. A text that shares most is the best pivot."""
    holders = keep(shared.groupBy("bucket").count())
    sketch = Window.partitionBy("node", "band")
    commonness = row_number().over(sketch.orderBy(desc("count"), "bucket"))
    return keep(
        shared.join(holders, "bucket")
        .withColumns(
            {"commonness": commonness, "rank": col("spare") - count("*").over(sketch)}
        )
        .filter("commonness > spare")
        .select("bucket", "node", "rank")
    )


def _build_shingle_sets(texts: DataFrame, join: ShingleJoinConfig) -> DataFrame:
    """Each text's size and dense parity sketch as ``sketch``, and its shingles as ``content``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, sizes = join.shingles(block["text"])
            shingles = shingles.view(np.int64)
            bits = np.zeros((len(sizes), _DENSE_WORDS), np.int64)
            word = (shingles >> 6) % _DENSE_WORDS
            np.bitwise_xor.at(bits, (parent_indices(sizes), word), 1 << (shingles & 63))
            sketch = pa.StructArray.from_arrays(
                [sizes, pa.array(list(bits))], ["size", "bits"]
            )
            content = pa.ListArray.from_arrays(offsets(sizes), shingles)
            yield pa.record_batch(
                {"node": block["node"], "sketch": sketch, "content": content}
            )

    schema = (
        "node long, sketch struct<size: long, bits: array<long>>, content array<long>"
    )
    return texts.select("node", "text").mapInArrow(describe, schema)
