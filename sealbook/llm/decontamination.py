"""Find benchmark passages in training documents with spaced seeds, using only DataFrame functions.

A spaced seed (Ma, Tromp and Li, 2002) hashes the tokens at a mask's 1 positions and ignores those
at its 0 positions, so it can match despite a substituted token. Benchmark seeds are joined to the
seeds at every position of every document, and each hit is verified by comparing nearby tokens.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sealbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key,
    tokenize,
    text_or_empty,
    workspace,
    wrap_rows,
)
from sealbook.sinks.folders import materialize

log = logging.getLogger(__name__)


def _mask_offsets(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Settings for spaced-seed matching.

    An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches. The ``masks``
    must be lossless: for any substitution positions, at least one mask must still match. Benchmarks
    of up to ``broadcast_tokens`` tokens use a broadcast join, and larger ones a shuffle join.

    An item shorter than the window must match over its full length, with proportionally fewer
    substitutions, and gets its own mask. Items with fewer than ``least_tokens`` tokens are skipped
    because they would match almost any text.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    least_tokens: int = 5
    broadcast_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.least_tokens <= self.window:
            raise ValueError("least_tokens must be from 1 to the length of the window")
        for length in range(self.least_tokens, self.window + 1):
            placements = [
                {start + offset for offset in _mask_offsets(mask)}
                for mask in self.masks_for(length)
                for start in range(length - len(mask) + 1)
            ]
            for mismatches in combinations(range(length), self.allowed(length)):
                if not any(
                    placement.isdisjoint(mismatches) for placement in placements
                ):
                    raise ValueError(
                        f"the masks miss a window with substitutions at {mismatches}"
                    )

    def allowed(self, length: int) -> int:
        """Return the substitution limit for an overlap of ``length`` tokens, up to ``window``."""
        return self.substitutions * length // self.window

    def masks_for(self, length: int) -> tuple[str, ...]:
        if length == self.window:
            return self.masks
        if self.allowed(length) == 1 and (ones := "1" * ((length - 1) // 3)):
            return (f"{ones}0{ones}",)
        return ("1" * (length // (self.allowed(length) + 1)),)

    def window_of_item(self) -> Column:
        return least(size("tokens"), lit(self.window))

    def masks_of_items(self, lengths: Iterable[int]) -> dict[str, Column]:
        """Map each mask needed for these window lengths to a predicate for the items using it."""
        lengths_by_mask: dict[str, list[int]] = {}
        for length in sorted({*lengths, self.window}):
            for mask in self.masks_for(length):
                lengths_by_mask.setdefault(mask, []).append(length)
        return {
            mask: self.window_of_item().isin(lengths)
            for mask, lengths in lengths_by_mask.items()
        }


def find_unsearchable_items(
    benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the benchmark rows too short to search for, including null and empty texts."""
    return benchmark_df.filter(
        array_size(tokenize(text_or_empty())) < seeds.least_tokens
    )


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per alignment of a document and a benchmark item that contains an overlap.

    Tokens are lowercase runs of letters and digits, so matching ignores case, punctuation and
    spacing. Each row has the document key, ``doc_id``, ``item_id``, the token range spanning the
    overlaps (``start`` inclusive, ``end`` exclusive) and the ``substituted`` token count. Items
    returned by ``find_unsearchable_items`` never match, and their count is logged as a warning.
    """
    with workspace(docs_df.sparkSession) as checkpoint:
        items_df = benchmark_df.select("item_id", text_or_empty()).distinct()
        item_key = xxhash64("item_id", "text").alias("item")
        items_df = checkpoint(items_df.select(item_key, "item_id", _hash_tokens()))
        aggregates = count("*").alias("items"), F.sum(size("tokens")).alias("tokens")
        window_stats = (
            items_df.groupBy(seeds.window_of_item().alias("window"))
            .agg(*aggregates)
            .collect()
        )
        if skipped_count := sum(
            row.items for row in window_stats if row.window < seeds.least_tokens
        ):
            log.warning(
                "%d benchmark items are too short to be searched for", skipped_count
            )
        items_df = items_df.filter(size("tokens") >= seeds.least_tokens)
        should_broadcast = (
            sum(row.tokens for row in window_stats) <= seeds.broadcast_tokens
        )
        maybe_broadcast = broadcast if should_broadcast else lambda df: df

        item_masks = seeds.masks_of_items(
            row.window for row in window_stats if row.window >= seeds.least_tokens
        )
        doc_masks = dict.fromkeys(item_masks, lit(True))
        item_seeds_df = _generate_seeds(items_df, item_masks, "item").withColumnRenamed(
            "position", "at"
        )
        hits_df = checkpoint(
            _generate_seeds(
                docs_df.select(*doc_key(), _hash_tokens()), doc_masks, *DOC_KEY_COLUMNS
            )
            .join(maybe_broadcast(item_seeds_df), "seed")
            .groupBy(*DOC_KEY_COLUMNS, "item", expr("position - at AS shift"))
            .agg(F.min("at").alias("first_hit"), F.max("at").alias("last_hit"))
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                collect_list(struct("item", "shift", "first_hit", "last_hit")).alias(
                    "hits"
                )
            )
        )
        candidates_df = (
            docs_df.select(*doc_key(), "doc_id", "text")
            .join(hits_df, DOC_KEY_COLUMNS)
            .dropDuplicates(DOC_KEY_COLUMNS)
            .select(*DOC_KEY_COLUMNS, "doc_id", "hits", _hash_tokens())
            .select(*DOC_KEY_COLUMNS, "doc_id", "tokens", inline("hits"))
            .withColumn("low", expr(f"greatest(first_hit - {seeds.window}, 0, -shift)"))
            .withColumn("reach", expr(f"last_hit + {seeds.window} - low"))
            .withColumn("found", expr("slice(tokens, low + shift + 1, reach)"))
            .drop("tokens")
            .join(maybe_broadcast(items_df), "item")
        )
        return materialize(_verify_hits(candidates_df, seeds))


def _hash_tokens() -> Column:
    return transform(tokenize("text"), lambda token: xxhash64(token)).alias("tokens")


def _generate_seeds(
    tokens_df: DataFrame, masks: Mapping[str, Column], *keys: str
) -> DataFrame:
    """Compute each mask's ``seed`` at every ``position`` it fits, in rows passing its predicate."""
    tokens = col("tokens")
    position = col("position")
    seeds = [
        when(
            uses_mask & (position + len(mask) <= size(tokens)),
            xxhash64(
                lit(mask_index),
                *(get(tokens, position + i) for i in _mask_offsets(mask)),
            ),
        )
        for mask_index, (mask, uses_mask) in enumerate(masks.items())
    ]
    exploded_df = tokens_df.select(
        *keys, tokens, posexplode_outer(tokens).alias("position", "token")
    )
    return exploded_df.select(
        *keys, position, stack(lit(len(seeds)), *seeds).alias("seed")
    )


def _verify_hits(candidates_df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Verify hits by comparing the ``found`` tokens to the item ``tokens`` starting at ``low``."""

    def count_mismatches(start: Column, length: Column) -> Column:
        return size(array_remove(F.slice("same", start + 1, length), True))

    expected = F.slice("tokens", col("low") + 1, col("reach"))
    matches = array_compact(zip_with("found", expected, lambda a, b: a == b))
    window = seeds.window_of_item()
    max_mismatches = floor(seeds.substitutions * window / seeds.window)
    starts = when(size("same") >= window, sequence(lit(0), size("same") - window))
    span_start = array_min("starts")
    span_end = array_max("starts") + window
    return (
        candidates_df.withColumn("same", matches)
        .withColumn(
            "starts",
            F.filter(starts, lambda i: count_mismatches(i, window) <= max_mismatches),
        )
        .select(
            *DOC_KEY_COLUMNS,
            "doc_id",
            "item_id",
            # The explode drops alignments that have no matching window.
            explode(F.slice("starts", 1, 1)).alias("start"),
            (col("low") + col("shift")).alias("origin"),
            span_end.alias("end"),
            count_mismatches(span_start, span_end - span_start).alias("substituted"),
        )
        .withColumns({bound: col(bound) + col("origin") for bound in ("start", "end")})
        .drop("origin")
    )


def contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``longest_overlap`` for each row.

    Texts are searched in full, regardless of length. Null and empty texts are never contaminated,
    and an empty benchmark matches nothing. Ids may be null or duplicated; each row is evaluated on
    its own text. An item with a null id counts as contamination but is omitted from ``item_ids``.
    Other columns are ignored, and empty input produces empty output.
    """
    contaminated_df = (
        find_benchmark_overlaps(docs_df, benchmark_df, seeds)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set("item_id").alias("items"), expr("max(end - start) AS longest"))
    )
    return (
        docs_df.select("doc_id", *doc_key())
        .join(materialize(contaminated_df), DOC_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            col("longest").isNotNull().alias("contaminated"),
            coalesce(sort_array("items"), array()).alias("item_ids"),
            coalesce("longest", lit(0)).cast("long").alias("longest_overlap"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, leaving all columns unchanged."""
    overlaps_df = find_benchmark_overlaps(docs_df, benchmark_df, seeds)
    return (
        wrap_rows(docs_df, *doc_key())
        .join(overlaps_df, DOC_KEY_COLUMNS, "anti")
        .select("row.*")
    )
