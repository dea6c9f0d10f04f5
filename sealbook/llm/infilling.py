"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its inverse.

Each text is split at two points and its middle is moved to the end, so that a left-to-right model
learns to infill. Split points fall on unit boundaries (lines by default). Their unit indices are
derived from the document id, and a skip list maps them to character offsets. No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    make_valid_utf8,
    substr,
    substring_index,
    when,
)

from sealbook.llm.arrays import block_slices, offsets
from sealbook.llm.corpus import seeded_hashes, text_or_empty, unwrap_rows, wrap_rows
from sealbook.llm.skip_list import SkipList

# Keep blocks small: in the worst case, every byte becomes a skip list node.
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: transform ``percent`` of the texts, ``spm_percent`` of those suffix-first.

    A unit ends after each ``unit_end`` delimiter and at the end of the text. If ``unit_end`` is '',
    each code point is a unit. The ``sentinels`` precede the prefix, suffix and middle respectively.
    """

    seed: int = 0
    percent: int = 100
    spm_percent: int = 50
    unit_end: str = "\n"
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        overlapping = any(
            right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(1, len(left))
        )
        if nested or overlapping:
            raise ValueError(
                "sentinels must not overlap, or texts could not be restored"
            )

    def arranged(self, text: Column, form: Column, splits: Column) -> Column:
        """Rearrange ``text`` into ``form`` by ``prefix_chars`` and ``middle_chars`` in ``splits``."""
        start = splits.prefix_chars
        stop = splits.prefix_chars + splits.middle_chars
        parts = (
            F.left(text, start),
            substr(text, stop + 1),
            text.substr(start + 1, stop - start),
        )
        prefix, suffix, middle = map(concat, map(lit, self.sentinels), parts)
        return (
            when(form == "psm", concat(prefix, suffix, middle))
            .when(form == "spm", concat(suffix, prefix, middle))
            .otherwise(text)
        )

    def restored(self, transformed: Column, form: Column) -> Column:
        """Restore the original text using only the transformed text and its form."""
        prefix_token, suffix_token, middle_token = self.sentinels
        context = substring_index(transformed, middle_token, 1)

        def extract(opening: str, closing: str) -> Column:
            return substring_index(substring_index(context, opening, -1), closing, 1)

        middle = substring_index(transformed, middle_token, -1)
        original = concat(
            extract(prefix_token, suffix_token),
            middle,
            extract(suffix_token, prefix_token),
        )
        return when(form == "plain", transformed).otherwise(original)


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transformation to ``text`` and add columns that describe the split.

    ``form`` is 'psm' or 'spm' for the order of prefix, suffix and middle, or 'plain' for an
    untransformed text. ``n_units`` is the unit count. ``prefix_chars`` and ``middle_chars`` are
    lengths in code points, null for plain rows. These four overwrite existing columns of the same
    name; all other columns are preserved.

    Null text becomes an empty string. Texts that are empty or contain a sentinel stay plain. Equal
    split points give an empty middle, and texts are never truncated. Rows with the same id
    (including null) get the same random draws, so duplicate rows produce identical output. Empty
    input gives an empty result.
    """
    first_hash, second_hash, sample_hash, form_hash = seeded_hashes(config.seed, 4)
    text = make_valid_utf8(text_or_empty())
    is_ineligible = reduce(or_, map(text.contains, config.sentinels), text == "")
    form = (
        when(is_ineligible | (sample_hash % 100 >= config.percent), "plain")
        .when(form_hash % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )

    def compute_splits(
        texts: pa.Array, first_hashes: pa.Array, second_hashes: pa.Array
    ) -> pa.Array:
        hashes = np.array([first_hashes, second_hashes])
        splits = np.zeros((3, len(texts)), np.int64)
        for block in block_slices(texts, _BLOCK_BYTES):
            splits[:, block] = _choose_split_points(
                texts[block], hashes[:, block], config.unit_end
            )
        return pa.StructArray.from_arrays(
            list(splits), ["n_units", "prefix_chars", "middle_chars"]
        )

    splits_udf = arrow_udf(
        compute_splits, "n_units long, prefix_chars long, middle_chars long"
    )
    rows = wrap_rows(docs, text, form, splits_udf(text, first_hash, second_hash))
    rows = rows.toDF("row", "text", "form", "cuts")
    return unwrap_rows(
        rows,
        text=config.arranged(rows.text, rows.form, rows.cuts),
        form=rows.form,
        n_units=rows.cuts.n_units,
        prefix_chars=when(rows.form != "plain", rows.cuts.prefix_chars),
        middle_chars=when(rows.form != "plain", rows.cuts.middle_chars),
    )


def _choose_split_points(
    texts: pa.Array, hashes: np.ndarray, unit_end: str
) -> tuple[np.ndarray, ...]:
    """Return each text's unit count, and its prefix and middle lengths in code points.

    All texts share one skip list, so each rank is offset by the index of its text's first unit.
    """
    lengths, counts = _measure_units(texts, unit_end)
    units = SkipList(lengths)
    first_units = offsets(counts)[:-1]
    low, high = np.sort(hashes % (counts + 1), axis=0)
    text_start, start, stop = (
        units.points_before(first_units + rank) for rank in (0, low, high)
    )
    return counts, start - text_start, stop - start


def _measure_units(texts: pa.Array, unit_end: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each unit in code points and the number of units per text."""
    if not unit_end:
        counts = pc.utf8_length(texts).to_numpy()
        return np.ones(counts.sum(), np.int64), counts
    units = pc.split_pattern(texts, unit_end)
    counts = units.value_lengths().to_numpy()
    lengths = pc.utf8_length(units.flatten()).to_numpy() + len(unit_end)
    last_units = counts.cumsum() - 1
    lengths[last_units] -= len(unit_end)
    return lengths[lengths > 0], counts - (lengths[last_units] == 0)
