"""Test skip list offsets, and that fill-in-the-middle matches plain slicing and is reversible."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sealbook.llm.infilling import InfillingConfig, fill_in_middle
from sealbook.llm.skip_list import SkipList
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    as_rows,
    documents,
    random_values_for_id,
    random_words,
)
from tests.support.compare import assert_same_rows

UNIT_PATTERNS = {"\n": r"[^\n]*\n|[^\n]+", " ": "[^ ]* |[^ ]+", "": "(?s)."}


@given(st.lists(st.integers(0, 2**31), max_size=600), st.integers(0, 99))
@settings(deadline=None, database=None)
def test_skip_list_offsets_match_prefix_sums(widths, seed):
    skip_list = SkipList(np.array(widths, np.int64), seed)
    ranks = np.arange(len(widths) + 1)[::-1]
    assert skip_list.points_before(ranks).tolist() == [
        sum(widths[:rank]) for rank in ranks
    ]
    assert {level.points.sum() for level in skip_list.lanes} == {sum(widths)}


def test_skip_list_has_logarithmic_height_and_rejects_out_of_range_ranks():
    skip_list = SkipList(np.ones(100_000, np.int64))
    assert 6 <= len(skip_list.lanes) <= 14 and len(skip_list.lanes[-1].units) <= 4
    with pytest.raises(IndexError):
        skip_list.points_before(np.array([100_001]))


def reference_infill(row, config):
    text = row["text"] or ""
    units = re.findall(UNIT_PATTERNS[config.unit_end], text)
    *split_draws, infill_draw, spm_draw = random_values_for_id(
        config.seed, row["doc_id"]
    )[:4]
    start, end = sorted(draw % (len(units) + 1) for draw in split_draws)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    row = row | {"n_units": len(units), "restored": text}
    if not text or re.search("<[PSM]>", text) or infill_draw % 100 >= config.percent:
        return row | {
            "text": text,
            "form": "plain",
            "prefix_chars": None,
            "middle_chars": None,
        }
    row |= {"prefix_chars": len(prefix), "middle_chars": len(middle)}
    if spm_draw % 100 < config.spm_percent:
        return row | {"text": f"<S>{suffix}<P>{prefix}<M>{middle}", "form": "spm"}
    return row | {"text": f"<P>{prefix}<S>{suffix}<M>{middle}", "form": "psm"}


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(seed=7),
        InfillingConfig(percent=60, spm_percent=20, unit_end=" "),
        InfillingConfig(unit_end=""),
    ],
    ids=["lines", "words", "code points"],
)
def test_fill_in_middle_matches_reference_and_round_trips(spark, infilling):
    texts = [
        "\n",
        "\n\n\n",
        "one",
        "é🌿\r\n\nend\n",
        "a<\nP>\n<\nM",
        "has <S> inside\nit",
        "<M>",
    ]
    docs = [
        *enumerate(texts * 12),
        (100, "\n🌿 ".join(random_words(1, 150_000))),
        *EDGE_CASE_DOCS,
    ]
    result_df = fill_in_middle(
        documents(spark, docs).withColumn("form", lit(0)), infilling
    )
    result_df = result_df.withColumn(
        "restored", infilling.restored(result_df.text, result_df.form)
    )
    assert_same_rows(
        result_df, (reference_infill(row, infilling) for row in as_rows(docs))
    )


@pytest.mark.parametrize(
    "sentinels", [("a", "b", ""), ("<P>", "<P>", "<M>"), ("##", "b", "c")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)
