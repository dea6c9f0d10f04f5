"""Builders for small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from hashlib import sha256
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sealbook.model import LONG, TEXT, struct_of
from sealbook.session import local_frame

Doc = tuple[int | None, str | None]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row doc variant node bucket group line lines kept cut tokens ids sketch a.b".split()

EDGE_CASE_DOCS: list[Doc] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (None, None),
    (None, "a text without an id"),
    (None, "another one, without its number"),
    (-4, "twice the very same row"),
    (-4, "twice the very same row"),
    (-5, "one id with a first text"),
    (-5, "and under that id some second thing"),
    (2**63 - 1, "Größe 🌿 \x00 ÉTÉ x\x1cy"),
]


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental shared passages."""
    rng = Random(seed)
    return [f"w{rng.randrange(50_000)}" for _ in range(length)]


def replace_words(words: Sequence[str], *positions: int, tag: object = "") -> list[str]:
    """Return a copy of ``words`` with new words substituted at the given positions."""
    return [f"new{tag}x{n}" if n in positions else word for n, word in enumerate(words)]


def enumerate_docs(texts: Iterable[Sequence[str]]) -> list[Doc]:
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_values_for_id(seed: int, doc_id: int | None) -> list[int]:
    """Derive eight deterministic pseudorandom 32-bit values from the seed and document ID."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[start : start + 8], 16) for start in range(0, 64, 8)]


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a DataFrame in at most two partitions, with each extra column set to its own name."""
    df = local_frame(spark, docs, struct_of(doc_id=LONG, text=TEXT)).coalesce(2)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def as_rows(docs: Iterable[Doc]) -> list[dict]:
    """Return the rows that ``documents`` produces, as dicts."""
    return [
        {"doc_id": n, "text": text} | {name: name for name in CONFLICTING_COLUMNS}
        for n, text in docs
    ]


def reference_components(
    nodes: Iterable[Hashable], is_match: Callable[..., bool]
) -> dict[Hashable, set]:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and is_match(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
