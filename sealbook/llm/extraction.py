"""Extract the main text of web pages using a majority vote among each host's pages.

Scoring a page in isolation is unreliable: a long comment may outscore a short article. Since pages
on a host share templates, each page scores its containers and votes for the tag-and-class path of
the best one. Spark aggregates the votes by host, and a second pass extracts each page using its
host's winning paths. Suspected boilerplate inside the article is removed if it repeats verbatim
across the host's pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from sealbook.llm.arrays import iter_text_blocks
from sealbook.llm.corpus import Materializer, workspace
from sealbook.llm.markup import Element, parse_page
from sealbook.operators.joins import salted_join
from sealbook.sinks.folders import materialize

_PARENT_SCORE_FRACTION = 0.7
_ARTICLE_BONUS = 1.5
_HEADLINE_BONUS = 2.2
_BOILERPLATE_WEIGHT = 0.02
_SUSPECT_WEIGHT = 0.5
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7
_MIN_VOTES = 2

_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][-+.\w]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


class ScoredPage:
    """A parsed page with each container scored by how likely it is to hold the article."""

    def __init__(self, html: str) -> None:
        self._elements, self._blocks = parse_page(html)
        self._mark_menus()
        self._mark_headers()

        text_scores, h1_ancestors = Counter(), set()
        for block in self._blocks:
            text_scores[block.element] += len(block.text) - block.linked
        for element in reversed(self._elements):
            if not element.is_furniture:
                fraction = _PARENT_SCORE_FRACTION if element.is_container else 1
                text_scores[element.parent] += (
                    text_scores[element] * fraction * _element_weight(element)
                )
                if element.tag == "h1" or element in h1_ancestors:
                    h1_ancestors.add(element.parent)

        self.scores: dict[Element, float] = {}
        weights = {None: 1.0}
        for element in self._elements:
            weights[element] = weights[element.parent] * _element_weight(element)
            if element.is_container and not element.is_hidden:
                hints = element.names_article + (element.tag == "article")
                bonus = _ARTICLE_BONUS**hints * _HEADLINE_BONUS ** (
                    element in h1_ancestors
                )
                is_candidate = (
                    not element.is_furniture or hints or element in h1_ancestors
                )
                self.scores[element] = (
                    text_scores[element] * weights[element] * bonus * bool(is_candidate)
                )

    def _mark_menus(self) -> None:
        """Mark link-dense containers and lists as menus, unless preceding text introduces them."""
        text_chars = Counter()
        link_chars = Counter()
        link_counts = Counter()
        for block in self._blocks:
            text_chars[block.element] += len(block.text)
            link_chars[block.element] += block.linked
        with_text, after_text = set(), set()
        for element in self._elements:
            if (
                element.parent in with_text
                or element.parent in after_text
                and element.in_article
            ):
                after_text.add(element)
            if not element.is_container and text_chars[element] > link_chars[element]:
                with_text.add(element.parent)
        for element in reversed(self._elements[1:]):
            is_container_or_list = element.is_container or element.tag in ("ul", "ol")
            min_links = 1 if element.is_suspect else _MENU_LINKS
            if is_container_or_list and link_counts[element] >= min_links:
                if link_chars[element] > _MENU_LINK_SHARE * text_chars[element]:
                    is_content = element in after_text or element.names_article
                    element.is_furniture |= element.is_suspect or not is_content
                    element.is_suspect = True
            if not element.is_furniture and not element.is_suspect:
                text_chars[element.parent] += text_chars[element]
                link_chars[element.parent] += link_chars[element]
                link_counts[element.parent] += link_counts[element] + (
                    element.tag == "a"
                )

    def _mark_headers(self) -> None:
        """Mark non-article headers that end before the page's last ``h1`` as site boilerplate."""
        h1_indices = [
            i for i, element in enumerate(self._elements) if element.tag == "h1"
        ]
        if not h1_indices:
            return
        ancestors = set()
        node = self._elements[h1_indices[-1]]
        while node:
            ancestors.add(node)
            node = node.parent
        for element in self._elements[: h1_indices[-1]]:
            if (
                element.is_header
                and element not in ancestors
                and element.parent.tag != "article"
            ):
                element.is_furniture = True

    def best(self, path: int | None = None) -> Element:
        """Return the top-scoring container at ``path``, falling back to the top one overall."""
        return max(
            self.scores,
            key=lambda element: (element.path == path, self.scores[element]),
        )

    def doubts(self) -> dict[Element, int]:
        """Map each boilerplate candidate (a non-empty suspect or header) to a hash of its text."""
        retained = (element for element in self._elements if not element.is_furniture)
        candidates = [
            element for element in retained if element.is_suspect or element.is_header
        ]
        hashes = Counter()
        if candidates:
            for block in self._blocks:
                hashes[block.element] += xxh3_64_intdigest(block.text.encode())
            for element in reversed(self._elements):
                hashes[element.parent] += 0 if element.is_furniture else hashes[element]
        return {
            element: hashes[element] % 2**63
            for element in candidates
            if hashes[element]
        }

    def parts_of(
        self, container: Element, template_hashes: Collection[int] = ()
    ) -> set[Element]:
        """Return the container's subtree, minus boilerplate and ``template_hashes`` matches."""
        excluded = (
            {
                part
                for part, text_hash in self.doubts().items()
                if text_hash in template_hashes
            }
            if template_hashes
            else ()
        )
        included = {container}
        for element in self._elements:
            if (
                element.parent in included
                and not element.is_furniture
                and element not in excluded
            ):
                included.add(element)
        return included

    def text_of(self, container: Element, template_hashes: Collection[int] = ()) -> str:
        included = self.parts_of(container, template_hashes)
        return "\n".join(
            block.text for block in self._blocks if block.element in included
        )


def _element_weight(element: Element) -> float:
    if element.is_furniture:
        return _BOILERPLATE_WEIGHT
    return _SUSPECT_WEIGHT if element.is_suspect and not element.names_article else 1


def extract_main_text(
    pages_df: DataFrame, paths_df: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text``, ``n_chars`` and ``path`` for each row.

    The text has one line per block, with HTML entities decoded and whitespace collapsed.
    ``paths_df`` is the output of ``find_article_paths``, computed from ``pages_df`` by default. A
    page with none of its host's paths, or with no host (including a null url), falls back to its
    own scores. Ties between containers are broken by document order, and ties between paths by the
    lowest hash.

    Null or empty HTML produces empty text, and malformed or very long HTML is parsed in full. Every
    row is returned regardless of its id, including duplicates. Other columns are ignored, and empty
    input produces empty output.
    """
    with workspace(pages_df.sparkSession) as checkpoint:
        votes_df = checkpoint(_build_page_votes(pages_df))
        article_paths_df = checkpoint(
            _select_majority_paths(votes_df, _MIN_VOTES)
            if paths_df is None
            else paths_df
        )
        overrides_df = checkpoint(_find_path_overrides(votes_df, article_paths_df))
        rules_df = materialize(
            overrides_df.join(
                _find_template_parts(votes_df, overrides_df, checkpoint), "page", "full"
            )
        )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            texts, paths = [], []
            for row in block.select(["text", "path", "stock"]).to_pylist():
                page = ScoredPage(row["text"])
                container = page.best(row["path"])
                texts.append(page.text_of(container, set(row["stock"] or ())))
                paths.append(container.describe())
            keys = {"page_id": block["page_id"], "url": block["url"]}
            lengths = [len(text) for text in texts]
            yield pa.record_batch(
                {**keys, "text": texts, "n_chars": lengths, "path": paths}
            )

    salt_key = struct("page_id", "url")
    joined_df = salted_join(
        _with_hosts(pages_df), rules_df, "page", salt_key, how="left"
    )
    schema = "page_id long, url string, text string, n_chars long, path string"
    return joined_df.mapInArrow(extract_batches, schema)


def find_article_paths(pages_df: DataFrame, min_votes: int = _MIN_VOTES) -> DataFrame:
    """Return ``host``, hashed ``path`` and ``votes`` for every article path of every host.

    A path is selected if more than half of the pages containing it vote for it, so each of a host's
    templates can have its own. Votes are deduplicated by text, so a site-wide notice cannot win.
    """
    return _select_majority_paths(_build_page_votes(pages_df), min_votes)


def _build_page_votes(pages_df: DataFrame) -> DataFrame:
    """Build one vote row for each page that has a host.

    Each row has all container ``paths``, the top-scoring path as ``choice``, and a ``digest`` of
    its text. ``doubts`` lists the boilerplate candidates and whether each is inside that container.
    """

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            rows = block.to_pylist()
            for row in rows:
                page = ScoredPage(row.pop("text"))
                text, included = page.text_of(best := page.best()), page.parts_of(best)
                row["paths"] = list({container.path for container in page.scores})
                row["choice"] = best.path
                row["digest"] = xxh3_64_intdigest(text.encode()) >> 1 if text else 0
                candidates = page.doubts().items()
                row["doubts"] = [
                    (part.path, text_hash, part in included)
                    for part, text_hash in candidates
                ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    schema = StructType.fromDDL(
        "host string, page long, paths array<long>, choice long, digest long, "
        "doubts array<struct<path: long, part: long, is_inside: boolean>>"
    )
    arrow_schema = to_arrow_schema(schema)
    with_host_df = _with_hosts(pages_df).where("host != ''")
    return with_host_df.select("host", "page", "text").mapInArrow(compute_votes, schema)


def _select_majority_paths(votes_df: DataFrame, min_votes: int) -> DataFrame:
    return (
        votes_df.where("digest != 0")
        .withColumn("path", explode("paths"))
        .groupBy("host", "path")
        .agg(expr("count(DISTINCT if(path = choice, digest, NULL))"), count("*"))
        .toDF("host", "path", "votes", "pages")
        .where(f"votes >= {min_votes} AND 2 * votes > pages")
        .drop("pages")
    )


def _find_path_overrides(votes_df: DataFrame, article_paths_df: DataFrame) -> DataFrame:
    """Return the top-voted article ``path`` per ``page``, where it differs from the page's vote."""
    return (
        votes_df.select("host", "page", "choice", explode("paths").alias("path"))
        .join(article_paths_df, ["host", "path"])
        .groupBy("page")
        .agg(
            expr("min_by(path, struct(-votes, path)) AS path"),
            F.min("choice").alias("choice"),
        )
        .where("path != choice")
        .drop("choice")
    )


def _find_template_parts(
    votes_df: DataFrame, overrides_df: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Collect the text hashes of host template elements into ``stock`` for each ``page``.

    A boilerplate candidate belongs to the template if its text is identical across different
    articles and on more than half of the pages that have its path.
    """
    candidates_df = votes_df.select("host", "page", "digest", inline("doubts"))
    path_counts_df = candidates_df.groupBy("host", "path").agg(
        count("*").alias("pages")
    )
    template_df = (
        candidates_df.groupBy("host", "path", "part")
        .agg(count("*").alias("alike"), expr("min(digest) != max(digest) AS recurs"))
        .where("recurs")
        .join(path_counts_df, ["host", "path"])
        .where("2 * alike > pages")
    )
    relevant_df = candidates_df.where("is_inside").unionByName(
        candidates_df.join(overrides_df, "page", "semi")
    )
    matched_df = relevant_df.join(checkpoint(template_df), ["host", "path", "part"])
    return matched_df.groupBy("page").agg(collect_set("part").alias("stock"))


def _with_hosts(pages_df: DataFrame) -> DataFrame:
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    html = make_valid_utf8(coalesce("html", lit("")))
    page_id = col("page_id").cast("long")
    with_host_df = pages_df.select(
        page_id, "url", host.alias("host"), html.alias("text")
    )
    return with_host_df.withColumn("page", xxhash64("host", "text"))
