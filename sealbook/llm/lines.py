"""Exact and near-duplicate line deduplication using only DataFrame functions.

Each distinct line is normalised to lower-case words and hashed into a multi-block SimHash. Every
bit is the majority vote of word hashes, but the projection is sparse: a word's hash also determines
which blocks it contributes to. An edit therefore affects only the blocks of the edited words, and
by the pigeonhole principle some blocks stay equal when fewer words change than there are blocks. A
dense SimHash would spread each edit over all blocks, requiring blocks so narrow that unrelated
lines collide.

Lines are joined on their blocks and linked if their edit similarity meets the threshold. Only the
first occurrence in each connected component is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    bit_count,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    expr,
    first,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from sealbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    Materializer,
    doc_key,
    tokenize,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from sealbook.llm.linking import TokenOverlapBounds, find_connected_components
from sealbook.operators.joins import MAX_HOT_KEYS
from sealbook.sinks.folders import materialize

_HAS_WORD = r"[\p{L}\p{M}\p{N}]"
_LINE_KEY = [*DOC_KEY_COLUMNS, "line"]

# Each sum packs the vote counts for 12 bits into 4-bit lanes, with the voter count above them.
_LANES, _ONE_VOTER = int("1" * 12, 16), 1 << 48
_MAX_VOTERS = 15
_SUMS_PER_BLOCK = 3
_WORDS_PER_ROW = 4

# Enough length bands to cover the longest possible line.
_NUM_BANDS = 28

_MASK_COLUMNS = [f"mask{n}" for n in range(4)]
_WORDS_PER_CHUNK = 128

# A bucket is hot if it occurs at least _HOT_SIGHTINGS times in a 1-in-_LINES_PER_PROBE line sample.
_HOT_SIGHTINGS, _LINES_PER_PROBE = 4, 128


@dataclass(frozen=True)
class LineMatchingConfig:
    """Settings for near-duplicate line matching.

    Two lines match if they differ by at most 1 - ``similarity`` edits per word of the longer line.
    They are compared if they agree on one of ``blocks`` SimHash blocks to which at least ``quorum``
    words contributed (half of the words for a short line). More blocks improve recall at a
    proportional cost; a lower quorum does too, but yields more false candidates. ``exhaustive``
    skips the SimHash and finds every match. It is slow and meant for measuring recall on a sample.
    """

    similarity: float = 0.8
    blocks: int = 12
    quorum: int = 5
    exhaustive: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        if not (1 <= self.blocks <= 64 and 2 <= self.quorum <= 7):
            raise ValueError("there must be 1 to 64 blocks, with a quorum of 2 to 7")

    def allowed_edits(self, words: Column) -> Column:
        return floor(words * (1 - self.similarity) + 1e-9)

    def band(self, words: str) -> str:
        """Return SQL for the length band of a word count.

        In band b, each block samples one word in 2^b, or about one to two times the quorum.
        """
        return f"greatest(length(bin(bigint({words}) div {self.quorum})) - 1, 1)"

    def seating(self) -> str:
        """Return SQL for the per-band lookup table that assigns words to blocks.

        A word belongs to a block if its hash, ANDed with the block's ``mask``, equals its ``seat``.
        In band b, each run of 2^b blocks partitions the words by the next b hash bits.
        """

        def build_band_struct(band: int) -> str:
            fields = [f"{band} AS band"]
            for block in range(self.blocks):
                run, slot = divmod(block, 1 << band)
                fields.append(f"{(1 << band) - 1 << run * band}L AS mask{block}")
                fields.append(f"{slot << run * band}L AS seat{block}")
            return f"struct({', '.join(fields)})"

        return f"array({', '.join(map(build_band_struct, range(1, _NUM_BANDS + 1)))})"

    def sketches_are_near(self, left: Column, right: Column) -> Column:
        """Check whether two lines could match, based on their sketches.

        Each bit set in only one sketch implies a word that is missing from the other line.
        """
        max_length = greatest(left["length"], right["length"])
        min_matches = max_length - self.allowed_edits(max_length)

        def can_match(sketch: Column, other: Column) -> Column:
            unmatched = (
                sketch[mask].bitwiseAND(bitwise_not(other[mask]))
                for mask in _MASK_COLUMNS
            )
            return sketch["length"] - sum(map(bit_count, unmatched)) >= min_matches

        return can_match(left, right) & can_match(right, left)

    def words_are_near(self, left: Column, right: Column) -> Column:
        """Check whether two lines, encoded as one character per word, are within the edit limit.

        The sum of per-chunk distances is an upper bound on the edit distance, so long lines that
        pass on it skip the full quadratic computation.
        """
        max_length = greatest(length(left), length(right))
        max_edits = self.allowed_edits(max_length).cast("int")

        def add_chunk_distance(acc: Column, start: Column) -> Column:
            chunks = (
                substring(words, start, _WORDS_PER_CHUNK) for words in (left, right)
            )
            return acc + levenshtein(*chunks)

        starts = sequence(lit(1), max_length, lit(_WORDS_PER_CHUNK))
        matches_by_chunk = (max_length > 4 * _WORDS_PER_CHUNK) & (
            aggregate(starts, lit(0), add_chunk_distance) <= max_edits
        )
        return matches_by_chunk | (
            call_function("levenshtein", left, right, max_edits) >= 0
        )


def dedup_lines(
    docs: DataFrame, config: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position in the text. Retained
    lines are unchanged, and lines without a letter or digit are always retained. Adds ``n_lines``
    and ``n_removed``, overwriting columns of those names; all other columns are preserved. Lines
    with the same words are always detected, and recall for near duplicates grows with similarity.

    Every row is returned; a text that loses all its lines becomes empty. A null text stays null
    and has no lines. Rows with a null id are ordered by their text's CRC-32, and rows sharing an id
    by a hash of their texts. Rows with the same id and text count as one document and get the same
    result. Texts and lines are never truncated, and empty input gives empty output.
    """
    n_lines, n_kept = (
        expr(f"coalesce(array_size({name}), 0L)") for name in ("lines", "kept")
    )
    rows = _rewrite_documents(docs, config)
    return unwrap_rows(
        rows, text=col("text"), n_lines=n_lines, n_removed=n_lines - n_kept
    )


def drop_duplicate_lines(
    docs: DataFrame, config: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but add no columns and drop rows that lose all words."""
    lost_all_words = col("firsts").isNull() & col("row.text").rlike(_HAS_WORD)
    rows = _rewrite_documents(docs, config).filter(~lost_all_words.eqNullSafe(True))
    return unwrap_rows(rows, text=col("text"))


def _rewrite_documents(docs: DataFrame, config: LineMatchingConfig) -> DataFrame:
    wordless_indices = transform(
        "lines", lambda line, n: when(~line.rlike(_HAS_WORD), n)
    )
    first_indices = coalesce("firsts", array().cast("array<int>"))
    return (
        wrap_rows(docs, *doc_key())
        .join(_find_first_occurrences(docs, config), DOC_KEY_COLUMNS, "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn(
            "kept", sort_array(concat(first_indices, array_compact(wordless_indices)))
        )
        .withColumn(
            "text", array_join(transform("kept", lambda n: col("lines")[n]), "\n")
        )
    )


def _find_first_occurrences(docs: DataFrame, config: LineMatchingConfig) -> DataFrame:
    """Return, per document key, the indices of lines that come first in their duplicate group."""
    texts = docs.select(*doc_key(), "text")
    max_edits = config.allowed_edits(length("content"))
    with workspace(docs.sparkSession) as keep:
        lines = keep(_compute_simhash_blocks(_get_distinct_lines(texts), config))
        positions = lines.filter("line IS NOT NULL").select("node", *_LINE_KEY)
        groups = find_connected_components(
            _find_shared_blocks(_assign_buckets(lines), keep),
            lambda nodes: _load_line_contents(texts, positions.join(nodes, "node")),
            config.sketches_are_near,
            config.words_are_near,
            keep,
            TokenOverlapBounds(
                array_distinct(split("content", "")), max_edits, max_edits
            ),
        )
        members = groups.join(positions, "node")
        first_nodes = members.groupBy("group").agg(
            min_by("node", struct(*_LINE_KEY)).alias("node")
        )
        duplicates = groups.join(first_nodes, "node", "anti")
        retained_by_doc = positions.join(duplicates, "node", "anti").groupBy(
            *DOC_KEY_COLUMNS
        )
        return materialize(retained_by_doc.agg(collect_list("line").alias("firsts")))


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line's first position, ``rank`` and ``words``, keyed by two hashes."""
    return (
        texts.select(
            *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line", "raw")
        )
        .filter(col("raw").rlike(_HAS_WORD))
        .groupBy(xxhash64("raw").alias("node"), xxhash64(lit(1), "raw").alias("check"))
        .agg(F.min(struct(*_LINE_KEY)), -count("*"), first("raw"))
        .toDF("node", "check", "place", "rank", "raw")
        .select("node", "check", "place.*", "rank", _hash_words())
    )


def _hash_words() -> Column:
    """Tokenize ``raw`` into hashed ``words``, which are cheaper to compare than strings."""
    return transform(tokenize("raw"), lambda word: xxhash64(word)).alias("words")


def _compute_simhash_blocks(lines: DataFrame, config: LineMatchingConfig) -> DataFrame:
    """Return one row per line and band, with one column per SimHash block (null if unusable).

    Each block packs its band, block index, voter count and majority bits into one integer. The row
    for the line's own band also carries its position and a hash of its words as ``spelling``.
    """
    if config.exhaustive:
        return lines.selectExpr(
            "node", "rank", *_LINE_KEY, "0L AS spelling", "0L AS block0"
        )

    def build_bucket_key(block: int) -> str:
        top_bits = (
            f"(tally{block}_{n} + start{block}) & {8 * _LANES}"
            for n in range(_SUMS_PER_BLOCK)
        )
        majority_bits = " | ".join(
            f"(({bits}) >> {n})" for n, bits in enumerate(top_bits)
        )
        key = f"((band_bits | {block << 4} | voters{block}) << 48) | {majority_bits}"
        return f"if(voters{block} >= quorum AND voters{block} <= {_MAX_VOTERS}, {key}, NULL)"

    blocks = range(config.blocks)
    voter_counts = (f"tally{block}_0 >> 48 AS voters{block}" for block in blocks)
    # Bias each lane so that its top bit is set exactly when more than half of the votes are 1.
    biases = (
        f"{_LANES} * (7 - (tally{block}_0 >> 49)) AS start{block}" for block in blocks
    )
    vote_sums = _sum_simhash_votes(lines, config).selectExpr(
        "*", *voter_counts, *biases
    )
    # The explode splits Spark's generated method in two; otherwise it is too large to JIT-compile.
    return vote_sums.selectExpr(
        "*", "explode(array(bigint(band) << 10)) AS band_bits"
    ).selectExpr(
        "node",
        "rank",
        *(
            f"if(is_own_band, {name}, NULL) AS {name}"
            for name in (*_LINE_KEY, "spelling")
        ),
        *(f"{build_bucket_key(block)} AS block{block}" for block in blocks),
    )


def _sum_simhash_votes(lines: DataFrame, config: LineMatchingConfig) -> DataFrame:
    """Sum the votes of each line's distinct words, in its own band and those of shorter matches.

    The lines are already partitioned by their hashes, so no shuffle is needed. Updating the sums
    costs more than computing a vote, so each row batches the votes of several words.
    """
    blocks = range(config.blocks)
    sums = range(_SUMS_PER_BLOCK)
    size = "size(vocabulary)"
    words = range(_WORDS_PER_ROW)
    hashes = (f"coalesce(get(vocabulary, nth + {w}), 0L) AS hash{w}" for w in words)
    voters = (f"if(nth + {w} < {size}, {_ONE_VOTER}, 0L) AS voter{w}" for w in words)
    votes = (
        f"(hash{w} >> {n}) & {_LANES} | voter{w} AS vote{w}_{n}"
        for w in words
        for n in sums
    )
    # Branchless mask: all ones if the word is assigned to the block, otherwise zero.
    membership_masks = (
        f"(((hash{w} & mask{block}) ^ seat{block}) - 1L) >> 63 AS heard{w}_{block}"
        for w in words
        for block in blocks
    )

    def sum_votes(block: int, n: int) -> Column:
        row_votes = " + ".join(f"(vote{w}_{n} & heard{w}_{block})" for w in words)
        return expr(f"coalesce(sum({row_votes}), 0L) AS tally{block}_{n}")

    return (
        lines.selectExpr(
            "*", "xxhash64(words) AS spelling", "array_distinct(words) AS vocabulary"
        )
        .selectExpr(
            "*",
            f"{config.band(size)} AS own",
            f"{config.band(f'{size} * {config.similarity}D')} AS lowest",
            f"least({config.quorum}, greatest({size} div 2, 2)) AS quorum",
        )
        # The generator forces these two to be evaluated here; Spark would otherwise do it per word.
        .selectExpr(
            "* EXCEPT (spelling, quorum)", "inline(array(struct(spelling, quorum)))"
        )
        .selectExpr("*", f"inline(slice({config.seating()}, lowest, own - lowest + 1))")
        .selectExpr(
            "*", f"explode(sequence(0, greatest({size} - 1, 0), {len(words)})) AS nth"
        )
        .selectExpr("*", *hashes, *voters)
        .selectExpr("*", *votes, *membership_masks, "band = own AS is_own_band")
        .groupBy(
            "node",
            "check",
            *_LINE_KEY,
            "rank",
            "spelling",
            "quorum",
            "band",
            "is_own_band",
        )
        .agg(*(sum_votes(block, n) for block in blocks for n in sums))
    )


def _assign_buckets(lines: DataFrame) -> DataFrame:
    """Emit a ``bucket`` per usable block, or the ``spelling`` if a line's own band has none."""
    blocks = ", ".join(name for name in lines.columns if name.startswith("block"))
    buckets = f"array({blocks}, if(coalesce({blocks}) IS NULL, spelling, NULL))"
    members = lines.selectExpr(f"explode({buckets}) AS bucket", "node", "rank")
    return members.filter("bucket IS NOT NULL")


def _find_shared_blocks(members: DataFrame, keep: Materializer) -> DataFrame:
    """Return ``bucket``, ``node`` and ``rank`` for each block shared with another line.

    Nearly all blocks are unique, so map-side aggregation gains nothing: rows are shuffled once and
    counted afterwards. Hot buckets are already known to be shared and are salted to avoid skew.
    """
    sample_counts = (
        members.filter(f"node % {_LINES_PER_PROBE} = 0").groupBy("bucket").count()
    )
    hot_buckets = sample_counts.filter(f"count >= {_HOT_SIGHTINGS}").orderBy(
        desc("count"), "bucket"
    )
    hot_buckets = hot_buckets.limit(MAX_HOT_KEYS).selectExpr("bucket", "true AS is_hot")
    return keep(
        members.join(broadcast(hot_buckets), "bucket", "left")
        .withColumn("venue", expr("if(is_hot, bucket ^ node, bucket)"))
        .withColumn("holders", count("*").over(Window.partitionBy("venue")))
        .filter("is_hot OR holders > 1")
        .select(*members.columns)
    )


def _load_line_contents(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Re-read the lines at the given positions and compute their ``sketch`` and ``content``.

    The sketch holds the word count and bitmasks in which each word sets one bit. The content
    encodes each word as one character, using 20 bits of its hash, so edit distance counts words.
    """

    def build_mask(n: int) -> Column:
        bit = f"if(pmod(shiftright(word, 6), {len(_MASK_COLUMNS)}) = {n}, 1L << int(word & 63), 0L)"
        return expr(f"aggregate(words, 0L, (bits, word) -> bits | {bit})").alias(
            _MASK_COLUMNS[n]
        )

    sketch = struct(
        array_size("words").alias("length"), *map(build_mask, range(len(_MASK_COLUMNS)))
    )
    code_points = expr(
        "transform(words, word -> lpad(hex((word >>> 44) + 65536), 8, '0'))"
    )
    content = decode(unhex(array_join(code_points, "")), "UTF-32")
    doc_positions = positions.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(struct("node", "line")).alias("wanted")
    )
    return (
        texts.join(doc_positions, DOC_KEY_COLUMNS)
        .select("wanted", split("text", "\n").alias("lines"))
        .selectExpr(
            "inline(transform(wanted, w -> struct(w.node, lines[w.line] AS raw)))"
        )
        .dropDuplicates(["node"])
        .select("node", _hash_words())
        .select("node", sketch.alias("sketch"), content.alias("content"))
    )
