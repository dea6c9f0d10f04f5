"""Tokenize texts using a vocabulary file from the ``tokenizers`` library.

Token ids are serialized as little-endian unsigned 32-bit integers, the format trainers read.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from sealbook.llm.arrays import (
    block_slices,
    byte_lengths,
    from_binary,
    hash_each,
    offsets,
    iter_text_blocks,
    to_binary,
)
from sealbook.llm.corpus import sanitize_texts

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_SLOTS = 1 << 22
_WORDS_PER_TEXT = 64
_BYTES_PER_CALL = 16 << 10
_SPACE = 0x20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word without changing the output.

    Byte-level BPE never merges across a single space before a word, or between a letter and a
    following comma or full stop. Texts are split at these boundaries and the ids of each piece are
    stored in a size-bounded cache. With any other kind of tokenizer, texts are not split.
    """

    def __init__(self, definition: str, remembered_bytes: int = 32 << 20) -> None:
        self._remembered_bytes = remembered_bytes
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        added_tokens = self._tokenizer.get_added_tokens_decoder()

        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )

        can_split = _preserves_word_boundaries(self._tokenizer)
        self._closes_word = (
            np.isin(np.arange(256), list(ascii_letters.encode())) & can_split
        )
        self._opens_word = (np.arange(256) > _SPACE) & can_split
        added_lead_bytes = [
            token.content.encode()[0] for token in added_tokens.values()
        ]
        self._opens_word[[*_UNICODE_SPACE_LEAD_BYTES, *added_lead_bytes]] = False

        # Each hash slot holds the index of the last word stored in it. Index 0 is the empty word.
        self._slots = np.zeros(_SLOTS, np.int32)
        self._words = pa.array([b""], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = np.zeros(2, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the count per text."""
        words, word_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        bounds = ids_per_word.offsets.to_numpy()[word_offsets].astype(np.int64)
        self._forget_late_words()
        return (
            np.insert(ids_per_word.values.to_numpy(), bounds[1:], end_id),
            np.diff(bounds) + 1,
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        slots = hash_each(words) % np.uint64(_SLOTS)
        indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        ids, token_counts = self._encode_words(new_words := words.take(misses))
        self._slots[slots[misses]] = indices[misses] = len(self._words) + np.arange(
            len(misses)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        ends = len(self._ids) + token_counts.cumsum()
        self._bounds = np.concatenate([self._bounds, ends], dtype=np.int32)
        self._ids = np.concatenate([self._ids, ids])
        return pa.ListArray.from_arrays(self._bounds, self._ids).take(indices)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data = from_binary(texts, np.uint8)
        bounds = offsets(byte_lengths(texts))
        spaces = np.flatnonzero(data[1:-1] == _SPACE) + 1
        punctuation = (
            np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
        )
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[punctuation] = self._closes_word[data[punctuation - 1]]
        is_split_point[spaces] = (data[spaces - 1] > _SPACE) & self._opens_word[
            data[spaces + 1]
        ]
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        return to_binary(data, np.diff(split_points)), np.searchsorted(
            split_points, bounds
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, concatenating those that can be split again into one tokenizer input."""
        data = from_binary(words, np.uint8)
        bounds = offsets(byte_lengths(words))
        starts = bounds[:-1]
        can_concat = (
            (data[starts] == _SPACE)
            & (data[starts - 1] > _SPACE)
            & (np.diff(bounds) > 1)
        )
        can_concat &= self._opens_word[data.take(starts + 1, mode="clip")]
        can_concat[::_WORDS_PER_TEXT] = False
        texts = to_binary(data, np.diff(starts[~can_concat], append=len(data))).view(
            pa.string()
        )
        ids, token_counts = array("I"), []
        for block_slice in block_slices(texts, _BYTES_PER_CALL):
            batch = texts[block_slice].to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                token_counts.append(len(encoding))
        ids = np.array(ids, ID_TYPE)
        if not can_concat.any():
            return ids, np.array(token_counts, np.int64)
        return ids, np.diff(np.searchsorted(offsets(self._token_bytes[ids]), bounds))

    def _forget_late_words(self) -> None:
        """Evict the newest entries until the cache fits, as frequent words tend to appear early."""
        while (
            len(self._ids)
            and self._words.nbytes + self._ids.nbytes > self._remembered_bytes
        ):
            num_retained = len(self._words) * 3 // 4
            self._words, self._bounds = (
                self._words[:num_retained],
                self._bounds[: num_retained + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]
            self._slots[self._slots >= num_retained] = 0


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(set(token.content) & set(" ,.") for token in added_tokens)
    )


class BroadcastEncoder:
    """Broadcasts a vocabulary file to executors, defaulting to the one in ``$TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, vocabulary_path: str | None = None) -> None:
        path = Path(
            vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": path.read_text("utf-8")}
        )

    def get(self) -> CachingEncoder:
        """Return this process's encoder, cached on the broadcast value for reuse across tasks."""
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = CachingEncoder(cache["definition"])
        return cache["encoder"]


def encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: BroadcastEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Encode batches of sanitized texts into batches of ``doc_id`` and ``ids``."""
    # Spark already runs one task per core, so tokenizer threads would only add CPU contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for block in iter_text_blocks(batches):
        ids = to_binary(*encoder.get().encode(block["text"], end_id))
        yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids})


def tokenize(
    docs: DataFrame, end_id: int, vocabulary_path: str | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row, appending ``end_id`` but no other special tokens."""
    encoder = BroadcastEncoder(docs.sparkSession, vocabulary_path)
    return sanitize_texts(docs).mapInArrow(
        lambda batches: encode_batches(batches, encoder, end_id),
        "doc_id long, ids binary",
    )
