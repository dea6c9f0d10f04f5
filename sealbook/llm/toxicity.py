"""A toxicity classifier: FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013) gives each
feature its own learning rate, so a rare slur is learned from few examples, and its L1 term leaves
most weights at exactly zero. The rest are small enough to broadcast, so scoring needs no shuffle.

Features are hashed into a fixed-size vector. The optimizer state is a materialized table, and only
non-zero weights are collected to the driver. Each feature present in a text takes the value of its
log-count ratio between the classes (Wang and Manning, 2012), so its contribution does not depend
on document length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from sealbook.llm.arrays import (
    block_slices,
    hash_repeated_strings,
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
    seeded_hashes,
    text_or_empty,
    sanitize_texts,
    workspace,
)

# Maps word offsets to the number of hash buckets for unigrams, bigrams and 1-skip bigrams.
# Separate hash ranges stop the many word pairs from colliding with a highly weighted toxic unigram.
PATTERNS = {(0,): 1 << 20, (0, 1): 1 << 19, (0, 2): 1 << 19}

# The intercept is an extra feature present in every example.
INTERCEPT_INDEX = sum(PATTERNS.values())

# Features are grouped into pages of 2^16. An example is stored as the low bits of its feature
# indices and its feature count per page.
_PAGE_SIZE = 1 << 16
_NUM_PAGES = INTERCEPT_INDEX // _PAGE_SIZE + 1
NUM_FEATURES = _NUM_PAGES * _PAGE_SIZE

# Each word produces several features, so blocks are smaller here than in other operators.
_BLOCK_BYTES = 1 << 20

Examples = Iterable[tuple[np.ndarray, bool]]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    ``alpha`` and ``beta`` set the learning rates, and ``l1`` and ``l2`` the regularisation.
    ``toxic_weight`` is the positive class weight, and ``smoothing`` shrinks the values of rare
    features. The model is fitted on a random sample of at most ``max_examples`` labelled documents.
    A single warm-up task makes ``warm_passes`` over about ``warm_examples`` of them. Each of the
    ``epochs`` then trains on all examples in parallel ``shards`` and merges their accumulators.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    toxic_weight: float = 3.0
    smoothing: float = 4.0
    max_examples: int = 200_000
    warm_examples: int = 4_096
    warm_passes: int = 3
    epochs: int = 2
    shards: int = 6


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: feature indices, their non-zero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null is treated as empty text."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))
        bias = self.bias

        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model_features, weights = broadcast_model.value
            feature_mask = np.zeros(NUM_FEATURES, bool)
            feature_mask[model_features] = True
            for texts in batches:
                margins = np.full(len(texts), bias)
                for block_slice in block_slices(texts, _BLOCK_BYTES):
                    rows, features = extract_features(texts[block_slice], feature_mask)
                    np.add.at(
                        margins[block_slice],
                        rows,
                        weights[np.searchsorted(model_features, features)],
                    )
                yield pa.array(_sigmoid(margins))

        return arrow_udf(predict_proba, "double")(make_valid_utf8(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as Parquet; the intercept is the row with a null ``feature``."""
        features = pa.array([*self.features.tolist(), None], pa.int64())
        table = pa.table(
            {"feature": features, "weight": np.append(self.weights, self.bias)}
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls.of(spark.read.parquet(path))

    @classmethod
    def of(cls, weights: DataFrame) -> ToxicityModel:
        table = weights.toArrow()
        bias = table.filter(table["feature"].is_null())["weight"].to_numpy().sum()
        table = table.drop_null().sort_by("feature")
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy(), float(bias))


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-proximal optimizer.

    ``inputs`` holds the feature values; ``pull`` and ``squares`` are the z and n accumulators.
    """

    training: TrainingConfig
    inputs: np.ndarray
    pull: np.ndarray
    squares: np.ndarray

    def weights(self, features: np.ndarray) -> np.ndarray:
        z, config = self.pull[features], self.training
        thresholded = z - z.clip(-config.l1, config.l1)
        return -thresholded / (
            (config.beta + np.sqrt(self.squares[features])) / config.alpha + config.l2
        )

    def learn(self, features: np.ndarray, toxic: bool) -> None:
        weights = self.weights(features)
        values = self.inputs[features]
        old_squares = self.squares[features]
        score = float(_sigmoid(weights @ values))
        gradient = values * (
            self.training.toxic_weight * (score - 1) if toxic else score
        )
        self.squares[features] = new_squares = old_squares + gradient**2
        sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.training.alpha
        self.pull[features] += gradient - sigma * weights

    def progress(self, examples: Examples) -> np.ndarray:
        """Train a copy and return both accumulator deltas and a mask of the updated weights."""
        replica = Ftrl(
            self.training, self.inputs, self.pull.copy(), self.squares.copy()
        )
        for features, is_toxic in examples:
            replica.learn(features, is_toxic)
        is_updated = (replica.squares != self.squares) & (
            np.abs(replica.pull) > self.training.l1
        )
        return np.stack(
            [replica.pull - self.pull, replica.squares - self.squares, is_updated]
        )

    def after(
        self, delta_z: np.ndarray, delta_n: np.ndarray, update_counts: np.ndarray
    ) -> np.ndarray:
        """Return the inputs and accumulators after applying ``progress`` summed across shards.

        Shards that updated the same weight corrected the same error, so their deltas are averaged.
        Deltas too small to update it in any shard are summed, so the L1 term applies only once.
        """
        scale = 1 / np.maximum(update_counts, 1)
        return np.stack(
            [self.inputs, self.pull + scale * delta_z, self.squares + scale * delta_n]
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite a ``score`` column with each row's toxicity, from 0 to 1.

    The score depends only on the full text, so ids may be null or duplicated. A null or empty text
    scores the same as a text with no known features. Other columns are preserved, and empty input
    produces empty output.
    """
    return docs.withColumn("score", model.score(docs.sparkSession, col("text")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    return docs.where(model.score(docs.sparkSession, col("text")) < threshold)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the ``toxic`` column (0 or 1) of ``labels``, joined to ``docs`` by id.

    Labels with a null or unknown id or a null value are ignored. An id with conflicting labels is
    treated as toxic, and an id with several distinct texts is excluded as ambiguous. Duplicate
    rows count as one example. A text with no known features scores at most the class prior (the
    fraction of toxic examples). With only one class or no learned features, every text scores that
    prior, or 0 if there are no examples.
    """
    with workspace(docs.sparkSession) as checkpoint:
        sample = checkpoint(
            _sample_labels(
                checkpoint(_filter_valid_labels(labels, docs)), config.max_examples
            )
        )
        agg_exprs = count("*"), count_if("toxic"), F.max("copies")
        num_examples, num_toxic, max_copies = sample.agg(*agg_exprs).first()
        odds = (
            (num_toxic + 1e-9) / (num_examples - num_toxic + 1e-9)
            if num_examples
            else 1e-9
        )
        prior_model = ToxicityModel(
            np.empty(0, np.int64), np.empty(0), float(np.log(odds))
        )
        if num_toxic in (0, num_examples):
            return prior_model

        examples = sanitize_texts(docs).join(broadcast(sample), "doc_id")
        if max_copies > 1:
            deduplicated = examples.where("copies > 1").dropDuplicates(["doc_id"])
            examples = examples.where("copies = 1").unionByName(deduplicated)
        state = _fit(
            checkpoint(_encode_examples(examples)),
            num_examples,
            num_toxic,
            config,
            checkpoint,
        )
        model = ToxicityModel.of(_extract_weights(state, config))
    return (
        replace(model, bias=min(model.bias, prior_model.bias))
        if len(model.features)
        else prior_model
    )


def extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row, feature) index pairs, ignoring case and punctuation."""
    words, word_counts = split_words(texts)
    dict_encoded = words.dictionary_encode()
    lowercased = pc.utf8_lower(dict_encoded.dictionary)
    terms, terms_per_word = split_words(
        pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
    )
    codes = dict_encoded.indices.to_numpy()
    hashes = hash_repeated_strings(terms)[
        concat_ranges(offsets(terms_per_word)[codes], terms_per_word[codes])
    ]
    terms_per_text = np.diff(offsets(terms_per_word[codes])[offsets(word_counts)])
    pairs, feature_offset = [], 0
    for pattern, num_buckets in PATTERNS.items():
        starts, window_counts = window_starts(terms_per_text, pattern[-1] + 1)
        features = feature_offset + (
            window_hashes(hashes, pattern)[starts].view(np.int64) & (num_buckets - 1)
        )
        packed_pairs = parent_indices(window_counts) << 32 | features
        pairs.append(
            packed_pairs
            if feature_mask is None
            else packed_pairs[feature_mask[features]]
        )
        feature_offset += num_buckets
    return np.divmod(np.sort(pd.unique(np.concatenate(pairs))), 1 << 32)


def _filter_valid_labels(labels: DataFrame, docs: DataFrame) -> DataFrame:
    text_hash = xxhash64(text_or_empty())
    doc_stats = docs.groupBy("doc_id").agg(
        count("*"), F.min(text_hash) == F.max(text_hash)
    )
    unambiguous_docs = (
        doc_stats.toDF("doc_id", "copies", "clear").where("clear").drop("clear")
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    return doc_labels.dropna().join(unambiguous_docs, "doc_id")


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample the labels with the smallest hash keys, pre-filtering to keep the sort small."""
    sample_key = pmod(xxhash64("doc_id"), lit(labels.count() + 1))
    return (
        labels.where(sample_key < 2 * size + 100)
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )


def _encode_examples(examples: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            rows, features = extract_features(block["text"])
            page_counts = np.bincount(
                rows * _NUM_PAGES + features // _PAGE_SIZE,
                minlength=len(block) * _NUM_PAGES,
            )
            low_bits = to_binary(
                features.astype(np.uint16), np.bincount(rows, minlength=len(block))
            )
            page_counts = to_binary(
                page_counts.astype(np.int32), np.full(len(block), _NUM_PAGES)
            )
            labelled = block.select(["doc_id", "toxic"])
            yield labelled.append_column("pages", page_counts).append_column(
                "lows", low_bits
            )

    return examples.mapInArrow(
        encode, "doc_id long, toxic boolean, pages binary, lows binary"
    )


def _fit(
    encoded: DataFrame,
    num_examples: int,
    toxic: int,
    config: TrainingConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Train and return the optimizer state: inputs and accumulators as ``values`` per ``page``."""

    def count_features_by_class(examples: Examples) -> np.ndarray:
        counts = np.zeros((2, NUM_FEATURES), np.float32)
        for features, is_toxic in examples:
            counts[int(is_toxic), features] += 1
        return counts

    def init_state(counts: np.ndarray) -> np.ndarray:
        clean_counts = counts[0] * num_examples / (num_examples - toxic)
        toxic_counts = counts[1] * num_examples / toxic
        inputs = np.log(
            (toxic_counts + config.smoothing) / (clean_counts + config.smoothing)
        )
        return np.stack([inputs, *np.zeros((2, _PAGE_SIZE))])

    def compute_updates(
        examples: Examples, inputs: np.ndarray, *accumulators: np.ndarray
    ) -> np.ndarray:
        inputs[INTERCEPT_INDEX] = 1
        return Ftrl(config, inputs, *accumulators).progress(examples)

    def apply_updates(updates: np.ndarray, *state: np.ndarray) -> np.ndarray:
        return Ftrl(config, *state).after(*updates)

    def assign_shards(num_shards: int, epoch: int) -> DataFrame:
        shard_hash, sort_key = seeded_hashes(epoch, 2)
        return encoded.withColumns(
            {"shard": (shard_hash % num_shards).cast("int"), "turn": sort_key}
        )

    num_shards = config.shards
    passes_expr = f"sequence(0, {config.warm_passes - 1})"
    state = checkpoint(
        _run_training_step(
            None,
            assign_shards(num_shards, 0),
            num_shards,
            count_features_by_class,
            init_state,
        )
    )
    warmup = assign_shards(1, 0).where(
        f"turn % {num_examples} < {config.warm_examples}"
    )
    warmup = warmup.withColumn(
        "turn", expr(f"explode(transform({passes_expr}, n -> (n, turn)))")
    )
    state = checkpoint(
        _run_training_step(state, warmup, 1, compute_updates, apply_updates)
    )
    for epoch in range(1, config.epochs + 1):
        state = checkpoint(
            _run_training_step(
                state,
                assign_shards(num_shards, epoch),
                num_shards,
                compute_updates,
                apply_updates,
            )
        )
    return state


def _run_training_step(
    state: DataFrame | None,
    examples: DataFrame,
    num_shards: int,
    map_fn: Callable[..., np.ndarray],
    merge_fn: Callable[..., np.ndarray],
) -> DataFrame:
    """Run one map-reduce pass over the examples and return the next state.

    ``map_fn`` receives the examples of one ``shard``, ordered by ``turn``, and returns arrays
    covering all features. ``merge_fn`` receives one page of those arrays, summed across shards.
    Both also receive the current state's arrays as additional arguments.
    """
    num_state_rows = 0 if state is None else _NUM_PAGES

    def decode_example(
        toxic: pa.Scalar, page_counts: pa.Scalar, low_bits: pa.Scalar
    ) -> tuple[np.ndarray, bool]:
        high_bits = (
            parent_indices(np.frombuffer(page_counts.as_buffer(), np.int32))
            * _PAGE_SIZE
        )
        features = high_bits + np.frombuffer(low_bits.as_buffer(), np.uint16)
        return np.append(features, INTERCEPT_INDEX), toxic.as_py()

    def map_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        state_pages = [
            _decode_page(values) for values, *_ in islice(rows, num_state_rows)
        ]
        result = map_fn(
            (decode_example(*row[1:]) for row in rows),
            *(state_pages and np.hstack(state_pages)),
        )
        for page, values in enumerate(np.hsplit(result, _NUM_PAGES)):
            yield pa.record_batch({"page": [page], "values": [values.tobytes()]})

    def merge_page(group: pa.Table) -> pa.Table:
        state_pages = map(
            _decode_page, group.filter(group["is_new"].is_null())["values"]
        )
        total = sum(
            _decode_page(values).astype(float) for values in group.drop_null()["values"]
        )
        merged = merge_fn(total, *next(state_pages, ())).astype(np.float32)
        return pa.table({"page": group["page"][:1], "values": [merged.tobytes()]})

    schema = "page long, values binary"
    if state is None:
        state = examples.selectExpr("0L AS page", "lows AS values").limit(0)
    replicated_state = state.withColumn("shard", explode(lit(list(range(num_shards)))))
    return (
        examples.unionByName(replicated_state, allowMissingColumns=True)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(asc_nulls_last("page"), "turn", "doc_id")
        .select("values", "toxic", "pages", "lows")
        .mapInArrow(map_shard, schema)
        .withColumn("is_new", lit(True))
        .unionByName(state, allowMissingColumns=True)
        .groupBy("page")
        .applyInArrow(merge_page, schema)
    )


def _extract_weights(state: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return non-zero weights scaled by their inputs; the intercept has a null ``feature``."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, values in zip(*batch.columns, strict=True):
                optimizer = Ftrl(config, *_decode_page(values))
                nonzero = np.flatnonzero(np.abs(optimizer.pull) > config.l1)
                indices = page.as_py() * _PAGE_SIZE + nonzero
                inputs = np.where(
                    indices == INTERCEPT_INDEX,
                    1.0,
                    optimizer.inputs[nonzero].astype(float),
                )
                features = pa.array(indices, mask=indices == INTERCEPT_INDEX)
                weights = optimizer.weights(nonzero)
                yield pa.record_batch({"feature": features, "weight": weights * inputs})

    return state.mapInArrow(compute_weights, "feature long, weight double")


def _decode_page(page: pa.Scalar) -> np.ndarray:
    return np.frombuffer(page.as_buffer(), np.float32).reshape(-1, _PAGE_SIZE)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
