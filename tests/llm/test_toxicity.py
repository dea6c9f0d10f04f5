"""Tests for toxicity model training, model sparsity, and scoring of long documents.

The insults here are made up for the tests.
"""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sealbook.llm.toxicity import (
    INTERCEPT_INDEX,
    Ftrl,
    ToxicityModel,
    TrainingConfig,
    extract_features,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from sealbook.model import INT, LONG, struct_of
from sealbook.session import local_frame
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    as_rows,
    documents,
    random_values_for_id,
    enumerate_docs,
    random_words,
)
from tests.support.compare import assert_same_rows, collect_rows

# A unigram, a bigram and a skip-gram, each with a non-toxic counterpart.
PHRASES = [
    ("Grobnik!", "pal"),
    ("rotten turnip", "turnip rotten"),
    ("get {} lost", "lost {} get"),
]


def make_labels_df(spark, rows):
    return local_frame(spark, rows, struct_of(doc_id=LONG, toxic=INT))


def example(number, length=40):
    """Return a (doc_id, text) pair whose text is toxic if ``number`` is divisible by 4."""
    rng = Random(number)
    words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(length)]
    phrase = rng.choice(PHRASES)[number % 4 != 0].format(f"x{number}")
    return number, " ".join([*words, phrase])


def test_weight_update_matches_ftrl_proximal():
    config = TrainingConfig(alpha=0.3, l1=0.2, l2=0.5, toxic_weight=1, epochs=6)
    inputs = np.array([2.0, 0.1, 1.0])
    learner = Ftrl(config, inputs, *np.zeros((2, 3)))
    z, grad_sq_sum = [0.0, 0.0], [0.0, 0.0]

    def get_weight(i):
        learning_rate = config.alpha / (config.beta + math.sqrt(grad_sq_sum[i]))
        thresholded_z = math.copysign(max(abs(z[i]) - config.l1, 0), z[i])
        return -thresholded_z / (1 / learning_rate + config.l2)

    for _ in range(config.epochs):
        error = (
            1 / (1 + math.exp(-get_weight(0) * inputs[0] - get_weight(1) * inputs[1]))
            - 1
        )
        for i, gradient in enumerate(error * inputs[:2]):
            sigma = (
                math.sqrt(grad_sq_sum[i] + gradient**2) - math.sqrt(grad_sq_sum[i])
            ) / config.alpha
            z[i] += gradient - sigma * get_weight(i)
            grad_sq_sum[i] += gradient**2
        learner.learn(np.array([0, 1]), toxic=True)
    assert learner.weights(np.arange(3)) == pytest.approx(
        [get_weight(0), get_weight(1), 0]
    )


def train_reference_model(docs, toxic_ids, config):
    """Train a dictionary-based reference model and return a function that scores a text."""

    def get_features(text):
        return [*extract_features(pa.array([text]))[1].tolist(), INTERCEPT_INDEX]

    def get_weight(state, feature):
        z, grad_sq_sum = state.get(feature, (0, 0))
        thresholded_z = math.copysign(max(abs(z) - config.l1, 0), z)
        return -thresholded_z / (
            (config.beta + math.sqrt(grad_sq_sum)) / config.alpha + config.l2
        )

    def score(state, features, less=0):
        return 1 / (
            1
            + math.exp(
                less
                - sum(get_weight(state, f) * feature_values.get(f, 0) for f in features)
            )
        )

    def train_on_docs(state, doc_ids):
        state = dict(state)
        for doc_id in doc_ids:
            error = score(state, doc_features[doc_id])
            error = config.toxic_weight * (error - 1) if doc_id in toxic_ids else error
            for feature in doc_features[doc_id]:
                (z, grad_sq_sum), gradient = (
                    state.get(feature, (0, 0)),
                    error * feature_values[feature],
                )
                sigma = (
                    math.sqrt(grad_sq_sum + gradient**2) - math.sqrt(grad_sq_sum)
                ) / config.alpha
                state[feature] = (
                    z + gradient - sigma * get_weight(state, feature),
                    grad_sq_sum + gradient**2,
                )
        return state

    def get_shard_doc_ids(shard_index, num_shards, epoch):
        doc_ids = (
            doc_id
            for doc_id in doc_features
            if random_values_for_id(epoch, doc_id)[0] % num_shards == shard_index
        )
        return sorted(
            doc_ids, key=lambda doc_id: random_values_for_id(epoch, doc_id)[1]
        )

    doc_features = {doc_id: get_features(text) for doc_id, text in docs}
    counts = Counter(
        (feature, n in toxic_ids)
        for n, features in doc_features.items()
        for feature in features
    )
    priors = {True: len(toxic_ids) / len(docs), False: 1 - len(toxic_ids) / len(docs)}
    feature_values = {INTERCEPT_INDEX: 1}
    for feature, _ in counts:
        toxic_freq, clean_freq = (
            counts[feature, c] / priors[c] + config.smoothing for c in priors
        )
        feature_values.setdefault(feature, math.log(toxic_freq / clean_freq))

    warmup_ids = [
        n
        for n in get_shard_doc_ids(0, 1, 0)
        if random_values_for_id(0, n)[1] % len(docs) < config.warm_examples
    ]
    state = train_on_docs({}, warmup_ids * config.warm_passes)
    for epoch in range(1, config.epochs + 1):
        shard_states = [
            train_on_docs(state, get_shard_doc_ids(n, config.shards, epoch))
            for n in range(config.shards)
        ]
        for feature in feature_values:
            initial = state.get(feature, (0, 0))
            updated = [
                shard[feature]
                for shard in shard_states
                if shard.get(feature, initial) != initial
            ]
            num_active_shards = max(sum(abs(z) > config.l1 for z, _ in updated), 1)
            deltas = (
                sum(shard[n] - initial[n] for shard in updated) / num_active_shards
                for n in (0, 1)
            )
            state[feature] = tuple(map(sum, zip(initial, deltas, strict=True)))
    excess_bias = get_weight(state, INTERCEPT_INDEX) - math.log(
        priors[True] / priors[False]
    )
    return lambda text: score(state, get_features(text), less=max(excess_bias, 0))


def test_scores_match_reference_model(spark):
    train_docs = [example(n, 10) for n in range(400)]
    test_docs = [example(n) for n in range(500, 540)]
    config = TrainingConfig(warm_examples=60, shards=3)
    toxic_ids = set(range(0, 400, 4))
    labels_df = make_labels_df(spark, [(n, int(n in toxic_ids)) for n, _ in train_docs])
    model = train_toxicity(
        documents(spark, train_docs + train_docs[:9]), labels_df, config
    )
    actual = dict(
        score_toxicity(documents(spark, test_docs), model)["doc_id", "score"].collect()
    )
    reference_score = train_reference_model(train_docs, toxic_ids, config)
    assert actual == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in test_docs}, abs=1e-4
    )
    assert reference_score("pal") < reference_score("") < reference_score("grobnik")


def test_learns_unigrams_bigrams_and_skip_grams_across_shards(spark, tmp_path):
    train_docs = [example(n) for n in range(1_600)]
    edge_case_labels = [(0, 0), (None, 1), (1, None), (-5, 1), (-4, 0)]
    labels = [(n, int(n % 4 == 0)) for n, _ in train_docs] + edge_case_labels
    train_dfs = documents(spark, train_docs + EDGE_CASE_DOCS), make_labels_df(
        spark, labels
    )
    train_toxicity(*train_dfs, TrainingConfig(warm_examples=200)).save(
        spark, str(tmp_path / "model")
    )
    model = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert 3 <= len(model.features) < 100

    test_docs = [
        *map(example, range(2_000, 2_200)),
        example(4_000, 50_000),
        example(4_001, 50_000),
    ]
    clean_docs = [doc for doc in test_docs if doc[0] % 4] + EDGE_CASE_DOCS
    assert_same_rows(
        drop_toxic(documents(spark, test_docs + EDGE_CASE_DOCS), model, 0.3),
        as_rows(clean_docs),
    )

    blank_df = documents(spark, EDGE_CASE_DOCS[:4]).withColumnRenamed("row", "score")
    scores = [row["score"] for row in collect_rows(score_toxicity(blank_df, model))]
    assert scores == pytest.approx([1 / (1 + math.exp(-model.bias))] * 4)


def test_learns_rare_insult_among_over_500k_more_frequent_features(spark):
    toxic_docs = [random_words(1, 260_000)] * 6 + [["grobnik"]] * 5
    train_docs = enumerate_docs(toxic_docs + [[f"pal{n}"] for n in range(200)])
    labels_df = make_labels_df(
        spark, [(n, int(n < len(toxic_docs))) for n, _ in train_docs]
    )
    model = train_toxicity(documents(spark, train_docs), labels_df)
    test_docs = [(1, "you grobnik"), (2, "you there")]
    assert_same_rows(
        drop_toxic(documents(spark, test_docs), model, 0.3), as_rows(test_docs[1:])
    )


@pytest.mark.parametrize(
    ("marks", "share"), [([], 0), ([(-1, 1), (-4, 1)], 1), ([(-1, 1), (-2, 0)], 0.5)]
)
def test_scores_equal_toxic_prior_without_training_signal(spark, marks, share):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, marks))
    )
    expected = pytest.approx([share] * len(EDGE_CASE_DOCS), abs=1e-6)
    assert [row["score"] for row in collect_rows(scored_df)] == expected
