import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkmask.llm import queries
from inkmask.llm.gru import BPTT_WINDOW, GruNetwork
from inkmask.llm.language_model import ModelSettings, score_documents
from tests.llm.corpora import (
    run_reference_sql,
    documents,
    edge_case_rows,
    generate_prose,
    split_words,
)


@pytest.fixture(scope="module")
def network():
    untrained = GruNetwork.from_frequencies(1 / np.arange(1, 13), n_classes=5, width=3)
    return replace(
        untrained,
        weights=np.random.default_rng(0).normal(0, 0.7, len(untrained.weights)),
    )


def score_sequentially(network, symbols):
    layers = network.layers(network.weights)
    state = np.zeros(network.width)
    prev_symbol = -1
    log_likelihood = 0
    for symbol in symbols:
        input_proj = (
            layers.from_input @ layers.embedding[prev_symbol] + layers.gate_bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (layers.from_state @ state).reshape(3, -1)
        reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_scores = np.exp(layers.to_class @ [*state, 1])
        symbol_scores = np.exp(layers.to_symbol @ [*state, 1])
        class_id = np.searchsorted(network.class_bounds, symbol, "right") - 1
        in_class_scores = symbol_scores[
            network.class_bounds[class_id] : network.class_bounds[class_id + 1]
        ]
        log_likelihood += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / in_class_scores.sum()
        )
        prev_symbol = symbol
    return log_likelihood


def test_batched_log_likelihoods_match_sequential_scoring(network):
    rng = np.random.default_rng(1)
    docs = [
        rng.integers(12, size=size).astype(np.uint16)
        for size in (1, 900, BPTT_WINDOW, *rng.integers(1, 9, 1500))
    ]
    scores = network.log_likelihoods(
        np.concatenate(docs), np.cumsum([0, *map(len, docs)])
    )
    assert scores == pytest.approx([score_sequentially(network, doc) for doc in docs])


@pytest.mark.parametrize("shift", [-900, 900])
def test_extreme_logits_do_not_overflow_or_underflow(network, shift):
    symbols = np.arange(12, dtype=np.uint16)
    offsets = np.array([0, 12])
    shifted = replace(network, weights=network.weights.copy())
    for layer in shifted.layers(shifted.weights)[-2:]:
        layer[:, -1] += shift
    assert shifted.log_likelihoods(symbols, offsets) == pytest.approx(
        network.log_likelihoods(symbols, offsets)
    )


def test_gradient_matches_finite_differences(network):
    symbols = np.random.default_rng(2).integers(12, size=26).astype(np.uint16)
    offsets = np.array([0, 4, 13, 26])
    (gradient,) = network.gradients(symbols, offsets, n_lanes=2)

    def compute_loss(delta):
        return -replace(network, weights=network.weights + delta).log_likelihoods(
            symbols, offsets
        ).sum() / len(symbols)

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_training_learns_dependencies_that_require_hidden_state():
    # Each document repeats one of two symbols, with two filler symbols between occurrences.
    docs = np.zeros((3000, 30), np.uint16)
    docs[:, ::3] = np.random.default_rng(3).integers(1, 3, (3000, 1))
    offsets = np.arange(0, docs.size + 1, 30)
    network = GruNetwork.from_frequencies(np.array([4.0, 1, 1]), n_classes=2, width=8)
    for _ in range(4):
        network = network.trained(docs.ravel(), offsets, (0.1, 0.05))
    assert network.log_likelihoods(docs.ravel(), offsets).mean() > -2 * math.log(2)


def test_unigram_baseline_matches_reference_sql_and_model_beats_it_on_held_out_text(
    spark, sample_dir
):
    rows = sorted(queries.language_model_scores(spark, sample_dir).collect())
    expected = run_reference_sql("unigram_scores", sample_dir)
    assert [row[:5] for row in rows] == sorted(row[:5] for row in expected)
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in sorted(expected)], rel=1e-9
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_schedule_adds_rounds_instead_of_growing_shards():
    schedules = [ModelSettings().schedule(10**power) for power in (0, 7, 10, 12)]
    assert schedules == [(4, 1), (4, 3), (100, 100), (1000, 1000)]


def test_edge_case_scores_are_independent_of_partitioning_and_broadcast_limit(spark):
    rows = [*edge_case_rows(), *((n, generate_prose(80, n)) for n in range(40))]
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 5]
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), ""]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        sum(
            math.log10((counts[token] + 0.1) / smoothed_total)
            for token in [*split_words(text), ""]
        )
        for _, text in rows
    ]

    def collect_scores(n_partitions, broadcast_limit):
        settings = ModelSettings(
            frequent_words=50,
            rounds=2,
            shard_tokens=5000,
            max_broadcast_terms=broadcast_limit,
        )
        docs = documents(spark, rows).repartition(n_partitions)
        return sorted(
            score_documents(docs, F.col("doc_id") % 5 == 0, settings)
            .select("base_score", "score")
            .collect()
        )

    single_partition = collect_scores(1, 100_000)
    multi_partition = collect_scores(7, 20)
    assert [row.base_score for row in multi_partition] == pytest.approx(
        sorted(expected)
    )
    assert [row.score for row in multi_partition] == pytest.approx(
        [row.score for row in single_partition], rel=1e-5
    )
    assert all(-math.inf < row.score < 0 for row in multi_partition)


@pytest.mark.parametrize("rows", [[], [(1, "all held out"), (2, None)]])
def test_handles_empty_training_set(spark, rows):
    scored = score_documents(
        documents(spark, rows), F.lit(True), ModelSettings(rounds=1)
    ).collect()
    assert [(row.n_known, row.train_tokens, row.base_score) for row in scored] == [
        (0, 0, 0)
    ] * len(rows)
    assert all(row.score < 0 for row in scored)
