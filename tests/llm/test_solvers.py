"""Test that the sparse solvers reach the same optimum as dense projected gradient descent."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pytest

from wardflow.llm import patterns, quality, toxicity
from wardflow.llm.linear import logistic


def projected_descent(gradient, start, lower_bound, upper_bound, step_size):
    point = lookahead = start
    for i in range(5000):
        next_point = np.clip(
            lookahead - step_size * gradient(lookahead), lower_bound, upper_bound
        )
        point, lookahead = next_point, next_point + i / (i + 3) * (next_point - point)
    return point


def make_labelled_features(seed):
    rng = np.random.default_rng(seed)
    features = rng.random((120, 25)) < 0.2
    labels = (features[:, :6].sum(axis=1) + rng.normal(size=120) > 1).astype(int)
    return features.astype(float), [np.flatnonzero(row) for row in features], labels


@pytest.mark.parametrize("seed", range(3))
def test_dual_coordinate_descent_matches_dense_svm_loss(seed):
    (features, sparse_rows, labels), cost = make_labelled_features(seed), 0.1
    ratios = quality.log_count_ratios(labels @ features, (1 - labels) @ features, 1.0)
    signed = (2 * labels - 1)[:, None] * np.column_stack(
        [features * ratios, np.ones(len(features))]
    )
    gram = signed @ signed.T
    step_size = 1 / np.linalg.norm(gram, 2)
    duals = projected_descent(
        lambda x: gram @ x - 1, np.zeros(len(features)), 0, cost, step_size
    )

    def loss(weights):
        return weights @ weights / 2 + cost * np.maximum(1 - signed @ weights, 0).sum()

    weights, bias = quality.fit_linear_svm(sparse_rows, labels, ratios, cost)
    assert loss(np.append(weights / ratios, bias)) == pytest.approx(
        loss(duals @ signed), rel=0.01
    )


@pytest.mark.parametrize("seed", range(3))
def test_counterfactual_fit_matches_dense_solution(seed):
    (features, sparse_rows, labels), pair_weight = make_labelled_features(seed), 2.0
    swaps = [([0], [7]), ([1, 2], [8]), ([9], [3])]
    removed, added = ([np.array(swap[side]) for swap in swaps] for side in (0, 1))
    changes = toxicity._FeatureChanges(removed, added, np.array([1.0, 0.5, 3.0]))
    costs = np.full(25, 0.5)
    deltas = np.array(
        [np.isin(range(25), old) * 1.0 - np.isin(range(25), new) for old, new in swaps]
    )
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))

    def gradient(params):
        weights, bias = params[:-1], params[-1]
        errors = logistic(features @ weights + bias) - labels
        penalty_grad = (
            2 * pair_weight * (changes.sentences * (deltas @ weights)) @ deltas
        )
        weight_grad = (
            errors @ features + costs * (1 + toxicity._RIDGE * weights) + penalty_grad
        )
        return np.append(weight_grad, errors.sum() + bias - prior)

    expected = projected_descent(
        gradient, np.zeros(26), [0] * 25 + [-np.inf], np.inf, 0.01
    )
    weights, bias = toxicity._fit_coordinate_descent(
        sparse_rows, labels, changes, pair_weight, costs
    )
    assert np.append(weights, bias) == pytest.approx(expected, abs=0.05)


@pytest.mark.parametrize("seed", range(3))
def test_fit_patterns_matches_least_squares_error_over_all_patterns(seed):
    capacity = 24
    histogram = np.append(0, np.random.default_rng(seed).integers(1, 200, capacity))
    triples = combinations_with_replacement(range(capacity + 1), 3)
    candidates = [triple for triple in triples if sum(triple) == capacity]
    weights = (np.arange(capacity + 1) / capacity) ** 2 / np.maximum(histogram, 1)

    def count_lengths(selected):
        return np.array(
            [np.bincount(triple, minlength=capacity + 1) for triple in selected]
        )

    def loss(selected, repeat_counts):
        return weights @ (histogram - repeat_counts @ count_lengths(selected)) ** 2

    matrix = count_lengths(candidates)
    gram = matrix * weights @ matrix.T
    targets = matrix * weights @ histogram
    step_size = 1 / np.linalg.norm(gram, 2)
    start = np.zeros(len(candidates))
    dense = projected_descent(lambda x: gram @ x - targets, start, 0, np.inf, step_size)
    actual = loss(*patterns.fit_patterns(histogram))
    assert actual == pytest.approx(
        loss(candidates, dense), abs=0.001 * loss(candidates, start)
    )
