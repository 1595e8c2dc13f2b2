"""Quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Binary n-gram features are scaled by their log-count ratio between high- and low-quality texts. A
linear model with hinge loss is trained by dual coordinate descent (Hsieh et al., 2008), and its
margins are calibrated to probabilities by Platt scaling on cross-validated margins (Platt, 1999).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardflow.llm import linear
from wardflow.llm.corpus import workspace
from wardflow.llm.linear import LinearClassifier, SampleLimits, Vocabulary
from wardflow.llm.words import RaggedArray, WordSpans, mix64, ngrams, concat_rowwise

QUALITY_THRESHOLD = 0.7

# A shape n-gram gets an extra feature for each threshold its relative frequency in a text reaches.
_FREQUENCY_THRESHOLDS = (1 / 16, 1 / 8, 1 / 4, 1 / 2)
_CALIBRATION_FOLDS = 3
_TOLERANCE = 0.05


def _char_class(byte: int) -> str:
    char = chr(byte)
    if byte > 127 or char.islower():
        return "a"
    return "A" if char.isupper() else "0" if char.isdigit() else char


_CHAR_CLASSES = np.array([ord(_char_class(byte)) for byte in range(256)], np.uint64)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    cost: float = 0.1,
    smoothing: float = 1.0,
    min_texts: int = 2,
) -> LinearClassifier:
    """Train on ``labels`` (``doc_id``, ``label``), where 1 is high quality and 0 is low quality.

    ``bound`` limits the labelled sample, and ``min_texts`` is the minimum document frequency of an
    n-gram in that sample. With no labels every text scores 0.5, and with a single class every text
    gets the class prior.
    """
    with workspace(docs.sparkSession):
        sample = linear.sample_labelled_texts(docs, labels, bound)
        counts = linear.count_features(sample, quality_features)
        frequent = counts.where(col("positives") + col("negatives") >= min_texts)
        features, positives, negatives = linear.collect_feature_arrays(
            frequent, "positives", "negatives"
        )
        rows, targets = linear.encode_sample(
            sample, Vocabulary(quality_features, features)
        )

    fold_ids = np.arange(len(rows)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(rows))
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(fold_ids != fold)
        train_rows = [rows[idx] for idx in train_indices]
        weights, bias = _fit(
            train_rows, targets[train_indices], len(features), cost, smoothing
        )
        for idx in np.flatnonzero(fold_ids == fold):
            margins[idx] = weights[rows[idx]].sum() + bias
    slope, intercept = _fit_platt_scaling(margins, targets)

    ratios = log_count_ratios(positives, negatives, smoothing)
    weights, bias = fit_linear_svm(rows, targets, ratios, cost)
    return LinearClassifier(
        quality_features, features, slope * weights, slope * bias + intercept
    )


def filter_by_quality(
    docs: DataFrame, classifier: LinearClassifier, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. Rows are scored independently."""
    return docs.where(classifier.score_column(docs.sparkSession) >= threshold)


def quality_features(texts: pa.Array) -> RaggedArray:
    """Extract unigrams and bigrams of unnormalized words and of word shapes.

    A shape encodes the classes of a word's first and last characters, or marks a repeat of the
    previous word. Shapes generalize to low-quality text in words and languages not in the sample.
    """
    spans = WordSpans.between_spaces(texts)
    words = spans.hashes()
    data = np.frombuffer(spans.data, np.uint8)
    shape_ids = (
        _CHAR_CLASSES[data[spans.starts]] * 256
        + _CHAR_CLASSES[data[spans.starts + spans.lengths - 1]]
    )
    shapes = RaggedArray(
        mix64(shape_ids * words.run_starts(words.values)), words.bounds
    )
    shape_features = [
        *_bucket_by_frequency(shapes),
        *_bucket_by_frequency(ngrams(shapes, 2)),
    ]
    return concat_rowwise([words, ngrams(words, 2), *shape_features])


def _bucket_by_frequency(grams: RaggedArray) -> list[RaggedArray]:
    sorted_grams = grams.sorted()
    is_first = sorted_grams.run_starts(sorted_grams.values)
    distinct = sorted_grams.where(is_first)
    freqs = (
        np.diff(np.flatnonzero(is_first), append=len(is_first))
        / grams.sizes[distinct.owners]
    )
    return [
        RaggedArray(mix64(distinct.values + np.uint64(bucket)), distinct.bounds).where(
            freqs >= min_freq
        )
        for bucket, min_freq in enumerate((0, *_FREQUENCY_THRESHOLDS))
    ]


def log_count_ratios(
    positives: np.ndarray, negatives: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's smoothed Naive Bayes log-count ratio of label 1 to label 0."""
    pos_counts = positives + smoothing
    neg_counts = negatives + smoothing
    return np.log(pos_counts / pos_counts.sum()) - np.log(neg_counts / neg_counts.sum())


def _fit(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    smoothing: float,
) -> tuple[np.ndarray, float]:
    """Fit the model on a training split, using feature counts from that split only."""
    counts = np.zeros((2, num_features))
    for row, label in zip(rows, labels, strict=True):
        counts[label][row] += 1
    return fit_linear_svm(
        rows, labels, log_count_ratios(counts[1], counts[0], smoothing), cost
    )


def fit_linear_svm(
    rows: Sequence[np.ndarray], labels: np.ndarray, scales: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on binary features multiplied by ``scales``, plus a constant bias feature.

    The returned weights include the scales, so they apply directly to unscaled features. Descent
    iterates over the support vectors until they converge, and stops once a full pass finds no
    optimality violation.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    squared_scales = scales**2
    if len(set(labels)) < 2:
        return weights, bias
    signs = 2.0 * labels - 1
    duals = np.zeros(len(rows))
    curvatures = [squared_scales[row].sum() + 1 for row in rows]
    shuffle = np.random.default_rng(0).permutation
    active_indices = all_indices = np.arange(len(rows))
    while True:
        max_violation = 0.0
        for idx in shuffle(active_indices):
            row, sign = rows[idx], signs[idx]
            gradient = sign * (weights.take(row).sum() + bias) - 1
            step = (
                min(max(duals[idx] - gradient / curvatures[idx], 0.0), cost)
                - duals[idx]
            )
            if step:
                duals[idx] += step
                weights[row] += step * sign * squared_scales.take(row)
                bias += step * sign
                max_violation = max(max_violation, abs(step) * curvatures[idx])
        if max_violation >= _TOLERANCE:
            active_indices = np.flatnonzero(duals)
        elif active_indices is all_indices:
            return weights, bias
        else:
            active_indices = all_indices


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the sigmoid's slope and intercept with Newton's method on smoothed labels."""
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    # Clip margins: past the hinge they mostly reflect length, and long texts flatten the slope.
    inputs = np.column_stack([np.clip(margins, -1, 1), np.ones(len(margins))])
    coefs, ridge = np.zeros(2), 1e-3
    while True:
        scores = linear.logistic(inputs @ coefs)
        hessian = inputs.T * (scores * (1 - scores)) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (scores - targets) + ridge * coefs)
        coefs -= step / max(1.0, np.abs(step).sum())
        if np.abs(step).max() < 1e-6:
            return float(coefs[0]), float(coefs[1])
