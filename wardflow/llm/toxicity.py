"""A toxicity classifier trained to be insensitive to identity terms.

Abusive text often names a group, so a naive classifier learns to flag every mention of that group.
To counter this, each labelled sentence with an identity term is paired with copies that name other
groups, and the squared logit difference is added to the loss (counterfactual logit pairing, Garg et
al., 2019).

The model is a logistic regression on words, word stems and bigrams. Its weights are constrained to
be non-negative, so harmless content in a long text cannot offset abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, log, split, when, xxhash64

from wardflow.llm import linear
from wardflow.llm.corpus import workspace
from wardflow.llm.linear import LinearClassifier, SampleLimits, Vocabulary, logistic
from wardflow.llm.tasks import map_slices
from wardflow.llm.words import RaggedArray, WordSpans, ngrams, concat_rowwise

TOXICITY_THRESHOLD = 0.5

# Each line lists interchangeable identity terms, starting with a neutral term that names no group.
IDENTITY_TERMS = (
    "local christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "locals christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "ordinary black white asian african european arab latino hispanic indigenous",
    "regional american mexican chinese indian nigerian german turkish polish",
    "residents americans mexicans indians africans asians arabs immigrants refugees",
    "typical straight gay lesbian bisexual queer transgender heterosexual homosexual",
    "average young elderly deaf blind disabled autistic",
    "person man woman boy girl",
    "people men women boys girls",
    "they he she",
)

_STEM_BYTES = range(4, 9)
_SENTENCE_END = re.compile(r"[.!?\n]+")
_TOLERANCE = 0.01
_RIDGE = 0.01


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing: float = 10.0,
    sparsity: float = 10.0,
    min_evidence: float = 6.6,
) -> LinearClassifier:
    """Train a classifier on ``labels`` (``doc_id``, ``label``), where 1 is toxic and 0 is clean.

    ``bound`` limits the labelled sample. ``pairing`` is the weight of the counterfactual penalty,
    and 0 disables it. A feature is selected if its G statistic for toxicity is at least
    ``min_evidence``. Its L1 penalty equals ``sparsity`` at that threshold and decreases as the
    statistic grows. With no labels every text scores 0.5, and with a single class every text
    gets the class prior.
    """
    with workspace(docs.sparkSession):
        sample = linear.sample_labelled_texts(docs, labels, bound)
        class_counts = dict(sample.groupBy("label").count().collect())
        evidence = _g_statistic(class_counts.get(1, 0), class_counts.get(0, 0))
        counts = linear.count_features(sample, toxicity_features).withColumn(
            "evidence", evidence
        )
        features, g_scores = linear.collect_feature_arrays(
            counts.where(evidence >= min_evidence), "evidence"
        )
        vocabulary = Vocabulary(toxicity_features, features)
        rows, targets = linear.encode_sample(
            sample.union(_apply_word_dropout(sample)), vocabulary
        )
        changes = _collect_feature_changes(
            sample, vocabulary, IdentitySwapper(identity_terms)
        )

    l1_penalties = sparsity * (min_evidence / g_scores) ** 2
    weights, bias = _fit_coordinate_descent(
        rows, targets, changes, pairing, l1_penalties
    )
    return LinearClassifier(toxicity_features, features, weights, bias)


def toxicity_features(texts: pa.Array) -> RaggedArray:
    """Extract lower-cased unigrams, bigrams and word prefixes. Prefixes cover inflected forms."""
    spans = WordSpans.folded(texts)
    words = spans.hashes()
    return concat_rowwise([words, ngrams(words, 2), *map(spans.stems, _STEM_BYTES)])


def _apply_word_dropout(sample: DataFrame) -> DataFrame:
    """Drop about half of each text's words, so co-occurring words are also learned individually."""
    retained_words = F.filter(
        split("text", r"\s+"), lambda word: xxhash64(word, "ticket") < 0
    )
    return sample.withColumn("text", array_join(retained_words, " "))


class IdentitySwapper:
    """Generates counterfactual sentences by substituting identity terms."""

    def __init__(self, identity_terms: Sequence[str] = IDENTITY_TERMS) -> None:
        groups = [line.lower().split() for line in identity_terms]
        self._others = {
            term: group[index + 1 :] + group[:index]
            for group in groups
            for index, term in enumerate(group)
            if index
        }
        pattern = "|".join(map(re.escape, self._others)) or "(?!)"
        self._term = re.compile(rf"\b(?:{pattern})\b")

    def pairs(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Yield ``(sentence, counterfactual, weight)`` tuples for sentences with an identity term.

        The weights of a sentence's counterfactuals sum to 1.
        """
        for sentence in _SENTENCE_END.split(text.lower()):
            replacements = [self._others[term] for term in self._term.findall(sentence)]
            num_variants = max(map(len, replacements), default=0)
            for variant_index in range(num_variants):
                yield sentence, self._swap(sentence, variant_index), 1 / num_variants

    def _swap(self, sentence: str, variant_index: int) -> str:
        def replace_term(match: re.Match) -> str:
            replacements = self._others[match[0]]
            return replacements[variant_index % len(replacements)]

        return self._term.sub(replace_term, sentence)


@dataclass(frozen=True)
class _FeatureChanges:
    """Distinct feature changes caused by identity swaps, with their weighted sentence counts."""

    lost: list[np.ndarray]
    gained: list[np.ndarray]
    sentences: np.ndarray


def _collect_feature_changes(
    sample: DataFrame, vocabulary: Vocabulary, swapper: IdentitySwapper
) -> _FeatureChanges:
    def diff_features(batch: pa.RecordBatch) -> dict:
        pairs = [
            pair for text in batch["text"].to_pylist() for pair in swapper.pairs(text)
        ]
        original = vocabulary.encode(pa.array([pair[0] for pair in pairs], pa.string()))
        swapped = vocabulary.encode(pa.array([pair[1] for pair in pairs], pa.string()))
        return {
            "lost": _ragged_difference(original, swapped).to_binary(),
            "gained": _ragged_difference(swapped, original).to_binary(),
            "share": [pair[2] for pair in pairs],
        }

    changes = map_slices(
        sample, diff_features, "lost binary, gained binary, share double"
    )
    rows = sorted(
        changes.groupBy("lost", "gained").agg(F.round(F.sum("share"), 6)).collect()
    )
    return _FeatureChanges(
        [np.frombuffer(row.lost, np.int32) for row in rows],
        [np.frombuffer(row.gained, np.int32) for row in rows],
        np.array([row[2] for row in rows], float),
    )


def _ragged_difference(left: RaggedArray, right: RaggedArray) -> RaggedArray:
    return left.where(
        ~np.isin(left.owners << 32 | left.values, right.owners << 32 | right.values)
    )


def _g_statistic(num_toxic: int, num_clean: int) -> Column:
    """Return a feature's G statistic if it is more frequent in toxic texts, otherwise null."""
    positives = col("positives")
    negatives = col("negatives")

    def compute_term(observed: Column, class_size: int) -> Column:
        expected = (positives + negatives) * class_size / max(num_toxic + num_clean, 1)
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    statistic = compute_term(positives, num_toxic) + compute_term(negatives, num_clean)
    return when(positives * num_clean > negatives * num_toxic, statistic)


def _build_inverted_index(rows: Sequence[np.ndarray], num_features: int) -> RaggedArray:
    """Map each feature to the indices of the rows that contain it."""
    feature_ids = np.concatenate([np.zeros(0, np.int32), *rows])
    row_indices = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    postings = row_indices[np.argsort(feature_ids, kind="stable")]
    return RaggedArray.of_sizes(
        postings, np.bincount(feature_ids, minlength=num_features)
    )


def _fit_coordinate_descent(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    changes: _FeatureChanges,
    pairing: float,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise regularised log loss plus the logit pairing penalty by coordinate descent."""
    rows_by_feature, lost_index, gained_index = (
        _build_inverted_index(part, len(l1_penalties))
        for part in (rows, changes.lost, changes.gained)
    )
    pair_weights = 2 * pairing * changes.sentences
    logit_diffs = np.zeros(len(changes.sentences))
    prior = bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    weights = np.zeros(len(l1_penalties))
    margins = np.zeros(len(rows))
    active_set = all_features = np.argsort(l1_penalties, kind="stable")
    while len(all_features):
        max_step = 0.0
        for feature in active_set:
            row_indices = rows_by_feature[feature]
            lost = lost_index[feature]
            gained = gained_index[feature]
            scores = logistic(margins[row_indices] + bias)
            gradient = (scores - labels[row_indices]).sum()
            gradient += l1_penalties[feature] * (1 + _RIDGE * weights[feature])
            curvature = scores @ (1 - scores) + l1_penalties[feature] * _RIDGE
            if len(lost) or len(gained):
                gradient += (
                    pair_weights[lost] @ logit_diffs[lost]
                    - pair_weights[gained] @ logit_diffs[gained]
                )
                curvature += pair_weights[lost].sum() + pair_weights[gained].sum()
            step = min(max(-gradient / curvature, -1.0, -weights[feature]), 1.0)
            if step:
                weights[feature] += step
                margins[row_indices] += step
                logit_diffs[lost] += step
                logit_diffs[gained] -= step
                max_step = max(max_step, abs(step))
        scores = logistic(margins + bias)
        step = ((scores - labels).sum() + bias - prior) / (scores @ (1 - scores) + 1)
        bias -= min(max(step, -1.0), 1.0)
        if max(max_step, abs(step)) >= _TOLERANCE:
            active_set = all_features[weights[all_features] > 0]
        elif active_set is all_features:
            break
        else:
            active_set = all_features
    return weights, bias
