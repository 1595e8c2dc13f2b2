"""Shared sampling, feature extraction and scoring utilities for the text classifiers.

Features are binary and identified by 64-bit hashes. The hashes are never reduced to a smaller
number of buckets, so a harmless word cannot inherit the weight of a harmful one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from wardflow.llm.corpus import coalesce_to_empty, select_texts
from wardflow.llm.tasks import map_slices, ship_library, iter_slices
from wardflow.llm.words import HashIndex, RaggedArray
from wardflow.operators.joins import skew_join
from wardflow.sources.scratch import materialize

Featurizer = Callable[[pa.Array], RaggedArray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes of a classifier's training sample."""

    rows: int = 20_000
    bytes: int = 48 << 20


class Vocabulary:
    """Encodes texts as indices into a sorted array of known features."""

    def __init__(self, featurizer: Featurizer, features: np.ndarray) -> None:
        self._featurize = featurizer
        self._lookup = HashIndex(features)

    def encode(self, texts: pa.Array) -> RaggedArray:
        features = self._featurize(texts)
        indices = self._lookup.find(features.values).astype(np.int32)
        return RaggedArray(indices, features.bounds).where(indices >= 0).distinct()


class LinearClassifier:
    """Scores a text as the logistic function of the bias plus the sum of its feature weights."""

    def __init__(
        self,
        featurizer: Featurizer,
        features: np.ndarray,
        weights: np.ndarray,
        bias: float,
    ) -> None:
        is_nonzero = weights != 0
        self._vocabulary = Vocabulary(featurizer, features[is_nonzero])
        self._weights = weights[is_nonzero]
        self._bias = bias

    def score(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and a ``predicted`` label for each row.

        ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Duplicate rows and
        null ids are scored too. The score depends only on the full text. Null or empty texts have
        no features and are scored on the bias alone. Empty input returns no rows.
        """
        scored = docs.select(
            "doc_id", self.score_column(docs.sparkSession).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def score_column(self, spark: SparkSession) -> Column:
        """Return a column that scores ``text``. The sample limits bound the broadcast size."""
        ship_library(spark)
        model_bc = spark.sparkContext.broadcast(self)

        def score_texts(texts: pa.Array) -> pa.Array:
            scores = [
                model_bc.value.probabilities(texts[rows]) for rows in iter_slices(texts)
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return arrow_udf(score_texts, "double")(coalesce_to_empty("text"))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        indices = self._vocabulary.encode(texts)
        return logistic(self._bias + indices.sums(self._weights[indices.values]))


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample full texts with their ``label``, selected in order of their text hash (``ticket``).

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored. Texts are
    deduplicated per label, so a large group of duplicates cannot dominate the sample.
    """
    valid_labels = labels.where(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    texts = select_texts(docs).withColumn("ticket", xxhash64("text"))
    sizes = texts.select("doc_id", "ticket", octet_length("text").alias("size"))
    candidates = (
        skew_join(
            sizes.where(col("size") <= limits.bytes), valid_labels.distinct(), "doc_id"
        )
        .groupBy("ticket", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
        .orderBy("ticket", "label")
        .limit(limits.rows)
    )
    running_bytes = F.sum("size").over(
        Window.partitionBy(lit(0)).orderBy("ticket", "label")
    )
    selected = materialize(
        candidates.withColumn("spent", running_bytes).where(
            col("spent") <= limits.bytes
        )
    )
    sample = texts.join(broadcast(selected), ["doc_id", "ticket"])
    return materialize(sample.select("ticket", "label", "text").distinct())


def count_features(sample: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return each ``feature``'s document frequency by class, as ``positives`` and ``negatives``."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        doc_features = featurizer(batch["text"]).distinct()
        features, inverse, counts = np.unique(
            doc_features.values, return_inverse=True, return_counts=True
        )
        is_positive = batch["label"].to_numpy()[doc_features.owners] == 1
        positives = np.bincount(inverse[is_positive], minlength=len(features))
        return {
            "feature": features.view(np.int64),
            "yes": positives,
            "no": counts - positives,
        }

    by_feature = map_slices(
        sample, count_batch, "feature long, yes long, no long"
    ).groupBy("feature")
    return by_feature.agg(
        F.sum("yes").alias("positives"), F.sum("no").alias("negatives")
    )


def collect_feature_arrays(counts: DataFrame, *columns: str) -> list[np.ndarray]:
    """Collect the features, then the given columns, as NumPy arrays sorted by feature."""
    table = counts.select("feature", *columns).toArrow()
    features = table["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return [features[order], *(table[name].to_numpy()[order] for name in columns)]


def encode_sample(
    sample: DataFrame, vocabulary: Vocabulary
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each text's vocabulary indices and label in a deterministic order."""
    vocabulary_bc = sample.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        encoded = vocabulary_bc.value.encode(batch["text"]).to_binary()
        return {"ticket": batch["ticket"], "label": batch["label"], "found": encoded}

    rows = sorted(
        map_slices(
            sample, encode_batch, "ticket long, label int, found binary"
        ).collect()
    )
    vocabulary_bc.destroy()
    labels = np.array([row.label for row in rows], np.int64)
    return [np.frombuffer(row.found, np.int32) for row in rows], labels
