"""Fitting, saving and applying generalised linear models over ``numbers`` and ``codes``.

Every code gets a coefficient, so codes must come from a bounded vocabulary, such as the catalog. A
category whose cardinality grows with the data, such as the physician, goes in the optional column
``group``. Its effects are estimated as a DataFrame and joined back when scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, zeroifnull

from wardflow.operators.joins import skew_join
from wardflow.operators.picking import filter_not_null
from wardflow.sources.files import Folder

_GROUP_EFFECTS = "group_effects"


@dataclass(frozen=True)
class Model:
    """A fitted pipeline with an optional per-``group`` ``effect`` on its linear predictor."""

    pipeline: PipelineModel
    group_effects: DataFrame | None = None

    @property
    def is_binomial(self) -> bool:
        return self.pipeline.stages[-1].getFamily() == "binomial"

    def save(self, path: str) -> None:
        self.pipeline.save(path)
        if self.group_effects is not None:
            self.group_effects.write.parquet(f"{path}/{_GROUP_EFFECTS}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        has_groups = Folder(spark, path).exists(_GROUP_EFFECTS)
        effects = spark.read.parquet(f"{path}/{_GROUP_EFFECTS}") if has_groups else None
        return cls(PipelineModel.load(path), effects)


def fit(train_df: DataFrame, family: str, prior_rows: int = 100) -> Model | None:
    """Fit a GLM for the mean of ``label``, or return None if the training set is empty.

    ``family`` is ``binomial`` for a boolean and ``poisson`` for a count. Coefficients are shrunk
    toward zero as if ``prior_rows`` extra rows showed no effect, to avoid overfitting rare codes.
    Iteratively reweighted least squares needs a few passes where gradient methods need a hundred.
    """
    num_rows = train_df.count()
    if not num_rows:
        return None
    codes = train_df.select(explode("codes")).distinct()
    vocabulary = sorted(code for (code,) in codes.collect())
    encoders = [
        CountVectorizerModel.from_vocabulary(
            vocabulary, "codes", "code_vector", binary=True
        ),
        VectorAssembler(
            inputCols=["number_vector", "code_vector"], outputCol="features"
        ),
    ]
    estimator = GeneralizedLinearRegression(
        family=family,
        regParam=prior_rows / num_rows,
        tol=1e-3,
        linkPredictionCol="_link",
    )
    encoded = PipelineModel(encoders).transform(_with_numeric_vector(train_df))
    encoded = encoded.select("features", col("label").cast("double")).persist()
    try:
        model = Model(PipelineModel([*encoders, estimator.fit(encoded)]))
    finally:
        encoded.unpersist()
    if "group" not in train_df.columns:
        return model
    return Model(model.pipeline, _fit_group_effects(train_df, model, prior_rows))


def save_and_reload(
    spark: SparkSession, model: Model | None, path: str
) -> Model | None:
    """Save a model to a new directory and reload it, so that scoring uses the persisted model."""
    if model is None:
        return None
    model.save(path)
    return Model.load(spark, path)


def predict(df: DataFrame, model: Model | None, output_col: str) -> DataFrame:
    """Add the predicted mean (a probability for boolean labels), or 0 if there is no model."""
    if model is None or df.isEmpty():
        return df.withColumn(output_col, lit(0.0))
    scored = model.pipeline.transform(_with_numeric_vector(df))
    link = col("_link")
    if model.group_effects is not None:
        scored = skew_join(scored, model.group_effects, "group", "left")
        link += zeroifnull("effect")
    expected = 1 / (1 + exp(-link)) if model.is_binomial else exp(link)
    return scored.select(*df.columns, expected.alias(output_col))


def _fit_group_effects(train_df: DataFrame, model: Model, prior_rows: int) -> DataFrame:
    """Estimate each group's effect with one regularised Newton step on the model's residuals."""
    expected = col("expected")
    variance = expected * (1 - expected) if model.is_binomial else expected
    effect = F.sum(col("label").cast("double") - expected) / (
        F.sum(variance) + prior_rows
    )
    scored = predict(filter_not_null(train_df, "group"), model, "expected")
    return scored.groupBy("group").agg(effect.alias("effect"))


def _with_numeric_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("number_vector", array_to_vector(col("numbers")))
