"""Linear models over *terms*: short string features such as ``country=XA``.

Feature hashing maps terms to a fixed number of weights, so no vocabulary is needed, model size does not grow
with the data, and unseen values need no special handling.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    exp,
    lit,
    sequence,
    transform,
    when,
)

from cardveil.sources.scratch import new_timestamped_path, stage


def term(name: str, value: Column) -> Column:
    """Build a ``name=value`` term, treating null as its own category."""
    return concat_ws("=", lit(name), value.cast("string"))


def step_terms(name: Column, level: Column) -> Column:
    """Thermometer-encode a level as terms from 1 to ``level``, so adjacent levels share most of their weights."""
    steps = transform(
        sequence(lit(1), level.cast("int")), lambda step: concat_ws(">=", name, step)
    )
    return when(level >= 1, steps).otherwise(array())


class TermModel(ABC):
    """Base class for saved linear models. Subclasses define the feature terms and the label."""

    model_class: type[Model]
    weights: int
    penalty: float

    def __init__(self, path: str):
        self.path = path
        self._model = self.model_class.load(path)

    @staticmethod
    @abstractmethod
    def terms() -> Column:
        """Return the array of feature terms for a row."""

    @staticmethod
    @abstractmethod
    def label() -> Column:
        """Return the training label, or null to exclude the row from training."""

    @staticmethod
    @abstractmethod
    def _estimator(regularization: float) -> Estimator: ...

    @staticmethod
    @abstractmethod
    def _output() -> Column: ...

    @classmethod
    def fit(cls, df: DataFrame, model_dir: str, copies: Column | None = None) -> Self:
        """Train on all labelled rows and save the model to a new ``path`` under ``model_dir``.

        ``copies`` is the sample weight for pre-aggregated input: the number of examples each row represents.
        """
        weight = (lit(1) if copies is None else copies).alias("weight")
        labelled_df = df.select(
            cls.terms().alias("terms"),
            cls.label().cast("double").alias("label"),
            weight,
        )
        # Two featureless examples, labelled 0 and 1, keep the fit well-defined when labels are missing or constant.
        prior_df = df.sparkSession.range(2, numPartitions=1).select(
            array().cast("array<string>"), "id", lit(1)
        )
        examples = stage(
            labelled_df.filter("label is not null").union(prior_df),
            "examples",
            weight=F.sum("weight"),
        )
        estimator = cls._estimator(
            cls.penalty / examples.metrics["weight"]
        ).setWeightCol("weight")
        path = new_timestamped_path(df.sparkSession, model_dir)
        estimator.fit(cls._hashed(examples.df)).save(path)
        # Always score with the reloaded model: a freshly fitted one captures its SparkSession in task closures.
        return cls(path)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction as ``output_col``. It is never null."""
        scored_df = self._model.transform(
            self._hashed(df.withColumn("terms", self.terms()))
        )
        return scored_df.select(*df.columns, self._output().alias(output_col))

    @classmethod
    def _hashed(cls, df: DataFrame) -> DataFrame:
        return HashingTF(
            inputCol="terms", outputCol="features", numFeatures=cls.weights, binary=True
        ).transform(df)


class TermClassifier(TermModel):
    """Logistic regression that predicts the probability of label 1."""

    model_class = LogisticRegressionModel
    weights = 1 << 14

    @staticmethod
    def _estimator(regularization: float) -> Estimator:
        return LogisticRegression(
            family="binomial", regParam=regularization, standardization=False, tol=1e-4
        )

    @staticmethod
    def _output() -> Column:
        return vector_to_array(col("probability"))[1]


class LogTermRegressor(TermModel):
    """Linear regression on the log of a positive target, so errors are relative rather than absolute."""

    model_class = LinearRegressionModel
    weights = 1 << 10

    @staticmethod
    def _estimator(regularization: float) -> Estimator:
        return LinearRegression(
            solver="normal", regParam=regularization, standardization=False
        )

    @staticmethod
    def _output() -> Column:
        return exp("prediction")
