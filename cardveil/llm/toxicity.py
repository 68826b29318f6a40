"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression.

Features use fixed word lists and a lexicon learned from the labels. To avoid target leakage, examples are split
into folds and each is featurized with the lexicon learned from the other folds. One fold is also held out from
tree training for calibration. Lexicon density is measured in the text's densest window, so abuse carries the same
weight in short and long texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    expr,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from cardveil.llm.documents import text_or_empty
from cardveil.llm.examples import sample_labelled_examples
from cardveil.llm.tasks import make_sliced_arrow_udf, cache_per_worker
from cardveil.llm.toxicity_features import FEATURES, Featurizer, LexiconKeyExtractor
from cardveil.sources import scratch

_FOLDS, _CALIBRATION_FOLD = 5, 0

# Minimum toxic document frequency and toxic/non-toxic odds ratio for a term to be included in a lexicon.
# Among thousands of rare terms, some appear in three or four toxic texts and no others purely by chance.
_MIN_TOXIC_TEXTS, _MIN_ODDS_RATIO = 5, 25


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, boosted trees and calibration model, or just the base rate if trained on a single class."""

    base_rate: float
    lexicon: dict[int, float] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        lexicon_size: int = 20_000,
        trees: int = 12,
        depth: int = 3,
    ):
        """Train on ``labels`` (``doc_id`` and ``label``: 1 for toxic, 0 for non-toxic; nulls are ignored).

        ``max_examples`` caps the sample size, and ``lexicon_size`` caps the terms collected and broadcast.
        """
        with scratch.scope():
            sample = sample_labelled_examples(docs, labels, max_examples)
            base_rate = sample.metrics["mean"] or 0.0
            fold_col = pmod(xxhash64("text"), lit(_FOLDS)).alias("fold")
            examples = sample.df.select(
                "text", F.round("label").alias("label"), fold_col
            )
            sizes = {
                (fold, label): size
                for fold, label, size in examples.groupBy("fold", "label")
                .count()
                .collect()
            }
            if len({label for fold, label in sizes if fold != _CALIBRATION_FOLD}) < 2:
                return cls(base_rate)

            *out_of_fold_lexicons, lexicon = _learn_lexicons(
                examples, sizes, lexicon_size
            )
            features_df = scratch.stage(
                _featurize_out_of_fold(examples, out_of_fold_lexicons), "features"
            ).df
            # Sort the bounded sample in a single partition so training does not depend on input partitioning.
            features_df = features_df.coalesce(1).sortWithinPartitions(
                "features", "label"
            )
            features_df = features_df.withColumn(
                "features", array_to_vector("features")
            )
            gbt = GBTClassifier(
                maxIter=trees, maxDepth=depth, maxBins=128, stepSize=0.3, seed=0
            )
            gbt_model = gbt.setCheckpointInterval(-1).fit(
                features_df.filter(col("fold") != _CALIBRATION_FOLD)
            )
            holdout_df = _with_raw_score(
                gbt_model, features_df.filter(col("fold") == _CALIBRATION_FOLD)
            )
            return cls(base_rate, lexicon, gbt_model, _calibrate(holdout_df))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1: the calibrated probability that the text is toxic.

        Null text is scored as an empty string, and texts are never truncated. A model trained on a single class
        returns the mean label, or 0 if it had no examples. All rows are preserved, including duplicates and null
        ids, as are all columns except an existing ``score``. Empty input produces an empty result.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.base_rate))
        get_featurizer = cache_per_worker(docs.sparkSession, Featurizer, self.lexicon)
        features = make_sliced_arrow_udf(
            lambda texts: _to_list_array(get_featurizer()(texts)), "array<double>"
        )(text_or_empty())
        features_df = docs.drop("score").select(
            struct("*").alias("row"), array_to_vector(features).alias("features")
        )
        return self.calibration.transform(
            _with_raw_score(self.trees, features_df)
        ).select("row.*", "score")


def _learn_lexicons(
    examples: DataFrame, group_sizes: dict[tuple, int], lexicon_size: int
) -> list[dict[int, float]]:
    """Compute log odds ratios of toxic terms: one lexicon per held-out fold, followed by one from all folds."""
    get_extractor = cache_per_worker(examples.sparkSession, LexiconKeyExtractor)
    keys = make_sliced_arrow_udf(lambda texts: get_extractor()(texts), "array<bigint>")(
        "text"
    )
    count_cols = {
        (fold, label): f"texts_{fold}_{label}"
        for fold in range(_FOLDS)
        for label in (0, 1)
    }
    count_exprs = [
        expr(
            f"count_if(fold = {fold} and label = {label}) as {count_cols[fold, label]}"
        )
        for fold, label in count_cols
    ]
    counts = (
        examples.select("fold", "label", explode(keys).alias("key"))
        .groupBy("key")
        .agg(*count_exprs)
    )

    def term_weight(held_out_fold: int | None) -> Column:
        def doc_frequency(label: int) -> Column:
            return sum(
                col(count_cols[fold, label])
                for fold in range(_FOLDS)
                if fold != held_out_fold
            )

        def log_odds(label: int) -> Column:
            num_docs = sum(
                group_sizes.get((fold, label), 0)
                for fold in range(_FOLDS)
                if fold != held_out_fold
            )
            return log(
                (doc_frequency(label) + 0.5) / (num_docs - doc_frequency(label) + 0.5)
            )

        log_ratio = log_odds(1) - log_odds(0)
        return when(
            (doc_frequency(1) >= _MIN_TOXIC_TEXTS)
            & (log_ratio >= math.log(_MIN_ODDS_RATIO)),
            log_ratio,
        )

    weights_df = counts.select(
        "key", array(*map(term_weight, [*range(_FOLDS), None])).alias("weights")
    )
    max_weight = array_max("weights")
    top_terms = (
        weights_df.filter(max_weight.isNotNull())
        .orderBy(max_weight.desc(), "key")
        .limit(lexicon_size)
        .collect()
    )
    return [
        {key: weights[i] for key, weights in top_terms if weights[i]}
        for i in range(_FOLDS + 1)
    ]


def _featurize_out_of_fold(
    examples: DataFrame, out_of_fold_lexicons: list[dict[int, float]]
) -> DataFrame:
    def build_featurizers(lexicons: list[dict[int, float]]) -> list[Featurizer]:
        return [Featurizer(lexicon, cache_bytes=8 << 20) for lexicon in lexicons]

    get_featurizers = cache_per_worker(
        examples.sparkSession, build_featurizers, out_of_fold_lexicons
    )

    def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for fold in folds.unique().to_pylist():
            row_indices = np.flatnonzero(folds.to_numpy() == fold)
            matrix[row_indices] = get_featurizers()[fold](texts.take(row_indices))
        return _to_list_array(matrix)

    features = make_sliced_arrow_udf(featurize, "array<double>")("text", "fold")
    return examples.select("fold", "label", features.alias("features"))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _with_raw_score(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )


def _calibrate(df: DataFrame) -> IsotonicRegressionModel:
    """Fit a calibration curve, anchored at (0, 0) and (1, 1) so it increases even with little or no holdout data."""
    anchors = df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) as raw_score", "double(id) as label"
    )
    points = df.select("raw_score", "label").union(anchors)
    return IsotonicRegression(featuresCol="raw_score", predictionCol="score").fit(
        points
    )
