"""Chargeback risk model for authorizations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    floor,
    hour,
    lit,
    log2,
    lower,
    struct,
    trim,
    when,
)

from cardveil.models.linear import TermClassifier, step_terms, term
from cardveil.operators.lookup import lookup_join
from cardveil.sources.scratch import stage

CATEGORICAL_COLUMNS = ("category", "country", "entry_mode")


def with_profile(auths: DataFrame) -> DataFrame:
    """Replace the amount and categorical columns of typed authorizations with a ``profile`` struct.

    A profile holds the normalized categorical values and the bucketed time of day and amount. There are far fewer
    profiles than authorizations, so the model trains on profile counts and scores each profile once.
    """
    profile = struct(
        *[lower(trim(name)).alias(name) for name in CATEGORICAL_COLUMNS],
        floor(hour("auth_time") / 6).alias("quarter"),
        floor(log2(F.abs("amount") + 1)).alias("doublings"),
    )
    return auths.withColumn("profile", profile).drop("amount", *CATEGORICAL_COLUMNS)


class ChargebackModel(TermClassifier):
    """Predicts chargeback risk from a ``profile``. Trained on rows where ``chargeback`` is Y or N."""

    weights = 1 << 12
    penalty = 3.0

    @staticmethod
    def terms() -> Column:
        profile = col("profile")
        base_terms = array(
            *[term(name, profile[name]) for name in ("quarter", *CATEGORICAL_COLUMNS)]
        )
        amount_terms = step_terms(lit("amount"), profile["doublings"])
        return concat(
            base_terms,
            when(profile["doublings"].isNull(), lit(["no amount"])).otherwise(
                amount_terms
            ),
        )

    @staticmethod
    def label() -> Column:
        return when(col("chargeback") == "Y", 1).when(col("chargeback") == "N", 0)


def train_chargeback_model(profiled_df: DataFrame, model_dir: str) -> ChargebackModel:
    """Train on all labelled authorizations and save the model under ``model_dir``."""
    return ChargebackModel.fit(
        profiled_df.groupBy("profile", "chargeback").count(),
        model_dir,
        copies=col("count"),
    )


def with_risk_score(profiled_df: DataFrame, model: ChargebackModel) -> DataFrame:
    """Add each authorization's ``risk_score``."""
    profile_counts = profiled_df.groupBy("profile").agg(count(lit(1)).alias("uses"))
    scores = stage(model.score(profile_counts, "risk_score"), "scores")
    return lookup_join(
        profiled_df, scores.df.drop("uses"), "profile", scores.rows, key_uses=scores.df
    )
