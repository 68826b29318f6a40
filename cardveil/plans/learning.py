"""ML pipelines that train on rows before a cutoff time and score rows at or after it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardveil.functions.values import timestamp_literal
from cardveil.models import chargebacks
from cardveil.models.findings import FindingClassifier
from cardveil.models.processing_time import ProcessingTimeModel, get_timed_runs
from cardveil.operators.protected_views import latest_deliveries, tokenize_auths
from cardveil.plans.warehouse import TRAINING_CUTOFF, Warehouse
from cardveil.sources.scratch import stage


def _split(rows: DataFrame, time: str, until: datetime) -> tuple[DataFrame, DataFrame]:
    return rows.filter(col(time) < timestamp_literal(until)), rows.filter(
        col(time) >= timestamp_literal(until)
    )


def classify_findings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a card number classifier on labelled findings, then score the held-out findings."""
    tables = Warehouse(spark, data_dir, work_dir)
    train_df, test_df = _split(tables["finding_reviews"], "found_at", until)
    model = FindingClassifier.fit(train_df, tables.path("models/findings"))
    return model.score(test_df, "card_score").select(
        "review_id", "card_score", "is_card"
    )


def score_chargebacks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a chargeback risk model on tokenized authorizations, then score the held-out authorizations."""
    tables = Warehouse(spark, data_dir, work_dir)
    columns = ["auth_id", "file_name", "chargeback", *chargebacks.CATEGORICAL_COLUMNS]
    auths_df = latest_deliveries(
        tokenize_auths(tables["card_auths"], tables.tokenizer(), *columns)
    )
    train_df, test_df = _split(
        stage(chargebacks.with_profile(auths_df), "auths").df, "auth_time", until
    )
    scored_df = chargebacks.with_risk_score(
        test_df,
        chargebacks.train_chargeback_model(train_df, tables.path("models/chargebacks")),
    )
    return scored_df.select(
        "auth_id", col("card_token").alias("token"), "risk_score", "chargeback"
    )


def predict_processing_time(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a model to predict a file's processing time from its table and size, then score the held-out runs."""
    tables = Warehouse(spark, data_dir, work_dir)
    runs_df = stage(
        get_timed_runs(tables["queue_events"], tables["watch_events"]), "runs"
    ).df
    train_df, test_df = _split(runs_df, "started_at", until)
    scored_df = ProcessingTimeModel.fit(train_df, tables.path("models/times")).score(
        test_df, "predicted_seconds"
    )
    return scored_df.select(
        "event_id", "file_name", "size_bytes", "work_seconds", "predicted_seconds"
    )
