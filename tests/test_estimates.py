"""Tests that approximate queries and ML models stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from cardveil.models.findings import FindingClassifier
from cardveil.plans import analytics, learning, operations, text, tokens
from cardveil.plans.analytics_sql import SPEND_PER_TOKEN
from cardveil.plans.operations_sql import PROCESSING_ATTEMPTS
from cardveil.plans.shared_sql import (
    CARD_VALUES_CTE,
    EFFECTIVE_MAP_CTE,
    PROTECTED_AUTHS_CTES,
    table_name,
)
from tests.support import assert_matches_sql, rows, run_sql, table

PROCESSED_RUNS_SQL = f"FROM ({PROCESSING_ATTEMPTS}) WHERE ending = 'processed' AND work_seconds IS NOT NULL"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def larger_dir(sample_dir) -> str:
    """Return the path to a dataset with enough rows per label to evaluate a model."""
    return str(Path(sample_dir).with_name("sf0.1"))


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in run_sql(statement, data_dir).columns])
    )


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    assert min(n_pos, len(scores) - n_pos) >= 100
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(scores) - n_pos)
    )


def test_approx_distinct_card_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""WITH {CARD_VALUES_CTE} SELECT table_name, file_name, count(card_key), count(DISTINCT card_key)
                  FROM card_values WHERE column_name = 'card_no' GROUP BY ROLLUP (table_name, file_name)"""
    expected = {row[:3]: row[3] for row in fetch_sql_rows(exact_sql, data_dir)}
    actual = rows(tokens.approx_distinct_cards(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(expected.keys())
    assert all(
        row[3] == pytest.approx(expected[row[:3]], rel=0.05, abs=3) for row in actual
    )


def test_approx_hot_cards_returns_cards_meeting_frequency_threshold(spark, data_dir):
    token_counts = dict(
        fetch_sql_rows(
            f"SELECT token, auth_rows FROM ({SPEND_PER_TOKEN}) WHERE token IS NOT NULL",
            data_dir,
        )
    )
    total = sum(token_counts.values())
    expected = sorted(
        (token, count, total)
        for token, count in token_counts.items()
        if count >= 0.002 * total
    )
    assert expected and rows(analytics.approx_hot_cards(spark, data_dir)) == expected


def test_membership_filter_is_compact_and_has_no_false_negatives(
    spark, data_dir, tmp_path
):
    stored_keys = {
        key
        for (key,) in fetch_sql_rows(
            "SELECT card_key FROM token_map WHERE card_key IS NOT NULL", data_dir
        )
    }
    probe_sql = f"WITH {CARD_VALUES_CTE} SELECT card_key FROM card_values WHERE table_name = 'card_auths'"
    probe_keys = {key for (key,) in fetch_sql_rows(probe_sql, data_dir)} - {None}
    actual = rows(tokens.approx_map_membership(spark, data_dir, str(tmp_path)))
    assert [key for key, _ in actual] == sorted(probe_keys)
    positives = {key for key, maybe_stored in actual if maybe_stored}
    assert (
        probe_keys & stored_keys <= positives
        and len(positives - stored_keys) <= 0.02 * len(probe_keys - stored_keys) + 5
    )
    assert (
        sum(part.stat().st_size for part in tmp_path.rglob("*.parquet"))
        <= 4 * len(stored_keys) + 65536
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations = defaultdict(list)
    for name, seconds in fetch_sql_rows(
        f"SELECT {table_name('file_name')}, work_seconds {PROCESSED_RUNS_SQL} ORDER BY 2",
        data_dir,
    ):
        durations[name].append(seconds)
    actual = rows(operations.approx_processing_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (name, len(runs)) for name, runs in durations.items()
    )
    for name, runs, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * runs), 1)
            max_rank = min(math.ceil((quantile + 0.005) * runs) + 1, runs)
            assert (
                durations[name][min_rank - 1]
                <= estimate
                <= durations[name][max_rank - 1]
            )


def test_stable_row_ids_are_unique_and_preserve_input_rows(spark, data_dir):
    with_ids_df = text.stable_row_ids(spark, data_dir)
    assert (
        with_ids_df.select("row_id").dropna().distinct().count() == with_ids_df.count()
    )
    assert_matches_sql(with_ids_df.drop("row_id"), "FROM card_auths", data_dir)


def test_finding_classifier_meets_holdout_auc_and_saved_model_scores_new_rows(
    spark, larger_dir, tmp_path
):
    scored_pdf = (
        learning.classify_findings(spark, larger_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .dropna()
    )
    assert compute_roc_auc(scored_pdf.card_score, scored_pdf.is_card == 1) >= 0.85

    (model_path,) = (tmp_path / "models" / "findings").iterdir()
    schema = "column_name string, text_before string, text_after string, digit_count int, last_four string"
    equivalent_df = table(
        spark,
        schema,
        ("memo", "Paid WITH", None, 16, "1111"),
        ("MEMO", "paid with", "", 16, "1111"),
    )
    assert (
        len(
            set(
                rows(
                    FindingClassifier(str(model_path)).score(equivalent_df, "score"),
                    "score",
                )
            )
        )
        == 1
    )


def test_chargeback_model_meets_holdout_auc(spark, larger_dir):
    scored_pdf = (
        learning.score_chargebacks(spark, larger_dir)
        .where("chargeback in ('Y', 'N')")
        .toArrow()
        .to_pandas()
    )
    assert compute_roc_auc(scored_pdf.risk_score, scored_pdf.chargeback == "Y") >= 0.78


def test_processing_time_model_meets_holdout_error_bound(spark, larger_dir):
    runs_pdf = learning.predict_processing_time(spark, larger_dir).toArrow().to_pandas()
    relative_errors = (
        runs_pdf.predicted_seconds - runs_pdf.work_seconds
    ).abs() / runs_pdf.work_seconds
    assert len(runs_pdf) >= 100 and relative_errors.median() <= 0.35


@pytest.mark.parametrize(
    ("query", "score", "greatest", "statement"),
    [
        (
            learning.classify_findings,
            "card_score",
            1,
            "SELECT review_id, is_card FROM finding_reviews WHERE found_at >= '2025-01-01'",
        ),
        (
            learning.score_chargebacks,
            "risk_score",
            1,
            f"""WITH {EFFECTIVE_MAP_CTE}, {PROTECTED_AUTHS_CTES}
                SELECT auth_id, card_token AS token FROM last_auths WHERE auth_time >= '2025-01-01'""",
        ),
        (
            learning.predict_processing_time,
            "predicted_seconds",
            1e12,
            f"SELECT file_name, work_seconds {PROCESSED_RUNS_SQL} AND work_seconds > 0 AND started_at >= '2025-01-01'",
        ),
    ],
    ids=["findings", "chargebacks", "times"],
)
def test_scores_every_holdout_row_including_edge_cases(
    spark, awkward_dir, as_if_large, query, score, greatest, statement
):
    scored_df = query(spark, awkward_dir)
    assert all(0 < value <= greatest for (value,) in rows(scored_df, score))
    assert_matches_sql(
        scored_df.select(run_sql(statement, awkward_dir).column_names),
        statement,
        awkward_dir,
    )


def test_models_learn_synthetic_signal_in_edge_case_data(spark, awkward_dir, tmp_path):
    sql_by_table = {
        "token_map": "FROM token_map",
        "card_auths": "SELECT * REPLACE (merchant_code AS category, if(merchant_code = 'M1', 'Y', 'N') AS chargeback) "
        "FROM card_auths",
        "finding_reviews": "SELECT * REPLACE (if(text_before ILIKE 'paid%', 1, 0) AS is_card) FROM finding_reviews",
    }
    for name, statement in sql_by_table.items():
        pq.write_table(run_sql(statement, awkward_dir), tmp_path / f"{name}.parquet")

    findings = rows(
        learning.classify_findings(spark, str(tmp_path)), "card_score", "is_card"
    )
    auths = rows(
        learning.score_chargebacks(spark, str(tmp_path)), "risk_score", "chargeback"
    )
    for scored_rows in (findings, auths):
        labels = [label for _, label in scored_rows]
        assert labels == sorted(labels) and len(set(labels)) == 2


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    flip_labels_sql = "SELECT * REPLACE (if(found_at >= '2025-01-01', 1 - is_card, is_card) AS is_card) FROM finding_reviews"
    pq.write_table(
        run_sql(flip_labels_sql, awkward_dir), tmp_path / "finding_reviews.parquet"
    )
    baseline_df, flipped_df = (
        learning.classify_findings(spark, path) for path in (awkward_dir, str(tmp_path))
    )
    assert dict(rows(baseline_df.drop("is_card"))) == pytest.approx(
        dict(rows(flipped_df.drop("is_card")))
    )
