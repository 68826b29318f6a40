import numpy as np
import pytest

from cardveil.llm.examples import sample_labelled_examples
from cardveil.llm.quality import QualityModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_kept_rows,
    documents,
    generate_low_quality_text,
    generate_prose,
)
from tests.support import rows, table

LABEL_SCHEMA = "doc_id bigint, label int"
TRAINING_DOCS = [
    (n, generate_prose(n, 5 + n) if n % 5 else generate_low_quality_text(n))
    for n in range(200)
]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    labels = table(
        spark,
        LABEL_SCHEMA,
        *((n, int(n % 5 > 0)) for n in range(200)),
        (None, 0),
        (9001, None),
        (77777, 0)
    )
    return QualityModel.fit(documents(spark, *TRAINING_DOCS, *EDGE_CASE_ROWS), labels)


def test_filter_drops_unseen_low_quality_text_and_keeps_prose_unchanged(spark, model):
    good_rows = (
        [(n, generate_prose(n, n % 400)) for n in range(1210, 1600, 7)]
        + [(None, generate_prose(1))] * 2
        + EDGE_CASE_ROWS[-1:]
    )
    docs = documents(
        spark,
        *good_rows,
        *((n, generate_low_quality_text(n)) for n in range(1210, 1260))
    )
    assert_kept_rows(model.keep_good(docs, 0.7), docs, good_rows)


def test_scores_match_weighted_knn_vote(spark, model):
    vectors = model.electorate.vectors.astype(float)
    labels = model.electorate.labels
    expected = []
    for similarities in vectors @ vectors.T:
        weights = np.where(
            similarities >= sorted(similarities)[-60], np.maximum(similarities, 0), 0
        )
        expected.append(weights @ labels / weights.sum())
    actual = rows(
        model.score(documents(spark, *TRAINING_DOCS), neighbours=60, sharpness=1),
        "score",
    )
    assert [score for (score,) in actual] == pytest.approx(sorted(expected))


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    docs = documents(spark, *EDGE_CASE_ROWS, *TRAINING_DOCS[:20])
    scores = rows(model.score(docs.coalesce(1)), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) + 20 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores == rows(model.score(docs.repartition(5)), "doc_id", "score")
    assert model.score(documents(spark)).collect() == []


def test_model_fit_without_labels_rejects_nothing(spark):
    docs = documents(spark, (1, generate_low_quality_text(1)))
    assert rows(
        QualityModel.fit(docs, table(spark, LABEL_SCHEMA)).score(docs), "score"
    ) == [(1.0,)]


def test_sample_respects_size_limit_and_averages_conflicting_labels(spark, either_size):
    docs = documents(
        spark,
        (1, "a"),
        (1, "a"),
        (1, "z"),
        (2, "b"),
        (3, "b"),
        (4, None),
        (None, "c"),
        (5, "d"),
    )
    labels = table(
        spark,
        LABEL_SCHEMA,
        (1, 0),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 1),
        (None, 1),
        (5, None),
        (6, 1),
    )
    assert rows(sample_labelled_examples(docs, labels, 10).df) == [
        ("", 1.0),
        ("a", 0.5),
        ("b", 0.5),
    ]
    assert sample_labelled_examples(docs, labels, 1).rows == 1
