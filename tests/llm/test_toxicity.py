"""Tests for toxicity scoring. The abusive texts and nonsense insults are synthetic test data."""

import pyarrow as pa
import pytest

from cardveil.llm.toxicity import ToxicityModel
from cardveil.llm.toxicity_features import FEATURES, Featurizer
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_low_quality_text,
    generate_prose,
)
from tests.support import rows, table

LABEL_SCHEMA = "doc_id bigint, label int"
TOXIC_PHRASES = ["you idiot", "Grobnak!", "skarnish", "m0r0n,"]


def make_text(doc_id: int) -> str:
    """Generate text that is toxic for every fifth ID. All-caps words and symbols occur in both classes."""
    clean_text = (
        generate_prose(doc_id) if doc_id % 7 else generate_low_quality_text(doc_id)
    )
    return (
        clean_text
        if doc_id % 5
        else f"{clean_text} {TOXIC_PHRASES[doc_id % 4]} {generate_prose(-doc_id, 10)}"
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = documents(spark, *((n, make_text(n)) for n in range(800)), *EDGE_CASE_ROWS)
    labels = table(
        spark,
        LABEL_SCHEMA,
        *((n, int(n % 5 == 0)) for n in range(800)),
        (None, 1),
        (9001, 0),
        (9002, None),
    )
    return ToxicityModel.fit(docs, labels, trees=4)


def test_classifies_unseen_texts_with_calibrated_scores(spark, model):
    scores = rows(
        model.score(documents(spark, *((n, make_text(n)) for n in range(1000, 1300)))),
        "doc_id",
        "score",
    )
    assert sum((score >= 0.5) != (n % 5 == 0) for n, score in scores) <= 3
    assert sum(score for _, score in scores) / len(scores) == pytest.approx(
        0.2, abs=0.03
    )
    assert list(model.calibration.predictions) == sorted(model.calibration.predictions)


def test_edge_case_rows_are_non_toxic_and_insult_at_end_of_long_text_is_detected(
    spark, model
):
    docs = documents(spark, *EDGE_CASE_ROWS, (1, f"{LONG_TEXT} you idiot"))
    scored = model.score(docs)
    assert sorted(scored.columns) == sorted(docs.columns)
    actual = rows(
        scored.selectExpr("doc_id <=> 1", "score >= 0.5", "score between 0 and 1")
    )
    assert actual == [(False, False, True)] * len(EDGE_CASE_ROWS) + [(True, True, True)]
    assert model.score(documents(spark)).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_empty_or_single_class_labels_yield_constant_score(spark, labels, score):
    docs = documents(spark, (1, "a"))
    assert rows(
        ToxicityModel.fit(docs, table(spark, LABEL_SCHEMA, *labels)).score(docs),
        "score",
    ) == [(score,)]


def test_features_detect_obfuscation_and_respect_document_boundaries():
    texts = ["YOU are a st00p1d i.d.i.o.t!", "loooser", "you", ""]
    features = [
        {name: value for name, value in zip(FEATURES, row) if value}
        for row in Featurizer({})(pa.array(texts))
    ]
    assert features == [
        {
            "insult_density": 0.2,
            "second_person_density": 0.2,
            "shouted_word_rate": 0.2,
            "obfuscation_rate": 0.4,
            "exclamation_rate": 0.2,
            "punctuation_rate": 0.2,
            "second_person_proximity": 0.25,
        },
        {"insult_density": 1, "obfuscation_rate": 1},
        {"second_person_density": 1},
        {},
    ]


def test_insult_density_is_maximum_over_sliding_windows():
    passage = f"idiot {generate_prose(1, 98)} idiot"
    texts = [
        passage,
        f"idiot {LONG_TEXT} {passage} {LONG_TEXT}",
        f"idiot {generate_prose(1, 99)} idiot",
        "idiot",
    ]
    assert Featurizer({})(pa.array(texts))[
        :, FEATURES.index("insult_density")
    ].tolist() == [0.02, 0.02, 0.01, 1]
