import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from cardveil.llm import exact_dedup
from cardveil.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_kept_rows,
    count_rows,
    documents,
    generate_prose,
    min_doc_id,
)
from tests.support import rows

CORPUS = [
    (doc_id, generate_prose(doc_id % 3 and doc_id % 70, 5))
    for doc_id in range(300, 0, -1)
] + EDGE_CASE_ROWS


def reference_exact_dedup(corpus: list[tuple]) -> Counter:
    doc_ids_by_text = defaultdict(list)
    for doc_id, text in corpus:
        doc_ids_by_text[re.sub(r"\s+", " ", text or "", flags=re.ASCII)].append(doc_id)
    return Counter(
        (
            doc_id,
            min_doc_id(ids),
            len(ids),
            position == ids.index(min_doc_id(ids)),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in doc_ids_by_text.items()
        for position, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 4), (7, 2), (17, 4)])
def test_matches_brute_force_across_partition_counts_and_fan_in(
    spark, as_if_large, partitions, fan_in
):
    docs = documents(spark, *CORPUS).repartition(partitions)
    assert count_rows(
        find_exact_duplicates(docs, fan_in, run_length=20)
    ) == reference_exact_dedup(CORPUS)


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = ["a b", "a \t\r\n\v\fb", "a\nb", " a b", "A b", "a\u00a0b", "ab"]
    result = find_exact_duplicates(documents(spark, *enumerate(texts)))
    assert rows(result, "doc_id", "keep_id") == list(enumerate([0, 0, 0, 3, 4, 5, 6]))


def test_verification_resolves_hash_collisions(spark, monkeypatch):
    signature = exact_dedup._signature
    monkeypatch.setattr(
        exact_dedup,
        "_signature",
        lambda text: signature(text).withField("digest", lit(b"always")),
    )
    result = find_exact_duplicates(
        documents(
            spark, (1, "ab"), (2, "cd"), (3, "ab"), (4, "cd"), (5, "e")
        ).repartition(5)
    )
    assert rows(result, "doc_id", "keep_id") == [(1, 1), (2, 2), (3, 1), (4, 2), (5, 5)]


def test_deduplication_keeps_one_full_row_per_text(spark, either_size):
    retained_rows = [(1, "a  b"), (2, "other"), (None, "alone"), (3, None)]
    docs = documents(
        spark,
        *retained_rows,
        (1, "a  b"),
        (2, "a b"),
        (None, "a b"),
        (None, "alone"),
        (4, "")
    )
    assert_kept_rows(drop_exact_duplicates(docs), docs, retained_rows)


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark)).isEmpty()
