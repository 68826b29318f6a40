from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.support import (
    LONG_TEXT,
    count_rows,
    documents,
    generate_low_quality_text,
    generate_prose,
)
from tests.support import table

BENCHMARK_ITEM = generate_prose(7777, 30)
LABELLED_DOCS = [
    (n, generate_prose(n) if n % 5 else generate_low_quality_text(n))
    for n in range(100)
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = table(
        spark,
        "doc_id bigint, quality int",
        *((n, int(n % 5 > 0)) for n, _ in LABELLED_DOCS),
        (None, None),
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    table(
        spark, "item_id bigint, text string", (1, BENCHMARK_ITEM), (None, None)
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_drops_only_low_quality_duplicate_and_contaminated_documents(spark, folder):
    clean_rows = [
        (200, LONG_TEXT),
        (None, generate_prose(201)),
        (202, generate_prose(202)),
        (202, generate_prose(203)),
        (204, None),
    ]
    duplicates = [
        (202, generate_prose(202)),
        (300, generate_prose(1).replace(" ", "\n")),
        (301, ""),
        (None, generate_prose(2)),
    ]
    other_rejects = [
        (302, generate_low_quality_text(302)),
        (303, f"{LONG_TEXT} more"),
        (304, f"{generate_prose(304)} {BENCHMARK_ITEM}"),
    ]
    documents(
        spark, *LABELLED_DOCS, *clean_rows, *duplicates, *other_rejects
    ).write.parquet(f"{folder}/documents.parquet")

    retained_rows = clean_rows + [row for row in LABELLED_DOCS if row[0] % 5]
    expected = Counter(
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in retained_rows
    )
    assert (
        count_rows(corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256")
        == expected
    )


def test_stages_accept_empty_input_and_filters_preserve_schema(spark, folder):
    docs = documents(spark)
    results = [stage_fn(spark, docs, folder) for _, stage_fn in corpus_pipeline.STAGES]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
