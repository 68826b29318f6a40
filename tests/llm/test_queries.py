"""Tests for the built-in queries against the sample tables."""

import html
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cardveil.llm import queries, queries_sql
from cardveil.sources import scratch, storage
from tests.llm.support import documents
from tests.support import assert_matches_sql, get_query_plan, rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.copy_groups, queries_sql.DUPLICATE_GROUPS),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
    ],
    ids=["copies", "lines"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


@pytest.mark.parametrize(
    "query",
    [queries.copy_groups, queries.deduplicated_lines, queries.personal_data_spans],
)
def test_native_query_plans_have_no_python_udfs_or_keyless_joins(
    spark, sample_dir, monkeypatch, query
):
    plans, original_write = [], scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, path, **kwargs: plans.append(get_query_plan(df))
        or original_write(df, path, **kwargs),
    )
    plans.append(get_query_plan(query(spark, sample_dir)))
    assert len(plans) > 2 and not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.98),
        (queries.toxicity_scores, "toxic", 5, 0, 0.92),
    ],
    ids=["quality", "toxicity"],
)
def test_accuracy_on_held_out_labels(
    spark, sample_dir, query, label, folds, fold, least_accuracy
):
    scored = rows(query(spark, sample_dir))
    assert all(
        held_out == (crc32(b"%d" % doc_id) % folds == fold)
        for doc_id, held_out, _, _ in scored
    )
    labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert sum(correct) >= least_accuracy * len(correct) > 0


def test_spans_are_reported_as_text_and_sha256_digest(spark, tmp_path):
    # The email and IP addresses are synthetic test data.
    documents(spark, (1, "é 10.0.0.1 a@b.example"), (2, None)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = "ip:2:10,email:11:22"
    assert rows(
        queries.personal_data_spans(spark, str(tmp_path)).drop("sanitised_sha256")
    ) == [
        (1, 1, 1, 0, 0, sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_token_file_index_matches_reference_tokenizer_after_stage_recomputation(
    spark, sample_dir, losses
):
    tokenizer = Tokenizer.from_str(
        storage.read_small_text(spark, queries.resolve_tokenizer_file(queries.WORD_BPE))
    )
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), crc32(ids)))
        start += len(ids)
    assert rows(queries.token_file_index(spark, sample_dir)) == expected


def test_duplicate_groups_match_reference_sql_after_stage_recomputation(
    spark, sample_dir, as_if_large, losses
):
    assert_matches_sql(
        queries.copy_groups(spark, sample_dir), queries_sql.DUPLICATE_GROUPS, sample_dir
    )


def test_contamination_flags_only_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def normalise_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise_text(text)
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    texts = {
        row["doc_id"]: normalise_text(row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_extracts_article_text_from_each_sample_page(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        markup = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", markup.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = sorted(
        (page["page_id"], extract_article(page["html"])) for page in pages
    )
    assert rows(queries.page_texts(spark, sample_dir), "page_id", "text") == expected
