"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from cardveil.operators.near_misses import mistyped_cards
from cardveil.operators.tokenizer import read_token_map
from cardveil.plans import analytics, audits, landing, operations, text
from cardveil.settings import SLICE_ROWS_CONF, get_parallelism
from cardveil.sources import scratch
from tests.support import (
    get_query_plan,
    rows,
    session_settings,
    table,
    append_check_digit,
)


@pytest.mark.parametrize(
    "query",
    [
        text.tokenize_text,
        text.tokenize_key_columns,
        text.mistyped_cards,
        text.scan_blind_spots,
        landing.leak_gate,
        landing.duplicate_deliveries,
        audits.discover_card_columns,
        analytics.spend_by_product,
        analytics.auths_before_mentions,
        operations.delivery_latency,
    ],
)
def test_plan_has_no_python_udfs_or_non_equi_joins(
    spark, awkward_dir, as_if_large, query
):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_query_plan(query(spark, awkward_dir)),
    )


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df, "formatted"))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_spend_per_token_prunes_unused_columns(spark, sample_dir):
    required_columns = {"card_no", "amount", "merchant_code", "card_key", "token"}
    assert (
        get_scanned_columns(analytics.spend_per_token(spark, sample_dir))
        == required_columns
    )


@pytest.mark.parametrize(
    "query",
    [landing.route_files, landing.duplicate_deliveries, operations.intake_alerts],
)
def test_metadata_queries_do_not_scan_file_content(spark, sample_dir, query):
    assert "file_text" not in get_scanned_columns(query(spark, sample_dir))


def test_marker_path_prefix_filter_is_pushed_down(spark, sample_dir):
    assert "StringStartsWith(object_path,trigger/)" in get_query_plan(
        landing.audit_markers(spark, sample_dir), "formatted"
    )


def test_files_are_not_shuffled_by_table_with_auto_broadcast_disabled(
    spark, sample_dir
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_query_plan(landing.read_extracts(spark, sample_dir)).count(
                "Exchange hashpartitioning"
            )
            == 1
        )


def test_broadcast_token_lookup_avoids_shuffle(spark, sample_dir):
    assert "Exchange hashpartitioning" not in get_query_plan(
        text.tokenize_key_columns(spark, sample_dir)
    )


def test_tokenizing_two_card_columns_shuffles_large_table_once(
    spark, awkward_dir, as_if_large
):
    plan = get_query_plan(text.tokenize_key_columns(spark, awkward_dir), "formatted")
    assert len(re.findall(r"\) Exchange\nInput .*auth_id", plan)) == 1


def test_text_table_is_scanned_once_after_card_detection(
    spark, awkward_dir, as_if_large
):
    plan = get_query_plan(text.tokenize_text(spark, awkward_dir), "formatted")
    assert plan.count("documents.parquet") == 1


@pytest.mark.parametrize(
    "query", [analytics.spend_per_token, analytics.spend_by_product]
)
def test_authorizations_are_aggregated_before_staging(
    spark, awkward_dir, as_if_large, monkeypatch, query
):
    staged_dfs = []
    original_write = scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, path, **kwargs: staged_dfs.append(df)
        or original_write(df, path, **kwargs),
    )
    query(spark, awkward_dir)
    auth_dfs = [
        df for df in staged_dfs if any("card_auths" in path for path in df.inputFiles())
    ]
    assert auth_dfs and all(
        "Aggregate" in get_query_plan(df).partition("Join")[0] for df in auth_dfs
    )


@pytest.mark.parametrize("slices_per_core", [2, 4])
def test_mistyped_card_join_uses_sort_merge_and_scales_partitions(
    spark, slices_per_core
):
    # Synthetic card numbers, each with a typo in the first digit.
    num_partitions = slices_per_core * get_parallelism(spark)
    keys = [append_check_digit(f"999{n:06}{n:06}") for n in range(5 * num_partitions)]
    token_map_df = table(
        spark,
        "card_key string, token string",
        *[(key, f"t{n}") for n, key in enumerate(keys)],
    )
    notes_df = table(
        spark,
        "id bigint, note string",
        *[(n, f"card 8{key[1:]}") for n, key in enumerate(keys)],
    )
    with session_settings(spark, {SLICE_ROWS_CONF: "10"}):
        result_df = mistyped_cards(
            notes_df, "id", ["note"], read_token_map(token_map_df)
        )
        assert rows(result_df) == [
            (n, "note", 1, 1, f"t{n}", 1) for n in range(len(keys))
        ]
    plan = get_query_plan(result_df)
    assert set(re.findall(r"(\w+Join) \[repaired", plan)) == {"SortMergeJoin"}
    assert set(re.findall(r"hashpartitioning\(repaired#\d+, (\d+)\)", plan)) == {
        str(num_partitions)
    }
