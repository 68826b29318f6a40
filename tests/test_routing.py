"""Tests for policy loading, routing by file name and strict value parsing."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cardveil.errors import ConfigurationError
from cardveil.functions import names, values
from cardveil.operators import routing
from cardveil.sources.policies import (
    Policy,
    get_table_policies,
    policies_from_json,
    read_policies,
)
from tests.support import rows, table


def apply_to_texts(spark, column_fn, *texts):
    result_df = table(spark, "id int, text string", *enumerate(texts)).select(
        "id", column_fn(col("text"))
    )
    return [value for _, value in rows(result_df)]


def test_file_name_determines_table_route_and_destination(spark):
    policies = policies_from_json(
        spark, {"pay": {"container": "c"}, "ledger_v2": {"container": "d"}, "lost": {}}
    )
    expected = [
        ("Pay_20240930.csv", "Pay", "no_container", None),
        (
            "ledger_v2_20250101.csv",
            "ledger_v2",
            "protect",
            "d/ledger_v2/2025/01/ledger_v2_20250101/",
        ),
        ("lost_20250101.csv", "lost", "no_container", None),
        ("pay.csv", "pay", "undated", None),
        ("pay_20241399.csv", "pay", "protect", "c/pay/2024/13/pay_20241399/"),
        ("pay_3_20240930.csv", "pay", "protect", "c/pay/2024/09/pay_3_20240930/"),
        ("token_map.csv", "token_map", "merge", None),
    ]
    non_data_files = [("pay_20240930.CSV",), ("pay_20240930.csv.tmp",), ("notes.txt",)]
    files_df = table(
        spark, "file_name string", *[row[:1] for row in expected], *non_data_files
    )
    assert (
        rows(
            routing.route_files(files_df, policies),
            "file_name",
            "table_name",
            "route",
            "data_path",
        )
        == expected
    )


def test_file_kind_requires_exact_suffix_match(spark):
    kinds = apply_to_texts(
        spark,
        names.file_kind,
        "a.csv",
        "a.csv.filepart",
        "a.tmp",
        "a.CSV",
        "a.csv.gz",
        "a.tmp\n",
    )
    assert kinds == ["data", "partial", "partial", "ignored", "ignored", "ignored"]


def test_output_folders_are_unique_and_not_hidden_or_nested(spark):
    edge_case_names = [
        "a",
        "a~.csv",
        ".csv",
        "",
        "...csv",
        "_a.csv",
        "../a/b.csv",
        "支" * 50 + "1.csv",
        "支" * 50 + "2.csv",
    ]
    folders = apply_to_texts(spark, names.output_folder, "a.csv", *edge_case_names)
    assert max(len(folder.encode()) for folder in folders) <= 255
    assert folders[0] == "a" and len(set(folders)) == len(folders)
    assert not any(
        folder.startswith((".", "_")) or "/" in folder or not folder
        for folder in folders
    )


def test_timestamps_and_amounts_are_parsed_strictly(spark):
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-02-30 00:00:00",
        "2024-3-10 02:30:00",
        "2024-03-10 02:30:60",
        "2024-03-10",
    ]
    assert apply_to_texts(spark, values.parse_time, *timestamps) == [
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
        None,
        None,
    ]
    assert (
        apply_to_texts(
            spark, values.parse_amount, "-007", "+7", "7\n", "7.0", "9" * 13, ""
        )
        == [-7] + [None] * 5
    )


def test_policy_file_accepts_field_aliases(spark, tmp_path):
    policy_config = {
        "new": {
            "key_columns": ["card", "card"],
            "text_columns": ["memo", "card"],
            "skip_columns": None,
        },
        "old": {
            "container": "c",
            "cc_columns": ["card"],
            "free_text_columns": [],
            "delimiter": "\t",
        },
    }
    (tmp_path / "policies.json").write_text(json.dumps(policy_config))
    assert get_table_policies(
        read_policies(spark, str(tmp_path / "policies.json")), "new", "old", "unknown"
    ) == {
        "new": Policy("new", None, ("card",), ("memo",)),
        "old": Policy("old", "c", ("card",), field_sep="\t"),
        "unknown": Policy("unknown"),
    }


# Synthetic, deliberately malformed policies.
@pytest.mark.parametrize(
    "content",
    [
        None,
        "",
        "{",
        "[]",
        '{"t": []}',
        '{"t": {"key_colums": ["a"]}}',
        '{"t": {"key_columns": "a"}}',
    ],
)
def test_missing_or_invalid_policy_file_raises_configuration_error(
    spark, tmp_path, content
):
    if content is not None:
        (tmp_path / "policies.json").write_text(content)
    with pytest.raises(ConfigurationError):
        read_policies(spark, str(tmp_path / "policies.json"))
