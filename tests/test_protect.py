"""Tests for validation checks and protected output. All card numbers are public test numbers."""

import re

import pytest

from cardveil.errors import ConfigurationError, ValidationError
from cardveil.jobs.audit import audit_output
from cardveil.jobs.protect import protect_extract, protect_files, protect_table
from cardveil.operators.tokenize import TableTokenization
from cardveil.operators.tokenizer import Tokenizer
from cardveil.settings import BROADCAST_ROWS_CONF, get_parallelism
from cardveil.sources import parts, transfer
from cardveil.sources.extracts import Extract, write_protected
from cardveil.sources.landing_folder import FolderLanding
from cardveil.sources.policies import Policy, policies_from_json
from tests.support import (
    AMEX,
    MASTERCARD,
    VISA,
    read_files_recursively,
    write_landing_files,
    get_query_plan,
    read_parquet_records,
    rows,
    session_settings,
    table,
    expected_token,
)

POLICY = Policy(
    "pay", key_columns=("card",), text_columns=("memo",), skip_columns=("device",)
)
SCHEMA = (
    "id bigint, file_name string, card string, memo string, device string, shop string"
)
HYPHENATED_CARD = "4111-1111-1111-1111"


def test_writes_accepted_deliveries_and_reports_rejections(
    spark, tokenizer, reports, tmp_path, either_size
):
    deliveries_df = table(
        spark,
        SCHEMA,
        *[(1, "good.csv", VISA, f"or {AMEX}", MASTERCARD, "a")] * 2,
        (2, "long.csv", HYPHENATED_CARD, None, None, VISA),
        (3, "leaky.csv", "77", None, None, f"1234567890123456 {HYPHENATED_CARD}"),
        (4, "leaky.csv", None, None, None, None),
    )
    protect_extract(
        Extract(deliveries_df, POLICY, "id"), tokenizer, str(tmp_path / "out"), reports
    )

    assert [folder.name for folder in (tmp_path / "out").iterdir()] == ["good"]
    assert (tmp_path / "out" / "good" / "_SUCCESS").exists()
    expected_row = (
        1,
        "good.csv",
        expected_token(VISA),
        f"or {expected_token(AMEX)}",
        MASTERCARD,
        "a",
    )
    assert [
        tuple(record.values())
        for record in read_parquet_records(tmp_path / "out" / "good")
    ] == [expected_row] * 2
    assert rows(tokenizer.store.pairs(), "card_key") == [(f"0{AMEX}",), (VISA,)]
    assert rows(reports.refusals.read(), "file_name", "refusal", "columns") == [
        ("leaky.csv", "leak", ["shop"]),
        ("long.csv", "overlength", ["card"]),
    ]
    assert rows(reports.findings.read().drop("scanned_at")) == [
        ("pay", "leaky.csv", 3, "shop", 2, "************1111"),
        ("pay", "long.csv", 2, "shop", 1, "************1111"),
    ]


@pytest.mark.parametrize(("rows_per_core", "shuffles"), [(1200, 1), (2, 2)])
def test_reshuffles_after_token_join_only_to_avoid_small_files(
    spark, tokenizer, reports, tmp_path, monkeypatch, rows_per_core, shuffles
):
    row_count = 6 * rows_per_core * get_parallelism(spark)
    deliveries_df = spark.range(row_count).selectExpr(
        "id",
        "concat(id % 6, '.csv') file_name",
        "string(id % 500) card",
        f"'or {AMEX}' memo",
        "hex(id) shop",
    )
    plans, original_gathered = [], parts._gathered

    def capture_plan(*args):
        plans.append(
            get_query_plan(partitioned_df := original_gathered(*args), "formatted")
        )
        return partitioned_df

    monkeypatch.setattr(parts, "_gathered", capture_plan)
    with session_settings(spark, {BROADCAST_ROWS_CONF: "100"}):
        protected = protect_extract(
            Extract(deliveries_df, POLICY, "id"),
            tokenizer,
            str(tmp_path / "out"),
            reports,
        )

    assert [len(re.findall(r"\) Exchange\nInput .*shop", plan)) for plan in plans] == [
        shuffles
    ]
    assert rows(protected.rows) == [
        (
            n,
            f"{n % 6}.csv",
            expected_token(str(n % 500)),
            f"or {expected_token(AMEX)}",
            f"{n:X}",
        )
        for n in range(row_count)
    ]
    assert sorted(
        record["id"] for record in read_parquet_records(tmp_path / "out" / "0")
    ) == list(range(0, row_count, 6))


def test_delivery_with_dropped_row_is_not_written(
    spark, tokenizer, reports, tmp_path, monkeypatch
):
    original_apply = TableTokenization.apply
    monkeypatch.setattr(
        TableTokenization,
        "apply",
        lambda *args: original_apply(*args).filter("id != 2"),
    )
    deliveries_df = table(
        spark, SCHEMA, *[(n, "a.csv", VISA, None, None, None) for n in (1, 2)]
    )
    with pytest.raises(ValidationError):
        protect_extract(
            Extract(deliveries_df, POLICY), tokenizer, str(tmp_path / "out"), reports
        )
    assert read_files_recursively(tmp_path / "out") == {}


def test_preserves_header_and_row_order_per_file(spark, tokenizer, reports, tmp_path):
    policies = policies_from_json(
        spark, {"pay": {"key_columns": ["card"]}, "codes": {"field_sep": "\t"}}
    )
    files = {
        "pay_20250101.csv": "n,card\n"
        + "".join(f"{n:04},{n % 2 * VISA}\n" for n in range(700)),
        "pay_20250102.csv": "card,extra\n",
        "pay_20250103.csv": "Card\n1\n",
        "codes.csv": 'code\tlabel\r\n01\t"a\t""b"""\tlost\r\n\r\n02',
    }
    output_dir = tmp_path / "out"
    protect_files(
        FolderLanding(spark, write_landing_files(tmp_path / "in", files)),
        policies,
        tokenizer,
        str(output_dir),
        reports,
    )

    assert sorted(folder.name for folder in output_dir.iterdir()) == [
        "codes",
        "pay_20250101",
        "pay_20250102",
    ]
    assert read_parquet_records(output_dir / "codes") == [
        {"code": "01", "label": 'a\t"b"'},
        {"code": "02", "label": None},
    ]
    expected = [
        {"n": f"{n:04}", "card": expected_token(VISA) if n % 2 else None}
        for n in range(700)
    ]
    assert read_parquet_records(output_dir / "pay_20250101") == expected
    assert spark.read.parquet(str(output_dir / "pay_20250102")).dtypes == [
        ("card", "string"),
        ("extra", "string"),
    ]
    assert rows(reports.refusals.read(), "refusal", "columns") == [
        ("missing_column", ["card"])
    ]


def test_headerless_file_does_not_leak_card_numbers_into_reports(
    spark, tokenizer, reports, tmp_path
):
    landing = FolderLanding(
        spark,
        write_landing_files(
            tmp_path / "in", {"other.csv": f"1,{VISA}\n2,{MASTERCARD}\n"}
        ),
    )
    protect_files(landing, policies_from_json(spark, {}), tokenizer, None, reports)
    assert rows(reports.findings.read(), "row_id", "column_name", "masked") == [
        (0, "*" * 16, "************1111"),
        (1, "*" * 16, "************4444"),
    ]
    assert rows(reports.refusals.read(), "refusal", "columns") == [("leak", ["*" * 16])]


@pytest.mark.parametrize(
    ("schema", "row", "message"),
    [
        (
            "card string, memo string",
            (HYPHENATED_CARD, ""),
            r"overlength in \['card'\]",
        ),
        (
            "card string, memo string, b string, a string",
            ("1", "", VISA, VISA),
            r"leak in \['a', 'b'\]",
        ),
        (
            "card string, memo string, number bigint",
            ("1", "", int(VISA)),
            r"leak in \['number'\]",
        ),
        (
            "card string, memo string, tags array<string>",
            ("1", "", ["x", VISA]),
            r"leak in \['tags'\]",
        ),
        ("card string", (VISA,), r"missing_column in \['memo'\]"),
    ],
)
def test_validation_error_lists_columns_without_card_numbers(
    spark, tokenizer, tmp_path, schema, row, message
):
    with pytest.raises(ValidationError, match=message) as exc_info:
        protect_table(
            table(spark, schema, row), POLICY, tokenizer, str(tmp_path / "out")
        )
    assert "4111" not in str(exc_info.value) and not (tmp_path / "out").exists()


def test_token_map_must_be_persisted_outside_output_folder(spark, tokenizer, tmp_path):
    df = table(spark, "card string, memo string", (VISA, None))
    with pytest.raises(ConfigurationError):
        protect_table(df, POLICY, tokenizer, str(tmp_path))
    with pytest.raises(ConfigurationError):
        protect_table(
            df,
            POLICY,
            Tokenizer(tokenizer.store.pairs(), tokenizer.service),
            str(tmp_path / "out"),
        )


def test_overwrite_with_fewer_rows_leaves_no_stale_data(spark, tmp_path):
    for row_count in (9, 2, 0):
        write_protected(
            spark.range(row_count, numPartitions=max(row_count // 2, 1)),
            str(tmp_path),
            expected_rows=row_count,
        )
        assert rows(spark.read.parquet(str(tmp_path))) == rows(spark.range(row_count))


def test_row_count_mismatch_preserves_previous_output(spark, tmp_path):
    write_protected(spark.range(3), str(tmp_path))
    files_before = read_files_recursively(tmp_path)
    with pytest.raises(ValidationError):
        write_protected(spark.range(4), str(tmp_path), expected_rows=5)
    assert read_files_recursively(tmp_path) == files_before


def test_output_folder_with_unmanaged_files_is_rejected_and_unchanged(spark, tmp_path):
    write_landing_files(tmp_path, {"theirs.parquet": "theirs"})
    with pytest.raises(ValidationError):
        write_protected(spark.range(3), str(tmp_path))
    assert read_files_recursively(tmp_path) == {"theirs.parquet": b"theirs"}


@pytest.mark.parametrize("step", ["open_folder", "move_part", "close_folder"])
def test_interrupted_overwrite_leaves_no_success_marker_on_partial_output(
    spark, tmp_path, monkeypatch, step
):
    write_protected(spark.range(8, numPartitions=4), str(tmp_path))
    new_df = spark.range(100, 103, numPartitions=2)
    module = parts if step == "open_folder" else transfer
    original_step = getattr(module, step)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(module, step, lambda *args: original_step(*args) / 0)
        write_protected(new_df, str(tmp_path))
    assert not (tmp_path / "_SUCCESS").exists() or rows(
        spark.read.parquet(str(tmp_path))
    ) == rows(new_df)

    write_protected(new_df, str(tmp_path))
    assert (tmp_path / "_SUCCESS").exists() and rows(
        spark.read.parquet(str(tmp_path))
    ) == rows(new_df)


def test_card_number_in_header_is_masked_and_reported(
    spark, tokenizer, reports, tmp_path
):
    landing = FolderLanding(
        spark,
        write_landing_files(
            tmp_path / "in", {"other.csv": f"20250101120000,{VISA}\n2,x\n"}
        ),
    )
    protect_files(
        landing,
        policies_from_json(spark, {}),
        tokenizer,
        str(tmp_path / "out"),
        reports,
    )
    assert read_parquet_records(tmp_path / "out" / "other") == [
        {"20250101120000": "2", "*" * 16: "x"}
    ]
    assert rows(reports.findings.read(), "row_id", "column_name", "masked") == [
        (0, "*" * 16, "************1111")
    ]


def test_audit_passes_protected_output_and_flags_raw_data(
    spark, tokenizer, reports, tmp_path
):
    deliveries_df = table(
        spark, SCHEMA, *[(1, "good.csv", VISA, "nothing", MASTERCARD, "a")] * 2
    )
    protect_extract(
        Extract(deliveries_df, POLICY, "id"), tokenizer, str(tmp_path / "out"), reports
    )
    # This token passes the Luhn check. It is allowed in a text column, but flagged in a column that is not tokenized.
    token_map_df = tokenizer.store.pairs().union(
        table(spark, "card_key string, token string", *[("k", MASTERCARD)] * 2)
    )
    raw_df = table(
        spark, SCHEMA, (7, "raw.csv", VISA, f"{MASTERCARD} or {AMEX}", VISA, MASTERCARD)
    )
    raw_df.write.parquet(str(tmp_path / "out" / "raw"))
    files_before = read_files_recursively(tmp_path / "out") | read_files_recursively(
        tmp_path / "state" / "token_map"
    )

    policy = {
        "key_columns": ["card"],
        "text_columns": ["memo"],
        "skip_columns": ["device", "card"],
    }
    audit_df = audit_output(
        {"pay": str(tmp_path / "out")},
        policies_from_json(spark, {"pay": policy}),
        token_map_df,
        reports,
    )
    assert rows(audit_df) == [
        ("pay", "good.csv", 2, 2, 0, [], True),
        ("pay", "raw.csv", 1, 4, 3, ["card", "memo", "shop"], False),
    ]
    assert rows(
        reports.findings.read(), "row_id", "column_name", "ordinal", "masked"
    ) == [
        (7, "card", 1, "************1111"),
        (7, "memo", 2, "************0005"),
        (7, "shop", 1, "************4444"),
    ]
    assert (
        read_files_recursively(tmp_path / "out")
        | read_files_recursively(tmp_path / "state" / "token_map")
        == files_before
    )
