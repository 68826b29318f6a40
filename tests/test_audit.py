"""Tests for the output audit's table scans and edge-case handling. All card numbers are public test numbers."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardveil.jobs import audit
from cardveil.operators.lookup import lookup_join
from cardveil.settings import SLICE_ROWS_CONF
from cardveil.sources import scratch
from cardveil.sources.policies import policies_from_json
from tests.support import (
    AMEX,
    MASTERCARD,
    VISA,
    get_query_plan,
    rows,
    session_settings,
    table,
)

SCHEMA = (
    "id bigint, file_name string, card string, account bigint, memo string, shop string"
)
POLICIES = {"pay": {"key_columns": ["card", "account"], "text_columns": ["memo"]}}


@pytest.fixture
def audited(spark, reports, tmp_path):
    def run_audit(**tables) -> list[tuple]:
        table_paths = {name: str(tmp_path / "written" / name) for name in tables}
        for name, df in tables.items():
            df.write.parquet(table_paths[name])
        pairs_df = table(
            spark,
            "card_key string, token string",
            *[("k", MASTERCARD), (None, "7")] * 2,
        )
        return rows(
            audit.audit_output(
                table_paths, policies_from_json(spark, POLICIES), pairs_df, reports
            )
        )

    return run_audit


def test_text_is_scanned_once_and_hot_key_detection_adds_no_scan(
    spark, audited, as_if_large, monkeypatch
):
    plans, original_write = [], scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, path, **kwargs: plans.append(get_query_plan(df, "formatted"))
        or original_write(df, path, **kwargs),
    )
    audited(pay=table(spark, SCHEMA, (1, "a.csv", VISA, 7, AMEX, "a")))
    scans = re.findall(
        r"Location: .*/written/pay.*\n(?:PushedFilters.*\n)?ReadSchema: (.*)",
        "".join(plans),
    )
    column_reads = Counter(
        name for scan in scans for name in re.findall(r"(\w+):", scan)
    )
    assert (len(scans), column_reads["memo"], column_reads["shop"]) == (3, 1, 1)


def test_detects_hot_keys_in_key_text_and_other_columns(
    spark, audited, as_if_large, monkeypatch
):
    hot_keys = []

    def spy_lookup_join(*args, key_uses):
        hot_keys.extend(
            rows(
                key_uses.groupBy("value")
                .agg(F.sum("uses").alias("uses"))
                .filter("uses > 1000"),
                "value",
            )
        )
        return lookup_join(*args, key_uses=key_uses)

    monkeypatch.setattr(audit, "lookup_join", spy_lookup_join)
    skewed_rows = [
        (n, "a.csv", VISA, 7, f"see {MASTERCARD}", AMEX) for n in range(2000)
    ]
    unique_key_rows = [(n, "a.csv", str(n), n, None, None) for n in range(2000, 10_000)]
    with session_settings(spark, {SLICE_ROWS_CONF: "1000"}):
        results = audited(pay=table(spark, SCHEMA, *skewed_rows, *unique_key_rows))
    assert results == [
        ("pay", "a.csv", 10_000, 24_000, 20_000, ["account", "card", "shop"], False)
    ]
    assert hot_keys == [(AMEX,), (VISA,), (MASTERCARD,), ("7",)]


def test_counts_null_duplicate_and_empty_rows(spark, audited, reports, either_size):
    pay_df = table(
        spark,
        SCHEMA,
        *[(1, "twice.csv", VISA, 7, f"{MASTERCARD} or {AMEX}", None)] * 2,
        (None, "nulls.csv", None, None, None, None),
        (2, None, "", None, "", ""),
    )
    no_keys_df = table(spark, "note string", (MASTERCARD,), (None,))
    assert audited(pay=pay_df, other=no_keys_df, empty=table(spark, SCHEMA)) == [
        ("other", "other", 2, 1, 1, ["note"], False),
        ("pay", "nulls.csv", 1, 0, 0, [], True),
        ("pay", "pay", 1, 1, 1, ["card"], False),
        ("pay", "twice.csv", 2, 8, 4, ["card", "memo"], False),
    ]
    findings_df = reports.findings.read().filter("table_name = 'pay'")
    assert rows(findings_df, "row_id", "column_name", "ordinal") == [
        (1, "card", 1),
        (1, "memo", 2),
        (2, "card", 1),
    ]
