"""Tests for failure recovery in stored tables and insert-only semantics in the token map."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardveil.errors import ConcurrentWriteError, ConfigurationError, TokenMapError
from cardveil.jobs import map_upkeep
from cardveil.jobs.upserts import AuthTable, CardTable
from cardveil.plans import analytics_sql
from cardveil.plans.warehouse import Warehouse
from cardveil.sources import scratch, token_store
from cardveil.sources.token_store import PAIR_SCHEMA, TokenStore
from cardveil.sources.versioned import KeyedTable, MergedTable
from tests.support import assert_matches_sql, write_landing_files, rows, table

IMPORT_SCHEMA = "delivery_id bigint, card_key string, token string"


def pairs(spark, **tokens: str | None):
    return table(spark, PAIR_SCHEMA, *tokens.items())


def test_missing_token_map_raises_without_create_flag(spark, tmp_path):
    with pytest.raises(TokenMapError):
        TokenStore(spark, str(tmp_path / "mistyped")).pairs()


def test_merge_is_insert_only_and_idempotent(spark, store, reports):
    map_upkeep.merge_token_map(
        store, table(spark, IMPORT_SCHEMA, (1, "k1", "m")), reports, files=2
    )
    imports = table(
        spark,
        IMPORT_SCHEMA,
        (2, "k1", "a"),
        (2, "k2", "d"),
        (2, "k2", "c"),
        (2, None, "e"),
        (3, "k2", "b"),
    )
    merged = map_upkeep.merge_token_map(store, imports, reports, files=2)
    assert rows(merged.pairs) == [("k1", "m", None), ("k2", "c", 2)]
    map_upkeep.merge_token_map(store, imports, reports, files=2)
    assert rows(store.pairs()) == [("k1", "m"), ("k2", "c")]


def test_merge_rejects_and_reports_delivery_with_null_token(spark, store, reports):
    store.append(pairs(spark, k1="a"))
    files_before = store.pairs().inputFiles()
    merged = map_upkeep.merge_token_map(
        store, table(spark, IMPORT_SCHEMA, (5, "k2", None), (5, "k3", "c")), reports
    )
    assert merged.refused == 1 and store.pairs().inputFiles() == files_before
    assert rows(reports.refusals.read(), "file_name", "refusal") == [
        ("delivery_id=5", "null_token")
    ]


def test_compaction_includes_adopted_map_and_writes_24_files(spark, tmp_path):
    adopted_df = spark.range(2000).selectExpr(
        "string(id % 1000) as card_key", "lpad(string(id), 4, '0') as token"
    )
    store = TokenStore(spark, str(tmp_path), adopted_df)
    store.append(pairs(spark, new="n"))
    map_upkeep.compact_token_map(store)
    compacted_df = TokenStore(spark, str(tmp_path)).pairs()
    assert len(compacted_df.inputFiles()) == 24
    assert dict(rows(compacted_df)) == {
        str(key): f"{key:04}" for key in range(1000)
    } | {"new": "n"}


def test_compaction_raises_on_null_token(spark, store):
    store.append(pairs(spark, k1=None))
    with pytest.raises(TokenMapError):
        map_upkeep.compact_token_map(store)


@pytest.mark.parametrize("write", [TokenStore.append, TokenStore.rewrite])
def test_failed_write_leaves_token_map_unchanged(spark, store, write):
    store.append(pairs(spark, k1="a"))
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "string(id) card_key", "if(id < 8, 't', raise_error('stop'))"
    )
    with pytest.raises(Exception, match="stop"):
        write(store, failing_df.toDF("card_key", "token"))
    write(store, store.pairs().union(pairs(spark, k2="b")))
    assert set(rows(store.pairs())) == {("k1", "a"), ("k2", "b")}


def test_stale_rewrite_raises_and_preserves_concurrent_append(spark, store):
    store.append(pairs(spark, k1="a"))
    stale_df = store.pairs()
    TokenStore(spark, store.path).append(pairs(spark, k2="b"))
    with pytest.raises(ConcurrentWriteError):
        store.rewrite(stale_df, files=1)
    assert rows(store.pairs()) == [("k1", "a"), ("k2", "b")]


def test_only_first_append_commits_when_both_pass_conflict_check(
    spark, store, monkeypatch
):
    commit = scratch.OwnFolder.list_as

    def commit_after_concurrent_append(folder: scratch.OwnFolder, entry: str) -> bool:
        monkeypatch.undo()
        TokenStore(spark, store.path, create=True).append(pairs(spark, k1="first"))
        return commit(folder, entry)

    monkeypatch.setattr(scratch.OwnFolder, "list_as", commit_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        store.append(pairs(spark, k1="second"))
    assert rows(store.pairs()) == [("k1", "first")]


def test_token_map_is_revalidated_only_after_external_writes(
    spark, tmp_path, monkeypatch
):
    counts = []
    count_pairs = token_store.count_sound_pairs
    monkeypatch.setattr(
        token_store,
        "count_sound_pairs",
        lambda df: counts.append(count_pairs(df)) or counts[-1],
    )
    store = TokenStore(spark, str(tmp_path), adopted=pairs(spark, k1="a", k2="b"))
    for key in ("k3", "k4"):
        store.checked_pairs()
        store.append(pairs(spark, **{key: "t"}))
    assert store.checked_pairs()[1] == 4 and counts == [2]
    TokenStore(spark, str(tmp_path)).append(pairs(spark, k5=None))
    with pytest.raises(TokenMapError):
        store.checked_pairs()


def test_append_supports_legacy_commit_files(spark, tmp_path):
    pairs(spark, k1="a").write.parquet(str(tmp_path / "0000000000-whole-0a"))
    write_landing_files(tmp_path / "_commits", {"0000000000-whole-0a": ""})
    store = TokenStore(spark, str(tmp_path))
    store.append(pairs(spark, k2="b"))
    assert rows(store.pairs()) == [("k1", "a"), ("k2", "b")]


def test_small_updates_do_not_rewrite_large_version(spark, tmp_path):
    ids = MergedTable(
        spark, str(tmp_path), "id bigint", lambda df: df.distinct(), compact_after=3
    )
    ids.update(spark.range(50_000))
    (large_version,) = ids.versions()
    for i in range(5):
        ids.update(spark.range(49_999, 50_001 + i, numPartitions=1))
    assert (
        ids.versions()[0] == large_version
        and len(ids.versions()) <= 3
        and ids.current().count() == 50_005
    )


def test_auto_compaction_of_appends_preserves_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "_MAX_APPENDS", 2)
    store = TokenStore(spark, str(tmp_path), adopted=pairs(spark, old="o"))
    for key in "abcd":
        assert rows(store.append(pairs(spark, **{key: "t"})).df) == [(key, "t")]
    assert rows(store.pairs(), "card_key") == [("a",), ("b",), ("c",), ("d",), ("old",)]
    assert len(store.pairs().inputFiles()) == 2


def test_update_with_batch_id_is_idempotent_across_compactions(spark, tmp_path):
    def sum_by_name(df):
        return df.groupBy("name").agg(F.sum("n").alias("n"))

    totals = MergedTable(
        spark,
        str(tmp_path / "t [1]"),
        "name string, n bigint",
        sum_by_name,
        compact_after=2,
    )
    for batch_id in [0, 0, 1, 2, 2, 1, 3, 4, 5, 6]:
        totals.update(
            table(spark, "name string, n bigint", ("a", 1), (None, 2)), batch_id
        )
    assert rows(totals.current()) == [(None, 14), ("a", 7)]
    assert len(list((tmp_path / "t [1]").glob("0*"))) == 3


def test_keyed_table_merges_from_min_updated_key(spark, tmp_path):
    def max_by_id(df):
        return df.groupBy("id").agg(F.max("n").alias("n"))

    keyed_table = KeyedTable(spark, str(tmp_path), "id int, n int", "id", max_by_id)
    keyed_table.compact_after, expected = 2, {}
    for update in (
        [(1, 1), (1, 2), (5, 5), (9, 9)],
        [(5, 6), (9, 0)],
        [(7, 7), (9, 10)],
        [],
        [(0, 0)],
    ):
        keyed_table.upsert(table(spark, "id int, n int", *update))
        expected = dict(sorted([*expected.items(), *update]))
        assert rows(keyed_table.current()) == list(expected.items())


@pytest.mark.parametrize(
    ("kind", "source", "statement"),
    [
        (AuthTable, "card_auths", analytics_sql.UPSERT_AUTHS),
        (CardTable, "card_master", analytics_sql.UPSERT_CARD_MASTER),
    ],
    ids=["auths", "cards"],
)
def test_upserts_are_order_independent_and_idempotent(
    spark, tmp_path, awkward_dir, kind, source, statement
):
    tables = Warehouse(spark, awkward_dir, str(tmp_path))
    target = kind(spark, tables.path("target"), tables.storing_tokenizer())
    is_later = col("file_name").rlike("0[4-7]")
    for delivery_filter in (is_later, ~is_later, is_later):
        target.upsert(tables[source].filter(delivery_filter))
    assert_matches_sql(target.read(), statement, awkward_dir)


def test_scope_removes_only_its_own_scratch_tables(spark):
    outer_table = scratch.stage(spark.range(3), "kept")
    with scratch.scope():
        scoped_file = Path(
            urlparse(scratch.stage(spark.range(3), "passing").df.inputFiles()[0]).path
        )
        assert scoped_file.exists()
    assert not scoped_file.parent.exists() and outer_table.df.count() == 3
    assert scoped_file.parents[1].stat().st_mode & 0o777 == 0o700


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigurationError):
        scratch.get_checkpoint_dir(make_cluster_session({}))
