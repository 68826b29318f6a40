"""End-to-end CLI tests, from the initial import to published data. Card numbers and the secret are test values."""

import json
from datetime import datetime, timedelta

import pytest

from cardveil.cli import NEEDS_ATTENTION, OK, STOPPED, main
from cardveil.jobs.health import HealthCheck
from cardveil.sources.landing_folder import FolderLanding
from cardveil.sources.queue_log import QueueLog
from cardveil.sources.token_store import TokenStore
from tests.support import (
    MASTERCARD,
    VISA,
    read_files_recursively,
    write_landing_files,
    read_parquet_records,
    rows,
    table,
)

CONFIG_FILES = {
    "policies.json": json.dumps(
        {"pay": {"container": "ledger", "key_columns": ["card"]}}
    ),
    "secret": "000102030405060708090A0B0C0D0E0F",
    "pairs.csv": f"number,alias\n{VISA},0000000000000001\n",
    "bad_pairs.csv": "card_key,token\n1,\n",
}
LANDING_FILES = {"pay_20250101.csv": f"card\n{VISA}\nN/A\n"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    write_landing_files(tmp_path, CONFIG_FILES)
    write_landing_files(tmp_path / "in", LANDING_FILES)
    return lambda line: main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


def test_protect_tokenizes_single_file_with_imported_map_and_ff1_secret(
    run, tmp_path, capsys
):
    assert (
        run("merge-map @pairs.csv --state @state --pair-columns number alias --files 1")
        == OK
    )
    assert run("merge-map @bad_pairs.csv --state @state") == NEEDS_ATTENTION
    assert (
        run(
            "protect @in/pay_20250101.csv @policies.json --state @state --ff1-secret @secret --output @out"
        )
        == OK
    )
    assert read_parquet_records(tmp_path / "out" / "pay_20250101") == [
        {"card": "0000000000000001"},
        {"card": "2769449929752245"},
    ]
    assert capsys.readouterr().out == "protected: 1\n"


def test_adopt_map_does_not_modify_source_files(spark, run, tmp_path):
    table(spark, "number bigint, alias string", (int(MASTERCARD), "7")).write.parquet(
        str(tmp_path / "old")
    )
    files_before = read_files_recursively(tmp_path / "old")
    assert run("adopt-map @old --state @state --pair-columns number alias") == OK
    assert run("adopt-map @old --state @state --pair-columns alias number") == STOPPED
    assert run("compact-map --state @state --files 1") == OK
    assert rows(TokenStore(spark, str(tmp_path / "state" / "token_map")).pairs()) == [
        (MASTERCARD, "7")
    ]
    assert read_files_recursively(tmp_path / "old") == files_before


@pytest.mark.parametrize("command", ["ingest", "resume", "watch --once"])
def test_ingestion_commands_publish_and_report_outcomes(run, tmp_path, capsys, command):
    write_landing_files(tmp_path / "in", {"pay.csv": "card\n1\n"})
    options = (
        "--state @state --destination @out --archive @archive --create-map --rehearsal"
    )
    assert run(f"{command} @in @policies.json {options}") == NEEDS_ATTENTION
    assert capsys.readouterr().out == "published: 1, undated: 1\n"
    assert (tmp_path / "out/trigger/pay/pay_20250101.trigger").exists()
    assert list(read_files_recursively(tmp_path / "in")) == ["pay.csv"]
    assert (
        run("status @in --state @state") == NEEDS_ATTENTION
        and "pay.csv" in capsys.readouterr().out
    )


def test_staged_output_is_uploaded_and_audited(spark, run, tmp_path, capsys):
    assert (
        run(
            "protect @in @policies.json --state @state --create-map --rehearsal --output @staging"
        )
        == OK
    )
    assert (
        run("finish-uploads @staging @policies.json --state @state --destination @out")
        == OK
    )
    assert run("audit @policies.json pay=@out/ledger/pay --state @state") == OK
    table(spark, "card string", (MASTERCARD,)).write.parquet(
        str(tmp_path / "out/ledger/pay/by_hand")
    )
    assert (
        run("audit @policies.json pay=@out/ledger/pay --state @state")
        == NEEDS_ATTENTION
    )
    assert (
        capsys.readouterr().out
        == "protected: 1\nfinished: 1\nclean: 1\nclean: 1, with findings: 1\n"
    )


def test_ingest_succeeds_on_empty_landing_directory(run, tmp_path, capsys):
    write_landing_files(tmp_path / "empty", {})
    assert (
        run(
            "ingest @empty @policies.json --state @state --destination @out --create-map --rehearsal"
        )
        == OK
    )
    assert capsys.readouterr().out == "no data files\n"


@pytest.mark.parametrize(
    "line",
    [
        "ingest @in @mistyped.json --state @state --destination @out --create-map --rehearsal",
        "ingest @mistyped @policies.json --state @state --destination @out --create-map --rehearsal",
        "ingest @in @policies.json --state @state --destination @out --create-map",
        "ingest @in @policies.json --state @mistyped --destination @out --rehearsal",
        "ingest @in @policies.json --state @out/state --destination @out --create-map --rehearsal",
        "watch --once @in @policies.json --state @mistyped --destination @out --rehearsal",
        "watch --once @mistyped @policies.json --state @state --destination @out --create-map --rehearsal",
        "merge-map @pairs.csv --state @state",
        "merge-map @mistyped.csv --state @state",
        "query spend_per_token @mistyped --output @out --rehearsal",
    ],
)
def test_invalid_configuration_aborts_before_publishing(run, tmp_path, line):
    assert run(line) == STOPPED and not (tmp_path / "out").exists()


def test_query_writes_result_to_parquet(spark, run, tmp_path, sample_dir):
    assert run(f"query token_map_integrity {sample_dir} --output @result") == OK
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


@pytest.mark.parametrize(
    "query",
    [
        "tokenize_key_columns",
        "grow_token_map",
        "mint_tokens_ff1 --rehearsal",
        "mint_via_service --ff1-secret @secret",
    ],
)
def test_query_aborts_without_required_token_service(run, tmp_path, sample_dir, query):
    name, _, options = query.partition(" ")
    assert run(f"query {name} {sample_dir} --output @result {options}") == STOPPED
    assert not (tmp_path / "result").exists()


def test_query_uses_specified_ff1_secret(spark, run, tmp_path, awkward_dir):
    assert (
        run(
            f"query mint_tokens_ff1 {awkward_dir} --output @result --ff1-secret @secret"
        )
        == OK
    )
    assert rows(spark.read.parquet(str(tmp_path / "result")))[0] == (
        "0000000000000000",
        "2769449929752245",
    )


def test_stale_upload_alert_fires_an_hour_after_first_seen_and_resets_on_removal(
    spark, tmp_path
):
    health = HealthCheck(spark, str(tmp_path / "health"))
    log = QueueLog(spark, str(tmp_path / "queue"))
    with_upload = write_landing_files(tmp_path / "before", {"a.csv.tmp": "x"})
    without_upload = write_landing_files(tmp_path / "after", {"notes.txt": "x"})
    start = datetime(2025, 1, 1)

    def get_alerts(landing_dir: str, seconds: int) -> list[tuple]:
        return rows(
            health.run(
                FolderLanding(spark, landing_dir),
                log,
                start + timedelta(seconds=seconds),
            ).df
        )

    assert get_alerts(with_upload, 0) == get_alerts(with_upload, 3600) == []
    assert get_alerts(with_upload, 3601) == [("stale_upload", "a.csv.tmp", start, None)]
    assert get_alerts(without_upload, 3700) == get_alerts(with_upload, 3800) == []
    assert spark.read.json(f"{tmp_path}/health/metrics/*").count() == 5
