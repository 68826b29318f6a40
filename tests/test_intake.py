"""Ingestion tests on real directories, with failures injected at critical steps. All cards are public test numbers."""

import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from cardveil.errors import ConfigurationError
from cardveil.jobs.destination import Destination
from cardveil.jobs.intake import Intake
from cardveil.jobs.publish import publish_extracts
from cardveil.jobs.uploads import finish_uploads
from cardveil.plans.intake import resume_ingest
from cardveil.sources import parts, transfer
from cardveil.sources.extracts import Extract
from cardveil.sources.landing_folder import FolderLanding
from cardveil.sources.policies import get_table_policies, policies_from_json
from cardveil.sources.queue_log import QueueLog
from cardveil.streaming.intake import FolderIntakeStream
from tests.support import (
    AMEX,
    MASTERCARD,
    VISA,
    read_files_recursively,
    write_landing_files,
    read_parquet_records,
    rows,
    table,
    expected_token,
)

POLICIES = {
    "pay": {"container": "ledger", "key_columns": ["card"], "text_columns": ["memo"]},
    "escape": {"container": "../elsewhere"},
}
FIRST, SECOND, THIRD = (f"pay_2025010{day}.csv" for day in (1, 2, 3))
VALID_CSV = f"card,memo\n{VISA},or {AMEX}\n,\n"
PROTECTED_RECORDS = [
    {"card": expected_token(VISA), "memo": f"or {expected_token(AMEX)}"},
    {"card": None, "memo": None},
]
LEAKY_CSV = f"card,memo,shop\n{MASTERCARD},,{VISA}\n"


@pytest.fixture
def intake(spark, tokenizer, reports, tmp_path) -> Intake:
    destination = Destination(
        spark, str(tmp_path / "out"), str(tmp_path / "state" / "publishing")
    )
    return Intake(policies_from_json(spark, POLICIES), tokenizer, destination, reports)


@pytest.fixture
def log(spark, tmp_path) -> QueueLog:
    return QueueLog(spark, str(tmp_path / "state" / "queue"))


def published(tmp_path, name: str) -> list[dict]:
    return read_parquet_records(
        tmp_path / "out/ledger/pay/2025/01" / name.removesuffix(".csv")
    )


def read_trigger_files(tmp_path) -> dict[str, bytes]:
    return read_files_recursively(tmp_path / "out" / "trigger")


def statuses(log: QueueLog, name: str) -> list[str]:
    return [
        status
        for _, file, status in rows(log.events(), "event_id", "file_name", "status")
        if file == name
    ]


def test_publishes_and_archives_valid_files_and_leaves_rejected_files_in_landing(
    spark, intake, tmp_path
):
    files = {
        FIRST: VALID_CSV,
        "token_map.csv": f"card_key,token\n{VISA},too late\n{MASTERCARD},imported\n",
        SECOND: LEAKY_CSV,
        THIRD: f"memo,card\n,{MASTERCARD}\n",
        "pay_20250104.csv": "",
        "pay.csv": VALID_CSV,
        "escape_20250101.csv": "a\nb\n",
        "pay_20250105.csv.tmp": VALID_CSV,
    }
    landing = FolderLanding(spark, write_landing_files(tmp_path / "in", files))
    outcomes_df = replace(intake, archive=str(tmp_path / "archive")).ingest(landing)

    assert rows(outcomes_df, "file_name", "outcome", "row_count", "keys_added") == [
        ("escape_20250101.csv", "unverified", None, 0),
        ("pay.csv", "undated", None, 0),
        (FIRST, "published", 2, 2),
        (SECOND, "leak", None, 0),
        (THIRD, "published", 1, 0),
        ("pay_20250104.csv", "empty", None, 0),
        ("token_map.csv", "merged", None, 1),
    ]
    assert published(tmp_path, FIRST) == PROTECTED_RECORDS
    assert published(tmp_path, THIRD) == [{"memo": None, "card": "imported"}]
    assert read_trigger_files(tmp_path) == {
        "pay/pay_20250101.trigger": b"",
        "pay/pay_20250103.trigger": b"",
    }
    assert (
        len(read_files_recursively(tmp_path / "out")) == 4
        and not (tmp_path / "elsewhere").exists()
    )
    assert files.keys() - read_files_recursively(tmp_path / "in").keys() == {
        FIRST,
        THIRD,
        "token_map.csv",
    }
    assert len(read_files_recursively(tmp_path / "archive")) == 3


def test_ingest_is_idempotent_and_does_not_overwrite_existing_output(
    spark, intake, tmp_path
):
    intake.ingest(
        FolderLanding(
            spark,
            write_landing_files(tmp_path / "in", {FIRST: VALID_CSV, SECOND: VALID_CSV}),
        )
    )
    write_landing_files(
        tmp_path / "out/ledger/pay/2025/01/pay_20250103", {"theirs": "x"}
    )
    files_before = read_files_recursively(tmp_path / "out")

    landing_dir = write_landing_files(
        tmp_path / "in",
        {SECOND: f"{VALID_CSV}1,\n", THIRD: VALID_CSV},
        first_time=1_710_000_000,
    )
    outcomes_df = intake.ingest(FolderLanding(spark, landing_dir))
    assert rows(outcomes_df, "file_name", "outcome", "row_count", "keys_added") == [
        (FIRST, "published", 2, 0),
        (SECOND, "duplicate", None, 0),
        (THIRD, "duplicate", None, 0),
    ]
    assert read_files_recursively(tmp_path / "out") == files_before


@pytest.mark.parametrize(
    ("module", "step"), [(parts, "publish_parts"), (transfer, "write_marker")]
)
def test_rerun_completes_interrupted_publish(
    spark, intake, tmp_path, monkeypatch, module, step
):
    landing_dir = write_landing_files(tmp_path / "in", {FIRST: VALID_CSV})
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(module, step, lambda *_: 1 / 0)
        intake.ingest(FolderLanding(spark, landing_dir))
    assert (
        read_trigger_files(tmp_path) == {}
        and intake.tokenizer.store.pairs().count() == 2
    )

    assert rows(
        intake.ingest(FolderLanding(spark, landing_dir)), "outcome", "row_count"
    ) == [("published", 2)]
    assert (
        published(tmp_path, FIRST) == PROTECTED_RECORDS
        and len(read_trigger_files(tmp_path)) == 1
    )


def test_does_not_write_marker_for_corrupted_copy(spark, intake, tmp_path, monkeypatch):
    landing_dir = write_landing_files(tmp_path / "in", {FIRST: VALID_CSV})
    with monkeypatch.context() as patch:
        patch.setattr(transfer, "write_marker", lambda *_: False)
        intake.ingest(FolderLanding(spark, landing_dir))
    (part_file,) = (tmp_path / "out").rglob("*.parquet")
    part_file.write_bytes(b"corrupted on purpose, for the test")
    assert rows(intake.ingest(FolderLanding(spark, landing_dir)), "outcome") == [
        ("unverified",)
    ]
    assert read_trigger_files(tmp_path) == {}


def test_rejects_archive_path_inside_destination(intake, tmp_path):
    with pytest.raises(ConfigurationError):
        replace(intake, archive=str(tmp_path / "out" / "archive"))


def test_loaded_extracts_are_published_once(spark, intake, tmp_path):
    extract_df = table(
        spark,
        "file_name string, card string, memo string",
        (FIRST, VISA, None),
        ("pay.csv", AMEX, None),
    )
    extracts = [Extract(extract_df, get_table_policies(intake.policies, "pay")["pay"])]

    def publish() -> list[tuple]:
        outcomes_df = publish_extracts(
            extracts,
            intake.policies,
            intake.tokenizer,
            intake.destination,
            intake.reports,
        )
        return rows(outcomes_df, "outcome", "row_count")

    assert publish() == [("published", 1), ("undated", None)]
    assert publish() == [("duplicate", None), ("undated", None)]
    assert published(tmp_path, FIRST) == [
        {"file_name": FIRST, "card": expected_token(VISA), "memo": None}
    ]


def test_resume_logs_every_status_transition(spark, intake, log, tmp_path):
    prior_statuses = [
        (FIRST, ["pending", "processing"]),
        (SECOND, ["failed"]),
        ("gone.csv", ["pending"]),
    ]
    history_df = table(
        spark, "file_name string, statuses array<string>", *prior_statuses
    )
    log.record(history_df, history_df.statuses)
    intake.resume(
        FolderLanding(
            spark,
            write_landing_files(
                tmp_path / "in", {THIRD: LEAKY_CSV, FIRST: VALID_CSV, SECOND: VALID_CSV}
            ),
        ),
        log,
    )

    assert statuses(log, FIRST) == [
        "pending",
        "processing",
        "pending",
        "processing",
        "processed",
    ]
    assert statuses(log, SECOND) == ["failed"] and published(tmp_path, SECOND) == []
    assert statuses(log, THIRD) == ["pending", "processing", "failed"]
    assert statuses(log, "gone.csv") == ["pending", "dropped"]
    processing_events = rows(
        log.events().filter("status = 'processing'"), "event_id", "file_name"
    )
    assert [name for _, name in processing_events[1:]] == [THIRD, FIRST]


def test_watcher_recovers_from_mid_batch_failure(
    spark, intake, log, tmp_path, monkeypatch
):
    landing_dir = write_landing_files(
        tmp_path / "in", {SECOND: VALID_CSV, FIRST: LEAKY_CSV}
    )
    intake = replace(intake, archive=str(tmp_path / "archive"))

    def run_watcher() -> FolderIntakeStream:
        stream = FolderIntakeStream(
            spark, str(tmp_path / "stream"), intake, log, landing_dir, files_per_batch=1
        )
        stream.watch().awaitTermination()
        return stream

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(intake.reports, "write_refusals", lambda _: 1 / 0)
        run_watcher()
    files_before = read_files_recursively(tmp_path / "out")
    assert (
        published(tmp_path, SECOND) == PROTECTED_RECORDS and statuses(log, FIRST) == []
    )

    assert rows(
        run_watcher().result(), "file_name", "status", "outcome", "row_count"
    ) == [
        (FIRST, "failed", "leak", None),
        (SECOND, "processed", "published", 2),
    ]
    assert read_files_recursively(tmp_path / "out") == files_before and list(
        read_files_recursively(tmp_path / "in")
    ) == [FIRST]


def test_pending_files_are_batched_oldest_first_and_read_without_path_list(
    spark, intake, log, tmp_path, monkeypatch
):
    landing_dir = write_landing_files(
        tmp_path / "in", {THIRD: VALID_CSV, FIRST: VALID_CSV, SECOND: VALID_CSV}
    )
    stream = FolderIntakeStream(
        spark, str(tmp_path / "stream"), intake, log, landing_dir, files_per_batch=2
    )
    batches = []
    monkeypatch.setattr(
        stream,
        "_take_in",
        lambda landing, _: batches.append(rows(landing.headers(), "file_name")),
    )
    monkeypatch.setattr(
        type(spark.read),
        "text",
        lambda *_, **__: pytest.fail("read from a list of paths"),
    )
    stream.rescan()
    assert batches == [[(FIRST,), (THIRD,)], [(SECOND,)]]


def test_large_backlog_is_ingested_in_one_batch(
    spark, intake, log, tmp_path, monkeypatch
):
    backlog = {f"pay_{index}_20250101.csv": VALID_CSV for index in range(2500)}
    stream = FolderIntakeStream(
        spark,
        str(tmp_path / "stream"),
        intake,
        log,
        write_landing_files(tmp_path / "in", backlog),
    )
    batches = []
    monkeypatch.setattr(
        stream,
        "_take_in",
        lambda landing, _: batches.append(rows(landing.files(), "file_name")),
    )
    stream.rescan()
    assert len(batches) == 1
    assert sorted(name for (name,) in batches[0]) == sorted(backlog)


def run_watcher_once(spark, intake, log, tmp_path, files_per_batch: int) -> list[tuple]:
    stream = FolderIntakeStream(
        spark,
        str(tmp_path / "stream"),
        intake,
        log,
        str(tmp_path / "in"),
        files_per_batch,
    )
    stream.watch().awaitTermination()
    return rows(stream.result(), "file_name", "found_by", "status", "outcome")


def test_retrying_failed_batch_with_smaller_batch_size_loses_no_files(
    spark, intake, log, tmp_path, monkeypatch
):
    timestamped_name = "pay_2025-01-02T10:00.csv"
    write_landing_files(
        tmp_path / "in",
        {
            FIRST: VALID_CSV,
            SECOND: "",
            timestamped_name: VALID_CSV,
            f"_{FIRST}": VALID_CSV,
            f".{FIRST}": VALID_CSV,
        },
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(intake.reports, "write_faults", lambda _: 1 / 0)
        run_watcher_once(spark, intake, log, tmp_path, files_per_batch=5)
    assert run_watcher_once(spark, intake, log, tmp_path, files_per_batch=2) == [
        (f".{FIRST}", "rescan", "failed", "no_container"),
        (f"_{FIRST}", "rescan", "failed", "no_container"),
        (timestamped_name, "watcher", "failed", "undated"),
        (FIRST, "watcher", "processed", "published"),
        (SECOND, "rescan", "failed", "empty"),
    ]


def test_file_removed_mid_batch_is_ingested_once_restored(
    spark, intake, log, tmp_path, monkeypatch
):
    write_landing_files(tmp_path / "in", {FIRST: VALID_CSV})
    original_faults = FolderLanding.faults

    def move_file_and_read_faults(landing: FolderLanding):
        monkeypatch.undo()
        (tmp_path / "in" / FIRST).rename(tmp_path / FIRST)
        return original_faults(landing)

    monkeypatch.setattr(FolderLanding, "faults", move_file_and_read_faults)
    assert run_watcher_once(spark, intake, log, tmp_path, 9) == [
        (FIRST, "watcher", "failed", "unreadable")
    ]
    ((fault, detail),) = rows(intake.reports.faults.read(), "fault", "detail")
    assert fault == "unreadable" and "No such file" in detail

    (tmp_path / FIRST).rename(tmp_path / "in" / FIRST)
    assert run_watcher_once(spark, intake, log, tmp_path, 9) == [
        (FIRST, "watcher", "processed", "published")
    ]


def test_rescan_ingests_files_without_events_and_does_not_retry_failures(
    spark, intake, log, tmp_path
):
    landing_dir = write_landing_files(
        tmp_path / "in", {FIRST: VALID_CSV, SECOND: LEAKY_CSV}
    )
    events_df = table(
        spark,
        "file_name string",
        (SECOND,),
        (SECOND,),
        ("gone.csv",),
        (f"{FIRST}.tmp",),
    )
    events_df.coalesce(1).write.parquet(str(tmp_path / "events"))
    log.record(
        table(spark, "file_name string", ("interrupted.csv",)), lit(["processing"])
    )

    archiving_job = replace(intake, archive=str(tmp_path / "archive"))
    stream = FolderIntakeStream(
        spark, str(tmp_path / "stream"), archiving_job, log, landing_dir
    )
    assert rows(stream.catch_up(str(tmp_path / "events")), "status") == [
        ("failed",),
        ("vanished",),
    ]
    stream.rescan()
    stream.rescan()
    assert rows(stream.result(), "file_name", "found_by", "status", "row_count") == [
        ("gone.csv", "watcher", "vanished", None),
        (FIRST, "rescan", "processed", 2),
        (SECOND, "watcher", "failed", None),
    ]
    assert statuses(log, SECOND) == ["pending", "processing", "failed"]
    assert (
        statuses(log, "gone.csv")[-1]
        == statuses(log, "interrupted.csv")[-1]
        == "dropped"
    )
    assert list(read_files_recursively(tmp_path / "in")) == [SECOND]


def test_second_resume_does_not_reprocess_completed_files(spark, awkward_dir, tmp_path):
    assert (
        resume_ingest(spark, awkward_dir, str(tmp_path))
        .filter("final_status = 'processed'")
        .count()
    )
    assert set(rows(resume_ingest(spark, awkward_dir, str(tmp_path)), "recovery")) == {
        ("held",)
    }


def test_finish_uploads_is_idempotent_and_writes_no_marker_on_failure(
    spark, intake, tmp_path
):
    staged_files = {"_SUCCESS": "", ".a.crc": "", "a": "1", "b": "2", "c": "3"}
    for stem in ("pay_20250101", "pay_20250102", "pay", "escape_20250101"):
        write_landing_files(tmp_path / "staging" / stem, staged_files)
    write_landing_files(tmp_path / "staging/pay_20250103", {"a": "1"})
    write_landing_files(tmp_path / "staging/pay_20250104", {"_SUCCESS": ""})
    write_landing_files(
        tmp_path / "out/ledger/pay/2025/01/pay_20250101",
        {"a": "1", "b": "damaged", "theirs": "x"},
    )
    write_landing_files(
        tmp_path / "out/ledger/pay/2025/01/pay_20250102/c", {"in the way": ""}
    )

    def run_finish_uploads() -> list[tuple]:
        outcomes_df = finish_uploads(
            str(tmp_path / "staging"),
            str(tmp_path / "out"),
            intake.policies,
            intake.reports,
        )
        return rows(outcomes_df.drop("data_path"))

    assert run_finish_uploads() == [
        ("escape_20250101", "failed", 0, 0, 0, None, False),
        ("pay", "unroutable", *[None] * 5),
        ("pay_20250101", "finished", 1, 1, 1, 1, True),
        ("pay_20250102", "failed", 2, 0, 0, None, False),
        ("pay_20250103", "incomplete", *[None] * 5),
    ]
    assert read_files_recursively(
        tmp_path / "out/ledger/pay/2025/01/pay_20250101"
    ) == dict(a=b"1", b=b"2", c=b"3", theirs=b"x")
    assert read_trigger_files(tmp_path) == {"pay/pay_20250101.trigger": b""}
    assert rows(intake.reports.refusals.read(), "refusal") == [("upload_failed",)] * 2

    def get_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "out").rglob("*")
            if path.is_file()
        }

    mtimes_before = get_mtimes()
    assert (
        run_finish_uploads()[2] == ("pay_20250101", "intact", 0, 0, 3, 1, False)
        and get_mtimes() == mtimes_before
    )


def test_running_watcher_ingests_corrected_file_with_same_name(
    spark, intake, log, tmp_path
):
    landing_dir = write_landing_files(tmp_path / "in", {})
    stream = FolderIntakeStream(
        spark, str(tmp_path / "stream"), intake, log, landing_dir
    )
    query = stream.watch(poll_seconds=1)

    def wait_for(outcome: str) -> None:
        deadline = time.monotonic() + 120
        while rows(stream.result(), "outcome") != [(outcome,)]:
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    try:
        write_landing_files(tmp_path / "in", {FIRST: LEAKY_CSV})
        wait_for("leak")
        write_landing_files(
            tmp_path / "in", {FIRST: VALID_CSV}, first_time=1_710_000_000
        )
        wait_for("published")
    finally:
        query.stop()
    assert published(tmp_path, FIRST) == PROTECTED_RECORDS
    assert statuses(log, FIRST) == [
        "pending",
        "processing",
        "failed",
        "pending",
        "processing",
        "processed",
    ]
