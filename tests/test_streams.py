"""Tests for exactly-once stream processing across failures, restarts and compactions."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardveil.errors import ConfigurationError
from cardveil.plans import intake, intake_sql, streams, streams_sql
from cardveil.sources import versioned
from cardveil.sources.scratch import OwnFolder
from cardveil.streaming.base import StreamJob
from cardveil.streaming.watcher import ArrivalStream
from tests.support import assert_matches_sql


@pytest.fixture
def stops(monkeypatch) -> list[str]:
    """Inject a failure after each commit to a stored table and restart the stream until it completes."""
    commit = OwnFolder.list_as
    start = StreamJob.start
    committed_paths = []

    def commit_and_fail(folder: OwnFolder, entry: str) -> None:
        commit(folder, entry)
        committed_paths.append(folder.path)
        raise RuntimeError("stopped on purpose")

    def start_with_retries(job: StreamJob, stream):
        while len(committed_paths) < 20:
            streaming_query = start(job, stream)
            try:
                streaming_query.awaitTermination()
                return streaming_query
            except StreamingQueryException as exc:
                assert "stopped on purpose" in str(exc)
        raise AssertionError("the stream keeps repeating its writes")

    monkeypatch.setattr(OwnFolder, "list_as", commit_and_fail)
    monkeypatch.setattr(StreamJob, "start", start_with_retries)
    return committed_paths


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_arrivals,
        streams.stream_upload_timeouts,
        streams.stream_queue_metrics,
        streams.stream_tokenize_notes,
        streams.stream_daily_spend,
        streams.stream_leak_alerts,
    ],
)
def test_stream_recovers_from_failure_after_each_commit(
    spark, awkward_dir, stops, query
):
    assert_matches_sql(
        query(spark, awkward_dir),
        getattr(streams_sql, query.__name__.upper()),
        awkward_dir,
    )
    assert len(stops) >= 2


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (intake.stream_ingest_files, intake_sql.STREAM_INGEST_FILES),
        (streams.stream_arrivals, streams_sql.STREAM_ARRIVALS),
        (streams.stream_upload_timeouts, streams_sql.STREAM_UPLOAD_TIMEOUTS),
        (streams.stream_queue_metrics, streams_sql.STREAM_QUEUE_METRICS),
        (streams.stream_daily_spend, streams_sql.STREAM_DAILY_SPEND),
        (streams.stream_leak_alerts, streams_sql.STREAM_LEAK_ALERTS),
    ],
    ids=["intake", "arrivals", "timeouts", "queue", "spend", "leaks"],
)
def test_compaction_on_every_update_preserves_results(
    spark, awkward_dir, monkeypatch, query, statement
):
    catch_up = StreamJob.catch_up
    monkeypatch.setattr(
        StreamJob, "catch_up", lambda *args, **_: catch_up(*args, batches=3)
    )
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 1)
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)


def test_rerun_in_same_work_dir_is_idempotent(spark, awkward_dir, tmp_path):
    streams.stream_leak_alerts(spark, awkward_dir, str(tmp_path))
    alerts = streams.stream_leak_alerts(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(alerts, streams_sql.STREAM_LEAK_ALERTS, awkward_dir)


@pytest.mark.parametrize(
    "query", [streams.stream_daily_spend, streams.stream_leak_alerts]
)
def test_stream_reads_new_files_from_source_dir(spark, awkward_dir, tmp_path, query):
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    (data_dir / "card_auths.parquet").mkdir(parents=True)
    for name in ("token_map.parquet", "table_policies.parquet"):
        pq.write_table(pq.read_table(f"{awkward_dir}/{name}"), data_dir / name)
    auths = pq.read_table(f"{awkward_dir}/card_auths.parquet")

    for files in ({"a": auths[400:], "b": auths[200:400]}, {"c": auths[:200]}):
        for name, part in files.items():
            pq.write_table(part, data_dir / "card_auths.parquet" / name)
        result = query(spark, str(data_dir), str(work_dir))
    assert_matches_sql(
        result, getattr(streams_sql, query.__name__.upper()), awkward_dir
    )


def test_rerun_includes_rows_added_to_single_file_source(spark, awkward_dir, tmp_path):
    events = pq.read_table(f"{awkward_dir}/watch_events.parquet")
    for content in (events[: len(events) // 2], events):
        pq.write_table(content, tmp_path / "watch_events.parquet")
        result = streams.stream_arrivals(spark, str(tmp_path), str(tmp_path / "work"))
    assert_matches_sql(result, streams_sql.STREAM_ARRIVALS, awkward_dir)
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))

    previous_run_dir = min((tmp_path / "work" / "arrivals").iterdir())
    with pytest.raises(ConfigurationError):
        ArrivalStream(spark, str(previous_run_dir)).catch_up(
            str(tmp_path / "watch_events.parquet")
        )
