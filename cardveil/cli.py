"""Replace payment card numbers in delivered files with tokens, and publish the result.

The exit status is 0 if all went well, 1 if a file was refused or needs an operator, and 2 if the run had to stop.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from cardveil.errors import CardveilError, ConcurrentWriteError, ConfigurationError
from cardveil.jobs import map_upkeep
from cardveil.jobs.audit import audit_output
from cardveil.jobs.destination import Destination
from cardveil.jobs.health import HealthCheck
from cardveil.jobs.intake import MERGED, Intake
from cardveil.jobs.protect import protect_files
from cardveil.jobs.publish import PUBLISHED
from cardveil.jobs.uploads import FINISHED, INTACT, finish_uploads
from cardveil.operators.queue import METRICS_PERIOD_SECONDS
from cardveil.operators.records import exclude_token_import
from cardveil.operators.routing import data_files
from cardveil.operators.tokenizer import Tokenizer
from cardveil.plans.catalog import QUERIES
from cardveil.services.configured import Services, configured_service, register_services
from cardveil.services.ff1 import FF1Service
from cardveil.services.rehearsal import REHEARSAL_SERVICE
from cardveil.services.remote import ServiceSettings, http_service
from cardveil.session import get_session
from cardveil.sources import scratch
from cardveil.sources.extracts import read_seed
from cardveil.sources.landing import with_unread_reason
from cardveil.sources.landing_folder import FolderLanding
from cardveil.sources.policies import read_policies
from cardveil.sources.queue_log import DROPPED, QueueLog
from cardveil.sources.reports import Reports
from cardveil.sources.token_store import DEFAULT_FILES, TokenStore, read_pairs
from cardveil.streaming.intake import (
    POLL_SECONDS,
    RESCAN_SECONDS,
    VANISHED,
    FolderIntakeStream,
)

OK, NEEDS_ATTENTION, STOPPED = 0, 1, 2

_log = logging.getLogger("cardveil")


class Commands:
    """One method per command. Each returns the exit status."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options

    def protect(self) -> int:
        """Write delimited files as Parquet without card numbers, one folder each."""
        landing = self._landing()
        protected = protect_files(
            landing,
            self._policies(),
            self._tokenizer(),
            self._options.output,
            self._reports(),
        )
        files = with_unread_reason(
            exclude_token_import(data_files(landing.files())), landing
        )
        outcome = when(isnull("rows_in"), col("unread")).otherwise(
            coalesce("refusal", lit("protected"))
        )
        return _summarize_outcomes(
            files.join(protected.verdicts, "file_name", "left").select(outcome),
            good=["protected"],
        )

    def ingest(self) -> int:
        """Validate, protect, publish and mark a file or all files of a folder."""
        return _summarize_outcomes(
            self._intake().ingest(self._landing()).select("outcome"),
            good=[PUBLISHED, MERGED],
        )

    def resume(self) -> int:
        """Restore the queue from its log, then ingest what is waiting. Failed files are left alone."""
        report = self._intake().resume(self._landing(), self._queue_log())
        return _summarize_outcomes(
            report.select(coalesce("outcome", "recovery")),
            good=[PUBLISHED, MERGED, DROPPED],
        )

    def watch(self) -> int:
        """Ingest the files of a folder, oldest first, and then each new one, until stopped."""
        options = self._options
        stream = FolderIntakeStream(
            self._spark,
            self._state("stream"),
            self._intake(),
            self._queue_log(),
            options.input,
            options.batch_files,
        )
        running = stream.watch(
            None if options.once else options.poll_seconds, options.rescan_seconds
        )
        while not running.awaitTermination(METRICS_PERIOD_SECONDS):
            # Somebody may be running the same check through the status command, which must not stop the intake.
            with scratch.scope(), suppress(ConcurrentWriteError):
                self._health.run(self._landing(), self._queue_log())
        return _summarize_outcomes(
            stream.result().select(coalesce("outcome", "status")),
            good=[PUBLISHED, MERGED, VANISHED],
        )

    def finish_uploads(self) -> int:
        """Copy what is missing or damaged from a staging area to the destination, verify it, and mark it."""
        finished = finish_uploads(
            self._options.staging,
            self._options.destination,
            self._policies(),
            self._reports(),
        )
        return _summarize_outcomes(finished.select("outcome"), good=[INTACT, FINISHED])

    def audit(self) -> int:
        """Check that written Parquet folders hold known tokens and no card numbers."""
        pairs = self._store(create=False).pairs()
        audited = audit_output(
            dict(self._options.folders), self._policies(), pairs, self._reports()
        )
        return _summarize_outcomes(
            audited.select(when(col("clean"), "clean").otherwise("with findings")),
            good=["clean"],
        )

    def status(self) -> int:
        """Show stale uploads, failed files, and differences between the queue and the folder."""
        alerts = self._health.run(self._landing(), self._queue_log())
        alerts.df.orderBy("alert", "file_name").show(self._options.rows, truncate=False)
        return NEEDS_ATTENTION if alerts.rows else OK

    def merge_map(self) -> int:
        """Merge a headed CSV of pairs into the token map, creating it if need be. No stored key changes its token."""
        pairs = read_seed(self._spark, self._options.input, *self._options.pair_columns)
        delivery = pairs.withColumn("delivery_id", lit(self._options.input))
        merged = map_upkeep.merge_token_map(
            self._store(create=True), delivery, self._reports(), self._options.files
        )
        return NEEDS_ATTENTION if merged.refused else OK

    def adopt_map(self) -> int:
        """Start the token map as a copy of a map that another system keeps as Parquet. That one is only read."""
        if not self._store(create=True).pairs().isEmpty():
            raise ConfigurationError(f"{self._options.state} has a token map already")
        adopted = read_pairs(
            self._spark, self._options.input, *self._options.pair_columns
        )
        map_upkeep.compact_token_map(
            TokenStore(self._spark, self._state("token_map"), adopted),
            self._options.files,
        )
        return OK

    def compact_map(self) -> int:
        """Rewrite the token map as one row per key."""
        map_upkeep.compact_token_map(self._store(create=False), self._options.files)
        return OK

    def query(self) -> int:
        """Run a ready-made query over a folder of tables, and show or write its result."""
        query = QUERIES[self._options.name]
        writes = "work_dir" in inspect.signature(query).parameters
        result = query(
            self._spark,
            self._options.tables,
            **({"work_dir": self._options.work_dir} if writes else {}),
        )
        if self._options.output:
            result.write.parquet(self._options.output)
        else:
            result.show(self._options.rows, truncate=False)
        return OK

    def _state(self, name: str) -> str:
        return f"{self._options.state}/{name}"

    def _landing(self) -> FolderLanding:
        return FolderLanding(self._spark, self._options.input)

    def _policies(self) -> DataFrame:
        return read_policies(self._spark, self._options.policies)

    def _reports(self) -> Reports:
        return Reports(self._spark, self._state("reports"))

    def _queue_log(self) -> QueueLog:
        return QueueLog(self._spark, self._state("queue"))

    @cached_property
    def _health(self) -> HealthCheck:
        return HealthCheck(self._spark, self._state("health"))

    def _store(self, create: bool) -> TokenStore:
        return TokenStore(self._spark, self._state("token_map"), create=create)

    def _tokenizer(self) -> Tokenizer:
        return Tokenizer(
            self._store(self._options.create_map), configured_service(self._spark)
        )

    def _intake(self) -> Intake:
        destination = Destination(
            self._spark, self._options.destination, self._state("publishing")
        )
        return Intake(
            self._policies(),
            self._tokenizer(),
            destination,
            self._reports(),
            self._options.archive,
        )


def _build_services(spark: SparkSession, options: argparse.Namespace) -> Services:
    return Services(
        custom=REHEARSAL_SERVICE if options.rehearsal else None,
        remote=options.service_settings
        and http_service(ServiceSettings.from_file(options.service_settings)),
        ff1=options.ff1_secret and FF1Service.from_file(spark, options.ff1_secret),
    )


def _summarize_outcomes(outcomes: DataFrame, good: Sequence[str]) -> int:
    counts = dict(outcomes.toDF("outcome").groupBy("outcome").count().collect())
    print(
        ", ".join(f"{outcome}: {count}" for outcome, count in sorted(counts.items()))
        or "no data files"
    )
    return OK if counts.keys() <= set(good) else NEEDS_ATTENTION


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_state_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--state",
        required=True,
        help="private folder for the token map, the queue and the reports",
    )


def _add_rewrite_options(command: argparse.ArgumentParser) -> None:
    _add_state_options(command)
    command.add_argument(
        "--files",
        type=int,
        default=DEFAULT_FILES,
        help="number of files of the new map",
    )


def _add_import_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("input", help="the pairs")
    _add_rewrite_options(command)
    command.add_argument(
        "--pair-columns",
        nargs=2,
        default=("card_key", "token"),
        metavar=("KEY", "TOKEN"),
        help="their column names",
    )


def _add_protect_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("input", help="a delivered file or a landing folder")
    command.add_argument(
        "policies", help="JSON file of column policies, keyed by table"
    )
    _add_state_options(command)
    command.add_argument(
        "--create-map",
        action="store_true",
        help="start an empty token map if there is none",
    )
    _add_service_options(command)


def _add_service_options(command: argparse.ArgumentParser) -> None:
    service = command.add_mutually_exclusive_group()
    service.add_argument(
        "--service-settings",
        metavar="FILE",
        help="JSON settings of an HTTP token service",
    )
    service.add_argument(
        "--ff1-secret",
        metavar="FILE",
        help="hexadecimal AES key for built-in FF1 tokens",
    )
    service.add_argument(
        "--rehearsal",
        action="store_true",
        help="tokens that anyone can invert, for invented data",
    )


def _add_intake_options(command: argparse.ArgumentParser) -> None:
    _add_protect_options(command)
    command.add_argument(
        "--destination", required=True, help="root of the published area"
    )
    command.add_argument(
        "--archive", help="private folder to which finished inputs are moved"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardveil", description=__doc__)
    parser.set_defaults(rehearsal=False, service_settings=None, ff1_secret=None)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[Commands], int],
        options: Callable[[argparse.ArgumentParser], None] | None = None,
    ):
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        command.set_defaults(run=run)
        if options:
            options(command)
        return command

    protect = add(Commands.protect, _add_protect_options)
    protect.add_argument(
        "--output",
        required=True,
        help="folder that gets one Parquet folder per accepted file",
    )
    add(Commands.ingest, _add_intake_options)
    add(Commands.resume, _add_intake_options)

    watch = add(Commands.watch, _add_intake_options)
    watch.add_argument(
        "--once",
        action="store_true",
        help="stop when the files that are there now are done",
    )
    watch.add_argument(
        "--poll-seconds",
        type=int,
        default=POLL_SECONDS,
        help="how often to look for new files",
    )
    watch.add_argument(
        "--batch-files",
        type=int,
        help="files to take at a time; by default all that are waiting",
    )
    watch.add_argument(
        "--rescan-seconds",
        type=int,
        default=RESCAN_SECONDS,
        help="how often to rescan the folder",
    )

    uploads = add(Commands.finish_uploads, _add_state_options)
    uploads.add_argument("staging", help="folder with one folder of parts per delivery")
    uploads.add_argument(
        "policies", help="JSON file of column policies, keyed by table"
    )
    uploads.add_argument(
        "--destination", required=True, help="root of the published area"
    )

    audit = add(Commands.audit, _add_state_options)
    audit.add_argument("policies", help="JSON file of column policies, keyed by table")
    audit.add_argument(
        "folders",
        type=_setting,
        nargs="+",
        metavar="TABLE=FOLDER",
        help="a table's written data",
    )

    status = add(Commands.status, _add_state_options)
    status.add_argument("input", help="the landing folder")

    add(Commands.merge_map, _add_import_options)
    add(Commands.adopt_map, _add_import_options)
    add(Commands.compact_map, _add_rewrite_options)

    query = add(Commands.query, _add_service_options)
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument("tables", help="folder with one NAME.parquet per table")
    query.add_argument("--output", help="new folder for the whole result as Parquet")
    query.add_argument(
        "--work-dir",
        help="private folder in which to keep what the query stores on the way",
    )
    for showing in (status, query):
        showing.add_argument("--rows", type=int, default=20, help="rows to show")
    return parser


def _run(options: argparse.Namespace) -> int:
    spark = get_session(settings=dict(options.conf or []))
    earlier = register_services(_build_services(spark, options))
    try:
        with scratch.scope():
            return options.run(Commands(spark, options))
    finally:
        register_services(earlier)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        return _run(options)
    except CardveilError as error:
        _log.error("%s", error)
    except Exception:
        _log.exception("the run failed")
    return STOPPED
