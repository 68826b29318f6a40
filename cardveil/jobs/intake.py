"""Ingestion job that publishes raw landing files as protected datasets with completion markers."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from cardveil.errors import ConfigurationError
from cardveil.functions import delimited, names
from cardveil.functions.columns import union_all
from cardveil.jobs import protect
from cardveil.jobs.destination import FREE, Destination
from cardveil.jobs.publish import PUBLISHED, with_outcome
from cardveil.operators import queue, records, routing
from cardveil.operators.bundles import Bundles
from cardveil.operators.lookup import broadcast_if_small
from cardveil.operators.tokenizer import TokenResolution, Tokenizer
from cardveil.sources import scratch, storage
from cardveil.sources.landing import Landing, with_unread_reason
from cardveil.sources.queue_log import (
    DROPPED,
    FAILED,
    PENDING,
    PROCESSED,
    PROCESSING,
    QueueLog,
)
from cardveil.sources.reports import Reports
from cardveil.sources.scratch import StagedTable, stage

MERGED = "merged"

# Files are processed oldest first.
_PROCESSING_ORDER = ["modified_at", "file_name"]

_log = logging.getLogger(__name__)


def is_successful() -> Column:
    """Return a predicate that is true for files that were published or merged."""
    return col("outcome").isin(PUBLISHED, MERGED)


@dataclass(frozen=True)
class Intake:
    """Validates, routes, protects and publishes files from a landing folder.

    Each run processes its files as one batch, with the same result as processing them sequentially, oldest first.
    Rejected files are reported and left in place. If ``archive`` is set, successful files are moved there.
    """

    policies: DataFrame
    tokenizer: Tokenizer
    destination: Destination
    reports: Reports
    archive: str | None = None

    def __post_init__(self) -> None:
        protect.require_private_store(self.tokenizer, self.destination.root)
        if self.archive and storage.is_inside(
            self.destination.spark, self.archive, self.destination.root
        ):
            raise ConfigurationError(
                f"the archive holds raw numbers and must lie outside {self.destination.root}"
            )

    def ingest(self, landing: Landing) -> DataFrame:
        """Process each data file and return its ``outcome``, ``data_path``, ``row_count`` and ``keys_added``."""
        outcomes = self._process(landing)
        self.clear_finished(landing, outcomes)
        return outcomes

    def work_off(self, landing: Landing, queue_log: QueueLog) -> DataFrame:
        """Enqueue and process new files, logging each status change. Return the outcomes with the final ``status``."""
        queue_log.record(
            routing.data_files(landing.files()).orderBy(_PROCESSING_ORDER),
            lit([PENDING, PROCESSING]),
        )
        return self._process_logged(landing, queue_log)

    def resume(self, landing: Landing, queue_log: QueueLog) -> DataFrame:
        """Recover the queue from its log and the landing folder, then process the pending files.

        Interrupted files are reprocessed, unlogged files are enqueued and missing files are dropped. Failed files
        need manual intervention. Returns ``recovery``, ``outcome``, ``row_count`` and ``final_status`` per file.
        """
        recovered = stage(
            queue.recover_queue(queue_log.events(), landing.files()), "recovered"
        )
        recovery = col("recovery")
        statuses = (
            when(recovery == "dropped", lit([DROPPED]))
            .when(recovery == "kept", lit([PROCESSING]))
            .when(recovery != "held", lit([PENDING, PROCESSING]))
        )
        queue_log.record(recovered.df.orderBy(_PROCESSING_ORDER), statuses)
        pending = _filter_landing(landing, recovered, ~recovery.isin("dropped", "held"))
        outcomes = self._process_logged(pending, queue_log)
        self.clear_finished(pending, outcomes)
        final_status = (
            when(recovery == "held", FAILED)
            .otherwise(col("status"))
            .alias("final_status")
        )
        report = recovered.df.join(outcomes, "file_name", "left")
        return report.select(
            "file_name", "recovery", "outcome", "row_count", final_status
        )

    def clear_finished(self, landing: Landing, outcomes: DataFrame) -> None:
        """Move published and merged files to the archive, if one is configured."""
        if self.archive is not None:
            landing.archive(outcomes.filter(is_successful()), self.archive)

    def _process_logged(self, landing: Landing, queue_log: QueueLog) -> DataFrame:
        outcomes = self._process(landing).withColumn(
            "status", when(is_successful(), PROCESSED).otherwise(FAILED)
        )
        queue_log.record(
            outcomes, array("status"), reason=when(~is_successful(), col("outcome"))
        )
        if _log.isEnabledFor(logging.INFO):
            queued, processed = outcomes.agg(
                count("*"), count_if(is_successful())
            ).first()
            _log.info(
                "files queued: %d, processed: %d, failed: %d",
                queued,
                processed,
                queued - processed,
            )
        return outcomes

    def _process(self, landing: Landing) -> DataFrame:
        # Calling faults() first loads the landing's tables, which must outlive the scratch scope used for processing.
        self.reports.write_faults(landing.faults())
        outcomes = scratch.materialize_result(
            self.destination.spark, lambda: self._outcomes(landing), "outcomes"
        )
        self.reports.write_refusals(
            outcomes.withColumn("refusal", when(~is_successful(), col("outcome")))
        )
        return outcomes.select(
            "file_name", "outcome", "data_path", "row_count", "keys_added"
        )

    def _outcomes(self, landing: Landing) -> DataFrame:
        files = self._triage(landing)
        eligible = _filter_landing(
            landing, files, (col("route") == "merge") | (col("standing") == FREE)
        )
        parsed = records.stage_chunks(
            records.parse_chunks(eligible, self.policies), merges=_can_merge()
        )
        chunks = records.exclude_token_import(parsed.df)
        validation = protect.validate_files(chunks, self.reports)

        # Mint tokens for files rejected only for leaks too, so they are already stored when the corrected file arrives.
        bundles = records.build_chunk_key_bundles(
            validation.without_refused(chunks, ["missing_column", "overlength"]),
            *_PROCESSING_ORDER,
        )
        import_pairs = (
            _extract_import_pairs(parsed.df) if parsed.metrics["merges"] else None
        )
        resolution = self._grow_map(bundles, import_pairs)

        protected = records.tokenize_chunks(
            validation.without_refused(chunks), bundles, resolution
        )
        staging = self.destination.new_staging_folder()
        staged = protect.stage_files(protected, validation, staging.path)
        outcomes = with_outcome(
            files.df, validation.df, self.destination.publish(files, staged, staging)
        )

        new_key_counts = (
            resolution.pairs.filter("is_new")
            .groupBy("file_name")
            .agg(count(lit(1)).alias("keys_added"))
        )
        outcomes = outcomes.replace(
            "merge", "bad_import" if import_pairs is None else MERGED, "outcome"
        )
        return outcomes.join(new_key_counts, "file_name", "left").fillna(
            {"keys_added": 0}
        )

    def _triage(self, landing: Landing) -> StagedTable:
        """Return each data file's ``route`` and ``standing``. Modification time and size identify its version."""
        arrivals = with_unread_reason(
            routing.classify_arrivals(landing.manifest()), landing
        )
        routed = routing.route_files(arrivals, self.policies).withColumns(
            {
                "route": when(col("ready"), col("route")).otherwise(col("unread")),
                "version": concat_ws(
                    " ",
                    col("modified_at").cast("string"),
                    col("size_bytes").cast("string"),
                ),
            }
        )
        return self.destination.with_standing(routed)

    def _grow_map(
        self, bundles: Bundles, import_pairs: DataFrame | None
    ) -> TokenResolution:
        """Resolve tokens, attributing each key to the earliest file that contains it.

        An imported token is used only if the import is the earliest file for that key.
        """
        data_keys = bundles.keys().withColumn("offered", lit(None).cast("string"))
        candidates = (
            data_keys if import_pairs is None else union_all([data_keys, import_pairs])
        )
        earliest_per_key = candidates.groupBy("card_key").agg(
            F.min(struct(*_PROCESSING_ORDER, "offered")).alias("first")
        )
        return self.tokenizer.resolve_claims(
            earliest_per_key.select("card_key", "first.file_name", "first.offered")
        )


def _filter_landing(landing: Landing, files: StagedTable, condition: Column) -> Landing:
    return landing.only(
        broadcast_if_small(files.df.filter(condition).select("file_name"), files.rows)
    )


def _can_merge() -> Column:
    """Return an aggregate over parsed chunks that checks the import has both columns and no null tokens.

    Evaluates to null if there is no import file.
    """
    keys, tokens = (
        delimited.get_column_by_name(col("columns"), col("header"), name)
        for name in ("card_key", "token")
    )
    is_valid = (
        keys.isNotNull() & tokens.isNotNull() & ~tokens.contains(delimited.NULL_CELL)
    )
    return bool_and(when(col("file_name") == names.IMPORT_FILE, is_valid))


def _extract_import_pairs(chunks: DataFrame) -> DataFrame:
    """Return the import file's key-token pairs with its processing order columns."""
    import_chunks = chunks.filter(col("file_name") == names.IMPORT_FILE)
    pairs = records.select_by_name(import_chunks, ["card_key", "token"], "modified_at")
    return pairs.withColumnRenamed("token", "offered").dropna(subset="card_key")
