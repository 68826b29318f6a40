"""Recover interrupted or corrupted uploads from another writer's staging area."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from cardveil.functions import names
from cardveil.functions.columns import sum_or_zero, union_all
from cardveil.operators.routing import route_files
from cardveil.sources import scratch, storage
from cardveil.sources.reports import Reports
from cardveil.sources.scratch import StagedTable, stage
from cardveil.sources.transfer import (
    FileSystemClient,
    for_each_file,
    escapes_root,
    list_folder,
    repartition_files,
    write_marker,
)

INTACT = "intact"
FINISHED = "finished"
FAILED = "failed"

_ACTIONS = ("copied", "replaced", "kept")
_ATTEMPTS = 2


def finish_uploads(
    staging_path: str, destination: str, policies: DataFrame, reports: Reports
) -> DataFrame:
    """Sync the part files of each complete ``staging_path/stem/`` to the destination, then write its marker.

    A part is ``copied`` if missing, ``replaced`` if its MD5 differs and ``kept`` if it matches. Other objects at
    the destination are counted as ``extra``. Extra objects and existing markers are not modified, so the job is
    idempotent: a second run writes nothing.

    Returns one row per stem that has at least one part, with one of these ``outcome`` values:

    - ``incomplete``: the staging folder has no ``_SUCCESS`` file.
    - ``unroutable``: the name does not map to a destination.
    - ``failed``: an upload failed twice. The failure is reported and no marker is written.
    - ``intact``: nothing had to be written.
    - ``finished``: the upload was completed by this run.
    """
    spark = policies.sparkSession
    source_root = storage.qualify_path(spark, storage.require_path(spark, staging_path))
    target_root = storage.qualify_path(spark, destination)

    def run() -> DataFrame:
        uploads = _list_uploads(source_root, policies)
        ready = uploads.df.filter("outcome is null")
        skipped = uploads.df.filter("outcome is not null")
        synced = ready.drop("outcome", "parts").join(
            _sync_parts(ready, uploads, source_root, target_root), "stem"
        )
        finalized = stage(
            _write_markers(
                repartition_files(synced, uploads.rows, "stem"), target_root
            ),
            "closed",
        ).df
        failures = finalized.filter(col("outcome") == FAILED)
        rejection_columns = {
            "refusal": lit("upload_failed"),
            "columns": array().cast("array<string>"),
        }
        reports.write_refusals(failures.withColumns(rejection_columns))
        outcomes = finalized.select(
            "stem", "outcome", "data_path", *_ACTIONS, "extra", "marker_written"
        )
        return union_all([outcomes, skipped.select("stem", "outcome")])

    return scratch.materialize_result(spark, run, "uploads")


def _list_uploads(source_root: str, policies: DataFrame) -> StagedTable:
    """List each stem's ``parts`` and destination, setting ``outcome`` only for the stems to skip."""

    def inspect_folder(fs: FileSystemClient, folder: dict) -> dict:
        sizes = {
            entry.base_name: entry.size
            for entry in fs.entries(f"{source_root}/{folder['stem']}")
            if entry.is_file
        }
        parts = [
            name for name in sizes if name != "_SUCCESS" and not name.endswith(".crc")
        ]
        return {
            "parts": parts,
            "size": sum(sizes[name] for name in parts),
            "is_complete": "_SUCCESS" in sizes,
        }

    folders = list_folder(policies.sparkSession, source_root).filter("not is_file")
    stems = stage(folders.select(col("file_name").alias("stem")), "stems")
    added_schema = "parts array<string>, size bigint, is_complete boolean"
    listing = stage(
        for_each_file(
            repartition_files(stems.df, stems.rows, "stem"),
            inspect_folder,
            added_schema,
            source_root,
        ),
        "staged",
    ).df
    uploads = listing.filter("size(parts) > 0").withColumn(
        "file_name", concat("stem", lit(names.DATA_SUFFIX))
    )
    outcome = when(~col("is_complete"), "incomplete").when(
        col("route") != "protect", "unroutable"
    )
    routed = route_files(uploads, policies).withColumn("outcome", outcome)
    return stage(
        routed, "routed", parts=sum_or_zero(size("parts")), size=sum_or_zero("size")
    )


def _run_with_retry[T](operation: Callable[[], T]) -> T | None:
    for _ in range(_ATTEMPTS):
        with suppress(OSError):
            return operation()
    return None


def _sync_parts(
    ready: DataFrame, uploads: StagedTable, source_root: str, target_root: str
) -> DataFrame:
    """Sync part files to the destination and return per-stem counts of ``parts`` and of each action taken."""

    def sync_part(fs: FileSystemClient, part: dict) -> dict:
        source_path = f"{source_root}/{part['stem']}/{part['name']}"
        target_path = f"{target_root}/{part['data_path']}{part['name']}"

        def copy_if_needed() -> str:
            target_existed = fs.exists(target_path)
            if target_existed and fs.digest(target_path) == fs.digest(source_path):
                return "kept"
            fs.copy(source_path, target_path)
            return "replaced" if target_existed else "copied"

        return {
            "action": (
                None
                if escapes_root(part["data_path"])
                else _run_with_retry(copy_if_needed)
            )
        }

    parts = ready.select("stem", "data_path", explode("parts").alias("name"))
    repartitioned = repartition_files(
        parts, uploads.metrics["parts"], "stem", "name", size=uploads.metrics["size"]
    )
    synced = stage(
        for_each_file(
            repartitioned, sync_part, "action string", source_root, target_root
        ),
        "synced",
    ).df
    action_counts = [
        count_if(col("action") == action).alias(action) for action in _ACTIONS
    ]
    return synced.groupBy("stem").agg(count("*").alias("parts"), *action_counts)


def _write_markers(synced: DataFrame, target_root: str) -> DataFrame:
    def finalize_upload(fs: FileSystemClient, upload: dict) -> dict:
        marker_path = f"{target_root}/{upload['marker_path']}"
        marker_existed = fs.exists(marker_path)
        all_parts_synced = sum(upload[action] for action in _ACTIONS) == upload["parts"]
        if not (
            all_parts_synced and _run_with_retry(lambda: write_marker(fs, marker_path))
        ):
            return {"outcome": FAILED, "extra": None, "marker_written": False}
        return {
            "outcome": (
                INTACT
                if marker_existed and upload["kept"] == upload["parts"]
                else FINISHED
            ),
            "extra": len(fs.names_below(f"{target_root}/{upload['data_path']}"))
            - upload["parts"],
            "marker_written": not marker_existed,
        }

    return for_each_file(
        synced,
        finalize_upload,
        "outcome string, extra bigint, marker_written boolean",
        target_root,
    )
