"""Tests for file operations that run inside Spark tasks."""

import gc
import os
import sys
from collections.abc import Callable
from itertools import pairwise

from pyspark import TaskContext

from cardveil.settings import get_parallelism
from cardveil.sources.transfer import FileSystemClient, _freeze_imports, for_each_file
from tests.support import rows, table


def probe_reused_workers(spark, probe: Callable[[], bool]) -> set[bool]:
    """Return the distinct results of ``probe`` from file tasks that ran on a reused Python worker."""

    def run_probe(_fs: FileSystemClient, _row: dict) -> dict:
        return {
            "worker": os.getpid(),
            "attempt": TaskContext.get().taskAttemptId(),
            "answer": probe(),
        }

    num_tasks = 4 * get_parallelism(spark)
    result_schema = "worker bigint, attempt bigint, answer boolean"
    results = rows(
        for_each_file(
            spark.range(num_tasks, numPartitions=num_tasks),
            run_probe,
            result_schema,
            "file:/",
        ).drop("id")
    )
    return {
        result
        for (previous_pid, *_), (pid, _, result) in pairwise(results)
        if pid == previous_pid
    }


def test_gc_skips_imported_libraries_after_file_task(spark):
    def gc_scans_libraries() -> bool:
        module_ids = {
            id(sys.modules.get(name)) for name in ("pandas", "pyarrow", "pyspark")
        }
        return not module_ids.isdisjoint(map(id, gc.get_objects()))

    driver_freeze_count = gc.get_freeze_count()
    assert probe_reused_workers(spark, gc_scans_libraries) == {False}
    assert gc.get_freeze_count() == driver_freeze_count


def test_gc_freeze_runs_once_per_worker_so_new_objects_stay_collectable(spark):
    def gc_scans_new_objects() -> bool:
        if "pandas" not in sys.modules:
            return False
        new_objects = [[] for _ in range(100_000)]
        _freeze_imports()
        return any(obj is new_objects for obj in gc.get_objects())

    assert probe_reused_workers(spark, gc_scans_new_objects) == {True}


def test_for_each_file_handles_nulls_duplicates_and_empty_input(spark):
    def get_path_length(_fs: FileSystemClient, row: dict) -> dict:
        return {"length": len(row["path"] or "")}

    paths = table(spark, "path string", (None,), ("",), ("a",), ("a",)).repartition(8)
    assert rows(for_each_file(paths, get_path_length, "length int", "file:/")) == [
        (None, 0),
        ("", 0),
        ("a", 1),
        ("a", 1),
    ]
    assert (
        rows(
            for_each_file(
                table(spark, "path string"), get_path_length, "length int", "file:/"
            )
        )
        == []
    )
