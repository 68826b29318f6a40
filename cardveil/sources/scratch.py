"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result there truncates its lineage, prevents recomputation and protects it from executor loss. These
tables can contain card numbers, so each application uses its own directory with owner-only permissions. Jobs delete
their tables when they finish, and anything left over is deleted when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from cardveil.errors import ConfigurationError
from cardveil.sources import storage

# Use small row groups and check their size from the first row, to bound memory usage when individual rows are large.
_WRITE_OPTIONS = {"parquet.block.size": 32 << 20, "parquet.page.size.row.check.min": 1}

_scope: ContextVar[list["OwnFolder"] | None] = ContextVar("scratch_scope", default=None)
_roots: dict[str, str] = {}
_roots_lock = threading.Lock()


class OwnFolder:
    """A uniquely named directory owned by this run. A run only ever deletes directories that it owns."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._name = f"{label}-{uuid.uuid4().hex}"
        self._entries: list[str] = []
        self.path = f"{parent}/{self._name}"

    def list_as(self, pointer_path: str) -> bool:
        """Create a pointer file containing this directory's name. Returns False if the path already exists."""
        if created := storage.create_if_absent(
            self._spark, pointer_path, self._name, draft=f"{self.path}/_entry"
        ):
            self._entries.append(pointer_path)
        return created

    def remove(self) -> None:
        """Delete the pointer files, then recursively delete the directory."""
        for path in (*self._entries, self.path):
            fs, jpath = storage.hadoop_path(self._spark, path)
            fs.delete(jpath, True)

    def remove_at_exit(self) -> None:
        """Create the directory with owner-only permissions and register it for deletion on application exit."""
        storage.make_private_folder(self._spark, self.path)
        fs, jpath = storage.hadoop_path(self._spark, self.path)
        fs.deleteOnExit(jpath)


@dataclass(frozen=True)
class StagedTable:
    """A materialized DataFrame, with the row count and metrics observed during the write."""

    df: DataFrame
    rows: int
    metrics: dict[str, Any]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path, registered for cleanup if a scope is active."""
    scratch_dir = OwnFolder(spark, _application_root(spark), label)
    if (scratch_dirs := _scope.get()) is not None:
        scratch_dirs.append(scratch_dir)
    return scratch_dir.path


def new_timestamped_path(spark: SparkSession, parent: str) -> str:
    """Return a unique directory path for persistent output. These paths sort by creation time."""
    return OwnFolder(spark, parent, f"{datetime.now(UTC):%Y%m%dT%H%M%S}").path


def write_table(
    df: DataFrame, path: str, compression: str | None = None, **metrics: Column
) -> StagedTable:
    """Write ``df`` to a new directory and read it back, observing the row count and ``metrics`` during the write."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    observed_df = df.observe(observation, count(lit(1)).alias("rows"), *metric_exprs)
    observed_df.write.options(**_WRITE_OPTIONS).parquet(path, compression=compression)
    metric_values = dict(observation.get)
    written_df = df.sparkSession.read.schema(df.schema).parquet(storage.literal(path))
    return StagedTable(written_df, metric_values.pop("rows"), metric_values)


def stage(
    df: DataFrame, label: str, compression: str | None = None, **metrics: Column
) -> StagedTable:
    """Materialize ``df`` in scratch space. ``compression`` defaults to the session's Parquet codec."""
    return write_table(
        df, new_scratch_path(df.sparkSession, label), compression=compression, **metrics
    )


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block so that they do not accumulate."""
    scratch_dirs: list[OwnFolder] = []
    reset_token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(reset_token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Run a job, materialize its result, and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with scope():
        return write_table(job(), path).df


def _application_root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _roots_lock:
        if app_id not in _roots:
            root = OwnFolder(
                spark,
                storage.qualify_path(spark, get_checkpoint_dir(spark)),
                "cardveil",
            )
            root.remove_at_exit()
            _roots[app_id] = root.path
        return _roots[app_id]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a session on one machine may do without the setting."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster"):
        return f"file:{tempfile.gettempdir()}"
    raise ConfigurationError(
        "set spark.checkpoint.dir to a folder that all executors share"
    )
