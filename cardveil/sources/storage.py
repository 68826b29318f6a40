"""Thin wrappers around the Hadoop FileSystem API, so that paths resolve the same way as in Spark's readers."""

import os
import re
from contextlib import closing
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardveil.errors import ConfigurationError


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    jpath = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def file_system_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop file system configuration, including credentials."""
    return dict(spark._jsc.hadoopConfiguration().getValByRegex(r"^d?fs\."))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, taking a missing scheme and authority from the default file system."""
    fs, jpath = hadoop_path(spark, path)
    return fs.makeQualified(jpath).toString()


def is_inside(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` equals ``directory`` or is nested under it."""
    return f"{qualify_path(spark, path)}/".startswith(
        qualify_path(spark, directory).rstrip("/") + "/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jpath = hadoop_path(spark, path)
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, jpath = hadoop_path(spark, path)
    return fs.isFile(jpath)


def file_version(spark: SparkSession, path: str) -> str:
    """Return a version identifier built from the file's modification time and size."""
    fs, jpath = hadoop_path(spark, path)
    status = fs.getFileStatus(jpath)
    return f"{status.getModificationTime()}-{status.getLen()}"


def folder_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, jpath = hadoop_path(spark, directory)
    return fs.getContentSummary(jpath).getLength()


def count_entries(spark: SparkSession, directory: str) -> int:
    """Count the non-hidden entries in a directory."""
    fs, pattern = hadoop_path(spark, f"{literal(directory)}/[^._]*")
    return len(fs.globStatus(pattern))


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``ConfigurationError`` if it does not exist."""
    if not exists(spark, path):
        raise ConfigurationError(f"there is no file or folder at {path}")
    return path


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a configuration file, on the driver."""
    if not is_file(spark, path):
        raise ConfigurationError(f"there is no file at {path}")
    fs, jpath = hadoop_path(spark, path)
    with closing(fs.open(jpath)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig", errors="replace")


def parquet_layout(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return the size in bytes and the row group count of a Parquet file, or None for a directory."""
    fs, jpath = hadoop_path(spark, path)
    status = fs.getFileStatus(jpath)
    if not status.isFile():
        return None
    footer = _java_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter(fs.getConf(), jpath)
    return status.getLen(), footer.getBlocks().size()


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, jpath = hadoop_path(spark, directory)
    if not fs.exists(jpath):
        return []
    # Join the paths in the JVM to avoid several Py4J calls per entry.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(jpath)
    )
    joined_paths = (
        _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, jpath = hadoop_path(spark, path)
    fs.mkdirs(jpath)


def make_private_folder(spark: SparkSession, path: str) -> None:
    """Create a directory with owner-only permissions, if the file system supports them."""
    fs, jpath = hadoop_path(spark, path)
    fs.mkdirs(jpath)
    fs.setPermission(
        jpath, _java_class(spark, "org.apache.hadoop.fs.permission.FsPermission")("700")
    )


def create_if_absent(spark: SparkSession, path: str, text: str, draft: str) -> bool:
    """Atomically create a small text file via a new temporary file, ``draft``. Returns False if ``path`` exists."""
    fs, target = hadoop_path(spark, qualify_path(spark, path))
    source = hadoop_path(spark, qualify_path(spark, draft))[1]
    with closing(fs.create(source, False)) as stream:
        stream.write(text.encode())
    fs.mkdirs(target.getParent())
    if target.toUri().getScheme() != "file":
        return not fs.exists(target) and fs.rename(source, target)
    # Only the local file system lets a rename overwrite an existing file, so use a hard link there instead.
    try:
        os.link(source.toUri().getPath(), target.toUri().getPath())
    except FileExistsError:
        return False
    return True


def literal(path: str) -> str:
    """Escape glob characters in a path, for readers that treat paths as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``number`` of every input file of ``df``, including files that produce no rows."""
    paths = pa.array(sorted(unquote(uri) for uri in df.inputFiles()), pa.string())
    file_numbers = pa.array(range(len(paths)), pa.int32())
    return df.sparkSession.createDataFrame(
        pa.table({"path": paths, "number": file_numbers})
    )
