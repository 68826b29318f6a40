"""Tests for reading landing files from disk. All content is synthetic, including the deliberately corrupted bytes."""

import os
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from cardveil.errors import ConfigurationError
from cardveil.operators import records
from cardveil.sources import landing_folder
from cardveil.sources.extracts import read_extract
from cardveil.sources.landing import TableLanding
from cardveil.sources.landing_folder import FolderLanding
from cardveil.sources.policies import policies_from_json
from cardveil.sources.transfer import (
    FileSystemClient,
    column_names,
    get_file_system_client,
)
from tests.support import (
    read_files_recursively,
    write_landing_files,
    rows,
    session_settings,
    table,
)


def collect_records(landing, policies):
    return rows(records.read_records(landing, policies))


def test_split_reads_match_whole_file_reads(spark, awkward_dir, tmp_path, either_size):
    file_rows = pq.read_table(f"{awkward_dir}/landing_files.parquet").to_pylist()
    folder = write_landing_files(
        tmp_path,
        {
            row["file_name"]: row["file_text"]
            for row in file_rows
            if row["file_text"] is not None
        },
    )
    table_landing = TableLanding(
        spark.read.parquet(f"{awkward_dir}/landing_files.parquet").dropna()
    )
    policies = spark.read.parquet(f"{awkward_dir}/table_policies.parquet")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(
        spark, small_split_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        folder_landing = FolderLanding(spark, folder)
        # Partial uploads and ignored files are listed but never opened, so their line feed count is null.
        expected_manifest = table_landing.manifest().selectExpr(
            "file_name", "size_bytes", "if(file_name like '%.csv', line_feeds, null)"
        )
        assert rows(folder_landing.manifest().drop("modified_at")) == rows(
            expected_manifest
        )
        assert rows(folder_landing.headers()) == rows(table_landing.headers())
        assert collect_records(folder_landing, policies) == collect_records(
            table_landing, policies
        )


def test_handles_special_file_names_bom_and_invalid_utf8(spark, tmp_path):
    files = {
        "a b+c%20[1]*.csv": b"\xef\xbb\xbfid,memo\n007,x",
        "broken.csv": b"id\n\xff1\n",
        "empty.csv": b"",
    }
    landing = FolderLanding(spark, write_landing_files(tmp_path / "in {x}", files))
    write_landing_files(tmp_path / "in {x}" / "below", {"deeper.csv": "id\n1\n"})
    assert rows(landing.manifest(), "file_name", "line_feeds") == list(
        zip(files, [1, 2, 0])
    )
    assert collect_records(landing, policies_from_json(spark, {})) == [
        ("a b+c%20[1]*.csv", 1, ["id", "memo"], ["007", "x"]),
        ("broken.csv", 1, ["id"], ["\N{REPLACEMENT CHARACTER}1"]),
    ]
    assert rows(landing.faults()) == [("broken.csv", "not_utf8", "lines: 1")]


def test_file_that_grows_after_listing_is_reported_unreadable(spark, tmp_path):
    landing = FolderLanding(
        spark,
        write_landing_files(
            tmp_path, {"growing.csv": "id\n1\n", "still.csv": "id\n1\n"}
        ),
    )
    landing.files()
    write_landing_files(tmp_path, {"growing.csv": "id\n1\n22222\n"})
    assert rows(landing.manifest(), "file_name", "line_feeds") == [
        ("growing.csv", None),
        ("still.csv", 2),
    ]
    assert rows(landing.chunks(), "file_name") == [("still.csv",)]
    assert rows(landing.faults()) == [
        ("growing.csv", "unreadable", "it changed while it was being read")
    ]


@pytest.mark.parametrize("named", [False, True], ids=["whole folder", "named files"])
def test_reads_files_with_names_spark_ignores_or_rejects(
    spark, tmp_path, monkeypatch, named
):
    monkeypatch.setattr(landing_folder, "_DIRECT_PART_BYTES", 3)
    file_names = [".x.csv", "_a=b.csv", "_x.csv", "plain.csv", "x_2025-01-02T10:00.csv"]
    folder = write_landing_files(
        tmp_path, dict.fromkeys(file_names, b"\xef\xbb\xbfid\r\n\n1\n22\n333")
    )
    landing = FolderLanding(
        spark, folder, [*file_names, "withdrawn.csv"] if named else None
    )
    assert rows(landing.manifest(), "file_name", "line_feeds") == [
        (name, 4) for name in file_names
    ]
    assert landing.faults() is None
    expected = [
        (name, number, ["id"], [str(number) * number])
        for name in file_names
        for number in (1, 2, 3)
    ]
    assert collect_records(landing, policies_from_json(spark, {})) == expected


def test_files_listed_in_dataframe_are_fully_read_across_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing_folder, "_DIRECT_PART_BYTES", 3)
    files = {"_a:b.csv": b"\xef\xbb\xbfid\r\n\n1\n22\n333", "a.csv": "id\n1\n22\n333\n"}
    files |= {"empty.csv": "", "grows.csv": "id"}
    file_names_df = table(spark, "file_name string", *zip([*files, "withdrawn.csv"]))
    landing = FolderLanding(
        spark,
        write_landing_files(tmp_path, files | {"other.csv": "id\n1"}),
        file_names_df,
    )
    landing.files()
    write_landing_files(tmp_path, {"grows.csv": "id\n22222\n"})
    assert rows(landing.manifest(), "file_name", "line_feeds") == list(
        zip(files, [4, 4, 0, None])
    )
    assert rows(landing.chunks().filter("file_name = 'a.csv'"), "part") == [
        (0,),
        (3,),
        (6,),
    ]
    expected = [
        (name, n, ["id"], [str(n) * n])
        for name in ("_a:b.csv", "a.csv")
        for n in (1, 2, 3)
    ]
    assert collect_records(landing, policies_from_json(spark, {})) == expected


def test_archive_skips_redelivered_file(spark, tmp_path):
    landing = FolderLanding(
        spark,
        write_landing_files(
            tmp_path / "in", {"a b.csv": "1", "again.csv": "2", "other.csv": "3"}
        ),
    )
    landing.files()
    os.utime(tmp_path / "in" / "again.csv")
    remaining = landing.archive(
        table(spark, "file_name string", ("a b.csv",), ("again.csv",)),
        str(tmp_path / "archive"),
    )
    assert rows(remaining.files(), "file_name") == [("again.csv",), ("other.csv",)]
    assert read_files_recursively(tmp_path / "archive") == {
        "20231114221320/a b.csv": b"1"
    }


def test_missing_landing_folder_raises_configuration_error(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        FolderLanding(spark, str(tmp_path / "mistyped"))


def test_read_extract_reads_columns_as_strings(spark, tmp_path):
    path = (
        write_landing_files(
            tmp_path, {"t.csv": 'id\tmemo\n007\t"say ""hi""\nthen\tgo"\n008\t\n'}
        )
        + "/t.csv"
    )
    assert rows(read_extract(spark, path, "\t", multi_line=True)) == [
        ("007", 'say "hi"\nthen\tgo'),
        ("008", None),
    ]


def test_empty_and_duplicate_headers_get_unique_column_names():
    assert column_names(["a", "", "A", "b", "a0"]) == ["a0_", "_c1", "A2", "b", "a0"]


def test_copy_leaves_no_output_on_checksum_mismatch(tmp_path, monkeypatch):
    write_landing_files(tmp_path, {"source": "content"})
    monkeypatch.setattr(FileSystemClient, "digest", lambda *_: "another digest")
    with pytest.raises(OSError, match="differs"):
        FileSystemClient().copy(
            f"file:{tmp_path}/source", f"file:{tmp_path}/out/target"
        )
    assert read_files_recursively(tmp_path / "out") == {}


def test_object_store_uses_hadoop_file_system_with_session_conf(spark, monkeypatch):
    monkeypatch.setattr(
        "pyarrow.fs.HadoopFileSystem", lambda host, port, extra_conf: extra_conf
    )
    settings, path = get_file_system_client(spark, "abfss://box@made-up/").locate(
        "abfss://box@made-up/a/b"
    )
    assert (settings["fs.defaultFS"], path) == (
        "abfss://box@made-up/",
        "/a/b",
    ) and "fs.abfss.impl" in settings


def test_s3_settings_are_passed_to_arrow_client_without_libhdfs(monkeypatch):
    monkeypatch.setattr(
        "pyarrow.fs.HadoopFileSystem", Mock(side_effect=OSError("no libhdfs"))
    )
    # Dummy settings; resolving a path sends no request.
    settings = {
        "endpoint.region": "made-up-1",
        "endpoint": "store.invalid",
        "access.key": "a",
        "secret.key": "b",
    }
    file_system, path = FileSystemClient(
        {f"fs.s3a.{name}": value for name, value in settings.items()}
    ).locate("s3a://bucket/a/b")
    assert (file_system.type_name, file_system.region, path) == (
        "s3",
        "made-up-1",
        "bucket/a/b",
    )
