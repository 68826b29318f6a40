"""Pure-Python reference implementations of the tokenization rules, and helpers for comparing results."""

import os
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardveil.services.configured import Services
from cardveil.services.ff1 import FF1Service
from cardveil.services.rehearsal import REHEARSAL_SERVICE
from cardveil.services.remote import ServiceSettings, http_service
from cardveil.settings import BROADCAST_ROWS_CONF, SLICE_ROWS_CONF

# Disable broadcast joins, treat keys with only a few rows as hot, and use a time zone with daylight saving time.
LARGE_INPUT_CONF = {
    BROADCAST_ROWS_CONF: "0",
    SLICE_ROWS_CONF: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

CARD_CANDIDATE_PATTERN = re.compile(
    r"(?<![0-9])0{0,2}(?:[0-9]{14,16}|(?:[0-9]{4}[-\s]){3}[0-9]{2,4})(?![0-9])",
    re.ASCII,
)

# Public test card numbers, not real accounts.
VISA = "4111111111111111"
MASTERCARD = "5555555555554444"
AMEX = "378282246310005"

# Publicly known FF1 secret, for tests only.
FF1_SECRET = bytes(range(16))


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def append_check_digit(payload: str) -> str:
    return next(
        payload + digit for digit in "0123456789" if is_luhn_valid(payload + digit)
    )


def key_of(value: str | None) -> str | None:
    return (
        None
        if value is None or len(value) > 16
        else re.sub("[^0-9]", "", value).zfill(16)
    )


def expected_token(card_number: str) -> str:
    return f"{(int(card_number) * 773 + 1234567890123457) % 10**16:016d}"


def make_fake_services() -> Services:
    """Build a registry with the rehearsal service, a stubbed HTTP service using the same formula, and FF1."""
    settings = ServiceSettings("test:login", "test:encode", "made-up", "made-up")

    def fake_transport(
        _settings: ServiceSettings, url: str, body: dict, _session: str | None
    ) -> tuple[int, dict]:
        if url == "test:login":
            return 200, {"auth": {"client_token": "made-up"}}
        tokens = [
            (int(item["value"]) * 773 + 1234567890123457) % 10**16
            for item in body["batch_input"]
        ]
        return 200, {
            "data": {
                "batch_results": [
                    {"encoded_value": f"{token:016d}"} for token in tokens
                ]
            }
        }

    return Services(
        REHEARSAL_SERVICE,
        http_service(settings, fake_transport),
        FF1Service(FF1_SECRET),
    )


def protected_text(text: str | None) -> str | None:
    def tokenize_match(match: re.Match) -> str:
        digits = re.sub("[^0-9]", "", match[0])
        return expected_token(digits) if is_luhn_valid(digits) else match[0]

    return None if text is None else CARD_CANDIDATE_PATTERN.sub(tokenize_match, text)


def table(spark: SparkSession, ddl: str, *values: tuple) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_landing_files(
    directory: Path, files: dict[str, str | bytes], first_time: int = 1_700_000_000
) -> str:
    """Simulate uploads by writing each file atomically, with an mtime one minute later than the previous file's."""
    directory.mkdir(parents=True, exist_ok=True)
    for index, (name, content) in enumerate(files.items()):
        temp_file = directory / ".upload"
        temp_file.write_bytes(content.encode() if isinstance(content, str) else content)
        os.utime(temp_file, (first_time + 60 * index,) * 2)
        temp_file.rename(directory / name)
    return str(directory)


def read_files_recursively(directory: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def read_parquet_records(directory: Path) -> list[dict]:
    """Read a Parquet directory's rows in order with PyArrow, independently of Spark."""
    return [
        record
        for part in sorted(directory.glob("*.parquet"))
        for record in pq.ParquetFile(part).read().to_pylist()
    ]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def _counted(table: pa.Table) -> Counter:
    def normalize(value):
        return (
            tuple(value)
            if isinstance(value, list)
            else round(value, 9) if isinstance(value, float) else value
        )

    return Counter(
        zip(*[map(normalize, column.to_pylist()) for column in table.columns])
    )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> pa.Table:
    expected = run_sql(statement, data_dir)
    actual = df.toArrow()
    assert df.columns == expected.column_names and len(expected) > 0
    actual_counts = _counted(actual)
    expected_counts = _counted(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    return actual


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
