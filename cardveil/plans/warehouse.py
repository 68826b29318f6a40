"""Access to a directory with one ``name.parquet`` per table: card extracts, the token map and ingestion records."""

import secrets
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardveil.functions.columns import union_all
from cardveil.jobs.destination import Destination
from cardveil.jobs.intake import Intake
from cardveil.operators.profiling import card_values
from cardveil.operators.segments import extract_text_keys
from cardveil.operators.tokenizer import Tokenizer, TokenLookup, read_token_map
from cardveil.services import TokenService
from cardveil.services.configured import configured_service
from cardveil.sources import storage
from cardveil.sources.extracts import Extract, read_text_table
from cardveil.sources.landing import TableLanding
from cardveil.sources.policies import get_table_policies
from cardveil.sources.reports import Reports
from cardveil.sources.scratch import new_scratch_path
from cardveil.sources.token_store import TokenStore
from cardveil.sources.versioned import VersionedTable

# For each extract, the columns that hold a single card number.
CARD_COLUMNS = {
    "card_auths": ["card_no", "account_no"],
    "card_notes": ["card_no"],
    "card_master": ["card_no", "parent_card_no"],
}
NOTE_COLUMNS = [f"note_{number}" for number in range(1, 8)]

# Tables that are mostly free text, which is far more expensive to search than to read.
_TEXT_TABLES = ("card_notes", "documents", "pages")

# Snapshot time of the warehouse's directory listings, and the cutoff for model training data.
LISTED_AT = datetime(2025, 2, 1)
TRAINING_CUTOFF = datetime(2025, 1, 1)


class Warehouse:
    """Provides read-only access to the tables in ``data_dir``, and a ``work_dir`` for all job output.

    Unmapped keys are sent to the configured token service; see :mod:`cardveil.services.configured`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self._data_dir = data_dir
        self._work_dir = work_dir
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self.spark.read.parquet(
                storage.literal(self.location(table))
            )
        return self._tables[table]

    def location(self, table: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self._data_dir}/{table}.parquet"

    def to_search(self, table: str) -> DataFrame:
        """Read a table for cell scanning, partitioned across all cores if it is mostly free text."""
        if table not in _TEXT_TABLES:
            return self[table]
        return read_text_table(self.spark, self.location(table))

    def path(self, name: str) -> str:
        """Return a path under the work directory."""
        self._work_dir = self._work_dir or new_scratch_path(self.spark, "work")
        return f"{self._work_dir}/{name}"

    def stream_folder(self, name: str, table: str) -> str:
        """Return a stream's directory. A single-file table is a full snapshot, so each version starts a new stream."""
        if storage.is_file(self.spark, self.location(table)):
            return self.path(
                f"{name}/{storage.file_version(self.spark, self.location(table))}"
            )
        return self.path(name)

    def secret(self, name: str) -> bytes:
        """Return a random secret, generated once per work directory and readable only by its owner."""
        secrets_dir = self.path("secrets")
        if not storage.exists(self.spark, path := f"{secrets_dir}/{name}"):
            storage.make_private_folder(self.spark, secrets_dir)
            storage.create_if_absent(
                self.spark,
                path,
                secrets.token_hex(32),
                draft=f"{secrets_dir}/_{secrets.token_hex(8)}",
            )
        return bytes.fromhex(storage.read_small_text(self.spark, path))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in the work directory with ``df`` and read it back."""
        return VersionedTable(self.spark, self.path(name), df.schema).replace(df).df

    def extracts(self, *tables: str) -> list[Extract]:
        """Return the given extracts (default: all) with their policies. The first column is the row ID."""
        policies = get_table_policies(self["table_policies"], *(tables or CARD_COLUMNS))
        dfs = {table: self.to_search(table) for table in policies}
        return [
            Extract(dfs[table], policy, dfs[table].columns[0])
            for table, policy in policies.items()
        ]

    def card_values(self, *columns: str) -> DataFrame:
        """Unpivot the given card columns (default: all) of every extract into one row per value."""
        return union_all(
            card_values(table, self[table], columns or defaults)
            for table, defaults in CARD_COLUMNS.items()
        )

    def used_keys(self) -> DataFrame:
        """Return the ``card_key`` of every card column value and every card number in the notes."""
        return (
            self.card_values()
            .select("card_key")
            .union(extract_text_keys(self.to_search("card_notes"), NOTE_COLUMNS))
        )

    def landing(self) -> TableLanding:
        """Return the landing zone backed by the ``landing_files`` table."""
        return TableLanding(self["landing_files"])

    def token_map(self) -> TokenLookup:
        """Return the effective token map."""
        return read_token_map(self["token_map"])

    def service(self) -> TokenService:
        """Return the configured service that mints tokens for unmapped keys."""
        return configured_service(self.spark)

    def tokenizer(self) -> Tokenizer:
        """Return a tokenizer for analysis queries that does not persist new pairs."""
        return Tokenizer(self["token_map"], self.service())

    def storing_tokenizer(self) -> Tokenizer:
        """Return a tokenizer that persists new pairs before using them, for jobs that write tokens."""
        return Tokenizer(self.store, self.service())

    @cached_property
    def store(self) -> TokenStore:
        """The token store in the work directory, which extends the warehouse's token map."""
        return TokenStore(self.spark, self.path("token_map"), adopted=self["token_map"])

    def reports(self) -> Reports:
        """Return the report store for rejections and findings."""
        return Reports(self.spark, self.path("reports"))

    def destination(self) -> Destination:
        """Return the publishing destination, whose pre-existing objects are listed in ``storage_objects``."""
        return Destination(
            self.spark,
            self.path("published"),
            self.path("publishing"),
            self["storage_objects"],
        )

    def intake(self, archive: bool = False) -> Intake:
        """Build an ingestion job that writes to the work directory."""
        archive_dir = self.path("archive") if archive else None
        policies_df = self["table_policies"]
        return Intake(
            policies_df,
            self.storing_tokenizer(),
            self.destination(),
            self.reports(),
            archive_dir,
        )
