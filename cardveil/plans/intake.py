"""Ingestion pipelines that tokenize raw deliveries and publish them as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardveil.functions import names
from cardveil.jobs import protect, publish
from cardveil.operators import records
from cardveil.plans.warehouse import Warehouse
from cardveil.sources.landing import TableLanding
from cardveil.sources.policies import Policy
from cardveil.sources.queue_log import QueueLog
from cardveil.streaming.intake import IntakeStream

PAYMENT_COLUMNS = [
    "rec_no",
    "card_no",
    "memo",
    "amount",
    "posted_stamp",
    "remark",
    "channel",
]


def _protect_extract(tables: Warehouse, table_name: str) -> DataFrame:
    (extract,) = tables.extracts(table_name)
    output_path = tables.path(f"protected/{table_name}")
    return protect.protect_extract(
        extract, tables.storing_tokenizer(), output_path, tables.reports()
    ).rows


def protect_auths(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tokenize valid authorization deliveries, write one directory per delivery, and read the output back."""
    return _protect_extract(Warehouse(spark, data_dir, work_dir), "card_auths")


def protect_notes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tokenize the card column and free text in contact-log deliveries that pass validation."""
    return _protect_extract(Warehouse(spark, data_dir, work_dir), "card_notes")


def protect_master(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tokenize the wide card master deliveries, scanning the other hundred columns for leaks in a single pass."""
    return _protect_extract(Warehouse(spark, data_dir, work_dir), "card_master")


def protect_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tokenize the text of a standalone typed table, scan its other columns, and write it all-or-nothing."""
    tables = Warehouse(spark, data_dir, work_dir)
    policy = Policy("documents", text_columns=("text",), skip_columns=("doc_id",))
    output_path = tables.path("protected/documents")
    documents_df = tables.to_search("documents")
    return protect.protect_table(
        documents_df,
        policy,
        tables.storing_tokenizer(),
        output_path,
        is_repeatable=True,
    )


def protect_landing_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tokenize each valid landing file, write it as Parquet with its own header, and return the output cells."""
    tables = Warehouse(spark, data_dir, work_dir)
    output_path = tables.path("protected/landing")
    tokenizer = tables.storing_tokenizer()
    result = protect.protect_files(
        tables.landing(),
        tables["table_policies"],
        tokenizer,
        output_path,
        tables.reports(),
    )
    return records.explode_cells(records.explode_columns(result.rows))


def combine_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Union all accepted ``payments`` deliveries by column name and write them as one tokenized table."""
    tables = Warehouse(spark, data_dir, work_dir)
    landing = TableLanding(
        tables["landing_files"].filter(
            names.extract_table_name(col("file_name")) == "payments"
        )
    )
    tokenizer = tables.storing_tokenizer()
    result = protect.protect_files(
        landing, tables["table_policies"], tokenizer, None, tables.reports()
    )
    name_date = names.name_date(col("file_name")).alias("name_date")
    return tables.save(
        "combined/payments",
        records.select_by_name(result.rows, PAYMENT_COLUMNS, name_date),
    )


def publish_extracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each extract delivery to its dated directory, then write its marker. Return one outcome per delivery."""
    tables = Warehouse(spark, data_dir, work_dir)
    return publish.publish_extracts(
        tables.extracts(),
        tables["table_policies"],
        tables.storing_tokenizer(),
        tables.destination(),
        tables.reports(),
    )


def ingest_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the landing directory once and return each data file's outcome and number of keys added."""
    tables = Warehouse(spark, data_dir, work_dir)
    return tables.intake().ingest(tables.landing())


def resume_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume ingestion from the queue log and return the outcome of each queued or landed file."""
    tables = Warehouse(spark, data_dir, work_dir)
    queue_log = QueueLog(spark, tables.path("queue"), adopted=tables["queue_events"])
    intake = tables.intake(archive=True)
    return intake.resume(tables.landing().without_archived(intake.archive), queue_log)


def stream_ingest_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run streaming ingestion over the landing files, restarting between batches."""
    tables = Warehouse(spark, data_dir, work_dir)
    folder = tables.stream_folder("intake", "landing_files")
    queue_log = QueueLog(spark, tables.path("queue"))
    return IntakeStream(spark, folder, tables.intake(), queue_log).catch_up(
        tables.location("landing_files"), batches=3
    )
