"""Publish date-partitioned Parquet folders, each followed by an empty completion marker. Nothing is overwritten."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, format_string, lit, md5, when

from cardveil.functions.columns import union_all
from cardveil.operators.routing import with_destination_stats
from cardveil.sources import parts, storage, transfer
from cardveil.sources.parts import DELIVERY
from cardveil.sources.scratch import OwnFolder, StagedTable, stage
from cardveil.sources.versioned import MergedTable

FREE = "free"
TAKEN = "taken"
BEGUN = "begun"
DONE = "done"

_JOURNAL_SCHEMA = (
    "table_name string, file_name string, version string, attempt bigint, marker_path string, "
    "source string, target string, rows bigint"
)


def _get_latest_attempts(journal: DataFrame) -> DataFrame:
    latest = F.max("attempt").over(Window.partitionBy(*DELIVERY))
    return (
        journal.withColumn("latest", latest).filter("attempt = latest").drop("latest")
    )


class Destination:
    """Publishes staged deliveries under ``root``, at most once each.

    Part files are written once to a hidden folder under ``root`` and then renamed. Before the rename, their source
    and target paths are recorded in a write-ahead journal in ``state_folder``. On restart, the journal distinguishes
    this job's incomplete writes from other writers' data, and publishing resumes with the same files. ``inventory``
    optionally lists objects that count as published but are not under ``root``, such as those in cold storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        state_folder: str,
        inventory: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = storage.qualify_path(spark, root).rstrip("/")
        self._journal = MergedTable(
            spark, f"{state_folder}/journal", _JOURNAL_SCHEMA, _get_latest_attempts
        )
        self._inventory = inventory

    def with_standing(self, routed: DataFrame) -> StagedTable:
        """Add each routed delivery's publish status as ``standing``, which is null unless its route is ``protect``.

        It is *free* if neither data nor marker exists, *begun* or *done* if they come from a previous attempt at
        the same file ``version``, and *taken* otherwise. An unversioned delivery with a marker is always *taken*.
        The journal is read only if some delivery has existing output, as counted by the ``present`` metric.
        """
        has_output = expr("has_data or marked")
        deliveries = stage(
            self._with_presence(routed), "deliveries", present=count_if(has_output)
        )
        status = when(col("route") != "protect", None).when(
            ~has_output & ~col("listed"), FREE
        )
        if not deliveries.metrics["present"]:
            return replace(
                deliveries,
                df=deliveries.df.select(
                    *routed.columns, status.otherwise(TAKEN).alias("standing")
                ),
            )

        attempts = (
            self._attempts_at(deliveries.df)
            .select(*DELIVERY, col("version").alias("tried"), "attempt")
            .distinct()
        )
        is_retry = expr("attempt is not null and version <=> tried")
        status = (
            status.when(is_retry & expr("marked and version is not null"), DONE)
            .when(is_retry & expr("has_data and not marked"), BEGUN)
            .otherwise(TAKEN)
        )
        classified = deliveries.df.join(attempts, DELIVERY, "left").select(
            *routed.columns, status.alias("standing")
        )
        return replace(deliveries, df=stage(classified, "standings").df)

    def new_staging_folder(self) -> OwnFolder:
        """Return a staging folder for tokenized part files that survives restarts and is hidden from readers."""
        return OwnFolder(self.spark, self.root, "_staging")

    def publish(
        self, deliveries: StagedTable, new_parts: DataFrame, staging: OwnFolder
    ) -> DataFrame:
        """Publish new part files, resume interrupted deliveries, and return published deliveries with a ``row_count``.

        ``deliveries`` comes from :meth:`with_standing`; ``new_parts`` lists the complete part files in ``staging``.
        """
        # The hash prevents part file name collisions when two deliveries map to the same folder.
        target = format_string(
            "%spart-%05d-%s.parquet", "data_path", "part_no", md5("source")
        ).alias("target")
        attempt_number = self._journal.next_number()
        attempt = lit(attempt_number).cast("bigint").alias("attempt")
        new_deliveries = deliveries.df.filter(col("standing") == FREE)
        planned_parts = new_parts.select(*DELIVERY, "part_no", "source", "rows").join(
            new_deliveries, DELIVERY
        )
        entries = planned_parts.select(
            *DELIVERY, "version", attempt, "marker_path", "source", target, "rows"
        )
        updated_journal = self._journal.update(
            entries, new=count_if(col("attempt") == attempt_number)
        )
        pending_parts = [updated_journal.df.filter(col("attempt") == attempt_number)]

        already_published = []
        if deliveries.metrics["present"]:
            pending_parts.append(
                self._attempts_at(deliveries.df.filter(col("standing") == BEGUN))
            )
            completed_parts = self._attempts_at(
                deliveries.df.filter(col("standing") == DONE)
            )
            already_published.append(
                completed_parts.groupBy(DELIVERY).agg(F.sum("rows").alias("row_count"))
            )
        estimated_part_count = (
            updated_journal.metrics["new"] + deliveries.metrics["present"]
        )
        published = parts.publish_parts(
            union_all(pending_parts), estimated_part_count, self.root
        )
        staging.remove()
        return union_all([published.df, *already_published])

    def _attempts_at(self, deliveries: DataFrame) -> DataFrame:
        return _get_latest_attempts(
            self._journal.read().join(
                deliveries.select(DELIVERY), DELIVERY, "left_semi"
            )
        )

    def _with_presence(self, routed: DataFrame) -> DataFrame:
        root = self.root

        def check_existing_output(
            fs: transfer.FileSystemClient, delivery: dict
        ) -> dict:
            has_destination = delivery["route"] == "protect"
            return {
                "has_data": has_destination
                and bool(fs.names_below(f"{root}/{delivery['data_path']}")),
                "marked": has_destination
                and fs.exists(f"{root}/{delivery['marker_path']}"),
            }

        if self._inventory is None:
            deliveries = routed.withColumn("listed", lit(False))
        else:
            in_inventory = expr("data_objects > 0 or has_marker").alias("listed")
            deliveries = with_destination_stats(routed, self._inventory).select(
                *routed.columns, in_inventory
            )
        if not storage.exists(self.spark, root):
            return deliveries.withColumns(
                {"has_data": lit(False), "marked": lit(False)}
            )
        staged = stage(deliveries, "routed")
        repartitioned = transfer.repartition_files(staged.df, staged.rows, *DELIVERY)
        return transfer.for_each_file(
            repartitioned,
            check_existing_output,
            "has_data boolean, marked boolean",
            root,
        )
