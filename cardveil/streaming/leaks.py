"""Alerts for raw card numbers in a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    sha2,
    to_json,
)

from cardveil.functions import cards
from cardveil.functions.columns import unpivot_cells, secret_value
from cardveil.operators.lookup import lookup_join
from cardveil.sources.policies import Policy
from cardveil.sources.scratch import stage
from cardveil.sources.versioned import MergedTable
from cardveil.streaming.base import StreamJob

_ALERT_KEY = ["file_name", "column_name"]
_COUNT_COLUMNS = ["leaks", "leaking_rows", "distinct_cards"]
_ALERTS_SCHEMA = (
    "file_name string, column_name string, leaks bigint, leaking_rows bigint, distinct_cards bigint, "
    "first_row_id bigint"
)


def _aggregate_alerts(alerts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return alerts.groupBy(_ALERT_KEY).agg(
        *sums, F.min("first_row_id").alias("first_row_id")
    )


class LeakAlertStream(StreamJob):
    """Raises an alert per file and scanned column in the first batch that contains a leak, then updates its counts.

    Alerts never contain card numbers. To count distinct cards, the stream stores a digest of each. An unkeyed digest
    of a card number can be brute-forced, so it is keyed with ``secret``, which must be the same in every run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: Policy,
        row_id: str,
        secret: bytes,
    ):
        super().__init__(spark, folder)
        self._policy = policy
        self._row_id = row_id
        self._secret = secret
        self._seen = MergedTable(
            spark, f"{folder}/seen", "digest string", lambda df: df.distinct()
        )
        self._alerts = MergedTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, _aggregate_alerts
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        row_id = col(self._row_id).cast("bigint").alias("row_id")
        scanned_columns = self._policy.roles(stream).scanned
        cell = col("cell")
        cells_df = unpivot_cells(stream, scanned_columns, "file_name", row_id)
        cells_df = cells_df.filter(
            cards.is_long_enough(cell) & cards.has_candidate(cell)
        )
        leaks = posexplode(
            F.filter(cards.extract_candidates(cell), cards.is_leak)
        ).alias("place", "leak")
        return cells_df.select(*_ALERT_KEY, "row_id", leaks)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        card_key = to_json(array(*_ALERT_KEY, cards.candidate_key(col("leak")))).cast(
            "binary"
        )
        digest = sha2(
            concat(secret_value(batch.sparkSession, self._secret), card_key), 256
        )
        per_card = batch.withColumn("digest", digest).groupBy(*_ALERT_KEY, "digest")
        per_card = per_card.agg(
            count(lit(1)).alias("leaks"),
            count_if(col("place") == 0).alias("leaking_rows"),
            F.min("row_id").alias("first_row_id"),
        )
        staged_leaks = stage(per_card, "leaks")
        if not staged_leaks.rows:
            return
        digests_df = staged_leaks.df.select("digest")
        seen_df = lookup_join(
            self._seen.read(), digests_df, "digest", staged_leaks.rows, "left_semi"
        ).distinct()
        counts_df = staged_leaks.df.join(
            seen_df.withColumn("distinct_cards", lit(0)), "digest", "left"
        )
        # Commit the alerts first, since a card is new only if it was not seen before this batch.
        self._alerts.update(
            _aggregate_alerts(counts_df.fillna({"distinct_cards": 1})), batch_id
        )
        self._seen.update(digests_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.current().withColumnRenamed(
            "first_row_id", f"first_{self._row_id}"
        )
