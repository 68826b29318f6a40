"""Daily spend per token, updated incrementally from raw authorizations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardveil.functions.columns import sum_or_zero
from cardveil.operators.protected_views import latest_deliveries, tokenize_auths
from cardveil.operators.tokenizer import Tokenizer
from cardveil.sources.versioned import KeyedTable, MergedTable
from cardveil.streaming.base import StreamJob, signed_changes, stage_updates

INPUT_COLUMNS = ["auth_id", "file_name", "auth_time", "card_no", "amount"]

_COUNTED_AUTHS_SCHEMA = "auth_id bigint, file_name string, auth_time timestamp_ntz, amount bigint, card_token string"
_TOTALS_SCHEMA = "token string, auth_date date, auth_count bigint, total_amount bigint"


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    sums = totals.groupBy("token", "auth_date").agg(
        *[sum_or_zero(c).alias(c) for c in ("auth_count", "total_amount")]
    )
    return sums.filter("auth_count != 0 or total_amount != 0")


class DailySpendStream(StreamJob):
    """Aggregates the latest delivery of each authorization. A correction retracts the previously counted values."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer):
        super().__init__(spark, folder)
        self._tokenizer = tokenizer
        self._counted = KeyedTable(
            spark,
            f"{folder}/counted",
            _COUNTED_AUTHS_SCHEMA,
            "auth_id",
            latest_deliveries,
        )
        self._totals = MergedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, _aggregate_totals
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(INPUT_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tokenized = tokenize_auths(batch, self._tokenizer, "auth_id", "file_name")
        updates = stage_updates(latest_deliveries(tokenized), "auth_id")
        deltas = signed_changes(self._counted, updates, "file_name").select(
            col("card_token").alias("token"),
            col("auth_time").cast("date").alias("auth_date"),
            col("sign").alias("auth_count"),
            (col("sign") * col("amount")).alias("total_amount"),
        )
        # Update the totals first, because the deltas are computed against the previously stored authorizations.
        self._totals.update(
            _aggregate_totals(deltas.dropna(subset=["token", "auth_date"])), batch_id
        )
        self._counted.update(updates.df, batch_id)

    def result(self) -> DataFrame:
        return self._totals.current()
