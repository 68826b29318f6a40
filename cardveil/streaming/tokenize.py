"""Streaming tokenization of key and text columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardveil.jobs.protect import require_private_store
from cardveil.operators.tokenize import protected_schema, tokenize_table
from cardveil.operators.tokenizer import Tokenizer
from cardveil.sources.versioned import MergedTable
from cardveil.streaming.base import StreamJob


class TokenizeStream(StreamJob):
    """Tokenizes each micro-batch's key and text columns, storing new token mappings before writing the rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        tokenizer: Tokenizer,
        key_columns: Sequence[str] = (),
        text_columns: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        require_private_store(tokenizer, f"{folder}/rows")
        output_schema = protected_schema(schema, [*key_columns, *text_columns])
        self._rows = MergedTable(
            spark,
            f"{folder}/rows",
            output_schema,
            merge=lambda df: df.hint("rebalance"),
        )
        self._tokenizer = tokenizer
        self._key_columns = key_columns
        self._text_columns = text_columns

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._rows.has(batch_id):
            tokenized = tokenize_table(
                batch, self._tokenizer, self._key_columns, self._text_columns
            )
            self._rows.update(tokenized.rows, batch_id)

    def result(self) -> DataFrame:
        return self._rows.read()
