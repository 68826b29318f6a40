"""Deduplicate lines shared by many documents, such as licences and navigation text.

Only line hashes and positions are aggregated and joined. Each document is then joined to its dropped positions
and reassembled within its own row.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from cardveil.llm.documents import row_key, text_or_empty
from cardveil.operators.lookup import lookup_join
from cardveil.sources.scratch import stage


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove each line found in ``min_documents`` or more documents from all but the one with the largest id.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. Lines shorter
    than ``min_length`` code points after trimming are always kept. Returns one row per input row: ``doc_id``,
    ``n_lines`` before dropping, ``n_dropped`` and the remaining ``text``.

    A null or empty text counts as one empty line, and texts are never truncated. Rows that share an id count
    as one document, as do all rows with a null id, which sorts lowest. Other columns are ignored, and
    empty input gives an empty result.
    """
    lines = stage(_hash_lines(docs, min_length), "lines").df
    line_doc_pairs = lines.select("line_hash", "row_key.doc_id").distinct()
    doc_frequencies = line_doc_pairs.groupBy("line_hash").agg(
        count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    common_lines = stage(
        doc_frequencies.filter(col("documents") >= min_documents).drop("documents"),
        "common-lines",
    )

    dropped_lines = lookup_join(
        lines, common_lines.df, "line_hash", common_lines.rows, "inner"
    ).filter("not (row_key.doc_id <=> keeper)")
    dropped_positions = stage(
        dropped_lines.groupBy("row_key").agg(collect_set("position").alias("dropped")),
        "lost-lines",
    ).df

    # Many documents in a real corpus drop a line, so the positions are never broadcast. Staging gives them their
    # own shuffle, which lets Spark split partitions skewed by a heavily duplicated row.
    joined = docs.select(row_key(), text_or_empty().alias("text")).join(
        dropped_positions.hint("shuffle_hash"), "row_key", "left"
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    reassembled = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    return joined.withColumn("lines", split("text", "\n")).select(
        "row_key.doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
        when(isnull("dropped"), col("text")).otherwise(reassembled).alias("text"),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``row_key``, ``position`` and ``line_hash`` of each line that meets ``min_length`` after trimming."""
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    lines = texts.select(
        "row_key", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(whitespace))).filter(
        length("line") >= min_length
    )
    # Keep 128 bits, since a large corpus has enough distinct lines for 64-bit hashes to collide.
    line_hash = unhex(substring(sha2(_ascii_lower(col("line")), 256), 1, 32))
    return trimmed.select("row_key", "position", line_hash.alias("line_hash"))


def _ascii_lower(text: Column) -> Column:
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
