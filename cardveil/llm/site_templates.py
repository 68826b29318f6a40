"""Extract the main text of web pages by removing the boilerplate shared across a site.

Each page is parsed once into text blocks and the hashes of its element subtrees. The hashes are counted per host,
and a subtree that recurs on many of a host's pages is treated as template and removed from all of them. Boilerplate
that frequency cannot identify, such as a one-off advert, reader comments or the menus of a single-page host, is
detected from its markup.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnotnull,
    length,
    lower,
    min_by,
    regexp_extract,
    sequence,
    size,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardveil.functions.columns import once, sum_or_zero
from cardveil.llm.documents import text_or_empty
from cardveil.llm.html_outline import outline
from cardveil.llm.tasks import make_sliced_arrow_udf
from cardveil.operators.lookup import lookup_join
from cardveil.sources.scratch import stage

_OUTLINE_SCHEMA = "struct<blocks array<string>, subtrees array<struct<hash bigint, first int, last int>>>"
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 5,
    min_share: float = 0.01,
    min_prose_share: float = 0.8,
) -> DataFrame:
    """Extract each page's article as newline-separated blocks, given ``page_id``, ``url`` and ``html`` columns.

    A subtree is part of a template if it appears on at least ``min_pages`` and ``min_share`` of its host's pages,
    even inside an article. Because articles can share sentences, a subtree containing only paragraphs and headings
    must appear on ``min_prose_share`` of the pages. Pages with the same article are counted once, so an article
    served under many URLs is not mistaken for a template.

    Returns one row per input row: ``page_id``, ``url``, ``text``, its length in code points as ``n_chars``, and the
    number of ``template_blocks`` removed. Character references are decoded, and whitespace in a block is collapsed.

    Null HTML produces empty text, malformed markup is parsed on a best-effort basis, and there is no limit on page
    length or nesting depth. A page whose URL is null or has no host has no template. Ids may be null
    or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_OUTLINE_SCHEMA))
    parse_udf = make_sliced_arrow_udf(
        lambda html: pa.array(map(outline, html.to_pylist()), arrow_type),
        _OUTLINE_SCHEMA,
    )
    parsed = pages.select(
        "page_id", "url", parse_udf(text_or_empty("html")).alias("page")
    )
    host = _host_key(col("url")).alias("host")
    outlines = stage(
        parsed.select("page_id", "url", host, "page.*"), "outlines", compression="zstd"
    ).df
    threshold = when(col("hash") % 2 == 1, min_prose_share).otherwise(min_share)
    templates = stage(
        _detect_templates(outlines, min_pages, threshold),
        "templates",
        subtrees=sum_or_zero(size("template")),
    )

    matched_hashes = array_intersect("subtrees.hash", "template")
    template_subtrees = once(
        matched_hashes,
        lambda hashes: F.filter(
            "subtrees", lambda tree: array_contains(hashes, tree["hash"])
        ),
    )
    template_indices = array_distinct(
        flatten(
            transform(
                template_subtrees, lambda tree: sequence(tree["first"], tree["last"])
            )
        )
    )
    content_indices = array_except(
        transform("blocks", lambda block, index: index), "deleted"
    )
    return (
        lookup_join(outlines, templates.df, "host", templates.metrics["subtrees"])
        .withColumn("deleted", template_indices)
        .withColumn(
            "text",
            array_join(
                transform(content_indices, lambda index: col("blocks")[index]), "\n"
            ),
        )
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("bigint").alias("n_chars"),
            size("deleted").alias("template_blocks"),
        )
    )


def _host_key(url: Column) -> Column:
    host = regexp_extract(lower(trim(url)), _HOST_PATTERN, 1)
    return when(host != "", xxhash64(host))


def _detect_templates(
    outlines: DataFrame, min_pages: int, min_share: Column
) -> DataFrame:
    """Return each host's ``template`` hashes. Their count is at most its mean subtrees per page / ``min_share``."""
    versions = outlines.where(isnotnull("host")).select(
        "host", xxhash64("blocks").alias("article"), "subtrees"
    )
    canonical_version = min_by("subtrees", xxhash64("subtrees")).alias("subtrees")
    unique_pages = versions.groupBy("host", "article").agg(canonical_version)
    hosts = stage(
        unique_pages.groupBy("host").agg(count("*").alias("host_pages")), "hosts"
    )
    unique_hashes = array_distinct(
        transform("subtrees", lambda subtree: subtree["hash"])
    )
    hash_counts = (
        unique_pages.select("host", explode(unique_hashes).alias("hash"))
        .groupBy("host", "hash")
        .count()
    )
    return (
        lookup_join(
            hash_counts.where(col("count") >= min_pages),
            hosts.df,
            "host",
            hosts.rows,
            "inner",
        )
        .where(col("count") >= min_share * col("host_pages"))
        .groupBy("host")
        .agg(collect_list("hash").alias("template"))
    )
