"""Sample a bounded set of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from cardveil.llm.documents import text_or_empty
from cardveil.operators.lookup import lookup_join
from cardveil.sources.scratch import StagedTable, stage

_SAMPLING_BUCKETS = 1 << 40


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> StagedTable:
    """Return up to ``max_examples`` distinct texts with their ``label``, sampled uniformly by a hash of the id.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; rows with a null in either are ignored. Conflicting labels
    for the same id or text are averaged. If an id has several texts, the first in sort order is used.
    The ``mean`` metric is the mean label, or None if there are no examples.
    """
    labels_by_id = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    eligible = stage(
        labels_by_id.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labelled",
    )

    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    # Prefilter to about twice the sample size to keep the task that applies the limit small.
    candidates = eligible.df.filter(
        bucket
        < _SAMPLING_BUCKETS * min((2 * max_examples + 100) / max(eligible.rows, 1), 1)
    )
    sampled_labels = candidates.orderBy(bucket, "doc_id").limit(max_examples)

    texts = lookup_join(
        docs.select("doc_id", text_or_empty().alias("text")),
        sampled_labels,
        "doc_id",
        max_examples,
        "inner",
    )
    text_by_id = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return stage(
        text_by_id.groupBy("text").agg(avg("label").alias("label")),
        "examples",
        mean=avg("label"),
    )
