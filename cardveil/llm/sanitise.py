"""Information-theoretic sanitisation: redact PII and the terms from which it could be inferred.

The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in the corpus. As in
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), an entity c has
information content IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log p(c, t) / (p(c) p(t)). PMI / IC
is the term's *disclosure* score: 0 for an unrelated term, and 1 for a term that never occurs without the entity.
All probabilities are relative document frequencies in the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cardveil.functions.cards import digits_of, luhn_valid
from cardveil.functions.columns import once, sum_or_zero
from cardveil.llm.documents import text_or_empty
from cardveil.llm.spans import (
    element_at_or_zero,
    find_match_spans,
    replace_spans,
    prefix_scan,
)
from cardveil.operators.lookup import lookup_join
from cardveil.sources.scratch import StagedTable, stage


@dataclass(frozen=True)
class _EntityDetector:
    """Detection rules for one entity kind: a cheap prefilter regex, the full regex, a validator and a normaliser."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Lookbehinds and possessive quantifiers do not change the matches. They keep matching linear and avoid stack overflow.
_DETECTORS = {
    "email": _EntityDetector(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": _EntityDetector(
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"),
        lambda value: value,
    ),
    "card": _EntityDetector(
        r"[0-9](?:[\x20-]?[0-9]){13}",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: length(digits_of(value)).between(14, 19)
        & luhn_valid(digits_of(value)),
        digits_of,
    ),
    "phone": _EntityDetector(
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(digits_of(value)).between(10, 15),
        digits_of,
    ),
}
ENTITY_KINDS = tuple(_DETECTORS)
GENERALISED, REMOVED = "generalised", "removed"

_TERM = r"[\p{L}\p{M}\p{N}]+"
_BETWEEN_TERMS = r"[^\p{L}\p{M}\p{N}]+"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def sanitise(
    docs: DataFrame,
    generalise_at: float = 0.9,
    remove_at: float = 0.99,
    min_support: int = 3,
) -> DataFrame:
    """Replace each PII entity with its kind, and redact the terms that disclose it in the documents containing it.

    A term co-occurs with an entity in every document that contains both, at any distance. A pair is only scored if
    it occurs in at least ``min_support`` distinct texts. At a disclosure of ``generalise_at`` or more, the term becomes
    ``[name]``, ``[number]`` or ``[word]`` throughout those documents; at ``remove_at`` or more, it is removed.

    Returns one row per input row: ``doc_id``, the sanitised ``text``, and the redacted ``spans`` of the original,
    each with its ``kind``, ``start`` and exclusive ``end`` in code points. Spans are sorted by start, then in
    ``ENTITY_KINDS`` order, and spans of different kinds may overlap. A document without an entity is never changed.

    Null text is treated as empty, and long texts are not truncated. Ids may be null or duplicated; a duplicate row
    counts as another document but adds no support. Other columns are ignored, and empty input produces an empty
    result.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # The explode blocks predicate pushdown, which would otherwise run entity detection twice.
    annotated = texts.select(
        "*", explode(array(_find_entity_spans(col("text")))).alias("entities")
    )
    key_cols = {"row": monotonically_increasing_id(), "text_hash": xxhash64("text")}
    pii_docs = stage(
        annotated.filter("size(entities) > 0").withColumns(key_cols), "holders"
    )

    num_docs = texts.count()
    mentions = _find_entity_mentions(pii_docs.df, num_docs, generalise_at, min_support)
    cooccurrences = _sightings(texts, pii_docs.df, mentions, min_support)
    scored_pairs = _compute_disclosure_scores(cooccurrences, num_docs, min_support)
    disclosing_pairs = stage(
        scored_pairs.filter(col("disclosure") >= generalise_at), "revealing"
    )
    terms_by_row = (
        lookup_join(
            cooccurrences, disclosing_pairs.df, "pair", disclosing_pairs.rows, "inner"
        )
        .groupBy("row", "pair.term")
        .agg(
            when(F.max("disclosure") >= remove_at, REMOVED)
            .otherwise(GENERALISED)
            .alias("kind")
        )
        .groupBy("row")
        .agg(map_from_entries(collect_list(struct("term", "kind"))).alias("hidden"))
    )
    redactions = stage(terms_by_row, "hidden-terms", terms=sum_or_zero(size("hidden")))

    docs_to_redact = lookup_join(
        pii_docs.df, redactions.df, "row", redactions.metrics["terms"]
    )
    redacted = docs_to_redact.withColumn(
        "spans", _combine_redaction_spans(col("text"), col("entities"), col("hidden"))
    ).select(
        "doc_id",
        replace_spans(col("text"), col("spans"), _placeholder).alias("text"),
        transform("spans", lambda s: struct(s["kind"], s["start"], s["end"]))
        .cast(_SPANS_SCHEMA)
        .alias("spans"),
    )
    unchanged = annotated.filter("size(entities) = 0").select(
        "doc_id", "text", array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return redacted.union(unchanged)


def _build_span(match: Column, rank: int, kind: Column, value: Column) -> Column:
    """Build a span struct with its fields in sort key order."""
    fields = {
        "start": match["start"],
        "rank": lit(rank),
        "end": match["end"],
        "kind": kind,
        "value": value,
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def _find_entity_spans(text: Column) -> Column:
    def run_detector(kind: str, detector: _EntityDetector) -> Column:
        valid = F.filter(
            find_match_spans(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        rank = ENTITY_KINDS.index(kind)
        spans = transform(
            valid,
            lambda match: _build_span(
                match, rank, lit(kind), detector.canonical(match["value"])
            ),
        )
        return when(text.rlike(detector.hint), spans).otherwise(array())

    entity_spans = concat(
        *(run_detector(kind, detector) for kind, detector in _DETECTORS.items())
    )
    return when(text.rlike("[0-9@]"), entity_spans).otherwise(array())


def _entity_key(span: Column) -> Column:
    return xxhash64(span["kind"], span["value"])


def _term_key(term: Column) -> Column:
    return xxhash64(lower(term))


def _find_entity_mentions(
    pii_docs: DataFrame, num_docs: int, threshold: float, min_support: int
) -> StagedTable:
    """Return one row per document and ``entity`` with enough support, with a bound on term document frequency.

    A term co-occurs with an entity in at most ``with_entity`` documents, so it cannot reach the threshold if its
    document frequency exceeds ``max_with_term`` = with_entity * (num_docs / with_entity) ^ (1 - threshold).
    """
    entity = explode(array_distinct(transform("entities", _entity_key))).alias("entity")
    doc_entities = pii_docs.select("row", "text_hash", entity)
    counts = doc_entities.groupBy("entity").agg(
        count("*").alias("with_entity"),
        count_distinct("text_hash").alias("support"),
        bit_xor(xxhash64("row")).alias("rows_hash"),
    )
    # Entities in exactly the same documents are disclosed by the same terms, so keep one representative.
    supported = counts.filter(col("support") >= min_support).dropDuplicates(
        ["with_entity", "rows_hash"]
    )
    max_doc_freq = ceil(
        col("with_entity") * F.pow(lit(num_docs) / col("with_entity"), 1 - threshold)
    )
    entities = stage(
        supported.select("entity", "with_entity", max_doc_freq.alias("max_with_term")),
        "entity-counts",
    )
    mentions = lookup_join(doc_entities, entities.df, "entity", entities.rows, "inner")
    return stage(mentions, "mentions", max_with_term=F.max("max_with_term"))


def _sightings(
    texts: DataFrame, pii_docs: DataFrame, mentions: StagedTable, min_support: int
) -> DataFrame:
    """Return one row per document and co-occurring entity-term ``pair``, pruned by document frequency."""
    term = explode(
        array_distinct(transform(split("text", _BETWEEN_TERMS), _term_key))
    ).alias("term")
    counts = texts.select(term).groupBy("term").agg(count("*").alias("with_term"))
    is_candidate = col("with_term").between(
        min_support, mentions.metrics["max_with_term"] or 0
    )
    terms = stage(
        counts.filter(is_candidate & (col("term") != _term_key(lit("")))), "term-counts"
    )

    candidate_docs = lookup_join(
        pii_docs.select("row", "text"),
        mentions.df.select("row"),
        "row",
        mentions.rows,
        "left_semi",
    )
    doc_terms = stage(
        lookup_join(
            candidate_docs.select("row", term), terms.df, "term", terms.rows, "inner"
        ),
        "term-uses",
    )
    return (
        lookup_join(doc_terms.df, mentions.df, "row", mentions.rows, "inner")
        .filter(col("with_term") <= col("max_with_term"))
        .select(
            "row",
            "text_hash",
            struct("entity", "term").alias("pair"),
            "with_entity",
            "with_term",
        )
    )


def _compute_disclosure_scores(
    cooccurrences: DataFrame, num_docs: int, min_support: int
) -> DataFrame:
    """Compute the ``disclosure`` of every ``pair`` that meets ``min_support``, using corpus-wide counts."""
    support = count_distinct("text_hash").alias("support")
    pairs = cooccurrences.groupBy("pair", "with_entity", "with_term").agg(
        count("*").alias("with_both"), support
    )

    information_content = log(lit(num_docs) / col("with_entity"))
    mutual_information = information_content + log(col("with_both") / col("with_term"))
    disclosure = try_divide(mutual_information, information_content)
    return pairs.filter(col("support") >= min_support).select(
        "pair", disclosure.alias("disclosure")
    )


def _combine_redaction_spans(
    text: Column, entity_spans: Column, redactions: Column
) -> Column:
    """Return the sorted entity and term spans to redact, excluding terms contained in an entity."""

    def build_term_span(match: Column) -> Column:
        return _build_span(
            match,
            len(ENTITY_KINDS),
            try_element_at(redactions, _term_key(match["value"])),
            match["value"],
        )

    def drop_nested_terms(spans: Column) -> Column:
        def should_keep(max_ends: Column, span: Column, index: Column) -> Column:
            return span["kind"].isin(*ENTITY_KINDS) | (
                span["end"] > element_at_or_zero(max_ends, index - 1)
            )

        max_ends_expr = prefix_scan(spans["end"], greatest)
        return once(
            max_ends_expr,
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(max_ends, span, i)
            ),
        )

    term_spans = F.filter(
        transform(find_match_spans(text, _TERM), build_term_span),
        lambda span: span["kind"].isNotNull(),
    )
    combined_spans = once(
        sort_array(concat(entity_spans, term_spans)), drop_nested_terms
    )
    return when(redactions.isNull(), sort_array(entity_spans)).otherwise(combined_spans)


def _placeholder(span: Column) -> Column:
    return (
        when(span["kind"] == REMOVED, "")
        .when(span["kind"] != GENERALISED, concat(lit("["), span["kind"], lit("]")))
        .when(span["value"].rlike(r"\p{N}"), "[number]")
        .when(span["value"].rlike(r"\A\p{Lu}"), "[name]")
        .otherwise("[word]")
    )
