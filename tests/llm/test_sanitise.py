"""Tests for PII sanitisation. All addresses, names and numbers are synthetic or public test numbers."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

from cardveil.llm.sanitise import sanitise
from tests.llm.support import EDGE_CASE_ROWS, count_rows, documents, generate_prose
from tests.support import VISA, is_luhn_valid, rows


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and is_luhn_valid(digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_detected_entities_match_reference_regexes(spark):
    fragments = [*"@.+- (é\U0001f600\n_0", "a@b.c", "x.y", "1.2.3.4", "0255", "256"]
    fragments += [VISA, "4111 1111", "+1 (555) 010", "01999"]
    rng = random.Random(0)
    corpus = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(1500)
    ] + EDGE_CASE_ROWS
    actual = count_rows(
        sanitise(documents(spark, *corpus), min_support=10**6), "doc_id", "spans"
    )
    assert actual == Counter(
        (doc_id, reference_pii_spans(text)) for doc_id, text in corpus
    )
    assert {
        span[0] for _, spans in actual for span in spans
    } == REFERENCE_PII_RULES.keys()


def test_terms_are_removed_or_generalised_by_disclosure_score(spark, either_size):
    # Of 1,000 documents, 4 contain the entity. A term in those 4 and one other scores 1 - log(5/4) / log(250) = 0.96.
    suffix = f"z@q.example the {'.' * 300} zorblat Far"
    entity_rows = [
        (n, f"Zorblat of Quux, flat 7b, oboist{' ' * n} {suffix}") for n in range(4)
    ]
    duplicate_rows = [(n, "Plover at p@q.example") for n in range(4, 9)]
    clean_rows = [
        (9, "Quux 7b oboist"),
        *((n, f"flat {generate_prose(n, 8)}") for n in range(10, 1000)),
    ]
    result = rows(
        sanitise(documents(spark, *entity_rows, *duplicate_rows, *clean_rows))
    )

    assert (
        result[0][1] == f" of [name], flat [number], [word] [email] the {'.' * 300}  "
    )
    assert [tuple(span) for span in result[0][2]] == [
        ("removed", 0, 7),
        ("generalised", 11, 15),
        ("generalised", 22, 24),
        ("generalised", 26, 32),
        ("email", 33, 44),
        ("removed", 350, 357),
        ("removed", 358, 361),
    ]
    assert {text for _, text, _ in result[4:9]} == {"Plover at [email]"}
    assert result[9:] == [(doc_id, text, []) for doc_id, text in clean_rows]


def test_disclosing_terms_are_redacted_regardless_of_distance_from_entity(spark):
    gap = "." * 5000
    always_far_rows = [(n, f"Zorblat{gap}{' ' * n} z@q.example") for n in range(3)]
    mostly_far_rows = [
        (n, f"Quux {gap * (n > 5)}{' ' * n}y@p.example") for n in range(3, 13)
    ]
    clean_rows = [(n, "An example") for n in range(13, 10_000)]
    result = sanitise(
        documents(spark, *always_far_rows, *mostly_far_rows, *clean_rows)
    ).filter("size(spans) > 0")
    assert rows(result.selectExpr("doc_id", "spans.kind")) == [
        (n, ["removed", "email"]) for n in range(13)
    ]


def test_redacted_terms_match_brute_force_scoring(spark, either_size):
    rng, texts = random.Random(1), []
    for n in range(400):
        entity_ids = [
            k
            for k, probability in enumerate([0.4, 0.1, 0.03, 0.02, 0.01, 0.005])
            if rng.random() < probability
        ]
        names = [
            f"n{k}x{j}"
            for k in range(6)
            for j in range(6)
            if rng.random() < (0.8 if k in entity_ids else j / 400)
        ]
        addresses = [
            f"a{k}@{host}.example" for k in entity_ids for host in "bc"[: 1 + k % 2]
        ]
        texts.append(" ".join([*names, generate_prose(n, 60), *addresses]))
    texts += texts[:40]

    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    max_disclosure = defaultdict(float)
    for n, text in enumerate(texts):
        for _, start, end in reference_pii_spans(text):
            docs_by_entity[text[start:end]].add(n)
        for term in re.findall(r"\w+", text.lower()):
            docs_by_term[term].add(n)
    for entity_docs, (term, term_docs) in product(
        docs_by_entity.values(), docs_by_term.items()
    ):
        shared_docs = entity_docs & term_docs
        if len({texts[n] for n in shared_docs}) >= 3:
            disclosure = 1 + math.log(len(shared_docs) / len(term_docs)) / math.log(
                len(texts) / len(entity_docs)
            )
            max_disclosure.update(
                {
                    (n, term): max(max_disclosure[n, term], disclosure)
                    for n in shared_docs
                }
            )

    def get_expected_spans(n: int, text: str) -> tuple:
        entity_spans = reference_pii_spans(text)
        term_spans = [
            (
                (
                    "removed"
                    if max_disclosure[n, term[0].lower()] >= 0.99
                    else "generalised"
                ),
                *term.span(),
            )
            for term in re.finditer(r"\w+", text)
            if max_disclosure[n, term[0].lower()] >= 0.9
            and not any(start <= term.start() < end for _, start, end in entity_spans)
        ]
        return (*term_spans, *entity_spans)

    actual = count_rows(
        sanitise(documents(spark, *enumerate(texts))), "doc_id", "spans"
    )
    assert actual == Counter(
        (n, get_expected_spans(n, text)) for n, text in enumerate(texts)
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "email",
        "generalised",
        "removed",
    }


def test_redaction_handles_overlapping_spans_and_multibyte_characters(spark):
    docs = documents(
        spark,
        (1, f"\U0001f600 {VISA}@a.b\ufeff\U0001f600 +378282246310005."),
        (None, "1.2.3.4"),
    )
    actual = rows(sanitise(docs), "doc_id", "text")
    assert actual == [
        (None, "[ip]"),
        (1, "\U0001f600 [email]\ufeff\U0001f600 [phone]."),
    ]


def test_handles_long_character_runs_and_many_entities(spark):
    runs = f"{'1 ' * 200_000}{'a' * 300_000} @ {'7' * 300_000}.1 x@{'y.' * 100_000}z"
    docs = documents(spark, (1, runs), (2, "é 10.0.0.1, " * 5000))
    assert rows(
        sanitise(docs).selectExpr("doc_id", "size(spans)", "right(text, 9)")
    ) == [
        (1, 1, "1 [email]"),
        (2, 5000, " é [ip], "),
    ]


def test_removes_all_names_from_long_near_duplicate_contact_lists(spark):
    contact_list = " ".join(f"Name{n} a{n}@b.example" for n in range(3000))
    docs = documents(
        spark, *((n, contact_list + "." * n) for n in range(3)), (3, "Other")
    )
    assert rows(sanitise(docs), "doc_id", "text") == [
        *((n, " ".join([" [email]"] * 3000) + "." * n) for n in range(3)),
        (3, "Other"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert sanitise(documents(spark)).isEmpty()
