from collections import Counter, defaultdict

from cardveil.llm.line_dedup import drop_common_lines
from tests.llm.support import EDGE_CASE_ROWS, count_rows, documents, generate_prose
from tests.support import rows

FORTY_CHAR_LINE = "Forty code points: \U0001f600 Été, that is enough"


def reference_line_dedup(corpus: list[tuple]) -> Counter:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in corpus:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    expected = Counter()
    for doc_id, text in corpus:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        expected[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return expected


def test_matches_brute_force_on_skewed_corpus(spark, either_size):
    corpus = [
        (
            n,
            "\n".join(
                [
                    generate_prose(n % 3 and n, 20),
                    "",
                    generate_prose(n % 25, 12),
                    generate_prose(n % 7, 3),
                    "",
                ]
            ),
        )
        for n in range(110)
    ]
    frequent_line = generate_prose(0, 20)
    corpus += [
        *EDGE_CASE_ROWS,
        (None, frequent_line),
        corpus[3],
        (3, f"x\n{frequent_line}"),
        (50, f"{frequent_line}\nx\n" * 9000),
    ]
    assert count_rows(
        drop_common_lines(documents(spark, *corpus))
    ) == reference_line_dedup(corpus)


def test_normalizes_lines_and_applies_length_and_frequency_thresholds(spark):
    assert len(FORTY_CHAR_LINE) == 40
    duplicate_variants = [
        FORTY_CHAR_LINE,
        f" \t{FORTY_CHAR_LINE}\r",
        FORTY_CHAR_LINE.replace("Forty", "fORTY"),
        f"{FORTY_CHAR_LINE}\nx\n{FORTY_CHAR_LINE}",
        f"{FORTY_CHAR_LINE}\n{FORTY_CHAR_LINE}",
    ]
    distinct_variants = [FORTY_CHAR_LINE.replace("É", "é"), f"\u00a0{FORTY_CHAR_LINE}"]
    too_short = [FORTY_CHAR_LINE[1:] + " "] * 5
    too_rare = [f"{FORTY_CHAR_LINE}!\n{FORTY_CHAR_LINE}!"] * 4
    unchanged_texts = too_short + too_rare + distinct_variants
    result = drop_common_lines(
        documents(spark, *enumerate(unchanged_texts + duplicate_variants))
    )
    assert [row[1:] for row in rows(result, "doc_id", "n_dropped", "text")] == [
        *((0, text) for text in unchanged_texts),
        *[(1, "")] * 3,
        (2, "x"),
        (0, duplicate_variants[-1]),
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_common_lines(documents(spark)).isEmpty()
