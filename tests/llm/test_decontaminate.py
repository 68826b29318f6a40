import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardveil.llm.decontaminate import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_kept_rows,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows, table


def benchmark(spark, *items: tuple):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", *items))


def reference_alignment_score(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def split_words(text: str) -> list[str]:
    return text.lower().replace(".", "").split()


def perturb_text(text: str, seed: int) -> str:
    """Apply a random substitution, deletion or insertion to about one word in seven."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices([word, "else", "", f"{word} more"], [18, 1, 1, 1])[0]
        for word in text.split()
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=15),
    st.lists(st.integers(0, 4), min_size=1, max_size=30),
)
def test_smith_waterman_matches_reference_implementation(item, passage):
    assert smith_waterman(
        np.array(item), np.array(passage)
    ) == reference_alignment_score(item, passage)


def test_seeded_alignment_matches_brute_force(spark, as_if_large):
    items = [(n, generate_prose(5000 + n, 15 + 6 * n)) for n in range(8)]
    injected_passages = [
        perturb_text(items[n % 3 and n % 8][1], n) for n in range(70)
    ] + [""] * 29
    corpus = [
        (n, f"{generate_prose(n, 30)} {passage} {generate_prose(-n, 9)}")
        for n, passage in enumerate(injected_passages)
    ]

    def contains_item(text: str, item: str) -> bool:
        return reference_alignment_score(
            split_words(item), split_words(text)
        ) / 2 >= ContaminationRule().words_needed(len(split_words(item)))

    expected = [
        (n, [item_id for item_id, item in items if contains_item(text, item)])
        for n, text in corpus
    ]
    assert [n for n, item_ids in expected if item_ids] == list(range(70))
    result = find_contamination(
        documents(spark, *corpus), benchmark(spark, *items), block_bytes=800
    )
    assert rows(result, "doc_id", "item_ids") == expected


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    item = "Which élan, said the zebra, outran seven quick lions at dawn?"
    other_item = generate_prose(77, 20)
    items = benchmark(
        spark,
        (1, item),
        (1, item),
        (2, item),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "of the"),
    )
    reformatted_item = (
        "«WHICH ÉLAN»—said\nthe\u00a0zebra...outran seven-quick lions at dawn"
    )
    partial_matches = [
        (3, "which élan said the zebra outran"),
        (4, "seven quick lions at dawn"),
    ]
    contaminated_rows = [
        (None, reformatted_item),
        (1, f"{LONG_TEXT} {item}"),
        (9006, other_item),
        (9006, other_item),
    ]
    docs = documents(
        spark, *partial_matches, *contaminated_rows, *EDGE_CASE_ROWS
    ).coalesce(1)

    result = rows(find_contamination(docs, items))
    assert len(result) == len(partial_matches + contaminated_rows + EDGE_CASE_ROWS)
    assert [row for row in result if row[1:] != (False, [], 0)] == [
        (None, True, [1, 2], 1),
        (1, True, [1, 2], 1),
        *[(9006, True, [], 1)] * 2,
    ]
    assert_kept_rows(
        drop_contaminated(docs, items), docs, partial_matches + EDGE_CASE_ROWS
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark), benchmark(spark, (1, generate_prose(1)))
    ).isEmpty()
    assert rows(
        find_contamination(documents(spark, (1, generate_prose(1))), benchmark(spark))
    ) == [(1, False, [], 0)]
