import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cardveil.llm import simhash
from cardveil.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_kept_rows,
    count_rows,
    documents,
    generate_prose,
    min_doc_id,
)
from tests.support import rows, table


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = "".join(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    return int(
        "".join(
            "01"[2 * hashes[bit::64].count("1") > len(shingles)] for bit in range(64)
        ),
        2,
    )


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_pairs_within_distance(fingerprints: set[int], distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_near_duplicate_groups_match_brute_force_comparison(spark, as_if_large):
    corpus = [
        (n, f"{generate_prose(n % 4, 900)} {generate_prose(n, n % 9)}")
        for n in range(60)
    ]
    corpus += [
        *EDGE_CASE_ROWS,
        (70, "One"),
        (71, "oNE "),
        (72, "one two"),
        (73, "a b c a b c a b c d"),
    ]
    fingerprints = {text: reference_simhash(text) for _, text in corpus}
    components = find_connected_components(
        set(fingerprints.values()),
        find_pairs_within_distance(set(fingerprints.values()), 2),
    )
    assert max(map(len, components.values())) > 3

    def get_component_id(text: str) -> int | None:
        return min_doc_id(
            doc_id
            for doc_id, other in corpus
            if fingerprints[other] in components[fingerprints[text]]
        )

    actual = find_near_duplicates(documents(spark, *corpus))
    expected = Counter(
        (doc_id, f"{fingerprints[text]:016x}", get_component_id(text))
        for doc_id, text in corpus
    )
    assert count_rows(actual.drop("kept")) == expected
    assert actual.filter("kept").count() == len(set(components.values()))


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    (expected,) = rows(spark.sql("select lpad(lower(hex(xxhash64('É b c'))), 16, '0')"))
    assert (f"{reference_simhash('É \t B\nc'):016x}",) == expected


@pytest.mark.parametrize(
    ("distance", "capacity"), [(0, 64), (1, 64), (2, 64), (2, 2), (3, 64)]
)
def test_linked_components_match_brute_force_regardless_of_cell_capacity(
    spark, monkeypatch, distance, capacity
):
    rng = random.Random(distance)
    unsigned_fingerprints = set()
    for fingerprint in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(12))]:
        for _ in range(25):
            unsigned_fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample([*range(8), *range(58, 64)], rng.randint(1, 4))
            )
    fingerprints = {value - (value >> 63 << 64) for value in unsigned_fingerprints}
    monkeypatch.setattr(simhash, "_CELL_CAPACITY", capacity)
    edges = rows(
        link_fingerprints(
            table(spark, "fingerprint bigint", *zip(fingerprints)), distance
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_prose(1, 5000)
    expected = [(1, text), (3, generate_prose(3)), (None, generate_prose(4)), (5, None)]
    docs = documents(
        spark,
        *expected,
        (1, text),
        (2, f"{text} more"),
        (3, text.replace("the", "THE")),
        (None, ""),
    )
    assert_kept_rows(drop_near_duplicates(docs), docs, expected)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark)).isEmpty()
