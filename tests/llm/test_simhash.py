import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from recordloom.llm.queries import simhash_components
from recordloom.llm.simhash import (
    fingerprint,
    build_fingerprint_edges,
    group_near_duplicates,
    build_blocking_masks,
)
from tests.brute_force import find_components
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.tables import create_dataframe, read_sample_rows, collect_sorted_tuples

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercase_text)
    shingles = [
        words[n : n + 3] for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def pairs_within_hamming_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def partition(edges) -> list[list[int]]:
    return sorted(map(sorted, find_components(edges)))


def test_fingerprints_match_reference_implementation():
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A a a a a",
        generate_prose(1),
        generate_prose(2, 160_000),
    ]:
        assert fingerprint((text or "").encode()) & ALL_BITS == reference_fingerprint(
            text
        )


@pytest.mark.parametrize(
    ("total", "tables"), [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_similar_fingerprints_share_a_blocking_key_at_every_corpus_size(total, tables):
    masks = build_blocking_masks(total, 3)
    assert len(masks) == tables
    for flipped_bits in combinations(range(64), 3):
        assert not all(mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_skewed_buckets_preserve_connected_components(unbroadcast, max_distance):
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(40):
        value = rng.getrandbits(32) << 32
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
            fingerprints.add(value - (1 << 63))
    vertices_df = create_dataframe(
        unbroadcast, [(value,) for value in fingerprints], "vertex long"
    ).coalesce(2)
    edges = collect_sorted_tuples(
        build_fingerprint_edges(vertices_df, max_distance, tile_rows=8)
    )
    assert partition(edges) == partition(
        pairs_within_hamming_distance(fingerprints, max_distance)
    )


def test_keeps_one_row_per_duplicate_group_for_edge_cases(spark):
    long_text = generate_prose(1, 20_000)
    rows = [
        (None, generate_prose(2)),
        (None, generate_prose(3)),
        (1, None),
        (2, " \n"),
        (3, generate_prose(3)),
    ]
    rows += [
        (4, long_text + " more"),
        (5, long_text.upper()),
        (6, generate_prose(4)),
        (6, generate_prose(4)),
    ]
    grouped_df = group_near_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(grouped_df, "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 3, False),
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (4, 4, True),
        (5, 4, False),
        (6, 6, False),
        (6, 6, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_sample_components_match_brute_force_with_large_near_duplicate_group(
    unbroadcast, source
):
    rows = read_sample_rows("documents")
    rows += [
        {"doc_id": -n, "text": f"{generate_prose(0, 300)} {generate_prose(n % 70, 6)}"}
        for n in range(1, 100)
    ]
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if pairs_within_hamming_distance([fingerprints[a], fingerprints[b]], 3)
    ]
    component_ids = {
        member: min(members) for members in find_components(edges) for member in members
    }
    result_df = simhash_components(unbroadcast, source(documents=rows))
    assert collect_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids.get(doc_id, doc_id))
        for doc_id in sorted(fingerprints)
    ]
