import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from airledger.llm.queries import group_near_duplicates
from airledger.llm.simhash import (
    link_similar_fingerprints,
    covering_routes,
    drop_near_duplicates,
    route_length,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    write_tables,
)
from tests.support import make_df, collect_sorted


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_close_pairs(fingerprints, max_distance):
    values = np.array(list(fingerprints), np.uint64)
    return values[
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    ].tolist()


def test_groups_match_brute_force_comparison(spark, tmp_path):
    rows = [
        (10 * seed + edit, f"{generate_text(seed, 150)} {generate_text(edit, edit)}")
        for seed in range(8)
        for edit in range(10)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (500, "A\vB\fC"),
        (501, "a b c"),
        (502, "É"),
        (503, "é"),
        (504, "a b c d e"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, 4)
    )
    assert max(map(len, components.values())) > 3
    doc_fingerprints = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    ]
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = (
            i
            for i, other in doc_fingerprints
            if other in components[fingerprint] and i is not None
        )
        expected.append((doc_id, f"{fingerprint:016x}", min(member_ids, default=None)))
    assert collect_sorted(
        group_near_duplicates(spark, write_tables(tmp_path, documents=rows))
    ) == sort_rows(expected)


@pytest.mark.parametrize("min_shared", range(3, 9))
def test_routes_cover_every_combination_of_shared_bytes(min_shared):
    for length in range(2, min_shared):
        routes = covering_routes(length, min_shared)
        assert all(
            set(routes) & set(combinations(shared, length))
            for shared in combinations(range(8), min_shared)
        )


def test_route_length_grows_with_corpus_size():
    assert [
        route_length(10**exponent, max_distance=3) for exponent in (0, 8, 9, 11, 15)
    ] == [2, 2, 3, 4, 4]
    assert route_length(10**15, max_distance=5) == 2


@pytest.mark.parametrize(
    "distance, slice_size, route_bytes",
    [
        (4, 2048, None),
        (4, 16, None),
        (5, 16, None),
        (1, 16, None),
        (4, 16, 3),
        (1, 16, 6),
    ],
)
def test_index_connected_components_match_brute_force(
    spark, distance, slice_size, route_bytes
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [500] + [2] * 400:
        centre = rng.getrandbits(64)
        for n_flips in [0, *rng.choices([distance, distance + 1], k=cluster_size - 1)]:
            fingerprints.add(
                centre
                ^ sum(
                    1 << 8 * byte + rng.randrange(8)
                    for byte in rng.sample(range(8), n_flips)
                )
            )
    signed_df = make_df(
        spark,
        "fingerprint long",
        [[(value + 2**63) % 2**64 - 2**63] for value in fingerprints],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in link_similar_fingerprints(
            signed_df, distance, slice_size, route_bytes
        ).collect()
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, text),
            (7, f"{text} more"),
            (8, text.upper()),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        -5,
        -2,
        -1,
        -1,
        7,
        2**62,
        2**62 + 1,
        2**62 + 2,
    ]
