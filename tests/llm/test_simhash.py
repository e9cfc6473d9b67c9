import random
from itertools import combinations

import pytest
import xxhash

from skyledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_links(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    variants = [
        f"{generate_text(seed % 5, 300)} {generate_text(seed, seed % 3, 'e')}"
        for seed in range(30)
    ]
    rows = [
        *enumerate([*variants, variants[0].upper(), "a b c"]),
        *make_edge_case_documents(100),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = groups(fingerprints, brute_force_links(set(fingerprints), 4))
    member_ids = [
        [
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if other_fp in components[fp]
        ]
        for fp in fingerprints
    ]
    return (
        rows,
        fingerprints,
        [min(set(ids) - {None}, default=None) for ids in member_ids],
    )


def test_groups_match_brute_force(spark, corpus):
    rows, fingerprints, canonical_ids = corpus
    expected = [
        (row[0], f"{fp:016x}", canonical_id)
        for row, fp, canonical_id in zip(rows, fingerprints, canonical_ids)
    ]
    assert len(set(canonical_ids)) < len(set(fingerprints))
    assert collect_rows(
        find_near_duplicate_groups(documents(spark, rows))
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, corpus):
    rows, fingerprints, canonical_ids = corpus
    components = groups(fingerprints, brute_force_links(set(fingerprints), 4))
    canonical_id_by_component = {
        components[fp]: doc_id for fp, doc_id in zip(fingerprints, canonical_ids)
    }
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "row") == sort_rows(
        (n, "row") for n in canonical_id_by_component.values()
    )


@pytest.mark.parametrize("distance", [1, 4, 5])
def test_spanning_edges_are_sparse_and_preserve_components_under_skew(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, UINT64_MASK, 1 << 63}
    for size, bits in [(300, range(0, 64, 6)), *[(3, range(64))] * 150]:
        centre = rng.getrandbits(64)
        flips = (rng.sample(bits, rng.randrange(distance + 2)) for _ in range(size))
        fingerprints |= {
            centre,
            *(centre ^ sum(1 << bit for bit in flip) for flip in flips),
        }
    fingerprints = sorted(fp - (fp >> 63 << 64) for fp in fingerprints)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = collect_rows(find_spanning_edges(fingerprints_df, distance, block_size=8))
    assert groups(fingerprints, edges) == groups(
        fingerprints, brute_force_links(fingerprints, distance)
    )
    assert len(edges) < 4 * len(fingerprints)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
