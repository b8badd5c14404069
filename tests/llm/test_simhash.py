import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dialbook.llm.hamming_trie import find_hamming_edges, find_hamming_pairs
from dialbook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    make_typical_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def pairs_within_hamming_distance(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def random_walk_fingerprints(seed):
    """Generate clustered 64-bit fingerprints, mostly by flipping a few bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = {0, (1 << 64) - 1, 1 << 63}
    while len(fingerprints) < 400:
        start = (
            rng.choice(sorted(fingerprints))
            if rng.random() < 0.97
            else rng.getrandbits(64)
        )
        fingerprints.add(
            start ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(fingerprints)


@pytest.mark.parametrize("budget", [0, 1, 2, 5, 24])
def test_trie_join_pairs_match_brute_force(budget):
    fingerprints = random_walk_fingerprints(budget)
    index_pairs = np.hstack(
        list(
            find_hamming_pairs(np.array(fingerprints, np.uint64), np.array([0]), budget)
        )
    )
    assert sorted(
        (fingerprints[a], fingerprints[b]) for a, b in index_pairs.T
    ) == sorted(pairs_within_hamming_distance(fingerprints, budget))


def test_splitting_large_subtries_preserves_connected_components(spark):
    fingerprints = random_walk_fingerprints(7)
    fingerprints_df = create_df(
        spark,
        [(bits,) for bits in np.array(fingerprints, np.uint64).view(np.int64).tolist()],
        "bits long",
    )
    edges = [
        (a % (1 << 64), b % (1 << 64))
        for a, b in find_hamming_edges(fingerprints_df, 2, most_leaves=8).collect()
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 2)
    )


def test_groups_match_brute_force(spark, as_if_large):
    long_text = generate_text("aa", 1500, 0)
    rows = (
        make_typical_rows(5)
        + make_edge_case_rows()
        + [(*row, "aa") for row in enumerate(["One", "oNE\t", "É b", "é b"], 50)]
    )
    rows += [
        (100 + size, f"{long_text} {generate_text('bb', size, 1)}", "aa")
        for size in range(0, 60, 3)
    ]
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    components = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 2

    def get_min_doc_id_in_group(bits):
        doc_ids = (
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[bits]
        )
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    expected = Counter(
        (row[0], f"{bits:016x}", get_min_doc_id_in_group(bits))
        for row, bits in zip(rows, fingerprints)
    )
    assert collect_rows(near_duplicate_groups(documents_df)) == expected
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_rows(deduplicated_df.select("doc_id")) == Counter(
        (get_min_doc_id_in_group(min(group)),) for group in set(components.values())
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
