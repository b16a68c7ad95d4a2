"""Test SimHash fingerprints, the trie join and connected components against brute-force references."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from staywise.llm import frames, trie_join
from staywise.llm.components import connected_components
from staywise.llm.queries import near_duplicates
from staywise.llm.simhash import drop_near_duplicates
from staywise.llm.trie_join import find_close_pairs, find_spanning_edges
from staywise.sources.scratch import local_table
from tests.llm.brute_force import hamming_groups, simhash, smallest_reachable
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def generate_clustered_keys(seed):
    """Generate unsigned keys clustered by Hamming distance. About a third differ only in their lowest 12 bits."""
    rng = Random(seed)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    keys = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for centre in centres * 14
    }
    return sorted(keys | {centres[-1] ^ rng.getrandbits(12) for _ in range(150)})


@pytest.mark.parametrize(
    ("budget", "equal_bits"), [(0, 0), (1, 0), (3, 0), (3, 16), (6, 9), (0, 64)]
)
def test_trie_traversal_finds_each_close_pair_once(monkeypatch, budget, equal_bits):
    monkeypatch.setattr(trie_join, "_PAIRS_AT_ONCE", 200)
    keys = generate_clustered_keys(budget)
    batches = find_close_pairs(np.array(keys, np.uint64), budget, equal_bits)
    assert sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(keys), 2)
        if (a ^ b).bit_count() <= budget and not (a ^ b) >> 64 - equal_bits
    ]


@pytest.mark.parametrize(("limit", "tile_keys"), [(3, 100_000), (3, 40), (4, 100)])
def test_spanning_edges_preserve_components_regardless_of_tile_size(
    spark, limit, tile_keys
):
    keys = np.array(generate_clustered_keys("tiles"), np.uint64).view(np.int64).tolist()
    edges = collect_rows(
        find_spanning_edges(local_table(spark, zip(keys), "key long"), limit, tile_keys)
    )
    assert smallest_reachable(keys, edges) == hamming_groups(
        {key: key for key in keys}, limit
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(path),
        *((300, leaf) for leaf in range(100, 300)),
        (500, 501),
        (501, 500),
        (500, 500),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        connected_components(local_table(spark, [*edges, (7, None)], "a long, b long")),
        expected.items(),
    )


def test_query_groups_near_duplicates_in_sample_corpus(spark, corpus_dir, corpus):
    fingerprints = {doc["doc_id"]: simhash(doc["text"]) for doc in corpus["documents"]}
    groups = hamming_groups(fingerprints)
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in groups.items()
    )
    expected = [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            root,
            list(groups.values()).count(root),
        )
        for doc_id, root in groups.items()
    ]
    assert_same_rows(near_duplicates(spark, corpus_dir), expected)


def test_keeps_one_row_per_group_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    long_text = generate_text("long", 70_000)
    second_text = generate_text("other", 50)
    third_text = generate_text("third", 50)
    fourth_text = generate_text("fourth", 50)
    expected = [
        (1, long_text),
        (3, second_text),
        (3, third_text),
        (4, None),
        (None, fourth_text),
    ]
    duplicates = [
        (2, f"{long_text.replace('a', 'A')} and more"),
        (3, second_text),
        (None, second_text),
        (5, ""),
        (None, fourth_text),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, expected + duplicates))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows([row[:2] for row in deduplicated_df.collect()], expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert near_duplicates(spark, empty_dir).collect() == []
