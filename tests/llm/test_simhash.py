import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabstack import limits
from tabstack.llm import queries, simhash
from tabstack.llm.components import connected_components
from tabstack.llm.hamming_trie import Tries
from tests.llm import corpus


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(groups, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and b not in groups[a]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def make_clustered_fingerprints(seed, n, n_bits=64):
    """Generate distinct fingerprints, many by flipping a few of another's lowest ``n_bits`` bits."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(set(values)) < n:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(n_bits), rng.randint(1, 5))
        )
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(n_bits)
        )
    return sorted(set(values))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_self_join_finds_each_pair_within_max_distance_once(max_distance):
    tries = [
        make_clustered_fingerprints(1, 400),
        [5],
        make_clustered_fingerprints(2, 900, n_bits=14),
        [7],
    ]
    entries = [
        (trie_id, value) for trie_id, members in enumerate(tries) for value in members
    ]
    offsets = np.cumsum([0, *map(len, tries[:-1])])
    forest = Tries.of(np.array([value for _, value in entries], np.uint64), offsets)
    actual_pairs = [
        sorted(pair) for a, b in forest.close_pairs(max_distance) for pair in zip(a, b)
    ]
    assert sorted(actual_pairs) == [
        [i, j]
        for (i, (trie_a, a)), (j, (trie_b, b)) in combinations(enumerate(entries), 2)
        if trie_a == trie_b and (a ^ b).bit_count() <= max_distance
    ]


def test_splitting_oversized_tries_preserves_connectivity(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    values = np.array(
        sorted(
            {
                *make_clustered_fingerprints(3, 300),
                *make_clustered_fingerprints(4, 500, n_bits=24),
            }
        ),
        np.uint64,
    )
    values = values.view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    trie_sizes_df = (
        simhash.partition_into_tries(df, n_masks=4, max_size=12).groupBy("trie").count()
    )
    assert trie_sizes_df.agg(F.max("count")).first()[0] <= 12

    edges = simhash.link_fingerprints(df, max_distance=3, max_trie_size=12)
    component_by_node = dict(connected_components(edges).table.collect())
    actual = {value: component_by_node.get(value, value) for value in values}
    expected_groups = reference_groups(values)
    assert all(
        {actual[member] for member in expected_groups[value]} == {actual[value]}
        for value in values
    )
    assert len(set(actual.values())) == len(set(expected_groups.values()))


def test_connected_components_handles_large_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, -n) for n in range(2, 2000)]
        + [(500, 500)]
    )
    rows = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).table.collect()
    assert sorted(Counter(row.component for row in rows).values()) == [201, 1999]


def test_simhash_groups_match_brute_force(spark, any_dir):
    rows = corpus.read_rows(any_dir, "documents", "doc_id", "text")
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups(value for _, value in fingerprints)

    def get_min_doc_id(fingerprint):
        return min(
            {doc_id for doc_id, value in fingerprints if value in groups[fingerprint]}
            - {None},
            default=None,
        )

    expected = Counter(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )
    assert corpus.row_multiset(queries.simhash_groups(spark, any_dir)) == expected


@pytest.mark.parametrize("broadcast_bytes", [limits.BROADCAST_BYTES.default, 0])
def test_deduplication_keeps_one_row_per_group(
    spark, awkward_docs, set_limit, broadcast_bytes
):
    set_limit(limits.BROADCAST_BYTES, broadcast_bytes)
    long_text = corpus.EDGE_CASE_TEXTS[-1]
    duplicates = [(1000 + n, corpus.generate_text(2, 60).upper()) for n in range(300)]
    duplicates += [(2000, f"{long_text} and more"), (None, long_text)]
    docs = awkward_docs.union(
        corpus.with_conflicting_columns(corpus.make_dataframe(spark, duplicates))
    )
    # Null and blank texts form one group, of which only doc_id -20 is kept.
    expected = {
        row
        for row in corpus.row_multiset(awkward_docs)
        if (row[1] or "").strip() or row[0] == -20
    }
    assert corpus.row_multiset(simhash.drop_near_duplicates(docs)) == Counter(expected)
