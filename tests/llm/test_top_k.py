from collections import Counter

import numpy as np
import pytest

from tabstack.llm.batches import Ragged
from tabstack.llm.norm_buckets import NO_SCORE, Vectors, search
from tabstack.llm.top_k import SearchLimits, top_k

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        neg_scores = [
            (
                -max(
                    -(2**63), min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(neg_scores)[:k], 1)
        rows += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(rows)


def make_vectors(seed, n, dim, spread, scale=1000):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(n, dim)) * rng.lognormal(0, spread, (n, 1)) * scale
    return list(enumerate(values.astype(np.int64).tolist()))


def run_top_k_search(queries, candidates, k):
    def pack_vectors(rows):
        ids, values = map(np.array, zip(*rows))
        ragged = Ragged.of_lengths(values.ravel(), [values.shape[1]] * len(ids))
        return Vectors.of(ids, ragged, values.shape[1])

    dot_product_counts = Counter()
    hits = search(
        pack_vectors(queries),
        pack_vectors(candidates),
        k,
        np.full(len(queries), NO_SCORE),
        dot_product_counts,
    )
    return [
        (queries[query_index][0], vec_id, score)
        for query_index, vec_id, score in zip(*hits)
    ], dot_product_counts


@pytest.mark.parametrize(
    ("width", "spread", "size"),
    [(3, 0.1, 1000), (40, 1.0, 1000), (2, 0.0, 2), (4, 0.5, 1e9)],
)
def test_pruned_search_matches_brute_force_including_ties(width, spread, size):
    candidates = make_vectors(width, 3000, width, spread, size)
    expected = reference_top_k(candidates[::60], candidates, 7)
    assert run_top_k_search(candidates[::60], candidates, 7)[0] == [
        (q, v, s) for q, _, v, s in expected
    ]


def test_search_uses_both_pruning_methods_and_skips_most_dot_products():
    candidates = make_vectors(0, 20_000, 6, spread=0.3)
    _, dot_product_counts = run_top_k_search(candidates[:100], candidates, 5)
    assert dot_product_counts["length"] > 0 and dot_product_counts["coordinate"] > 0
    assert dot_product_counts.total() < 0.05 * 100 * len(candidates)


def test_top_k_is_exact_with_small_shards_and_blocks(spark):
    candidates = make_vectors(1, 900, 5, spread=0.7) + [
        (1000 + n, [900] * 5) for n in range(450)
    ]
    queries = candidates[::15]
    input_dfs = [spark.createDataFrame(rows, SCHEMA) for rows in (queries, candidates)]
    result_df = top_k(
        *input_dfs, k=4, limits=SearchLimits(shard=500, block=150, first_search=50)
    )
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(
        queries, candidates, 4
    )


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [2**62, 5]),
        (6, [-(2**62)]),
    ]
    ignored_rows = [(None, [9, 9]), (7, None), (8, [None, 1]), (1, [1, 2]), (2, [4, 4])]
    df = spark.createDataFrame(valid_rows + ignored_rows, SCHEMA)
    df = df.selectExpr(
        "*", "'x' id", "'x' length", "'x' class", "'x' score", "'x' shard"
    )
    assert sorted(map(tuple, top_k(df, df, 10).collect())) == reference_top_k(
        valid_rows, valid_rows, 10
    )
    assert top_k(df, df.limit(0), 3).isEmpty() and top_k(df.limit(0), df, 3).isEmpty()
