import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import run_reference_sql, create_corpus_df
from wickworks.llm import queries
from wickworks.llm.threshold_search import (
    NO_SCORE,
    quantize_embeddings,
    threshold_scan,
    top_inner_products,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbors = set()
    for query_id, query_vector in quantized_rows:
        scores = {
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in quantized_rows
            if vec_id != query_id
        }
        neighbors |= {
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        }
    return sorted(neighbors)


def test_nearest_embeddings_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.nearest_embeddings(spark, sample),
        run_reference_sql(sample, "nearest_embeddings"),
    )


def test_handles_edge_case_vectors_ties_and_duplicates_across_shards(spark):
    rows = list(
        enumerate((np.random.default_rng(0).integers(-2, 3, (60, 3)) / 7).tolist())
    )
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 2.0],
        [math.nan] * 3,
        [math.inf, 0, 0],
        [-0.001],
        [1, 2, 3, 4],
        [2e6, 1, 1],
    ]
    rows += [
        *enumerate(edge_cases, 100),
        (None, [9.0] * 3),
        *[(-5, [3.0, 3.0, 3.0])] * 7,
    ]
    vectors_df = quantize_embeddings(create_corpus_df(spark, rows, EMBEDDINGS_SCHEMA))
    actual = top_inner_products(
        vectors_df, vectors_df, 5, shard_rows=20, block_rows=30
    ).collect()
    assert sorted(actual) == brute_force_top_k(rows, 5)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [-1.0])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = quantize_embeddings(create_corpus_df(spark, rows, EMBEDDINGS_SCHEMA))
    assert sorted(
        top_inner_products(vectors_df, vectors_df, 5).collect()
    ) == brute_force_top_k(rows, 5)


@pytest.mark.parametrize("spread", [2, 50, 2**29])
def test_threshold_scan_is_exact_and_terminates_early(spread):
    vectors = np.random.default_rng(1).integers(-spread, spread + 1, (3000, 2))
    ids = np.arange(3000)
    for query_id in range(20):
        scores, indices, rows_scanned = threshold_scan(
            vectors[[query_id]], ids[[query_id]], vectors, ids, 4
        )
        expected = sorted(
            (-int(vector @ vectors[query_id]), index)
            for index, vector in enumerate(vectors)
            if index != query_id
        )
        assert list(zip(-scores[0], indices[0])) == expected[:4]
        # Only a zero query vector may need a full scan, because every row ties.
        assert rows_scanned < len(vectors) / 2 or not vectors[query_id].any()


def test_scores_saturate_on_int64_overflow():
    vectors = np.array([[2**40], [2**40], [-(2**40)], [3]])
    ids = np.arange(4)
    scores, indices, _ = threshold_scan(vectors[:1], ids[:1], vectors, ids, 3)
    assert scores.tolist() == [
        [2**63 - 1, 3 * 2**40, NO_SCORE + 1]
    ] and indices.tolist() == [[1, 3, 2]]
