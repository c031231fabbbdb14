"""Test block-max search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tests.support import collect_sorted_rows
from wardlens.llm.block_search import (
    BLOCK_ROWS,
    BlockIndex,
    quantize,
    top_inner_products,
)
from wardlens.sources.tables import literal_table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scored = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [3, 127, 128, 10**4, 10**9])
def test_scores_are_exact_at_any_magnitude(largest):
    vectors = np.random.default_rng(largest).integers(-largest, largest + 1, (101, 4))
    ids = np.arange(101)
    results = BlockIndex(ids, vectors).search_all(ids[:20], vectors[:20], 3)
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), list(range(20)), 3)
    actual = zip(results["query_id"], results["vec_id"], results["score"])
    assert list(actual) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_scores_saturate_on_int64_overflow(spark):
    rows = [(0, [1e300, 1.0]), (1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.0, 7.0])]
    vectors_df = quantize(literal_table(spark, rows, SCHEMA), 1)
    actual = collect_sorted_rows(
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 3)
    )
    assert actual == [(0, 1, 1, 2**63 - 1), (0, 2, 3, 7), (0, 3, 2, 1 - 2**63)]


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-90, 90, (40, 16))[rng.integers(40, size=4_000)]
    vectors += rng.integers(-4, 5, vectors.shape)
    results = BlockIndex(np.arange(4_000), vectors).search_all(
        np.arange(50), vectors[:50], 5
    )
    assert results["n_blocks_scored"] < 0.25 * 50 * 4_000 / BLOCK_ROWS


def test_handles_fewer_than_k_candidates(spark):
    vectors_df = quantize(literal_table(spark, [(0, [1.0]), (1, [-1.0])], SCHEMA), 2)
    single_df = vectors_df.filter("vec_id = 0")
    empty_df = vectors_df.filter("vec_id < 0")
    assert collect_sorted_rows(top_inner_products(single_df, vectors_df, 5)) == [
        (0, 1, 1, -4)
    ]
    for queries_df, candidates_df in (
        (single_df, single_df),
        (empty_df, vectors_df),
        (vectors_df, empty_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 5).count() == 0
