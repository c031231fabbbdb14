"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto 2024).

Each vector is treated as a document with two terms per dimension, the original and its negation, so
that all query weights are non-negative. A block is a range of documents. The inner product of the
query weights and a block's term maxima is an upper bound on every score in that block. Blocks are
scored through their forward index in descending order of that bound, until it falls below the k-th
best score.

Candidates are partitioned into shards and queries into groups, both of bounded size. Each task
searches one shard for one group and emits only the top k results per query.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from wardlens.llm.documents import Columns, map_batches

SHARD_ROWS = 8_192
GROUP_ROWS = 512
BLOCK_ROWS = 8

_LONG_MAX = 2**63 - 1

# Numeric dtypes, fastest first, with the magnitude below which their integer arithmetic is exact.
_EXACT_INTEGER_LIMITS = {
    np.float32: 2**24,
    np.float64: 2**53,
    np.int64: 2**62,
    object: math.inf,
}


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``weights``, quantizing each x in ``embedding`` to floor(scale * x).

    Drops rows with a null id or vector, and vectors with a null or non-finite component. Weights
    are clamped to [-2^62, 2^62].
    """

    def quantize_component(x: Column) -> Column:
        return floor(greatest(least(x.cast("double") * scale, limit), -limit))

    limit = lit(2.0**62)
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return vectors.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform("embedding", quantize_component).alias("weights"),
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    Both inputs need ``vec_id`` and integer ``weights``, as produced by ``quantize``; other columns
    are ignored. The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``.

    A query never matches its own id, and gets all candidates if there are fewer than ``k``. Ties
    are broken by the smaller id. Shorter vectors are zero-padded. Duplicate ids are resolved by
    keeping the greatest vector. Scores are clamped to the 64-bit range. If either input is empty,
    the result is empty.
    """
    n_shards = max(1, math.ceil(candidates.count() / SHARD_ROWS))
    n_groups = max(1, math.ceil(queries.count() / GROUP_ROWS))
    shards = _build_shards(candidates, n_shards, BlockIndex).toDF("shard", "index")
    groups = _build_shards(queries, n_groups, lambda *arrays: arrays).toDF(
        "group", "queries"
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for index, group in zip(batch["index"], batch["queries"]):
                yield pickle.loads(index.as_py()).search_all(
                    *pickle.loads(group.as_py()), k
                )

    shard_group_pairs = shards.withColumn("group", explode_range(n_groups)).join(
        groups.withColumn("shard", explode_range(n_shards)).hint("merge"),
        ["shard", "group"],
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        map_batches(
            shard_group_pairs, search_shards, "query_id long, vec_id long, score long"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _build_shards(vectors: DataFrame, n_shards: int, build_fn) -> DataFrame:
    """Hash-partition vectors by id and serialize ``build_fn(ids, matrix)`` for each shard."""

    def serialize_shard(key: tuple, rows: pa.Table) -> pa.Table:
        weights = rows["weights"].combine_chunks()
        lengths = weights.value_lengths().to_numpy()
        matrix = np.zeros((len(rows), max(1, lengths.max())), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            weights.flatten().to_numpy()
        )
        downcast = matrix.astype(np.min_scalar_type(-1 - np.abs(matrix).max()))
        payload = cloudpickle.dumps(build_fn(rows["vec_id"].to_numpy(), downcast))
        return pa.table(
            {"part": pa.array([key[0].as_py()], pa.int32()), "content": [payload]}
        )

    return (
        vectors.withColumn("part", pmod(xxhash64("vec_id"), lit(n_shards)).cast("int"))
        .groupBy("part", "vec_id")
        .agg(F.max("weights").alias("weights"))
        .groupBy("part")
        .applyInArrow(serialize_shard, "part int, content binary")
    )


class BlockIndex:
    """Block-max index for one shard: blocks of similar vectors and their term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = _order_by_similarity(vectors.astype(float), np.arange(len(ids)))
        # Pad the last block with copies of its last row. Padding is excluded from the results.
        slots = np.pad(order, (0, -len(ids) % BLOCK_ROWS), "edge").reshape(
            -1, BLOCK_ROWS
        )
        self.is_real = (np.arange(slots.size) < len(ids)).reshape(slots.shape)
        self.ids = ids[slots]
        self.forward = vectors[slots]
        self.maxima = np.hstack([self.forward.max(axis=1), -self.forward.min(axis=1)])

    def search_all(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Columns:
        """Return this shard's top ``k`` matches per query and the total number of blocks scored."""
        n_dims = self.forward.shape[2]
        queries = np.pad(
            queries[:, :n_dims], ((0, 0), (0, max(0, n_dims - queries.shape[1])))
        )
        score_bound = np.abs(queries).sum(axis=1, dtype=float).max() * self.maxima.max()
        dtype = next(
            dtype
            for dtype, limit in _EXACT_INTEGER_LIMITS.items()
            if score_bound < limit
        )
        forward = self.forward.astype(dtype)
        maxima = self.maxima.astype(dtype)
        ids, scores, n_scored = zip(
            *(
                self._search(forward, maxima, query_id, query, k)
                for query_id, query in zip(query_ids, queries.astype(dtype))
            )
        )
        return {
            "query_id": np.repeat(query_ids, list(map(len, ids))),
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
            "n_blocks_scored": sum(n_scored),
        }

    def _search(
        self,
        forward: np.ndarray,
        maxima: np.ndarray,
        query_id: int,
        query: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        upper_bounds = _inner_products(
            maxima, np.concatenate([query, -query]).clip(min=0)
        )
        pending = np.argsort(-upper_bounds)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        n_scored = 0
        while len(pending):
            # Score blocks in growing batches to limit the number of array operations per query.
            blocks = pending[: n_scored + k]
            pending = pending[n_scored + k :]
            n_scored += len(blocks)
            new_scores = _inner_products(forward[blocks].reshape(-1, len(query)), query)
            new_ids = self.ids[blocks].ravel()
            eligible = self.is_real[blocks].ravel() & (new_ids != query_id)
            if len(ids) == k:
                eligible &= new_scores >= scores[-1]
            ids = np.append(ids, new_ids[eligible])
            scores = np.append(scores, new_scores[eligible])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores, n_scored


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    scores = vectors @ query
    return (
        scores.clip(-_LONG_MAX, _LONG_MAX) if scores.dtype == object else scores
    ).astype(np.int64)


def _order_by_similarity(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order row indices so that similar vectors are adjacent, which tightens the block bounds.

    Recursively bisects the rows along the axis between two distant vectors.
    """
    if len(indices) <= BLOCK_ROWS:
        return indices
    centered = vectors[indices] - vectors[indices].mean(axis=0)
    farthest = centered[np.square(centered).sum(axis=1).argmax()]
    opposite = centered[(centered @ farthest).argmin()]
    indices = indices[np.argsort(centered @ (farthest - opposite))]
    mid = BLOCK_ROWS * math.ceil(len(indices) / (2 * BLOCK_ROWS))
    return np.concatenate(
        [_order_by_similarity(vectors, half) for half in (indices[:mid], indices[mid:])]
    )
