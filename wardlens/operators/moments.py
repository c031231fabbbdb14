"""Means and co-moments for every column pair, using pairwise-complete observations.

One scan yields the sufficient statistics for pairwise correlation and for least squares on imputed
data. 41 columns give 861 pairs, which is too many for one SQL aggregation but takes only four
matrix multiplications per batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from wardlens.functions.expressions import to_double_array
from wardlens.functions.matrices import matrix_from_lists
from wardlens.operators.scaling import KeyedArrays, merge_summaries

# Recompute a pair if the ratio of its centred to raw sum of squares is below this threshold,
# since catastrophic cancellation has cost too much precision.
_CANCELLATION_THRESHOLD = 1e-4


class PairMoments(NamedTuple):
    """Square matrices whose entry ``[a, b]`` covers rows where columns a and b are both present."""

    count: np.ndarray
    mean: np.ndarray
    """The mean of column a."""
    squares: np.ndarray
    """The sum of column a's squared deviations; exactly 0 if it is constant."""
    products: np.ndarray
    """The sum of the products of both columns' deviations."""


def _compute_batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute the stacked moments of a batch, treating NaN as missing."""
    is_present = ~np.isnan(values)
    shift = np.nan_to_num(values[is_present.argmax(axis=0), np.arange(values.shape[1])])
    shifted = np.where(is_present, values - shift, 0.0)
    weights = is_present.astype(float)

    count = weights.T @ weights
    sums = shifted.T @ weights
    raw_squares = np.square(shifted).T @ weights
    shifted_mean = sums / np.maximum(count, 1)
    mean = np.where(count > 0, shift[:, None] + shifted_mean, 0.0)
    squares = raw_squares - sums * shifted_mean
    products = shifted.T @ shifted - sums * shifted_mean.T

    is_unstable = squares < _CANCELLATION_THRESHOLD * raw_squares
    for a, b in np.argwhere(np.triu(is_unstable | is_unstable.T)):
        pair = values[
            np.flatnonzero(is_present[:, a] & is_present[:, b])[:, None], [a, b]
        ]
        pair_mean = pair[0] + (pair - pair[0]).mean(axis=0)
        deviations = pair - pair_mean
        mean[a, b], mean[b, a] = pair_mean
        squares[a, b], squares[b, a] = np.square(deviations).sum(axis=0)
        products[a, b] = products[b, a] = deviations[:, 0] @ deviations[:, 1]
    return np.stack([count, mean, squares, (products + products.T) / 2])


def _merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the stacked moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    left = PairMoments(*first)
    right = PairMoments(*second)
    count = left.count + right.count
    right_weight = right.count / np.maximum(count, 1)
    delta = right.mean - left.mean
    return np.stack(
        [
            count,
            left.mean + delta * right_weight,
            left.squares + right.squares + delta * delta * (left.count * right_weight),
            left.products
            + right.products
            + delta * delta.T * (left.count * right_weight),
        ]
    )


def merge_moments(
    partial_moments: Iterable[PairMoments], n_columns: int
) -> PairMoments:
    """Merge moments computed on disjoint sets of rows."""
    return PairMoments(
        *reduce(_merge, partial_moments, np.zeros((4, n_columns, n_columns)))
    )


def compute_pair_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[int, PairMoments]:
    """Compute pairwise moments grouped by a low-cardinality integer key, such as the fold."""

    def summarize_batch(batch: pa.RecordBatch) -> KeyedArrays:
        group_ids = batch["group"].to_numpy()
        values = matrix_from_lists(batch["values"])
        for group_id in np.unique(group_ids).tolist():
            yield group_id, _compute_batch_moments(values[group_ids == group_id])

    vectors_df = df.select(
        group_key.alias("group"), to_double_array(columns).alias("values")
    )
    moments_by_group = merge_summaries(vectors_df, summarize_batch, _merge)
    return {
        group_id: PairMoments(*moments)
        for group_id, moments in sorted(moments_by_group.items())
    }


def compute_pair_moments(df: DataFrame, columns: Sequence[str]) -> PairMoments:
    """Compute pairwise moments over the entire DataFrame."""
    return merge_moments(
        compute_pair_moments_by_group(df, columns, lit(0)).values(), len(columns)
    )
