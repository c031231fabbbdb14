"""A class-balanced random forest of fully grown trees.

The forest's size scales with the data, and MLlib would collect all its nodes on the driver. Here
the driver keeps only the splits of nodes too large for one task. The rows are materialized once.
One pass per level routes them through those splits, aggregates the class histograms of the large
nodes they reach, and selects the next splits on the executors. The rows of each smaller node are
then serialized and shuffled to a task that builds its subtree, as in PLANET (Panda et al., 2009).

A node's ID is a hash of the seed, its tree and its path, and determines its candidate features.
The forest is therefore the same regardless of where a node is split.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least, lit, when, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.functions.branches import LEAF
from wardlens.functions.expressions import to_double_array
from wardlens.functions.hashing import poisson_draws
from wardlens.functions.matrices import (
    coalesce_batches,
    matrix_from_lists,
    matrix_to_lists,
)
from wardlens.models import gini
from wardlens.operators.preparation import class_weights
from wardlens.operators.quantiles import quantile_cuts
from wardlens.operators.scaling import join_lookup, task_count
from wardlens.schema import LABEL, ROW_ID, SEED
from wardlens.session import shuffle_cleanup
from wardlens.sources.storage import materialize

# A node with at most this many distinct sampled rows fits in one task. Does not affect scores.
SUBTREE_ROWS = 250_000

_TASK_ROWS = 1_000_000

# Trees are completed in groups that each shuffle about this many rows, at roughly 10 bytes per row.
_SHUFFLED_ROWS = 200_000_000

_SPLIT_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "share": pa.float64(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "children": pa.list_(pa.int64()),
        "child_sizes": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for forest size and the number of random candidate features per node.

    Thresholds lie between the ``n_bins`` quantile bins of a feature, so rows with identical bins
    always end up in the same leaf.
    """

    n_trees: int = 100
    features_per_node: int = 2
    max_depth: int = 256
    n_bins: int = 256
    seed: int = SEED

    def draws(self, ids: np.ndarray, copies: np.ndarray, tree: int) -> np.ndarray:
        """Return each row's bootstrap sample count for ``tree``, including its duplicates."""
        return poisson_draws(ids, copies, self.seed * self.n_trees + tree)


def fit_and_score_forest(
    df: DataFrame,
    features: Sequence[str],
    is_train: Column,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Fit a forest on the training rows and return the held-out rows with a ``score`` column.

    The score is the class-weighted positive fraction averaged over trees, or null if there are no
    training rows. Features and labels must have no missing values.
    """
    class_stats = class_weights(df.where(is_train))
    n_rows = class_stats.n_negative + class_stats.n_positive
    if n_rows == 0:
        return df.where(~is_train).withColumn("score", lit(None).cast("double"))
    weights = np.array(
        [class_stats.balanced_negative or 0.0, class_stats.balanced_positive or 0.0]
    )
    splitter = _NodeSplitter(params, weights, len(features))
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism

    bin_edges = quantile_cuts(df.where(is_train), features, params.n_bins)
    binned = materialize(df.withColumn("bins", _bin_features(features, bin_edges)))
    records = _aggregate_duplicate_rows(
        binned, is_train, task_count(binned.count(), cores, 1, _TASK_ROWS)
    )
    root = xxhash64(lit(params.seed), col("id").cast("int"))
    roots = dict(spark.range(0, params.n_trees, 1, 1).select("id", root).collect())

    splits, large_nodes = {}, {node: tree for tree, node in roots.items()}
    for depth in count():
        active_roots = {tree: roots[tree] for tree in large_nodes.values()}
        level_splits = splitter.splits(
            records, active_roots, splits, set(large_nodes), depth
        ).collect()
        splits = splits | {split.node: split for split in level_splits}
        large_nodes = _map_children_to_trees(large_nodes, level_splits)
        if not large_nodes:
            break

    # Each record is routed once per tree, so base the task count on that total, not on input size.
    n_routed = params.n_trees * records.count()
    n_groups = min(math.ceil(n_routed / _SHUFFLED_ROWS), params.n_trees)
    n_tasks = max(n_routed // n_groups // _TASK_ROWS, cores)
    votes = []
    for group in range(n_groups):
        if votes:
            summed = votes.pop().groupBy(ROW_ID).agg(F.sum("share").alias("share"))
            with shuffle_cleanup(spark):
                votes.append(materialize(summed))
        group_roots = {
            tree: node for tree, node in roots.items() if tree % n_groups == group
        }
        votes.append(splitter.finish(records, group_roots, splits, n_tasks))

    totals = (
        reduce(DataFrame.union, votes)
        .groupBy(ROW_ID)
        .agg(F.sum("share").alias("_votes"))
    )
    held_out = binned.where(~is_train)
    votes_by_bins = held_out.join(totals, ROW_ID).select("bins", "_votes")
    score = least(F.round(zeroifnull("_votes") / params.n_trees, 12), lit(1.0))
    scored = join_lookup(held_out, votes_by_bins, "bins", "left")
    return scored.select(*df.columns, score.alias("score"))


def _bin_features(features: Sequence[str], bin_edges: list[list[float]]) -> Column:
    @arrow_udf("array<int>")
    def assign_bins(vectors: pa.Array) -> pa.Array:
        columns = map(np.searchsorted, bin_edges, matrix_from_lists(vectors).T)
        return matrix_to_lists(np.column_stack(list(columns)).astype(np.int32))

    return assign_bins(to_double_array(features))


def _aggregate_duplicate_rows(
    binned: DataFrame, is_train: Column, n_tasks: int
) -> DataFrame:
    """Deduplicate rows by bins and label, keeping a count, so duplicates add no extra work.

    Held-out records get a null label.
    """
    return materialize(
        binned.groupBy("bins", when(is_train, col(LABEL)).alias(LABEL))
        .agg(F.min(ROW_ID).alias(ROW_ID), F.count("*").alias("copies"))
        .repartition(n_tasks, ROW_ID)
    )


def _map_children_to_trees(
    tree_by_node: Mapping[int, int], level_splits: Iterable[Row]
) -> dict[int, int]:
    """Map each child node that is too large for one task to its parent's tree."""
    return {
        child: tree_by_node[split.node]
        for split in level_splits
        for child, size in zip(split.children or (), split.child_sizes or ())
        if size > SUBTREE_ROWS
    }


def _route_rows(
    splits: Mapping[int, Row], root: int, bins: np.ndarray, row_idx: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Route rows through ``splits``, yielding each final node, its depth and its row indices."""
    stack = [(root, 0, row_idx)] if len(row_idx) else []
    while stack:
        node, depth, row_idx = stack.pop()
        split = splits.get(node)
        if split is None or not split.children:
            yield node, depth, row_idx
            continue
        goes_right = bins[split.feature].take(row_idx) > math.floor(split.threshold)
        for child, mask in zip(split.children, (~goes_right, goes_right)):
            if mask.any():
                stack.append((child, depth + 1, row_idx.compress(mask)))


@dataclass(frozen=True)
class _NodeSplitter:
    """Split nodes using distributed histograms or within one task, with identical results."""

    design: ForestParams
    weights: np.ndarray
    n_features: int

    def splits(
        self,
        records: DataFrame,
        roots: Mapping[int, int],
        known_splits: Mapping[int, Row],
        nodes: set[int],
        depth: int,
    ) -> DataFrame:
        """Return one row per node with its positive ``share`` and, for non-leaves, its split."""

        def build_partial_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, 2 * _TASK_ROWS):
                bins = self._bins_of(batch)
                labels = batch[LABEL].to_numpy()
                for node, _, row_idx, sample_counts in self._drawn(
                    batch, bins, roots, known_splits
                ):
                    if node in nodes:
                        histograms = self._histograms(
                            bins.take(row_idx, 1),
                            labels[row_idx],
                            sample_counts[row_idx],
                        )
                        yield pa.record_batch(
                            {"node": [node], "cells": [histograms.tobytes()]}
                        )

        return (
            records.where(col(LABEL).isNotNull())
            .mapInArrow(build_partial_histograms, "node bigint, cells binary")
            .groupBy("node")
            .applyInArrow(
                lambda partials: self._choose(partials, depth),
                from_arrow_schema(_SPLIT_SCHEMA),
            )
        )

    def finish(
        self,
        records: DataFrame,
        roots: Mapping[int, int],
        known_splits: Mapping[int, Row],
        n_tasks: int,
    ) -> DataFrame:
        """Build the subtrees below the known splits and return held-out rows' leaf ``share``."""

        def iter_payloads(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, tuple]]:
            train = batch.filter(batch[LABEL].is_valid())
            if len(train):
                bins = self._bins_of(train)
                labels = train[LABEL].to_numpy().astype(np.int8)
                for node, depth, row_idx, sample_counts in self._drawn(
                    train, bins, roots, known_splits
                ):
                    if node not in known_splits:
                        yield node, False, (
                            depth,
                            bins.take(row_idx, 1),
                            labels[row_idx],
                            sample_counts[row_idx],
                        )
            held_out = batch.filter(batch[LABEL].is_null())
            if len(held_out):
                bins = self._bins_of(held_out)
                ids = held_out[ROW_ID].to_numpy()
                for root in roots.values():
                    for node, _, row_idx in _route_rows(
                        known_splits, root, bins, np.arange(len(ids))
                    ):
                        leaf_score = (
                            known_splits[node].share if node in known_splits else None
                        )
                        if leaf_score != 0:
                            yield node, True, (
                                leaf_score,
                                bins.take(row_idx, 1),
                                ids[row_idx],
                            )

        def serialize_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, 2 * _TASK_ROWS):
                for node, is_held_out, payload in iter_payloads(batch):
                    row = {
                        "node": node,
                        "is_held_out": is_held_out,
                        "piece": pickle.dumps(payload),
                    }
                    yield pa.RecordBatch.from_pylist([row])

        return (
            records.mapInArrow(
                serialize_payloads, "node bigint, is_held_out boolean, piece binary"
            )
            .repartition(n_tasks, "node")
            .sortWithinPartitions("node", "is_held_out")
            .mapInArrow(self._vote, f"{ROW_ID} bigint, share double")
        )

    def _bins_of(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the batch's bin indices with shape ``(n_features, n_rows)``."""
        dtype = np.min_scalar_type(self.design.n_bins - 1)
        return matrix_from_lists(batch["bins"]).T.astype(dtype, order="C")

    def _drawn(
        self,
        batch: pa.RecordBatch,
        bins: np.ndarray,
        roots: Mapping[int, int],
        known_splits: Mapping[int, Row],
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Route each tree's bootstrap sample through the known splits.

        Yields each final node, its depth, its row indices and the whole batch's sample counts.
        """
        ids = batch[ROW_ID].to_numpy()
        copies = batch["copies"].to_numpy()
        for tree, root in roots.items():
            sample_counts = self.design.draws(ids, copies, tree)
            sample_counts = sample_counts.astype(
                np.min_scalar_type(sample_counts.max())
            )
            for assignment in _route_rows(
                known_splits, root, bins, np.flatnonzero(sample_counts > 0)
            ):
                yield *assignment, sample_counts

    def _histograms(
        self, bins: np.ndarray, labels: np.ndarray, sample_counts: np.ndarray
    ) -> np.ndarray:
        """Count sampled negatives, sampled positives and distinct records by feature and bin."""
        n_bins = self.design.n_bins
        sample_counts = sample_counts.astype(float)
        histograms = np.empty((3, len(bins), n_bins), np.int64)
        offsets = labels.astype(int) * n_bins
        for feature, column in enumerate(bins):
            histograms[:2, feature] = np.bincount(
                offsets + column, sample_counts, 2 * n_bins
            ).reshape(2, -1)
            histograms[2, feature] = np.bincount(column, minlength=n_bins)
        return histograms

    def _choose(self, partials: pa.Table, depth: int) -> pa.Table:
        totals = sum(
            np.frombuffer(partial.as_buffer(), np.int64)
            for partial in partials["cells"]
        )
        totals = totals.reshape(3, self.n_features, -1)
        node = partials["node"].to_numpy()
        histograms = totals[:2, None].astype(float)
        n_records = totals[2]
        tree = gini.GiniTree(counts=histograms[:, :, 0].sum(axis=-1).T, names=node[:1])
        if tree.counts.all() and depth < self.design.max_depth:
            root = np.array([0])
            candidate_features = gini.shuffled_features(tree.names, self.n_features)
            ordered = histograms[:, :, candidate_features[0]]
            tree.grow(
                root,
                candidate_features,
                ordered,
                self.weights,
                self.design.features_per_node,
            )

        split = {"node": node[0], "share": tree.positive_share(self.weights)[0]}
        if tree.feature[0] != LEAF:
            goes_right = np.arange(self.design.n_bins) > tree.threshold[0]
            sizes = np.bincount(goes_right, n_records[tree.feature[0]]).astype(int)
            split |= {"feature": tree.feature[0], "threshold": tree.threshold[0]}
            split |= {"children": tree.names[1:], "child_sizes": sizes}
        return pa.Table.from_pylist([split], _SPLIT_SCHEMA)

    def _vote(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer each node's training rows, which arrive first, then stream and score the rest."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for node, node_rows in groupby(rows, itemgetter("node")):
            train_payloads, subtree = [], None
            for row in node_rows:
                payload = pickle.loads(row["piece"])
                if not row["is_held_out"]:
                    train_payloads.append(payload)
                    continue
                leaf_score, bins, ids = payload
                scores = np.full(len(ids), leaf_score or 0.0)
                if train_payloads:
                    subtree = subtree or self._subtree(node, train_payloads)
                    scores = subtree.positive_share(self.weights)[
                        subtree.leaves_of(bins.T)
                    ]
                yield pa.record_batch({ROW_ID: ids, "share": scores}).filter(scores > 0)

    def _subtree(self, node: int, train_payloads: list[tuple]) -> gini.GiniTree:
        depths, bins, labels, sample_counts = zip(*train_payloads)
        return gini.grow_subtree(
            np.ascontiguousarray(np.concatenate(bins, axis=1).T),
            np.concatenate(labels),
            np.concatenate(sample_counts),
            self.weights,
            self.design.features_per_node,
            self.design.max_depth - depths[0],
            node,
        )
