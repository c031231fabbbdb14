"""Cross-validation folds grouped by patient and balanced by row count.

Patients are assigned greedily, in descending order of row count, to the fold with the fewest rows.
The algorithm is sequential, but for patients with equal row counts it reduces to a few round-robin
cycles of folds. These cycles depend only on the histogram of row counts, so folds can be assigned
in parallel from each patient's rank among those with the same count. A table of N rows has fewer
than sqrt(2N) distinct row counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, get, lit

from wardlens.operators import scaling
from wardlens.operators.ordering import number_rows, rank_by
from wardlens.operators.splits import PatientSplit, drop_unlabelled
from wardlens.schema import LABEL, PATIENT, ROW_ID
from wardlens.sources.storage import materialize
from wardlens.sources.tables import literal_table

N_FOLDS = 5

# Each fit is identified by the fold it holds out and scores. The final fit uses all training rows
# and scores the validation and test rows, which are assigned this fold number.
FINAL_FIT = 0
FITS = tuple(range(N_FOLDS + 1))

# Columns included with each cross-validation prediction.
PREDICTION_KEYS = (ROW_ID, "split", "fold", LABEL)

# Fold cache: session -> (target, key) -> (lock, [(input DataFrame, DataFrame with folds)]).
_SHARED: dict[SparkSession, dict[tuple[str, str], tuple[Lock, list]]] = {}


def is_training_row(held_out_fold: int) -> Column:
    """Return a predicate matching the training rows of the fit that holds out the given fold."""
    return ~col("fold").isin(FINAL_FIT, held_out_fold)


def compute_fold_cycles(
    size_histogram: Iterable[tuple[int, int]], n_folds: int
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Yield ``(size, first rank, last rank, fold cycle)`` from ``(size, patient count)`` pairs.

    A fold's level is its row count floor-divided by ``size``, the current rows per patient. Folds
    at the lowest level are filled round-robin, smallest first, until they reach the next fold's
    level.
    """
    fold_sizes = dict.fromkeys(range(1, n_folds + 1), 0)
    for size, n_patients in sorted(size_histogram, reverse=True):
        n_assigned = 0
        while n_assigned < n_patients:
            min_level, *higher_levels = sorted(
                {fold_size // size for fold_size in fold_sizes.values()}
            )
            cycle = sorted(
                (f for f in fold_sizes if fold_sizes[f] // size == min_level),
                key=fold_sizes.get,
            )
            n_to_assign = n_patients - n_assigned
            if higher_levels:
                n_to_assign = min(
                    n_to_assign, (higher_levels[0] - min_level) * len(cycle)
                )
            yield size, n_assigned + 1, n_assigned + n_to_assign, cycle
            for offset, fold in enumerate(cycle):
                fold_sizes[fold] += size * len(range(offset, n_to_assign, len(cycle)))
            n_assigned += n_to_assign


def assign_folds(
    patients_df: DataFrame, key: str = PATIENT, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``fold`` to a materialized DataFrame with one row per patient and ``n_rows`` > 0."""
    size_histogram = [
        tuple(row) for row in patients_df.groupBy("n_rows").count().collect()
    ]
    cycles_df = literal_table(
        patients_df.sparkSession,
        compute_fold_cycles(size_histogram, n_folds),
        "n_rows bigint, first_rank bigint, last_rank bigint, cycle array<int>",
    )
    if all(
        n_patients <= scaling.HOT_KEY_ROW_THRESHOLD for _, n_patients in size_histogram
    ):
        ranked_df = rank_by(patients_df, key, within=["n_rows"])
    else:
        ranked_df = number_rows(patients_df, ["n_rows"], [key], "rank_no")
    cycle_index = (col("rank_no") - col("first_rank")) % F.size("cycle")
    return (
        # Join fan-out is bounded: each row count has at most n_folds cycles.
        ranked_df.join(broadcast(cycles_df), "n_rows")
        .filter(col("rank_no").between(col("first_rank"), col("last_rank")))
        .select(
            *patients_df.columns, get("cycle", cycle_index.cast("int")).alias("fold")
        )
    )


class StudyDesign:
    """Patient-level split and folds for a DataFrame, computed from one scan of IDs and targets."""

    def __init__(self, df: DataFrame, *targets: str, key: str = PATIENT) -> None:
        self.rows = df
        self.key = key
        target_counts = (count(target).alias(target) for target in targets)
        self.patients = materialize(df.groupBy(key).agg(*target_counts))
        self.split = PatientSplit.of_patients(self.patients, key)

    def folds(self, target: str) -> DataFrame:
        """Return ``n_rows`` and ``fold`` for each training patient with a non-null ``target``."""
        train_df = self.patients.filter(self.split.is_train & (col(target) > 0))
        return assign_folds(
            train_df.select(self.key, col(target).alias("n_rows")), self.key
        )

    def assign(self, target: str, reused: bool = False) -> DataFrame:
        """Return the labelled rows with ``split`` (cv_train, val or test) and ``fold`` added.

        Set ``reused`` if the result is read multiple times, so that it is shuffled at most once.
        """
        train_df = self.folds(target).select(
            self.key, lit("cv_train").alias("split"), "fold"
        )
        held_out_df = self.patients.filter(~self.split.is_train).select(
            self.key, self.split.column.alias("split"), lit(FINAL_FIT).alias("fold")
        )
        assignments_df = train_df.unionByName(held_out_df)
        labelled_df = drop_unlabelled(self.rows, target)
        row_counts_df = self.patients.select(self.key, col(target).alias("n_rows"))
        return scaling.join_lookup(
            labelled_df, assignments_df, self.key, reused=reused, sizes=row_counts_df
        )


def with_folds(df: DataFrame, target: str, key: str = PATIENT) -> DataFrame:
    """Return the labelled rows with splits and folds assigned; see :meth:`StudyDesign.assign`."""
    lock, cache_entries = _SHARED.get(df.sparkSession, {}).setdefault(
        (target, key), (Lock(), [])
    )
    with lock:
        for source_df, assigned_df in cache_entries:
            if source_df.schema == df.schema and source_df.sameSemantics(df):
                return assigned_df
        assigned_df = StudyDesign(df, target, key=key).assign(target, reused=True)
        cache_entries.append((df, assigned_df))
        return assigned_df


@contextmanager
def sharing_folds(spark: SparkSession) -> Iterator[None]:
    """Cache :func:`with_folds` results within this context.

    Each DataFrame is shuffled and materialized only once per target.
    """
    _SHARED[spark] = {}
    try:
        yield
    finally:
        _SHARED.pop(spark, None)
