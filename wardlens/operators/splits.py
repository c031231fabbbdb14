"""Split rows into training, validation and test sets at the patient level."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat,
    conv,
    count_if,
    inline,
    lit,
    struct,
    substring,
    try_divide,
    when,
)

from wardlens.functions.hashing import seeded_md5
from wardlens.schema import PATIENT, SEED
from wardlens.sources.storage import materialize
from wardlens.sources.tables import literal_table

SPLITS = ("train", "val", "test")
TEST_SHARE = Fraction(1, 5)
VAL_SHARE_OF_REST = Fraction(1, 10)

# Hex digits added to the hash prefix in each pass of the split boundary search (4,096 buckets).
_DIGITS_PER_PASS = 3


def _hash_sort_key(key: str, seed: int) -> Column:
    """Build a string sort key that orders patients by hash, breaking ties by ID."""
    return concat(seeded_md5(key, seed), col(key).cast("string"))


@dataclass(frozen=True)
class PatientSplit:
    """An exact split, defined by the hash sort keys of the last test and validation patients.

    Rows are assigned by comparing against these two boundaries, which avoids a join.
    """

    last_test: str
    last_val: str
    key: str = PATIENT
    seed: int = SEED

    @classmethod
    def fit(cls, df: DataFrame, key: str = PATIENT, seed: int = SEED) -> PatientSplit:
        """Compute the split boundaries from the distinct patients in ``df``."""
        return cls.of_patients(
            materialize(df.select(key).dropna().distinct()), key, seed
        )

    @classmethod
    def of_patients(
        cls,
        patients_df: DataFrame,
        key: str = PATIENT,
        seed: int = SEED,
        test_share: Fraction = TEST_SHARE,
        val_share_of_rest: Fraction = VAL_SHARE_OF_REST,
    ) -> PatientSplit:
        """Assign patients in hash order to test, then validation, rounding both sizes up.

        ``patients_df`` must have one row per patient and is scanned multiple times.
        """
        sort_keys_df = patients_df.select(
            _hash_sort_key(key, seed).alias("draw")
        ).dropna()
        buckets = _count_by_prefix(sort_keys_df, _DIGITS_PER_PASS)
        n_patients = sum(count for _, count in buckets)
        if n_patients == 0:
            return cls("", "", key, seed)
        n_test = math.ceil(n_patients * test_share)
        n_val = math.ceil((n_patients - n_test) * val_share_of_rest)
        return cls(
            *_find_sort_keys_at_ranks(sort_keys_df, buckets, [n_test, n_test + n_val]),
            key,
            seed,
        )

    @property
    def column(self) -> Column:
        """Each row's split: 'train', 'val' or 'test'."""
        is_test = _hash_sort_key(self.key, self.seed) <= self.last_test
        return when(self.is_train, "train").when(is_test, "test").otherwise("val")

    @property
    def is_train(self) -> Column:
        """Whether a row belongs to a training patient."""
        return _hash_sort_key(self.key, self.seed) > self.last_val


def _count_by_prefix(sort_keys_df: DataFrame, length: int) -> list[tuple[str, int]]:
    counts_df = sort_keys_df.groupBy(substring("draw", 1, length)).count()
    return sorted(map(tuple, counts_df.collect()))


def _find_rank_bucket(
    buckets: Sequence[tuple[str, int]], prefix: str, rank: int
) -> tuple[str, int, int]:
    """Locate ``rank`` under ``prefix`` and return (bucket, rank within bucket, bucket size)."""
    for bucket, count in buckets:
        if bucket.startswith(prefix):
            if rank <= count:
                return bucket, rank, count
            rank -= count
    raise RuntimeError("The patients changed while they were being split.")


def _find_sort_keys_at_ranks(
    sort_keys_df: DataFrame, buckets: Sequence[tuple[str, int]], ranks: Sequence[int]
) -> list[str]:
    """Find the sort keys at the given ranks by refining hash prefixes, avoiding a global sort.

    Each pass collects at most 4,096 rows per rank. Two passes cover 16 million patients.
    """
    rank_buckets = [_find_rank_bucket(buckets, "", rank) for rank in ranks]
    prefix_length = _DIGITS_PER_PASS
    can_collect = False
    while not can_collect:
        prefix_length += _DIGITS_PER_PASS
        can_collect = all(count <= 16**_DIGITS_PER_PASS for _, _, count in rank_buckets)
        candidates_df = sort_keys_df.filter(
            reduce(
                or_, (col("draw").startswith(prefix) for prefix, _, _ in rank_buckets)
            )
        )
        if can_collect:
            buckets = sorted((row.draw, 1) for row in candidates_df.collect())
        else:
            buckets = _count_by_prefix(candidates_df, prefix_length)
        rank_buckets = [
            _find_rank_bucket(buckets, prefix, rank) for prefix, rank, _ in rank_buckets
        ]
    return [sort_key if rank else "" for sort_key, rank, _ in rank_buckets]


def with_split(df: DataFrame, key: str = PATIENT) -> DataFrame:
    """Add a ``split`` column assigning 72% of patients to train, 8% to val and 20% to test."""
    return df.withColumn("split", PatientSplit.fit(df, key).column)


def drop_unlabelled(df: DataFrame, target: str) -> DataFrame:
    """Drop rows with a null target. Call after splitting so all tasks share the same split."""
    return df.filter(col(target).isNotNull())


def training_rows(df: DataFrame, target: str, key: str = PATIENT) -> DataFrame:
    """Return the training rows with a non-null target."""
    return drop_unlabelled(df, target).filter(PatientSplit.fit(df, key).is_train)


def stable_split(key: str = PATIENT, seed: int = SEED) -> Column:
    """Assign an approximate 72/8/20 split by ID hash, so new data never reassigns a patient."""
    hash_fraction = (
        conv(substring(seeded_md5(key, seed), 1, 8), 16, 10).cast("bigint") / 2**32
    )
    held_out_share = TEST_SHARE + (1 - TEST_SHARE) * VAL_SHARE_OF_REST
    return (
        when(hash_fraction < float(TEST_SHARE), "test")
        .when(hash_fraction < float(held_out_share), "val")
        .otherwise("train")
    )


def split_known_and_new(
    existing_df: DataFrame, incoming_df: DataFrame, key: str = PATIENT
) -> DataFrame:
    """Assign each patient a stable split, setting ``is_new`` for those only in ``incoming_df``."""
    ids_df = existing_df.select(key, lit(False).alias("is_new")).unionByName(
        incoming_df.select(key, lit(True).alias("is_new"))
    )
    patients_df = ids_df.dropna().groupBy(key).agg(bool_and("is_new").alias("is_new"))
    return patients_df.select(key, stable_split(key).alias("split"), "is_new")


def summarize_splits(
    df: DataFrame, targets: Mapping[str, str], key: str = PATIENT
) -> DataFrame:
    """Report rows, dropped rows, patients and target mean per task and split, even if empty."""
    task_aggs = [
        struct(
            lit(task).alias("task"),
            F.count(target).alias("n_rows"),
            (F.count("*") - F.count(target)).alias("n_dropped"),
            F.sum(target).cast("double").alias("target_sum"),
        )
        for task, target in targets.items()
    ]
    totals_df = materialize(df.groupBy(key).agg(array(*task_aggs).alias("tasks")))
    split = PatientSplit.of_patients(totals_df, key)
    patient_stats_df = totals_df.select(split.column.alias("split"), inline("tasks"))
    zero_counts_df = literal_table(
        df.sparkSession,
        [(split, task, 0, 0, 0.0) for task in targets for split in SPLITS],
        "split string, task string, n_rows bigint, n_dropped bigint, target_sum double",
    )
    return (
        patient_stats_df.unionByName(zero_counts_df)
        .groupBy("task", "split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_dropped").alias("n_dropped"),
            count_if(col("n_rows") > 0).alias("n_patients"),
            try_divide(F.sum("target_sum"), F.sum("n_rows")).alias("target_mean"),
        )
    )


def find_leaked_patients(
    predictions_df: DataFrame, group_cols: Sequence[str], key: str = PATIENT
) -> DataFrame:
    """Find patients with predictions in multiple splits or folds within each group."""
    fold_counts_df = predictions_df.groupBy(*group_cols, key, "split", "fold").count()
    is_train = col("split") == "cv_train"
    return (
        fold_counts_df.groupBy(*group_cols, key)
        .agg(
            F.count("*").cast("int").alias("n_places"),
            F.sum("count").alias("n_rows"),
            (bool_or(is_train) & bool_or(~is_train)).alias("in_train_and_holdout"),
        )
        .filter(col("n_places") > 1)
    )
