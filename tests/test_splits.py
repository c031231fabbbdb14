"""Test splits and folds against sequential references, and preprocessing for data leakage."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from tests.support import (
    data_dir,
    reference_patient_folds,
    reference_patient_split,
)
from wardlens.operators import splits
from wardlens.operators.folds import compute_fold_cycles
from wardlens.operators.splits import with_split

FOLD_JOBS = ["patient_folds", "fold_preparation_stats", "fold_class_weights"]


def patients(spark, n):
    return spark.range(n).select(concat(lit("p"), "id").alias("patient_id"))


@pytest.mark.parametrize("n, sizes", [(1, (0, 0, 1)), (2, (0, 1, 1)), (15, (10, 2, 3))])
def test_holdout_sizes_are_rounded_up(spark, n, sizes):
    counts = Counter(row.split for row in with_split(patients(spark, n)).collect())
    assert tuple(counts[name] for name in splits.SPLITS) == sizes


def test_multi_pass_split_boundary_search_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(splits, "_DIGITS_PER_PASS", 1)
    assignments = dict(with_split(patients(spark, 20_000)).collect())
    assert assignments == reference_patient_split(assignments)


@given(
    st.lists(st.integers(1, 12) | st.integers(1, 400), max_size=80), st.integers(1, 6)
)
def test_fold_cycles_match_greedy_assignment(sizes, n_folds):
    row_counts = {f"{index:03}": size for index, size in enumerate(sizes)}
    assignments = {}
    for size, first, last, cycle in compute_fold_cycles(
        Counter(sizes).items(), n_folds
    ):
        patient_ids = [
            patient_id for patient_id in row_counts if row_counts[patient_id] == size
        ][first - 1 : last]
        assignments.update(
            {
                patient_id: cycle[i % len(cycle)]
                for i, patient_id in enumerate(patient_ids)
            }
        )
    assert assignments == reference_patient_folds(row_counts, n_folds)


def get_training_rows(pdf, holdout_fold):
    return pdf[~pdf.fold.isin([0, holdout_fold])]
