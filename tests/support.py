"""Helpers for building test DataFrames and comparing results. All patient data is synthetic."""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from wardlens.plans.registry import run_job
from wardlens.sources.tables import SCHEMAS, literal_table, table_path


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_concurrently(func: Callable, names: Iterable[str]) -> dict[str, Future]:
    """Call ``func`` on each name concurrently; each future holds its own result or exception."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(func, name) for name in names}


def run_jobs(
    spark: SparkSession,
    names: Iterable[str],
    input_dir: str,
    results_dir: str | None = None,
) -> dict[str, Future]:
    """Run jobs concurrently and return futures of their results as pandas DataFrames."""
    return run_concurrently(
        lambda name: run_job(name, spark, input_dir, results_dir).toArrow().to_pandas(),
        names,
    )


def create_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return literal_table(
        spark, ([row.get(c) for c in columns] for row in rows), SCHEMAS[name]
    )


def read_pandas(input_dir: str, name: str) -> pd.DataFrame:
    """Read an input table with pandas, bypassing Spark."""
    return pd.read_parquet(table_path(input_dir, name))


def read_report(results_dir: str | Path, name: str) -> pd.DataFrame:
    """Read a saved CSV report with pandas, bypassing Spark."""
    part_files = sorted((Path(results_dir) / f"{name}.csv").glob("part-*"))
    return pd.concat(map(pd.read_csv, part_files), ignore_index=True)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def run_sql(query: str, input_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(input_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table, rtol: float = 1e-7) -> None:
    """Assert that columns, types and rows match, ignoring row order and within float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            rtol_only = field.name.endswith(("p_value", "p_bh", "density"))
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol,
                0 if rtol_only else 1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def reference_patient_split(patient_ids: Iterable[str]) -> dict[str, str]:
    """Assign patients to train, validation and test splits with a naive in-memory sort."""
    sorted_ids = sorted(
        set(patient_ids), key=lambda p: (hashlib.md5(f"42:{p}".encode()).hexdigest(), p)
    )
    n_test = math.ceil(len(sorted_ids) / 5)
    n_val = math.ceil((len(sorted_ids) - n_test) / 10)
    return dict(
        zip(
            sorted_ids,
            ["test"] * n_test + ["val"] * n_val + ["train"] * len(sorted_ids),
        )
    )


def reference_patient_folds(
    row_counts: Mapping[str, int], n_folds: int = 5
) -> dict[str, int]:
    """Greedily assign each patient to the smallest fold, in descending order of row count."""
    fold_sizes, folds = [0] * n_folds, {}
    for patient_id in sorted(row_counts, key=lambda p: (-row_counts[p], p.encode())):
        smallest_fold = fold_sizes.index(min(fold_sizes))
        fold_sizes[smallest_fold] += row_counts[patient_id]
        folds[patient_id] = smallest_fold + 1
    return folds


def load_study_rows(input_dir: str, target: str) -> pd.DataFrame:
    """Load rows with a non-null target, ordered by ``row_id``, and add ``split`` and ``fold``."""
    hourly_pdf = read_pandas(input_dir, "icu_hours").sort_values("row_id")
    hourly_pdf["split"] = hourly_pdf.patient_id.map(
        reference_patient_split(hourly_pdf.patient_id)
    )
    labeled_pdf = hourly_pdf.dropna(subset=[target]).reset_index(drop=True)
    folds = reference_patient_folds(
        labeled_pdf[labeled_pdf.split == "train"].patient_id.value_counts().to_dict()
    )
    return labeled_pdf.assign(
        fold=labeled_pdf.patient_id.map(folds).fillna(0).astype(int)
    )


def reference_auroc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_concordant_counts = np.searchsorted(
        negatives, positives, "left"
    ) + np.searchsorted(negatives, positives, "right")
    return doubled_concordant_counts.sum() / (2 * len(negatives) * len(positives))


def record_map_in_arrow_calls(
    df: DataFrame, monkeypatch: pytest.MonkeyPatch
) -> list[tuple[DataFrame, Callable]]:
    """Patch ``mapInArrow`` to record the DataFrame and function of each subsequent call."""
    calls, original = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda *args: calls.append(args[:2]) or original(*args)
    )
    return calls


def assert_consumes_input_before_yield(df: DataFrame, func: Callable) -> None:
    """Assert that a ``mapInArrow`` function consumes all input before yielding its first batch."""
    batches = iter(df.toArrow().to_batches(100))
    assert len(next(func(batches)))
    assert not list(batches)
