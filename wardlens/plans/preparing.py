"""Preprocessing jobs: imputation, feature standardization, class weights and oversampling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.models.stages import MissingFlags, PatientFill, Standardize
from wardlens.operators import oversampling, preparation
from wardlens.operators.filling import fill_within_patient
from wardlens.operators.folds import StudyDesign, with_folds
from wardlens.operators.neighbors import APPROXIMATE, EXACT, Search
from wardlens.operators.preparation import PREPROCESSING_SCHEMA, PreprocessingParams
from wardlens.operators.quantiles import fill_with_medians
from wardlens.operators.splits import (
    PatientSplit,
    drop_unlabelled,
    training_rows,
    with_split,
)
from wardlens.schema import (
    HOUR,
    LABEL,
    PATIENT,
    PRESSURE,
    ROUTINE_FEATURES,
    ROW_ID,
    TARGETS,
    feature_columns,
)
from wardlens.session import run_concurrently
from wardlens.sources.results import ResultsFolder
from wardlens.sources.tables import literal_table, read_hours

__all__ = [
    "design_matrix",
    "missing_indicators",
    "median_imputation",
    "fold_preparation_stats",
    "fold_class_weights",
    "forward_fill_by_hour",
    "patient_fill_imputation",
    "complete_cases",
    "nearest_neighbors",
    "approx_nearest_neighbors",
    "borderline_rows",
    "borderline_oversampling",
]


def design_matrix(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Impute and standardize the model features using training-set statistics only.

    The means and scales are saved as ``preparation.csv`` and can be restored with
    ``PreprocessingParams.from_rows``.
    """
    hourly_df = read_hours(spark, data_dir)
    split = PatientSplit.fit(hourly_df)
    df = drop_unlabelled(hourly_df, LABEL)
    features = feature_columns(hourly_df)
    scaler = Standardize(features).fit(df.filter(split.is_train))
    stats_df = literal_table(spark, scaler.preparation.as_rows(), PREPROCESSING_SCHEMA)
    ResultsFolder(spark, results_dir).save_report("preparation", stats_df)
    return scaler.transform(
        df.select(ROW_ID, split.column.alias("split"), LABEL, *features)
    )


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's model features, followed by a 0/1 missing indicator per feature."""
    features = feature_columns(hourly_df := read_hours(spark, data_dir))
    return MissingFlags(features).transform(hourly_df.select(ROW_ID, *features))


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each feature's global median, for diagnostics only.

    The medians include held-out patients, so this table must not be used to fit a model.
    """
    features = feature_columns(hourly_df := read_hours(spark, data_dir))
    return fill_with_medians(hourly_df.select(ROW_ID, *features), features)


def fold_preparation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation values and scales per task and fit, excluding held-out patients.

    One row per task, fit and feature. ``held_out_fold`` 0 is the final fit on all training rows.
    """
    design = StudyDesign(read_hours(spark, data_dir), *TARGETS.values())

    def compute_task_stats(task: str) -> list[tuple]:
        fits = PreprocessingParams.per_fit(
            design.assign(TARGETS[task]), feature_columns(design.rows)
        )
        return [
            (task, fold, *row)
            for fold, params in fits.items()
            for row in params.as_rows()
        ]

    task_stats = run_concurrently(
        spark, (partial(compute_task_stats, task) for task in TARGETS)
    )
    rows = (row for task_rows in task_stats for row in task_rows)
    return literal_table(
        spark, rows, f"task string, held_out_fold int, {PREPROCESSING_SCHEMA}"
    )


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance and the resulting loss weights for each fit.

    ``pos_weight`` multiplies the loss of a septic row. The two balanced weights give both classes
    the same total weight.
    """
    labels_df = read_hours(spark, data_dir).select(ROW_ID, PATIENT, LABEL)
    return preparation.class_weights_per_fit(with_folds(labels_df, LABEL))


def forward_fill_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each patient's measurements in time order, without lookahead.

    One row per input row. Values before a patient's first observation stay null, matching what
    would be known at prediction time.
    """
    features = feature_columns(hourly_df := read_hours(spark, data_dir))
    df = hourly_df.select(ROW_ID, PATIENT, *features)
    return fill_within_patient(
        df, [name for name in features if name != HOUR], time=HOUR
    )


def patient_fill_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute regression features by per-patient forward/backward fill, then the training mean.

    Rows with no pressure target are dropped first and do not supply fill values. Fills are ordered
    by ``row_id``.
    """
    features = feature_columns(hourly_df := read_hours(spark, data_dir))
    labelled_df = drop_unlabelled(hourly_df, PRESSURE).select(
        ROW_ID, PATIENT, *features
    )
    split = PatientSplit.fit(hourly_df)
    imputed_df = (
        PatientFill(features)
        .fit(labelled_df.filter(split.is_train))
        .transform(labelled_df)
    )
    return imputed_df.select(ROW_ID, PATIENT, split.column.alias("split"), *features)


def select_routine_rows(df: DataFrame, *keep: str) -> DataFrame:
    """Split by patient, then keep the rows that have all routine features and a label."""
    return preparation.select_complete_rows(
        with_split(df), [*ROUTINE_FEATURES, LABEL], [*keep, "split"]
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows with all six routine features, with class-balancing weights for training.

    Patients are split before rows are dropped, so the split is the same as in every other job.
    """
    complete_df = select_routine_rows(read_hours(spark, data_dir), ROW_ID, PATIENT)
    return preparation.with_balanced_weight(complete_df, col("split") == "train")


def _build_imputed_points(df: DataFrame) -> tuple[DataFrame, PreprocessingParams]:
    """Return mean-imputed, unscaled feature vectors and the fitted preprocessing parameters."""
    params = PreprocessingParams.fit(df, feature_columns(df))
    return df.select(ROW_ID, LABEL, params.filled_vector().alias("vector")), params


def _find_positive_neighbors(df: DataFrame, search: Search = EXACT) -> DataFrame:
    points_df, params = _build_imputed_points(df)
    return oversampling.neighbors_of_positives(points_df, params.n_rows, search)


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact ten nearest neighbors of each septic row within the training set.

    Distance is Euclidean over the mean-imputed, unscaled features. Self-matches are excluded, and
    ties are broken by the lower ``row_id``.
    """
    train_df = training_rows(read_hours(spark, data_dir), LABEL)
    return _find_positive_neighbors(train_df)


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbors of each septic training row, with over 90% recall.

    Like :func:`nearest_neighbors`, but searches only a few nearby cells. Distances are exact.
    """
    train_df = training_rows(read_hours(spark, data_dir), LABEL)
    return _find_positive_neighbors(train_df, APPROXIMATE)


def borderline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify septic training rows as safe, danger or noise based on their neighbors' labels.

    A row is safe if up to four of its ten neighbors are negative, danger if five to nine are, and
    noise if all ten are.
    """
    train_df = training_rows(read_hours(spark, data_dir), LABEL)
    kinds_df = oversampling.borderline_kinds(_find_positive_neighbors(train_df))
    septic_df = train_df.filter(col(LABEL) == 1).select(ROW_ID, PATIENT)
    return septic_df.join(kinds_df, ROW_ID, "left").fillna(
        {"n_negative_neighbors": 0, "kind": "safe"}
    )


def borderline_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic septic rows near the class boundary to balance the training classes.

    Returns only the synthetic rows, each with the two source rows it was interpolated from.
    """
    points_df, params = _build_imputed_points(
        training_rows(read_hours(spark, data_dir), LABEL)
    )
    synthetic_df = oversampling.synthetic_positives(points_df, params.n_rows)
    feature_exprs = (
        f"{f'vector[{index}]' if n_observed else 'double(NULL)'} AS {name}"
        for index, (name, n_observed) in enumerate(
            zip(params.features, params.n_observed)
        )
    )
    return synthetic_df.selectExpr("* EXCEPT (vector)", *feature_exprs)
