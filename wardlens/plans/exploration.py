"""Exploratory data analysis jobs that run on the full, unsplit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import (
    correlation,
    histograms,
    profiling,
    quantiles,
    screening,
    stays,
)
from wardlens.operators.cohorts import compare_cohorts
from wardlens.plans.loading import delivered_lines
from wardlens.schema import (
    HOUR,
    LABEL,
    PATIENT,
    PRESSURE,
    ROW_ID,
    TARGETS,
    VALUE_COLUMNS,
    feature_columns,
    numeric_columns,
)
from wardlens.sources.catalog import read_catalog
from wardlens.sources.patient_files import good_rows
from wardlens.sources.storage import materialize
from wardlens.sources.tables import read_hours, read_table

__all__ = [
    "table_overview",
    "missing_profile",
    "class_balance",
    "sepsis_rate_by_gender",
    "plausibility_report",
    "hospital_profile",
    "cohort_prevalence",
    "describe_columns",
    "approx_describe_columns",
    "vital_histograms",
    "class_density_histograms",
    "correlation_matrix",
    "target_correlations",
    "grouped_correlation",
    "patient_outcomes",
    "attach_patient_outcome",
    "stay_length_by_outcome",
    "stay_length_density",
    "onset_distribution",
    "sample_trajectories",
    "missingness_by_outcome",
    "single_feature_auroc",
    "mann_whitney_effects",
    "approx_feature_effects",
]

# Number of histogram bins per column.
VITAL_BINS = {
    "hr": 50,
    "o2sat": 50,
    "temp_c": 50,
    "resp": 50,
    "etco2": 50,
    PRESSURE: 80,
}
KEY_LABS = ("creatinine", "bun", "lactate", "wbc", "glucose", "platelets")
CLASS_BINS = {
    **dict.fromkeys(("hr", "o2sat", "temp_c", "resp", *KEY_LABS), 50),
    "age": 40,
}

TRACED_COLUMNS = ("hr", PRESSURE)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the table's rows, patients, total columns and columns per data type."""
    return profiling.overview(read_hours(spark, data_dir).drop(ROW_ID))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by null rate.

    Returns one row per column except ``row_id``. Only nulls count as missing; ties are broken by
    name.
    """
    return profiling.missing_shares(read_hours(spark, data_dir).drop(ROW_ID))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sepsis prevalence at the row and patient levels.

    A patient is septic if any of their hourly rows is. Prevalence is reported both overall and for
    labelled data only.
    """
    return profiling.label_balance(read_hours(spark, data_dir))


def sepsis_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sepsis rate for each gender code.

    Rates are computed over labelled hourly rows, not patients. Rows without a gender are excluded.
    """
    return profiling.rate_by_category(read_hours(spark, data_dir), "gender")


def plausibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements outside the catalog's plausible ranges, without modifying the data.

    Returns one row per column with both bounds and at least one value. Bounds are inclusive.
    """
    catalog = read_catalog(spark, data_dir)
    return profiling.implausible_values(read_hours(spark, data_dir), catalog.bounds)


def hospital_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile measurement coverage, frequency and values in each hospital's raw files.

    Returns one row per hospital directory and value column, using valid lines only. A column absent
    from a file counts as missing on all of that file's lines.
    """
    valid_df = good_rows(delivered_lines(spark, data_dir))
    return profiling.profile_by_site(valid_df, "folder", VALUE_COLUMNS)


def cohort_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cohorts by size, prevalence and length of stay, and count their unmatched IDs.

    IDs must match exactly, so those that differ in case or whitespace are reported as unmatched.
    """
    members_df = read_table(spark, data_dir, "cohort_members")
    return compare_cohorts(read_hours(spark, data_dir), members_df)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each measurement.

    Returns one row per value column. Uses the sample standard deviation and interpolates quartiles
    between adjacent values.
    """
    hourly_df = read_hours(spark, data_dir)
    return quantiles.describe(hourly_df, numeric_columns(hourly_df))


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measurement using sketches for fast approximate quantiles and patient counts.

    Value counts and ranges are exact. Quantile rank error is within 0.1%, and patient counts are
    within 5%.
    """
    hourly_df = read_hours(spark, data_dir)
    return quantiles.approximate_describe(hourly_df, numeric_columns(hourly_df))


def vital_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the vital signs and mean arterial pressure.

    Returns one row per column and bin, including empty bins. Bins span the full observed range,
    including outliers.
    """
    return histograms.histograms(read_hours(spark, data_dir), VITAL_BINS)


def class_density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vital signs, key labs and age between septic and non-septic hours.

    Returns one row per column, class and bin. Each histogram is normalized to unit area so the
    minority class remains visible next to the majority class.
    """
    return histograms.class_densities(
        read_hours(spark, data_dir), CLASS_BINS, paired=KEY_LABS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between all measurements using pairwise-complete observations.

    Returns one row per ordered pair of value columns. Nulls are not imputed; ``r`` is null if
    either column is constant on the pair's rows.
    """
    hourly_df = read_hours(spark, data_dir)
    return correlation.correlations(hourly_df, numeric_columns(hourly_df))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measurements by the strength of their correlation with each target.

    Includes ``sbp`` and ``dbp`` to show the target leakage that rules them out as model features.
    """
    correlations_df = correlation_matrix(spark, data_dir)
    return correlation.rank_against_targets(correlations_df, [*TARGETS.values()])


def grouped_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrange the feature correlation matrix by body system.

    Returns one row per ordered pair of the catalog's grouped features, with their heat map
    positions and the span of the first feature's group.
    """
    grouped_features = read_catalog(spark, data_dir).grouped
    return correlation.arrange_by_group(
        correlation_matrix(spark, data_dir), grouped_features
    )


def patient_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the table to one row per patient with length of stay, outcome and onset hour.

    Length of stay is the last charted hour, outcome is the maximum label, and onset is the first
    septic hour, even if the label later reverts to 0.
    """
    return stays.stays_of(read_hours(spark, data_dir))


def attach_patient_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the patient's eventual outcome and onset hour to each hourly row.

    Both columns leak future information, so use them for analysis only, never as model inputs.
    """
    enriched_df = stays.with_outcome(read_hours(spark, data_dir))
    return enriched_df.select(ROW_ID, PATIENT, HOUR, LABEL, "outcome", "onset_iculos")


def stay_length_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare length of stay between septic and non-septic patients.

    Returns one row per outcome. ``overall_p99`` covers all stays, including unlabelled patients.
    """
    return stays.length_by_outcome(patient_outcomes(spark, data_dir))


def stay_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the length-of-stay density for each outcome, e.g. for a violin plot.

    Returns 100 points per outcome, from its shortest to its longest stay, or none if all its stays
    have the same length.
    """
    return stays.length_density(patient_outcomes(spark, data_dir))


def onset_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of sepsis onset hours, with the median and quartiles.

    Uses 60 bins and counts each septic patient once.
    """
    onsets_df = patient_outcomes(spark, data_dir).select("onset_iculos").dropna()
    return stays.onset_histogram(materialize(onsets_df))


def sample_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample heart rate and pressure time series for four septic and four non-septic patients.

    Sampling is deterministic and is not weighted by length of stay.
    """
    hourly_df = read_hours(spark, data_dir)
    return stays.trajectories(hourly_df, stays.stays_of(hourly_df), TRACED_COLUMNS)


def missingness_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each feature's null rate differs between ever-septic and other patients.

    A difference indicates informative missingness. Returns one row per feature with both missing
    and observed values, with a chi-square test and its adjusted p-value.
    """
    hourly_df = read_hours(spark, data_dir)
    return screening.missingness_test(
        screening.missingness_crosstab(hourly_df, feature_columns(hourly_df))
    )


def single_feature_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by univariate AUROC for septic versus non-septic hours.

    Nulls are imputed with the feature's median. An AUROC below 0.5 means lower values in septic
    hours; features are ranked by distance from 0.5.
    """
    hourly_df = read_hours(spark, data_dir)
    return screening.median_filled_auroc(
        screening.rank_statistics(hourly_df, feature_columns(hourly_df))
    )


def mann_whitney_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test of septic versus non-septic hours for each feature.

    Nulls are ignored. Returns the effect size and adjusted p-value, one row per feature with at
    least five observations in each class.
    """
    hourly_df = read_hours(spark, data_dir)
    return screening.mann_whitney(
        screening.rank_statistics(hourly_df, feature_columns(hourly_df))
    )


def approx_feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of each feature's effect size, to within 0.01.

    The effect size is Cliff's delta, as in :func:`mann_whitney_effects`. Class counts are exact.
    """
    hourly_df = read_hours(spark, data_dir)
    return screening.approximate_effects(hourly_df, feature_columns(hourly_df))
