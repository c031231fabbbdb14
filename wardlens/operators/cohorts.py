"""Row selection and statistics for manually curated patient cohorts. IDs must match exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    left,
    lit,
    lower,
    md5,
    regexp_replace,
    when,
    zeroifnull,
)

from wardlens.functions.arithmetic import percent
from wardlens.operators.scaling import join_lookup
from wardlens.schema import HOUR, LABEL, PATIENT


def join_cohort_members(
    df: DataFrame, members: DataFrame, join_key: str = PATIENT
) -> DataFrame:
    """Return each member's rows, once for every ``cohort`` the patient belongs to."""
    return join_lookup(
        df, members.select("cohort", join_key).dropna().distinct(), join_key
    )


def compare_cohorts(
    df: DataFrame, members: DataFrame, join_key: str = PATIENT
) -> DataFrame:
    """Compute each cohort's size, prevalence, mean length of stay and unmatched ID count.

    Both sides are reduced to patient level before the join, so a hot key cannot cause skew.
    """
    patient_stats = df.groupBy(join_key).agg(
        count("*").alias("n_rows"),
        count(LABEL).alias("n_labelled"),
        count_if(col(LABEL) == 1).alias("n_positive"),
        F.max(HOUR).alias("stay_hours"),
    )
    distinct_members = members.select("cohort", join_key).distinct()
    return (
        distinct_members.join(patient_stats, join_key, "left")
        .groupBy("cohort")
        .agg(
            count("n_rows").alias("n_patients"),
            (count(join_key) - count("n_rows")).alias("n_unmatched"),
            count_if(col("n_positive") > 0).alias("n_septic_patients"),
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            percent(F.sum("n_positive"), F.sum("n_labelled")).alias(
                "row_prevalence_pct"
            ),
            avg("stay_hours").alias("mean_stay"),
        )
    )


def safe_folder_name(cohort: Column) -> Column:
    """Return a short, filesystem-safe cohort name, appending a hash if sanitizing changed it."""
    sanitized = left(regexp_replace(lower(cohort), "[^a-z0-9_]+", "_"), lit(64))
    return when((sanitized == cohort) & (sanitized != ""), sanitized).otherwise(
        concat_ws("-", sanitized, md5(cohort))
    )
