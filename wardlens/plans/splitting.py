"""Create and validate the patient-level splits and folds shared by all experiments."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardlens.operators.folds import StudyDesign
from wardlens.operators.splits import (
    find_leaked_patients,
    split_known_and_new,
    summarize_splits,
    with_split,
)
from wardlens.schema import PATIENT, TARGETS
from wardlens.session import run_concurrently
from wardlens.sources.results import ResultsFolder
from wardlens.sources.tables import read_hours, read_table

__all__ = [
    "patient_split",
    "stable_patient_split",
    "patient_folds",
    "split_summary",
    "split_leakage_audit",
]


def patient_split(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Split the hourly rows 72/8/20 by patient into training, validation and test sets.

    The three datasets are saved as partitions of ``splits``. Returns each patient's split.
    """
    split_df = with_split(read_hours(spark, data_dir))
    saved_df = ResultsFolder(spark, results_dir).save_table("splits", split_df, "split")
    return saved_df.groupBy(PATIENT, "split").agg(count("*").alias("n_rows"))


def stable_patient_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign existing and new patients to splits that stay stable as data arrives.

    One row per patient in the table or the feed. The assignment depends only on the patient ID, so
    the 72/8/20 proportions are approximate.
    """
    hourly_df = read_hours(spark, data_dir)
    return split_known_and_new(hourly_df, read_table(spark, data_dir, "ward_feed"))


def patient_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each task's training patients to five folds with nearly equal row counts.

    One row per task and training patient who has rows with that task's target. Patients are
    assigned greedily, in descending order of row count, to the fold with the fewest rows.
    """
    design = StudyDesign(read_hours(spark, data_dir), *TARGETS.values())

    def assign_task_folds(task: str) -> DataFrame:
        return design.folds(TARGETS[task]).select(lit(task).alias("task"), "*")

    task_dfs = run_concurrently(
        spark, (partial(assign_task_folds, task) for task in TARGETS)
    )
    return reduce(DataFrame.unionByName, task_dfs)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, patient count and target mean of each split, for both tasks.

    Rows without the task's target are counted as dropped. For classification the target mean is the
    fraction of septic hours.
    """
    return summarize_splits(read_hours(spark, data_dir), TARGETS)


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients who appear in more than one split or fold in the submitted predictions.

    This leakage inflates the model's metrics. One row per task, model and leaked patient; the
    result is empty if there is no leakage.
    """
    scores_df = read_table(spark, data_dir, "risk_scores")
    estimates_df = read_table(spark, data_dir, "pressure_estimates")
    predictions_df = scores_df.withColumn("task", lit("classification")).unionByName(
        estimates_df.withColumn("task", lit("regression")), allowMissingColumns=True
    )
    return find_leaked_patients(predictions_df, ["task", "model"])
