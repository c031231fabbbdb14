"""Evaluate precomputed predictions, excluding rows with no ground truth or no prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.operators import metrics
from wardlens.operators.scaling import join_lookup
from wardlens.schema import ROW_ID
from wardlens.sources.tables import read_hours, read_table

__all__ = [
    "regression_metrics",
    "regression_holdout_report",
    "ranking_metrics",
    "approx_ranking_metrics",
    "score_curves",
    "threshold_metrics",
    "classification_report",
    "holdout_report",
    "metrics_by_gender",
]

PER_SPLIT = ("model", "split")
PER_FOLD = (*PER_SPLIT, "fold")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared of the pressure estimates per model, split and fold."""
    return metrics.compute_regression_metrics(
        read_table(spark, data_dir, "pressure_estimates"), PER_FOLD
    )


def regression_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each regressor's mean and spread across folds, plus validation and test errors."""
    fold_metrics_df = regression_metrics(spark, data_dir)
    return metrics.summarize_folds(
        fold_metrics_df, ["model"], metrics.REGRESSION_METRICS
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUROC and average precision per model, split and fold.

    With 2% positives, average precision (``auprc``) distinguishes models better than AUROC. Each
    metric is null if a class it requires is absent.
    """
    return metrics.compute_ranking_metrics(
        read_table(spark, data_dir, "risk_scores"), PER_FOLD
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUROC to within 0.002 and average precision to 0.01, per model and split."""
    scores_df = read_table(spark, data_dir, "risk_scores")
    return metrics.approximate_ranking_metrics(scores_df, PER_SPLIT)


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves for alarm threshold selection.

    Returns one row per model, split and distinct score, with the folds pooled.
    """
    return metrics.compute_roc_pr_curves(
        read_table(spark, data_dir, "risk_scores"), PER_SPLIT
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived rates at threshold 0.5 per model, split and fold.

    A score of exactly 0.5 is classified as positive.
    """
    return metrics.compute_confusion_metrics(
        read_table(spark, data_dir, "risk_scores"), PER_FOLD
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and average precision, recall and F1 on the validation and test sets."""
    holdout_df = read_table(spark, data_dir, "risk_scores").filter(
        col("split").isin("val", "test")
    )
    return metrics.class_report(
        metrics.compute_confusion_metrics(holdout_df, PER_SPLIT), PER_SPLIT
    )


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's mean and spread across folds, plus validation and test metrics.

    Cross-validation results are unweighted means of per-fold metrics, not metrics of pooled rows.
    """
    fold_metrics_df = metrics.compute_classification_metrics(
        read_table(spark, data_dir, "risk_scores"), PER_FOLD
    )
    return metrics.summarize_folds(
        fold_metrics_df, ["model"], metrics.CLASSIFICATION_METRICS
    )


def metrics_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's test metrics by gender to check for performance disparities.

    Gender is joined from the hourly table on ``row_id``; scores without a gender are excluded.
    """
    test_df = read_table(spark, data_dir, "risk_scores").filter(col("split") == "test")
    genders_df = read_hours(spark, data_dir).select(ROW_ID, "gender").dropna()
    genders_df = genders_df.join(test_df.select(ROW_ID).distinct(), ROW_ID)
    scores_df = join_lookup(test_df, genders_df, ROW_ID, spread_by=["model", "score"])
    return metrics.compute_classification_metrics(
        scores_df, ["model", "gender"]
    ).select("model", "gender", "n_rows", "n_positive", "auroc", "precision", "recall")
