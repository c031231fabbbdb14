"""Model evaluation metrics. Every metric takes grouping columns, so one job evaluates all models.

MLlib's evaluators handle one group at a time, bin the scores, and integrate the precision-recall
curve with the trapezoidal rule, which overestimates average precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    stack,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from wardlens.functions.arithmetic import predicted_class, ratio_or_zero, sum_where
from wardlens.operators.ordering import bounded_running_totals, running_totals
from wardlens.operators.scaling import broadcast_if_small
from wardlens.schema import LABEL, PRESSURE
from wardlens.sources.storage import materialize

REGRESSION_METRICS = ("rmse", "mae", "r2")
CLASSIFICATION_METRICS = ("auroc", "auprc", "f1", "precision", "recall")
CLASS_NAMES = ("No Sepsis", "Sepsis")

AUROC_TOLERANCE = 0.002
AUPRC_TOLERANCE = 0.01
_BINS_PER_LOG_ODDS = 128


def regression_aggregates(
    label_col: str = PRESSURE, prediction_col: str = "estimate"
) -> list[Column]:
    """Build aggregates for ``n_rows``, RMSE, MAE and R-squared (null if the label is constant)."""
    error = col(label_col) - col(prediction_col)
    mse = avg(error * error)
    r2 = 1 - try_divide(mse, var_pop(label_col))
    return [
        count("*").alias("n_rows"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(F.min(label_col) < F.max(label_col), r2).alias("r2"),
    ]


def compute_regression_metrics(
    predictions_df: DataFrame,
    by: Sequence[str],
    label_col: str = PRESSURE,
    prediction_col: str = "estimate",
) -> DataFrame:
    """Compute :func:`regression_aggregates` per group, skipping null labels and predictions."""
    valid_df = predictions_df.filter(
        col(label_col).isNotNull() & col(prediction_col).isNotNull()
    )
    return valid_df.groupBy(*by).agg(*regression_aggregates(label_col, prediction_col))


def _filter_valid_scores(scores_df: DataFrame, label_col: str) -> DataFrame:
    """Drop rows with a null label or score, adding ``predicted`` (score >= 0.5) if it is absent."""
    if "predicted" not in scores_df.columns:
        scores_df = scores_df.withColumn("predicted", predicted_class(col("score")))
    return scores_df.filter(col(label_col).isNotNull() & col("score").isNotNull())


def _class_counts(label_col: str) -> list[Column]:
    return [
        count_if(col(label_col) == 0).alias("negatives"),
        count_if(col(label_col) == 1).alias("positives"),
    ]


def _cumulative_counts_by_score(
    scores_df: DataFrame, by: Sequence[str], label_col: str
) -> DataFrame:
    """Count each class per distinct score, with running totals in descending score order."""
    counts_df = (
        _filter_valid_scores(scores_df, label_col)
        .groupBy(*by, "score")
        .agg(*_class_counts(label_col), F.max("predicted").alias("predicted"))
    )
    return running_totals(counts_df, by, [desc("score")], ["negatives", "positives"])


def _pair_count() -> Column:
    return F.sum("positives").cast("double") * F.sum("negatives")


def _cumulative_precision() -> Column:
    return col("cum_positives") / (col("cum_positives") + col("cum_negatives"))


def _ranking_aggregates() -> list[Column]:
    negatives = col("negatives")
    positives = col("positives")
    negatives_below = col("total_negatives") - col("cum_negatives") + negatives / 2
    return [
        F.sum(negatives + positives).alias("n_rows"),
        F.sum(positives).alias("n_positive"),
        try_divide(F.sum(positives * negatives_below), _pair_count()).alias("auroc"),
        try_divide(F.sum(positives * _cumulative_precision()), F.sum(positives)).alias(
            "auprc"
        ),
    ]


def _confusion_aggregates(negatives: Column, positives: Column) -> list[Column]:
    is_predicted_positive = col("predicted") == 1
    return [
        sum_where(~is_predicted_positive, negatives).alias("tn"),
        sum_where(is_predicted_positive, negatives).alias("fp"),
        sum_where(~is_predicted_positive, positives).alias("fn"),
        sum_where(is_predicted_positive, positives).alias("tp"),
    ]


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = col(tp_col)
    fp = col(fp_col)
    fn = col(fn_col)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _with_confusion_metrics(confusion_df: DataFrame) -> DataFrame:
    accuracy = ratio_or_zero(col("tp") + col("tn"), col("n_rows"))
    return confusion_df.withColumns(
        {"accuracy": accuracy, **_class_metrics("tp", "fp", "fn")}
    )


def compute_ranking_metrics(
    scores_df: DataFrame, by: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute exact AUROC (ties count as 0.5) and non-interpolated average precision (``auprc``)."""
    return (
        _cumulative_counts_by_score(scores_df, by, label_col)
        .groupBy(*by)
        .agg(*_ranking_aggregates())
    )


def compute_confusion_metrics(
    scores_df: DataFrame, by: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1. Undefined metrics are 0."""
    count_exprs = _confusion_aggregates(1 - col(label_col), col(label_col))
    confusion_df = (
        _filter_valid_scores(scores_df, label_col)
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), *count_exprs)
    )
    return _with_confusion_metrics(confusion_df)


def compute_classification_metrics(
    scores_df: DataFrame, by: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute ranking metrics, confusion metrics and ``mean_score`` in a single scan.

    See :func:`compute_ranking_metrics` and :func:`compute_confusion_metrics`.
    """
    negatives = col("negatives")
    positives = col("positives")
    mean_score = F.sum(col("score") * (negatives + positives)) / F.sum(
        negatives + positives
    )
    metrics_df = (
        _cumulative_counts_by_score(scores_df, by, label_col)
        .groupBy(*by)
        .agg(
            *_ranking_aggregates(),
            *_confusion_aggregates(negatives, positives),
            mean_score.alias("mean_score"),
        )
    )
    return _with_confusion_metrics(metrics_df)


def compute_roc_pr_curves(
    scores_df: DataFrame, by: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    tp = col("cum_positives")
    fp = col("cum_negatives")
    return _cumulative_counts_by_score(scores_df, by, label_col).select(
        *by,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        _cumulative_precision().alias("precision"),
        try_divide(tp, col("total_positives")).alias("recall"),
        try_divide(fp, col("total_negatives")).alias("false_positive_rate"),
    )


def approximate_ranking_metrics(
    scores_df: DataFrame, by: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Approximate :func:`compute_ranking_metrics` for probability scores.

    Scores are counted in narrow log-odds bins (at most about 100,000 in double precision). The
    counts also bound the error caused by the unknown order within each bin. If a group's scores
    are concentrated in so few bins that a bound exceeds ``AUROC_TOLERANCE`` or
    ``AUPRC_TOLERANCE``, that group falls back to the exact computation.
    """
    score = col("score")
    log_odds = coalesce(log(score) - log1p(-score), signum(score - 0.5) * 1000)
    bins_df = (
        _filter_valid_scores(scores_df, label_col)
        .groupBy(*by, floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin"))
        .agg(*_class_counts(label_col), (F.min(score) < F.max(score)).alias("mixed"))
    )
    negatives = col("negatives")
    positives = col("positives")
    has_mixed_scores = col("mixed")
    tp = col("cum_positives")
    fp = col("cum_negatives")
    best_precision = try_divide(tp, tp + fp - negatives)
    worst_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    auroc_error_bound = ratio_or_zero(
        sum_where(has_mixed_scores, positives / 2 * negatives), _pair_count()
    )
    auprc_error_bound = ratio_or_zero(
        sum_where(has_mixed_scores, positives * (best_precision - worst_precision)),
        F.sum(positives),
    )
    is_within_tolerance = (auroc_error_bound <= AUROC_TOLERANCE) & (
        auprc_error_bound <= AUPRC_TOLERANCE
    )
    estimates_df = materialize(
        bounded_running_totals(bins_df, by, [desc("bin")], ["negatives", "positives"])
        .groupBy(*by)
        .agg(*_ranking_aggregates(), is_within_tolerance.alias("sure"))
    )

    accepted_df = estimates_df.filter("sure").drop("sure")
    rejected_df = estimates_df.filter("NOT sure")
    if rejected_df.isEmpty():
        return accepted_df
    group_key = struct(*by).alias("_group")
    fallback_groups_df = broadcast_if_small(rejected_df).select(group_key)
    fallback_scores_df = scores_df.select("*", group_key).join(
        fallback_groups_df, "_group", "left_semi"
    )
    return accepted_df.unionByName(
        compute_ranking_metrics(fallback_scores_df, by, label_col)
    )


def class_report(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a classification report from the output of :func:`compute_confusion_metrics`.

    The report has per-class metrics and support, accuracy, and macro and weighted averages.
    """
    class_metrics = [_class_metrics("tn", "fn", "fp"), _class_metrics("tp", "fp", "fn")]
    supports = [col("tn") + col("fp"), col("tp") + col("fn")]
    n_rows = col("n_rows")
    null_metric = lit(None).cast("double")

    def build_entry(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = (column.alias(metric) for metric, column in metrics.items())
        return struct(lit(name).alias("entry"), *metric_cols, support.alias("support"))

    def average_metrics(
        neg_weight: Column | float, pos_weight: Column | float
    ) -> dict[str, Column]:
        return {
            name: neg_weight * class_metrics[0][name]
            + pos_weight * class_metrics[1][name]
            for name in class_metrics[0]
        }

    entries = array(
        *map(build_entry, CLASS_NAMES, class_metrics, supports),
        build_entry(
            "accuracy",
            {"precision": null_metric, "recall": null_metric, "f1": col("accuracy")},
            n_rows,
        ),
        build_entry("macro avg", average_metrics(0.5, 0.5), n_rows),
        build_entry(
            "weighted avg",
            average_metrics(supports[0] / n_rows, supports[1] / n_rows),
            n_rows,
        ),
    )
    return confusion_df.select(*by, inline(entries))


def confusion_matrix(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reshape the output of :func:`compute_confusion_metrics` into a confusion matrix.

    Rows are true classes and columns are predicted classes.
    """
    return confusion_df.select(
        *by,
        stack(
            lit(2), lit("true_no_sepsis"), "tn", "fp", lit("true_sepsis"), "fn", "tp"
        ).alias("true_class", "pred_no_sepsis", "pred_sepsis"),
    )


def summarize_folds(
    fold_metrics_df: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute each metric's unweighted mean and population standard deviation across folds.

    Returns one row per group and split. The validation and test splits each have a single fold,
    so their standard deviation is null.
    """
    agg_exprs = []
    for metric in metrics:
        stddev = when(col("split") == "cv_train", stddev_pop(metric))
        agg_exprs += [avg(metric).alias(metric), stddev.alias(f"{metric}_std")]
    return fold_metrics_df.groupBy(*by, "split").agg(
        F.sum("n_rows").alias("n_rows"), *agg_exprs
    )


def split_order() -> Column:
    """Return the sort key for splits in reports: cross-validation, then validation, then test."""
    return array_position(lit(["cv_train", "val", "test"]), col("split"))
