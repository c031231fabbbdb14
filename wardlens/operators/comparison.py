"""Compare models across studies from their saved result files.

``files`` has one row per file: ``study_id``, ``file_name`` and ``file_text``. File names are unique
within a study, so the size of each study group is bounded by the number of requested names.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    forall,
    get,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    size,
    struct,
    try_subtract,
    when,
)

from wardlens.functions.expressions import array_from_sql, text_literal
from wardlens.functions.text import parse_integer
from wardlens.operators.metrics import CLASSIFICATION_METRICS, REGRESSION_METRICS
from wardlens.schema import FEATURES
from wardlens.sources.results import (
    get_cell_by_header,
    get_metric_by_header,
    parse_result_lines,
)

# Maps each baseline's saved name to its model name and task in the summary.
BASELINES = {
    "baseline_regression": ("regression_LR", "regression"),
    "baseline_dt": ("decision_tree", "classification"),
    "baseline_nn": ("neural_net", "classification"),
}
SUMMARY_METRICS = (
    "rmse",
    "rmse_std",
    "mae",
    "mae_std",
    "r2",
    "r2_std",
    "auroc",
    "auroc_std",
    "auprc",
    "auprc_std",
    "f1",
    "f1_std",
    "precision",
    "recall",
)

BASELINE_OF_VARIANT = {"dt_missingness": "baseline_dt", "nn_pos_weight": "baseline_nn"}
COMPARED_METRICS = ("auroc", "f1", "precision", "recall")

# The penalized regressions share one file, with one row per model.
REGRESSION_COMPARISON_FILE = "regression_results.csv"


class AcceptanceRule(NamedTuple):
    """A SQL condition on ``delta``, the variant's test metric minus the baseline's."""

    baseline: str
    variant: str
    metric: str
    condition: str


ACCEPTANCE_RULES = (
    AcceptanceRule("baseline_regression", "ffill_regression", "r2", "delta >= 0.02"),
    AcceptanceRule(
        "baseline_regression", "ols_feature_selection_regression", "rmse", "delta <= 1"
    ),
    AcceptanceRule(
        "baseline_regression",
        "ols_feature_selection_regression",
        "r2",
        "abs(delta) <= 0.02",
    ),
    AcceptanceRule(
        "baseline_regression",
        "ols_feature_selection_regression",
        "num_features",
        "delta < 0",
    ),
    AcceptanceRule("linear", "ridge", "r2", "abs(delta) < 0.02"),
    AcceptanceRule("linear", "lasso", "r2", "abs(delta) < 0.02"),
    AcceptanceRule("baseline_dt", "dt_missingness", "auroc", "delta >= 0.03"),
    AcceptanceRule("baseline_dt", "borderlinesmote_dt", "recall", "delta > 0"),
    AcceptanceRule("baseline_dt", "borderlinesmote_dt", "f1", "delta > 0"),
    AcceptanceRule("baseline_dt", "gradient_boosting", "recall", "delta > 0"),
    AcceptanceRule("baseline_dt", "gradient_boosting", "f1", "delta > 0"),
    AcceptanceRule("baseline_dt", "gradient_boosting", "auroc", "delta > 0"),
    AcceptanceRule("baseline_nn", "nn_pos_weight", "recall", "delta >= 0.10"),
    AcceptanceRule("baseline_nn", "nn_pos_weight", "auroc", "delta >= 0.03"),
    AcceptanceRule("baseline_nn", "deep_nn", "recall", "delta > 0"),
    AcceptanceRule("baseline_nn", "deep_nn", "f1", "delta > 0"),
    AcceptanceRule("baseline_nn", "dropout_nn", "recall", "delta > 0"),
    AcceptanceRule("baseline_nn", "dropout_nn", "f1", "delta > 0"),
    AcceptanceRule("baseline_nn", "dropout_nn", "auroc", "delta > 0"),
)

# Boosting and dropout have additional rules on metrics that are not in the saved metrics files.
FULL_RULES = (
    *(
        rule
        for rule in ACCEPTANCE_RULES
        if rule.variant in ("gradient_boosting", "dropout_nn")
    ),
    AcceptanceRule("baseline_dt", "gradient_boosting", "accuracy", "delta >= -0.03"),
    AcceptanceRule("baseline_nn", "dropout_nn", "accuracy", "delta >= -0.03"),
    AcceptanceRule("baseline_nn", "dropout_nn", "val_loss", "delta < 0"),
)


def metrics_name(model: str) -> str:
    """Return the name of a model's metrics file, without the extension."""
    return f"{model}_metrics"


def confusion_name(model: str, split: str) -> str:
    """Return the name of a model's confusion matrix file, without the extension."""
    return f"{model}_confmat_{split}"


def _tag_files(
    files: DataFrame, tags: Mapping[str, tuple[str, ...]], *tag_cols: str
) -> DataFrame:
    """Filter to the files listed in ``tags`` and add their tag values as ``tag_cols``."""
    file_names = [f"{name}.csv" for name in tags]
    position = array_position(
        array_from_sql(map(text_literal, file_names)), col("file_name")
    )
    return files.filter(col("file_name").isin(file_names)).withColumns(
        {
            name: get(
                array_from_sql(map(text_literal, values)), position.cast("int") - 1
            )
            for name, values in zip(
                tag_cols, zip(*tags.values(), strict=True), strict=True
            )
        }
    )


def baseline_files(files: DataFrame) -> DataFrame:
    """Return the baseline metrics files, tagged with ``model`` and ``task``."""
    tags = {metrics_name(name): tags for name, tags in BASELINES.items()}
    return _tag_files(files, tags, "model", "task")


def summarize_baselines(files: DataFrame) -> DataFrame:
    """Combine the baseline metrics rows of all studies, using the union of their columns."""
    baselines_df = baseline_files(files)
    if baselines_df.isEmpty():
        raise FileNotFoundError(
            "No baseline metrics were found; run the baseline experiments first."
        )
    return (
        parse_result_lines(baselines_df)
        .select(
            "study_id",
            "model",
            "line_no",
            "task",
            get_cell_by_header("split").alias("split"),
            *(get_metric_by_header(name).alias(name) for name in SUMMARY_METRICS),
        )
        .filter(col("line_no").isNotNull())
    )


def find_missing_baselines(files: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each missing baseline, per study."""
    expected = lit([f"{metrics_name(name)}.csv" for name in BASELINES])
    present = collect_set(
        when(array_contains(expected, col("file_name")), col("file_name"))
    )
    studies = files.groupBy("study_id").agg(
        array_except(expected, present).alias("absent")
    )
    return studies.select("study_id", explode("absent").alias("file_name"))


def regression_view(summary: DataFrame) -> DataFrame:
    """Return the regression baseline's metrics for each split."""
    is_known_split = col("split").isin("cv_train", "val", "test")
    regression_df = summary.filter((col("task") == "regression") & is_known_split)
    return regression_df.select("study_id", "split", *REGRESSION_METRICS)


def classification_view(summary: DataFrame) -> DataFrame:
    """Return the baseline classifiers' metrics on the test split."""
    classification_df = summary.filter(
        (col("task") == "classification") & (col("split") == "test")
    )
    return classification_df.select("study_id", "model", *CLASSIFICATION_METRICS)


def _paired_files(
    files: DataFrame, baseline_by_variant: Mapping[str, str]
) -> DataFrame:
    tags = {
        metrics_name(model): (variant, model)
        for variant, baseline in baseline_by_variant.items()
        for model in (baseline, variant)
    }
    variant_window = Window.partitionBy("study_id", "variant")
    return _tag_files(files, tags, "variant", "model").withColumn(
        "has_both", count("*").over(variant_window) > 1
    )


def union_with_baseline(
    files: DataFrame, baseline_by_variant: Mapping[str, str] = BASELINE_OF_VARIANT
) -> DataFrame:
    """Return the metrics of each variant and its baseline, for studies that have both."""
    return (
        parse_result_lines(_paired_files(files, baseline_by_variant).filter("has_both"))
        .select(
            "study_id",
            "variant",
            "model",
            "line_no",
            get_cell_by_header("split").alias("split"),
            *(get_metric_by_header(name).alias(name) for name in COMPARED_METRICS),
        )
        .filter(col("line_no").isNotNull())
    )


def variants_without_baseline(
    files: DataFrame, baseline_by_variant: Mapping[str, str] = BASELINE_OF_VARIANT
) -> DataFrame:
    """Return the variants skipped in each study because their baseline metrics are missing."""
    is_missing_baseline = ~col("has_both") & (col("model") == col("variant"))
    return (
        _paired_files(files, baseline_by_variant)
        .filter(is_missing_baseline)
        .select("study_id", "variant")
    )


def compare_confusion(
    files: DataFrame, baseline: str, variants: Iterable[str]
) -> DataFrame:
    """Return the saved confusion matrices with true and false positive deltas from the baseline."""
    tags = {
        confusion_name(model, split): (model, split)
        for model in (baseline, *variants)
        for split in ("val", "test")
    }
    cell_labels = {
        "tn": ("true_no_sepsis", "pred_no_sepsis"),
        "fp": ("true_no_sepsis", "pred_sepsis"),
        "fn": ("true_sepsis", "pred_no_sepsis"),
        "tp": ("true_sepsis", "pred_sepsis"),
    }
    counts = [
        # Use the last row for each class, even if its value is null.
        max_by(
            parse_integer(get_cell_by_header(header), "bigint"),
            when(get("cells", 0) == row_label, col("line_no")),
        ).alias(name)
        for name, (row_label, header) in cell_labels.items()
    ]
    lines = parse_result_lines(_tag_files(files, tags, "model", "split"))
    matrices = lines.groupBy("study_id", "model", "split").agg(*counts)

    def subtract_baseline(count_col: str) -> Column:
        baseline_count = F.max(when(col("model") == baseline, col(count_col)))
        return try_subtract(
            count_col, baseline_count.over(Window.partitionBy("study_id", "split"))
        )

    return matrices.withColumns(
        {"extra_tp": subtract_baseline("tp"), "extra_fp": subtract_baseline("fp")}
    )


def _extract_test_metrics(
    files: DataFrame, rules: Iterable[AcceptanceRule]
) -> DataFrame:
    """Build a map per study from ``<model>.<metric>`` to its value in the last test row."""
    models = sorted(
        {model for rule in rules for model in (rule.baseline, rule.variant)}
    )
    metric_names = lit(sorted({rule.metric for rule in rules}))
    per_model_metrics = (
        parse_result_lines(
            _tag_files(
                files, {metrics_name(model): (model,) for model in models}, "model"
            )
        )
        .filter(get_cell_by_header("split") == "test")
        .withColumn("metric", explode(metric_names))
        .select(
            "study_id",
            "line_no",
            "model",
            "metric",
            get_metric_by_header(col("metric")).alias("figure"),
        )
    )
    shared_file_metrics = parse_result_lines(
        files.filter(col("file_name") == REGRESSION_COMPARISON_FILE)
    ).select(
        "study_id",
        "line_no",
        get_cell_by_header("Model").alias("model"),
        lit("r2").alias("metric"),
        get_metric_by_header("Test R^2").alias("figure"),
    )
    uses_shared_file = col("model").isin("linear", "ridge", "lasso")
    latest_metrics = (
        per_model_metrics.filter(~uses_shared_file)
        .unionByName(shared_file_metrics.filter(uses_shared_file))
        .unionByName(files.select("study_id"), allowMissingColumns=True)
        .groupBy("study_id", concat_ws(".", "model", "metric").alias("name"))
        .agg(max_by("figure", "line_no").alias("figure"))
    )
    metrics_map = map_from_entries(collect_list(struct("name", "figure")))
    return latest_metrics.groupBy("study_id").agg(metrics_map.alias("figures"))


def check_acceptance(
    files: DataFrame, rules: tuple[AcceptanceRule, ...] = ACCEPTANCE_RULES
) -> DataFrame:
    """Evaluate every acceptance rule for every study.

    ``passed`` is null if a metric is missing. ``accepted`` is true if all of a variant's rules
    pass, false if any fails, and null otherwise.
    """

    def build_metric_sql(model: str, metric: str) -> str:
        return f"try_element_at(figures, {text_literal(f'{model}.{metric}')})"

    def build_delta_sql(rule: AcceptanceRule) -> str:
        # Baselines use all features and do not save a feature count.
        is_feature_count = rule.metric == "num_features"
        baseline_value = (
            len(FEATURES)
            if is_feature_count
            else build_metric_sql(rule.baseline, rule.metric)
        )
        return f"round({build_metric_sql(rule.variant, rule.metric)} - {baseline_value}, 9)"

    rule_no = col("rule_no")
    passed = col("passed")
    rule_results = (
        _extract_test_metrics(files, rules)
        .select(
            "study_id",
            posexplode(array_from_sql(map(build_delta_sql, rules))).alias(
                "rule_no", "delta"
            ),
        )
        .select(
            "study_id",
            array_from_sql(text_literal(rule.variant) for rule in rules)[rule_no].alias(
                "variant"
            ),
            array_from_sql(text_literal(rule.metric) for rule in rules)[rule_no].alias(
                "metric"
            ),
            "delta",
            array_from_sql(rule.condition for rule in rules)[rule_no].alias("passed"),
        )
    )
    variant_window = Window.partitionBy("study_id", "variant")
    return rule_results.withColumn(
        "accepted",
        when(bool_or(~passed).over(variant_window), False).when(
            bool_and(passed.isNotNull()).over(variant_window), True
        ),
    )


def evaluate_variants(
    metrics_df: DataFrame, rules: Sequence[AcceptanceRule]
) -> DataFrame:
    """Join each ``model`` to its ``baseline`` metrics and add ``accepted`` and ``failed_rules``.

    ``accepted`` is null if the model has no rules, or if no rule fails but a metric is missing.
    """
    baseline_by_variant = create_map(
        *(
            lit(name)
            for pair in {(rule.variant, rule.baseline) for rule in rules}
            for name in pair
        )
    )
    baselines_df = metrics_df.select(struct("*").alias("baseline"))
    joined_df = metrics_df.join(
        baselines_df, col("baseline.model") == baseline_by_variant[col("model")], "left"
    )

    def evaluate_rule(rule: AcceptanceRule) -> Column:
        delta_sql = f"round({rule.metric} - baseline.{rule.metric}, 9)"
        return struct(
            lit(rule.variant).alias("variant"),
            lit(rule.metric).alias("metric"),
            expr(rule.condition.replace("delta", delta_sql)).alias("holds"),
        )

    rule_results = F.filter(
        array(*map(evaluate_rule, rules)), lambda rule: rule.variant == col("model")
    )
    return joined_df.withColumns(
        {
            "accepted": when(
                size(rule_results) > 0, forall(rule_results, lambda rule: rule.holds)
            ),
            "failed_rules": array_join(
                F.filter(rule_results, lambda rule: ~rule.holds)["metric"], " "
            ),
        }
    )
