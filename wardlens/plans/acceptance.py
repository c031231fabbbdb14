"""Evaluate boosting and dropout against their baselines using the full acceptance criteria."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens.functions.arithmetic import predicted_class
from wardlens.models.network import mean_losses
from wardlens.models.saved import predict
from wardlens.models.trees import fit_rivals
from wardlens.operators.comparison import FULL_RULES, evaluate_variants
from wardlens.operators.metrics import compute_classification_metrics
from wardlens.operators.splits import drop_unlabelled, with_split
from wardlens.plans import networks, trees
from wardlens.schema import LABEL
from wardlens.session import run_concurrently
from wardlens.sources.results import ResultsFolder
from wardlens.sources.storage import materialize
from wardlens.sources.tables import literal_table, read_hours

__all__ = ["accuracy_acceptance_experiment"]

_METRIC_COLUMNS = (
    "n_rows",
    "n_positive",
    "tn",
    "fp",
    "fn",
    "tp",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "auroc",
    "val_loss",
)


def accuracy_acceptance_experiment(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train the boosting and dropout variants and their baselines, and check acceptance criteria.

    A variant is accepted if test recall, F1 and AUROC improve and accuracy drops by at most 0.03;
    dropout must also lower the validation loss. Returns one row per model, or no rows if the
    training or test set is empty. ``acceptance_comparison.csv`` also lists each variant's failed
    rules.
    """
    labelled_df = drop_unlabelled(with_split(read_hours(spark, data_dir)), LABEL)
    train_df, val_df, test_df = (
        labelled_df.filter(col("split") == name) for name in ("train", "val", "test")
    )
    (tree_model, boosted_model), network_runs = run_concurrently(
        spark,
        [
            partial(fit_rivals, train_df, [trees.BASELINE, trees.BOOSTED]),
            partial(networks.fit_with_and_without_dropout, train_df),
        ],
    )
    network_models = [models[-1] for _, models in network_runs.values()]

    score_dfs = [
        predict(test_df, network_models, [LABEL]).toDF(
            "model", LABEL, "score", "predicted"
        )
    ]
    for name, model in (
        ("baseline_dt", tree_model),
        ("gradient_boosting", boosted_model),
    ):
        predicted = predicted_class(
            col("score"), tie_is_positive=model is boosted_model
        )
        score_dfs.append(
            model.score(test_df, [LABEL]).select(lit(name), "*", predicted)
        )
    was_trained = lit(tree_model.model is not None)
    metrics_df = compute_classification_metrics(
        reduce(DataFrame.union, score_dfs).filter(was_trained), ["model"]
    )
    losses_df = literal_table(
        spark,
        zip(network_runs, mean_losses(val_df, network_models)[1]),
        "model string, val_loss double",
    )
    evaluated_df = evaluate_variants(
        materialize(metrics_df.join(losses_df, "model", "left")), FULL_RULES
    )
    comparison_df = evaluated_df.select(
        "model",
        *_METRIC_COLUMNS,
        (col("baseline.accuracy") - col("accuracy")).alias("accuracy_drop"),
        "accepted",
        "failed_rules",
    )
    results = ResultsFolder(spark, results_dir)
    return results.save_report("acceptance_comparison", comparison_df, "model").drop(
        "failed_rules"
    )
