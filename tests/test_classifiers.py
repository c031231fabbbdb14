"""Test that classifiers score each row once, detect the synthetic signal and save their reports."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    data_dir,
    collect_sorted_rows,
    load_study_rows,
)
from wardlens.operators.comparison import FULL_RULES, evaluate_variants
from wardlens.plans import sql
from wardlens.schema import LABEL
from wardlens.sources.tables import literal_table


@pytest.fixture(scope="module")
def results_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("classifiers")


@pytest.fixture(scope="module")
def rows():
    return load_study_rows(data_dir("sf0.01"), LABEL)


def test_variant_is_accepted_only_if_all_rules_evaluate_to_true(spark):
    def get_acceptance_results(accuracy, val_loss):
        baseline_metrics = (0.98, 0.1, 0.1, 0.8, 0.07)
        variant_metrics = (accuracy, 0.2, 0.2, 0.9, val_loss)
        models = {"baseline_dt": baseline_metrics, "baseline_nn": baseline_metrics}
        models |= {"dropout_nn": variant_metrics, "gradient_boosting": variant_metrics}
        metrics_df = literal_table(
            spark,
            [(name, *values) for name, values in models.items()],
            "model string, accuracy double, recall double, f1 double, auroc double, "
            "val_loss double",
        )
        evaluated_df = evaluate_variants(metrics_df, FULL_RULES).select(
            "model", "accepted", "failed_rules"
        )
        return [row[1:] for row in collect_sorted_rows(evaluated_df)]

    assert get_acceptance_results(0.95, 0.07) == [
        (None, ""),
        (None, ""),
        (False, "val_loss"),
        (True, ""),
    ]
    assert get_acceptance_results(0.95, None)[2:] == [(None, ""), (True, "")]
    assert get_acceptance_results(0.94, None)[2:] == [(False, "accuracy")] * 2
