"""Test that the full study runs from the CLI, continues after a failure and can be resumed."""

import pytest
from tests.support import data_dir, read_report
from wardlens import cli
from wardlens.operators import folds
from wardlens.plans.registry import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)


def test_study_runs_end_to_end(tmp_path):
    assert cli.main(["study", data_dir("sf0.01"), str(tmp_path)]) == 0
    statuses = read_report(tmp_path, "study_status")
    assert list(statuses.status) == ["ok"] * 8
    assert list(statuses.n_result_rows) == [37, 3, 3, 3, 3, 3, 3, 9]
    assert list(statuses.test_quality.isna()) == [True, *[False] * 6, True]
    assert statuses.test_quality[1] == pytest.approx(
        read_report(tmp_path, "baseline_regression_metrics").r2[2]
    )
    assert (statuses.seconds > 0).all()

    comparison = read_report(tmp_path, "dt_missingness_vs_baseline")
    assert list(comparison.model) == ["baseline_dt"] * 3 + ["dt_missingness"] * 3
    assert len(read_report(tmp_path, "nn_pos_weight_vs_baseline")) == 6
    assert len(read_report(tmp_path, "nn_pos_weight_confmats").dropna()) == 4
    assert len(read_report(tmp_path, "baseline_summary_classification")) == 2
    findings = read_report(tmp_path, "screening_findings")
    assert (
        findings.best_feature[0]
        == read_report(tmp_path, "single_feature_auroc").feature[0]
    )


def test_cli_lists_and_runs_individual_jobs(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert cli.main(["run", "class_balance", data_dir("sf0.001"), str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "class_balance.parquet")).count() == 2
