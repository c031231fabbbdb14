"""The two exploration reports, which save many analyses and share the scans between them."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, min_by, zeroifnull

from wardlens.operators import correlation, screening, stays
from wardlens.operators.ordering import abs_desc_nulls_last
from wardlens.operators.profiling import as_measures
from wardlens.plans import exploration
from wardlens.schema import TARGETS, feature_columns
from wardlens.session import run_concurrently
from wardlens.sources.results import ResultsFolder
from wardlens.sources.storage import materialize
from wardlens.sources.tables import literal_table, read_hours

__all__ = ["basic_exploration_report", "deep_exploration_report"]

log = logging.getLogger(__name__)

DEEP_REPORT = "deep_exploration_report"


def basic_exploration_report(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Run the first exploration: size, gaps, class balance, distributions and correlations.

    Each analysis is saved under its own name. The report restates their main figures as one row per
    ``section``, ``item`` and ``measure``.
    """
    results = ResultsFolder(spark, results_dir)

    def saved(analysis) -> DataFrame:
        return results.save_report(analysis.__name__, analysis(spark, data_dir))

    analyses = (
        exploration.table_overview,
        exploration.missing_profile,
        exploration.class_balance,
        exploration.describe_columns,
        exploration.sepsis_rate_by_gender,
        exploration.correlation_matrix,
        exploration.vital_histograms,
        exploration.class_density_histograms,
    )
    overview, missing, balance, described, by_gender, matrix, *_ = run_concurrently(
        spark, (partial(saved, analysis) for analysis in analyses)
    )
    column = col("column_name")
    sections = [
        as_measures("overview", overview, lit("all"), overview.columns),
        as_measures("missing_profile", missing, column, ["missing_pct"]),
        as_measures(
            "class_balance",
            balance,
            col("counted"),
            ["n_negative", "n_positive", "prevalence_pct"],
        ),
        as_measures("describe_columns", described, column, described.columns[1:]),
        as_measures("sepsis_rate_by_gender", by_gender, col("gender"), ["sepsis_pct"]),
        correlation.rank_against_targets(matrix, [*TARGETS.values()]).select(
            lit("target_correlations"), column, "target", "r"
        ),
    ]
    return results.save_report(
        "basic_exploration_report", reduce(DataFrame.union, sections)
    )


def deep_exploration_report(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Screen every feature for informative gaps, discrimination, effect and implausible values.

    Saves the four full tables, the stay, correlation and trajectory analyses, and the headline
    findings. The report has one row per feature, with nulls where a test does not apply to it.
    """
    results = ResultsFolder(spark, results_dir)
    hours = read_hours(spark, data_dir)

    def save_gaps() -> DataFrame:
        tests = exploration.missingness_by_outcome(spark, data_dir)
        return results.save_report(
            "missingness_by_outcome", tests, abs_desc_nulls_last("diff_pct_points")
        )

    def save_ranges() -> DataFrame:
        checks = exploration.plausibility_report(spark, data_dir)
        return results.save_report(
            "plausibility_report", checks, desc("pct_implausible")
        )

    gaps, ranges, (aurocs, effects), *_ = run_concurrently(
        spark,
        [
            save_gaps,
            save_ranges,
            lambda: _save_rank_tests(results, hours),
            lambda: _save_stay_analyses(results, hours),
            lambda: results.save_report(
                "grouped_correlation", exploration.grouped_correlation(spark, data_dir)
            ),
        ],
    )

    parts = [
        literal_table(
            spark, ([name] for name in feature_columns(hours)), "feature string"
        ),
        gaps.select("feature", "diff_pct_points", col("p_bh").alias("missing_p_bh")),
        aurocs.select("feature", "auroc", "rank_no"),
        effects.select("feature", "cliffs_delta", col("p_bh").alias("effect_p_bh")),
        ranges.select("feature", "pct_implausible", "total_implausible"),
    ]
    joined = reduce(lambda left, right: left.join(right, "feature", "left"), parts)
    findings, report = run_concurrently(
        spark,
        [
            lambda: results.save_report(
                "screening_findings", _summarize_findings(joined)
            ).first(),
            lambda: results.save_report(
                DEEP_REPORT, joined.drop("rank_no", "total_implausible")
            ),
        ],
    )
    log.info("Screening findings: %s", findings.asDict())
    return report


def _save_rank_tests(results: ResultsFolder, hours: DataFrame) -> list[DataFrame]:
    statistics = materialize(screening.rank_statistics(hours, feature_columns(hours)))
    aurocs = screening.median_filled_auroc(statistics)
    effects = screening.mann_whitney(statistics)
    return run_concurrently(
        results.spark,
        [
            lambda: results.save_report("single_feature_auroc", aurocs, "rank_no"),
            lambda: results.save_report(
                "mann_whitney_effects", effects, abs_desc_nulls_last("cliffs_delta")
            ),
        ],
    )


def _save_stay_analyses(results: ResultsFolder, hours: DataFrame) -> None:
    patients = materialize(stays.stays_of(hours))
    run_concurrently(
        results.spark,
        [
            lambda: results.save_report(
                "onset_distribution", stays.onset_histogram(patients)
            ),
            lambda: results.save_report(
                "stay_length_by_outcome", stays.length_by_outcome(patients)
            ),
            lambda: results.save_report(
                "stay_length_density",
                stays.length_density(patients),
                "outcome",
                "point_no",
            ),
            lambda: results.save_csv(
                "sample_trajectories",
                stays.trajectories(hours, patients, exploration.TRACED_COLUMNS),
            ),
        ],
    )


def _summarize_findings(features: DataFrame) -> DataFrame:
    level = screening.FALSE_DISCOVERY_RATE
    return features.agg(
        count_if(col("missing_p_bh") < level).alias("n_significant_gaps"),
        count("missing_p_bh").alias("n_tested_gaps"),
        count_if(col("effect_p_bh") < level).alias("n_significant_shifts"),
        count("effect_p_bh").alias("n_tested_shifts"),
        min_by("feature", "rank_no").alias("best_feature"),
        min_by("auroc", "rank_no").alias("best_auroc"),
        zeroifnull(F.max("total_implausible")).alias("total_implausible"),
    )
