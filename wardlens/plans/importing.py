"""Ingest raw records from a combined CSV file or the two hospital directories."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens.operators import screening
from wardlens.operators.comparison import metrics_name
from wardlens.operators.metrics import split_order
from wardlens.operators.ordering import number_rows
from wardlens.operators.profiling import missing_shares
from wardlens.plans.regression import baseline_regression
from wardlens.schema import PATIENT, ROW_ID, TARGETS, VALUE_COLUMNS, feature_columns
from wardlens.session import run_concurrently
from wardlens.sources.catalog import read_catalog, standard_catalog
from wardlens.sources.combined_csv import (
    CombinedFile,
    read_combined,
    write_ordered_parts,
)
from wardlens.sources.folders import load_or_build
from wardlens.sources.patient_files import good_rows
from wardlens.sources.results import ResultsFolder
from wardlens.sources.storage import is_complete, materialize, prepare_output_path
from wardlens.sources.tables import (
    SCHEMAS,
    literal_table,
    read_hours,
    read_table,
    table_path,
)
from wardlens.sources.versions import VersionedTable

__all__ = ["import_records", "discovered_features_study"]

log = logging.getLogger(__name__)


def _import_combined_file(
    spark: SparkSession, data_dir: str, results: ResultsFolder
) -> CombinedFile:
    path = results.path("combined_file.csv")
    write_ordered_parts(read_table(spark, data_dir, "combined_csv"), path)
    parsed = read_combined(spark, path, read_catalog(spark, data_dir).headers)
    return replace(
        parsed, lines=results.save_table("imported_lines", parsed.lines, "verdict")
    )


def import_records(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Build an hourly table from the combined CSV file, assigning row IDs in source order.

    The ``combined_csv`` table is staged as ``combined_file.csv`` and read back. Rows, including any
    extra columns, are written to ``imported_lines``, with invalid lines in a separate partition.
    Returns the saved rows with the standard columns.
    """
    records_df = _import_combined_file(
        spark, data_dir, ResultsFolder(spark, results_dir)
    ).rows()
    return records_df.select(ROW_ID, PATIENT, *VALUE_COLUMNS)


def discovered_features_study(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Profile the combined CSV file and regress pressure on all its features, including new labs.

    Returns one row per non-ID column, with its ``role`` (feature, target, proxy or text), null
    statistics and, for features, the univariate sepsis AUROC and standardized coefficient. Saves
    the result as ``column_profile.csv``, alongside ``discovered_regression_metrics.csv``.
    """
    results = ResultsFolder(spark, results_dir)
    imported = _import_combined_file(spark, data_dir, results)
    hourly_df = imported.typed_rows()
    headers = read_catalog(spark, data_dir).headers | imported.further
    features = feature_columns(hourly_df)
    values_df = hourly_df.drop(ROW_ID, PATIENT)
    roles = (
        dict.fromkeys(values_df.columns, "text")
        | dict.fromkeys(VALUE_COLUMNS, "proxy")
        | dict.fromkeys(TARGETS.values(), "target")
        | dict.fromkeys(features, "feature")
    )
    log.info("Features: %s", [headers[name] for name in features])
    log.info("Left out: %s", {headers[c]: roles[c] for c in roles if c not in features})

    (problem, metrics_df), rank_stats_df = run_concurrently(
        spark,
        [
            lambda: baseline_regression(hourly_df),
            lambda: materialize(screening.rank_statistics(hourly_df, features)),
        ],
    )
    metrics_df = results.save_report(
        metrics_name("discovered_regression"), metrics_df, split_order()
    )
    coefficients = (
        dict(zip(problem.features, problem.least_squares())) if problem else {}
    )
    metadata_df = literal_table(
        spark,
        [
            (name, headers[name], role, coefficients.get(name))
            for name, role in roles.items()
        ],
        "feature string, header string, role string, coefficient double",
    )
    profile_df = (
        metadata_df.join(
            missing_shares(values_df), col("feature") == col("column_name")
        )
        .join(screening.median_filled_auroc(rank_stats_df), "feature", "left")
        .select("header", "role", "n_missing", "missing_pct", "auroc", "coefficient")
        .withColumn(
            "test_r2",
            lit(metrics_df.filter("split = 'test'").first().r2).cast("double"),
        )
    )
    return results.save_report("column_profile", profile_df, "role", "header")


def make_data_folder(spark: SparkSession, source_dir: str, data_dir: str) -> DataFrame:
    """Write ``icu_hours`` and the standard ``feature_catalog``, skipping completed tables.

    Reads ``combined_data.csv`` in ``source_dir``, falling back to the hospital directories under
    ``training``. ``row_id`` is zero-based and follows source order. All parsed lines, including
    invalid ones, are saved in ``raw_lines``.
    """
    catalog = standard_catalog()
    lines_dir = f"{data_dir}/raw_lines"
    if not is_complete(spark, path := table_path(data_dir, "icu_hours")):
        if is_complete(spark, csv_path := f"{source_dir}/combined_data.csv"):
            parsed = read_combined(spark, csv_path, catalog.headers)
            lines_table = VersionedTable(
                spark, f"{lines_dir}/combined", parsed.lines.schema
            )
            hourly_df = replace(
                parsed, lines=lines_table.publish(parsed.lines, "verdict")
            ).typed_rows()
        else:
            lines_df = load_or_build(
                spark, f"{source_dir}/training", lines_dir, catalog.headers
            )
            numbered_df = number_rows(
                good_rows(lines_df), [], ["folder", PATIENT, "line_no"], "filed"
            )
            hourly_df = numbered_df.selectExpr(
                f"filed - 1 AS {ROW_ID}", PATIENT, *VALUE_COLUMNS
            )
        hourly_df.write.parquet(prepare_output_path(spark, path))
    if not is_complete(spark, path := table_path(data_dir, "feature_catalog")):
        catalog_df = literal_table(spark, catalog.entries, SCHEMAS["feature_catalog"])
        catalog_df.coalesce(1).write.parquet(prepare_output_path(spark, path))
    return read_hours(spark, data_dir)
