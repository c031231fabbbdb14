"""Load, incrementally update and export the combined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from wardlens.operators.cohorts import join_cohort_members, safe_folder_name
from wardlens.operators.scaling import ensure_parallelism
from wardlens.operators.stays import content_summary
from wardlens.operators.updates import (
    PATIENT_HOUR,
    has_patient_hour_key,
    build_message_upserts,
    get_changed_patient_rows,
)
from wardlens.schema import HOUR, LABEL, PATIENT, PRESSURE, ROW_ID, VALUE_COLUMNS
from wardlens.session import run_concurrently
from wardlens.sources.catalog import read_catalog
from wardlens.sources.folders import (
    load_or_build,
    get_parsed_lines_table,
    write_patient_files,
)
from wardlens.sources.patched import PatchedTable
from wardlens.sources.patient_files import (
    audit_files,
    bad_lines,
    good_rows,
    parse_files,
)
from wardlens.sources.results import ResultsFolder
from wardlens.sources.tables import read_hours, read_table

__all__ = [
    "build_combined_table",
    "raw_file_audit",
    "rejected_lines",
    "combined_csv_round_trip",
    "refresh_combined_table",
    "merge_feed_into_combined",
    "cohort_extract",
]


def _read_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "patient_files"), "folder", "file_name"
    )


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered patient files and flag each line as valid or invalid."""
    files_df = _read_patient_files(spark, data_dir)
    return parse_files(files_df, read_catalog(spark, data_dir).headers)


def build_combined_table(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Load the hospitals' patient files into one typed table that later runs can reuse.

    Files are staged under ``delivery`` and read back. Rows are written to ``combined``, with
    invalid lines in a separate partition. Returns the saved valid rows.
    """
    results = ResultsFolder(spark, results_dir)
    staging_dir = results.path("delivery")
    table_dir = results.path("combined")
    if get_parsed_lines_table(spark, table_dir).latest() is None:
        write_patient_files(read_table(spark, data_dir, "patient_files"), staging_dir)
    return good_rows(
        load_or_build(
            spark, staging_dir, table_dir, read_catalog(spark, data_dir).headers
        )
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a delivery before loading, classifying files as ignored, empty, malformed or valid.

    Returns one row per file, with counts of valid and invalid lines and of missing and unknown
    columns. Only ``.psv`` files directly under a hospital directory are parsed.
    """
    files_df = _read_patient_files(spark, data_dir)
    return audit_files(files_df, read_catalog(spark, data_dir).headers)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered lines that fail validation so the hospitals can correct them."""
    return bad_lines(delivered_lines(spark, data_dir))


def combined_csv_round_trip(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Export the combined table to CSV, its interchange format, and read it back.

    Writes ``combined_data.csv``. The round trip preserves all values and data types.
    """
    hourly_df = read_hours(spark, data_dir)
    return ResultsFolder(spark, results_dir).save_csv("combined_data", hourly_df)


def refresh_combined_table(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Apply an incremental delivery, inserting new patients and replacing redelivered ones.

    ``refreshed`` is initialized from ``icu_hours``; later runs write only changed patients. Parsed
    lines, including invalid ones, are saved in ``delivered_lines``. Returns a summary of each saved
    patient.
    """
    results = ResultsFolder(spark, results_dir)
    hourly_df = read_hours(spark, data_dir)
    initial_df = hourly_df.selectExpr(
        "*", "string(NULL) AS folder", "int(NULL) AS line_no"
    )
    table = PatchedTable(
        results.path("refreshed"), initial_df, [PATIENT], [ROW_ID, "line_no"]
    )
    lines_df = results.save_table(
        "delivered_lines", delivered_lines(spark, data_dir), "verdict"
    )
    refreshed_df = table.patch(
        get_changed_patient_rows(table.read(), good_rows(lines_df))
    )

    patients_df = refreshed_df.groupBy(PATIENT).agg(
        count("folder").alias("n_delivered"), *content_summary()
    )
    existing_ids_df = hourly_df.select(PATIENT, lit(True).alias("was_known")).distinct()
    action = (
        when(col("n_delivered") == 0, "kept")
        .when(col("was_known"), "replaced")
        .otherwise("added")
    )
    return patients_df.join(existing_ids_df, PATIENT, "left").select(
        PATIENT, action.alias("action"), *patients_df.columns[2:]
    )


def merge_feed_into_combined(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Upsert the latest feed message for each patient-hour into the combined table.

    ``merged`` is initialized from ``icu_hours``; later runs write only changed rows. Messages with
    a null patient ID or hour are written to ``rejected_messages``. Returns the saved rows, each
    with its ``action``: kept, updated or inserted.
    """
    results = ResultsFolder(spark, results_dir)
    feed_df = read_table(spark, data_dir, "ward_feed")
    initial_df = read_hours(spark, data_dir).selectExpr(
        "*", "bigint(NULL) AS message_id", "timestamp(NULL) AS sent_at"
    )
    table = PatchedTable(
        results.path("merged"), initial_df, [*PATIENT_HOUR, ROW_ID], [ROW_ID]
    )
    rejected_df = feed_df.filter(~has_patient_hour_key()).dropDuplicates(["message_id"])
    merged_df, _ = run_concurrently(
        spark,
        [
            lambda: table.patch(build_message_upserts(table.read(), feed_df)),
            lambda: results.save_table("rejected_messages", rejected_df),
        ],
    )
    action = (
        when(col("message_id").isNull(), "kept")
        .when(col(ROW_ID).isNull(), "inserted")
        .otherwise("updated")
    )
    return merged_df.select(
        ROW_ID, "message_id", action.alias("action"), PATIENT, *VALUE_COLUMNS
    )


def cohort_extract(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Write hourly rows partitioned by cohort and return their main columns.

    Membership is deduplicated within each cohort; a patient in several cohorts appears in each.
    The partitions under ``cohorts`` contain all columns, including the original cohort name.
    """
    hourly_df = read_hours(spark, data_dir)
    cohort_df = join_cohort_members(
        hourly_df, read_table(spark, data_dir, "cohort_members")
    )
    cohort_df = cohort_df.withColumn("name", safe_folder_name(col("cohort")))
    saved_df = ResultsFolder(spark, results_dir).save_table(
        "cohorts", cohort_df, "name"
    )
    return saved_df.select("cohort", ROW_ID, PATIENT, HOUR, "hr", PRESSURE, LABEL)
