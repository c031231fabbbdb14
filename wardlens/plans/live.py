"""Replay recorded input through the streaming jobs in micro-batches and return their output.

Each job resumes from its checkpoint when rerun with the same ``results_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.saved import load_model
from wardlens.operators.stays import content_summary
from wardlens.schema import PATIENT, VALUE_COLUMNS
from wardlens.sources.catalog import read_catalog
from wardlens.sources.folders import write_patient_files
from wardlens.sources.patient_files import good_rows
from wardlens.sources.results import ResultsFolder
from wardlens.sources.tables import read_table
from wardlens.streaming import feed
from wardlens.streaming.files import FILES_PER_BATCH, FileIngest
from wardlens.streaming.replay import batch_size, replay, run_available_now

__all__ = [
    "stream_file_ingest",
    "stream_feed_upsert",
    "stream_patient_state",
    "stream_quality_monitor",
    "stream_onset_tracking",
    "stream_risk_scoring",
]


def _run_feed_job(spark: SparkSession, data_dir: str, job: feed.FeedJob) -> DataFrame:
    run_available_now(
        job.writer(
            replay(read_table(spark, data_dir, "ward_feed"), f"{job.folder}/inbox")
        )
    )
    return job.result()


def stream_file_ingest(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Append each incoming patient file to a table exactly once, and summarize each patient.

    The final table matches a single batch load, regardless of file arrival order or batching.
    """
    job_dir = ResultsFolder(spark, results_dir).path("file_ingest")
    n_files = write_patient_files(
        read_table(spark, data_dir, "patient_files"), f"{job_dir}/inbox"
    )
    job = FileIngest(spark, job_dir, read_catalog(spark, data_dir).headers)
    job.catch_up(f"{job_dir}/inbox", batch_size(n_files, FILES_PER_BATCH))
    return good_rows(job.result()).groupBy("folder", PATIENT).agg(*content_summary())


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Upsert feed messages into a table holding the latest version of each patient-hour.

    The most recently sent message replaces the entire row, regardless of arrival order.
    """
    job = feed.CurrentHours(
        spark, ResultsFolder(spark, results_dir).path("current_hours")
    )
    return _run_feed_job(spark, data_dir, job).select(
        PATIENT, "message_id", *VALUE_COLUMNS
    )


def stream_patient_state(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Maintain the latest non-null value of each feature per patient.

    Messages, including late arrivals, are ordered by event time (the time of charting). Nulls never
    overwrite existing values.
    """
    job = feed.LastKnownValues(
        spark, ResultsFolder(spark, results_dir).path("patient_state")
    )
    return _run_feed_job(spark, data_dir, job)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Track the feed's missing and out-of-range measurements per day.

    Returns one row per UTC charting date and feature with catalog bounds. Redelivered messages are
    deduplicated.
    """
    job_dir = ResultsFolder(spark, results_dir).path("daily_quality")
    job = feed.DailyQuality(spark, job_dir, read_catalog(spark, data_dir).bounds)
    return _run_feed_job(spark, data_dir, job)


def stream_onset_tracking(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Maintain each patient's length of stay, outcome and onset, applying label corrections.

    Only the latest message per patient-hour is used, so an onset can move earlier or later, or be
    retracted.
    """
    job = feed.OnsetTracker(spark, ResultsFolder(spark, results_dir).path("onsets"))
    return _run_feed_job(spark, data_dir, job)


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Score every message once with the saved sepsis network, and flag alarms.

    Corrections are scored as separate messages. A score of 0.5 or higher triggers an alarm.
    """
    model = load_model(read_table(spark, data_dir, "saved_models"), "sepsis_network")
    job = feed.RiskScores(
        spark, ResultsFolder(spark, results_dir).path("risk_scores"), model
    )
    return _run_feed_job(spark, data_dir, job)
