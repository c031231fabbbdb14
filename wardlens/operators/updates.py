"""Compute incremental updates to the combined table from a file delivery or the ward feed.

Both updates are idempotent: they return only changed rows, so repeating one returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from wardlens.functions.expressions import nan_to_null
from wardlens.operators.ordering import latest_per_key
from wardlens.operators.scaling import (
    broadcast_if_small,
    join_lookup,
    build_bloom_filter,
    split_by_bloom_filter,
)
from wardlens.schema import HOUR, PATIENT, ROW_ID
from wardlens.sources.fingerprints import content_digest
from wardlens.sources.storage import materialize

PATIENT_HOUR = (PATIENT, HOUR)

# Sort key for deduplicating messages per patient-hour; the highest value is the latest version.
MESSAGE_VERSION = ("sent_at", "message_id")


def get_changed_patient_rows(target_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming rows of patients who are new or whose rows differ from ``target_df``.

    The result has the target's columns and should replace all existing rows for those patients.
    """
    incoming_df = target_df.limit(0).unionByName(incoming_df, allowMissingColumns=True)
    # Only rows loaded from a file can match incoming rows.
    incoming_digests_df, target_digests_df = (
        df.filter(col("folder").isNotNull())
        .groupBy(PATIENT)
        .agg(content_digest(target_df.columns))
        for df in (incoming_df, target_df)
    )
    changed_ids_df = incoming_digests_df.subtract(target_digests_df).select(PATIENT)
    return join_lookup(
        incoming_df, changed_ids_df, PATIENT, "left_semi", spread_by=["line_no"]
    )


def has_patient_hour_key() -> Column:
    """Return a predicate that is true when both the patient ID and hour are non-null."""
    return col(PATIENT).isNotNull() & col(HOUR).isNotNull()


def get_latest_messages(feed_df: DataFrame) -> DataFrame:
    """Return the latest message for each patient-hour, replacing NaN with null."""
    return nan_to_null(
        latest_per_key(
            feed_df.filter(has_patient_hour_key()), PATIENT_HOUR, MESSAGE_VERSION
        )
    )


def build_message_upserts(target_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Build upsert rows from the latest message for each patient-hour.

    ``target_df`` must have ``message_id`` and ``sent_at``. Each upsert carries the ``row_id`` it
    should overwrite (the highest for that patient-hour), or null for an insert. A message is
    skipped if that row already has the same or a newer version. The join key is unique on both
    sides, so duplicate records for a patient-hour cannot cause join skew.
    """
    join_keys = list(PATIENT_HOUR)
    target_only_cols = target_df.drop(ROW_ID, *feed_df.columns).columns
    messages_df = materialize(get_latest_messages(feed_df))
    candidates_df, _ = split_by_bloom_filter(
        target_df, build_bloom_filter(messages_df, PATIENT), PATIENT
    )
    # Only the highest row_id per patient-hour can hold a message, so all three maxima come from it.
    matched_df = (
        candidates_df.groupBy(*join_keys)
        .agg(
            *(F.max(name).alias(name) for name in (ROW_ID, *MESSAGE_VERSION)),
            *(max_by(name, ROW_ID).alias(name) for name in target_only_cols),
        )
        .withColumn("held", struct(*MESSAGE_VERSION))
        .drop(*MESSAGE_VERSION)
        .join(
            broadcast_if_small(messages_df.select(*join_keys)), join_keys, "left_semi"
        )
    )
    needs_upsert = col("held").isNull() | (struct(*MESSAGE_VERSION) > col("held"))
    return (
        messages_df.join(matched_df, join_keys, "left")
        .filter(needs_upsert)
        .select(*target_df.columns)
    )
