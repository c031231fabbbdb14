"""Streaming jobs for the ward feed, which may contain late, duplicate or corrected messages.

These jobs do not use watermarks, because late messages must never be dropped. State therefore
grows with the number of patients or messages and is kept on disk in the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    floor,
    inline,
    max_by,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wardlens.functions.expressions import nan_to_null
from wardlens.models.saved import SavedModel, predict
from wardlens.operators.profiling import range_checks
from wardlens.operators.scaling import join_lookup
from wardlens.operators.updates import (
    MESSAGE_VERSION,
    PATIENT_HOUR,
    get_latest_messages,
    has_patient_hour_key,
)
from wardlens.schema import FEATURES, HOUR, LABEL, PATIENT, VALUE_SCHEMA, VALUE_TYPES
from wardlens.sources.storage import materialize
from wardlens.sources.tables import SCHEMAS
from wardlens.sources.versions import VERSION, VersionedTable
from wardlens.streaming.combining import deduplicate_messages
from wardlens.streaming.live_table import LiveTable

_STATE_STORE = "spark.sql.streaming.stateStore"

# Use RocksDB with changelog checkpointing, bounded memory usage and no disk preallocation.
_ROCKSDB_SETTINGS = {
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.allowFAllocate": "false",
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_SECONDS_PER_DAY = 86_400


class FeedJob(Protocol):
    """A streaming job that stores its checkpoint and output tables under ``folder``."""

    folder: str

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer, ready to be started with any trigger."""

    def result(self) -> DataFrame:
        """Return the output committed so far."""


def _build_stream_writer(
    stream_df: DataFrame, folder: str, output_mode: str
) -> DataStreamWriter:
    """Build a checkpointed stream writer, defaulting the session's state store to RocksDB."""
    conf = stream_df.sparkSession.conf
    if conf.get(f"{_STATE_STORE}.providerClass", None) is None:
        for name, value in _ROCKSDB_SETTINGS.items():
            conf.set(f"{_STATE_STORE}.{name}", value)
    return stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


class CurrentHours:
    """Maintain the latest message per patient hour, quarantining messages without that key."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = (
            f"message_id bigint, patient_id string, sent_at timestamp, {VALUE_SCHEMA}"
        )
        self.hours = LiveTable(
            spark, f"{folder}/hours", schema, PATIENT_HOUR, MESSAGE_VERSION
        )
        self.rejects = VersionedTable(spark, f"{folder}/rejects", SCHEMAS["ward_feed"])

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts each micro-batch of ``feed_df``."""
        return _build_stream_writer(feed_df, self.folder, "append").foreachBatch(
            self._apply
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rejects.write(batch_id, batch_df.filter(~has_patient_hour_key()).write)
        self.hours.upsert(get_latest_messages(batch_df.drop("charted_at")), batch_id)

    def result(self) -> DataFrame:
        """Return one row per patient and hour."""
        return self.hours.read()

    def rejected(self) -> DataFrame:
        """Return the distinct quarantined messages."""
        return self.rejects.read(self.rejects.versions()).drop(VERSION).distinct()


class LastKnownValues:
    """Maintain each patient's latest non-null value of every feature (streaming forward fill).

    This is a streaming aggregation, so messages for a hot key are partially aggregated before the
    shuffle, and the state holds one row per patient regardless of message volume.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        feature_schema = ", ".join(f"{name} {VALUE_TYPES[name]}" for name in FEATURES)
        schema = f"patient_id string, last_message_id bigint, {feature_schema}"
        self.patients = LiveTable(spark, f"{folder}/patients", schema, [PATIENT])

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the patients affected by each micro-batch."""
        last_value_exprs = (
            expr(f"max_by({name}, if({name} IS NULL, NULL, moment)) AS {name}")
            for name in FEATURES
        )
        state_df = (
            nan_to_null(feed_df.dropna(subset=[PATIENT, "charted_at"]))
            .withColumn("moment", struct("charted_at", *MESSAGE_VERSION))
            .groupBy(PATIENT)
            .agg(
                F.max("moment")["message_id"].alias("last_message_id"),
                *last_value_exprs,
            )
        )
        return _build_stream_writer(state_df, self.folder, "update").foreachBatch(
            self.patients.upsert
        )

    def result(self) -> DataFrame:
        """Return one row per patient."""
        return self.patients.read()


class DailyQuality:
    """Count missing and out-of-range values per UTC chart date over deduplicated messages."""

    _SCHEMA = (
        "chart_date date, feature string, n_messages bigint, n_missing bigint, "
        "n_below_lower bigint, n_above_upper bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bounds: Mapping[str, tuple[float, float]],
    ) -> None:
        self.folder = folder
        self.bounds = bounds
        self.days = LiveTable(
            spark, f"{folder}/days", self._SCHEMA, ["chart_date", "feature"]
        )

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the counts for dates affected by each micro-batch."""
        # Derive the date from epoch seconds so it does not depend on the session time zone.
        chart_date = date_from_unix_date(
            floor(unix_seconds("charted_at") / _SECONDS_PER_DAY).cast("int")
        )
        messages_df = feed_df.dropna(subset="charted_at").select(
            "message_id", chart_date.alias("chart_date"), *self.bounds
        )
        counts_df = (
            deduplicate_messages(nan_to_null(messages_df))
            .groupBy("chart_date")
            .agg(
                count("*").alias("n_messages"),
                range_checks(self.bounds).alias("checks"),
            )
            .select("chart_date", "n_messages", inline("checks"))
            .select(
                "chart_date",
                "feature",
                "n_messages",
                (col("n_messages") - col("n_nonnull")).alias("n_missing"),
                "n_below_lower",
                "n_above_upper",
            )
        )
        return _build_stream_writer(counts_df, self.folder, "update").foreachBatch(
            self.days.upsert
        )

    def result(self) -> DataFrame:
        """Return one row per date and feature in ``bounds``."""
        return self.days.read()


class OnsetTracker:
    """Track each patient's length of stay, outcome and sepsis onset, applying label corrections.

    A correction can retract an onset, so running min/max aggregates are not enough. The state holds
    the current label per patient hour, and the stays affected by each batch are recomputed from it.
    """

    _LABELS = "patient_id string, iculos int, sepsislabel int"
    _STAYS = "patient_id string, n_hours bigint, stay_hours int, outcome int, onset_iculos int"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.labels = LiveTable(spark, f"{folder}/labels", self._LABELS, PATIENT_HOUR)
        self.stays = LiveTable(spark, f"{folder}/stays", self._STAYS, [PATIENT])

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the patients affected by each micro-batch."""
        latest_label = max_by(LABEL, struct(*MESSAGE_VERSION)).alias(LABEL)
        labels_df = (
            feed_df.filter(has_patient_hour_key())
            .groupBy(*PATIENT_HOUR)
            .agg(latest_label)
        )
        return _build_stream_writer(labels_df, self.folder, "update").foreachBatch(
            self._apply
        )

    def _apply(self, updates_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(updates_df)
        self.labels.upsert(updates_df, batch_id)
        affected_patients_df = updates_df.select(PATIENT).distinct()
        hours_df = join_lookup(
            self.labels.read(),
            affected_patients_df,
            PATIENT,
            "left_semi",
            spread_by=[HOUR],
        )
        stays_df = hours_df.groupBy(PATIENT).agg(
            count("*").alias("n_hours"),
            F.max(HOUR).alias("stay_hours"),
            F.max(LABEL).alias("outcome"),
            F.min(when(col(LABEL) == 1, col(HOUR))).alias("onset_iculos"),
        )
        self.stays.upsert(stays_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per patient."""
        return self.stays.read()


class RiskScores:
    """Write a sepsis score and an alarm flag for each message, exactly once."""

    _SCHEMA = (
        "message_id bigint, patient_id string, iculos int, score double, alarm boolean"
    )

    def __init__(self, spark: SparkSession, folder: str, model: SavedModel) -> None:
        self.spark = spark
        self.folder = folder
        self.model = model

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the scores for each micro-batch of ``feed_df``."""
        passthrough_columns = ["message_id", PATIENT, HOUR]
        # Score before deduplicating so that only narrow rows are shuffled.
        alarm = (col("predicted_class") == 1).alias("alarm")
        scores_df = predict(
            feed_df, [self.model], passthrough_columns
        ).withColumnRenamed("prediction", "score")
        deduplicated_df = deduplicate_messages(
            scores_df.select(*passthrough_columns, "score", alarm)
        )
        writer = _build_stream_writer(deduplicated_df, self.folder, "append")
        return writer.format("parquet").option("path", f"{self.folder}/scores")

    def result(self) -> DataFrame:
        """Return one row per message."""
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/scores")
