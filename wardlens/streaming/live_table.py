"""A keyed Parquet table that supports streaming upserts at a cost proportional to batch size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlens.operators.ordering import latest_per_key
from wardlens.sources.tables import literal_table
from wardlens.sources.versions import VERSION, VersionedTable

COMPACTION_INTERVAL = 16


class LiveTable:
    """A merge-on-read table: batches write only changes, and reads return the latest row per key.

    Tiered compaction limits the directories a read must open: every 16th batch merges the previous
    15, every 256th the previous 255, and so on. Each row is therefore rewritten only a few times,
    even in a long-running stream. ``newest_by`` lists the columns that order rows within a key; by
    default the latest batch takes precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (VERSION,),
    ) -> None:
        self.batches = VersionedTable(spark, folder, schema)
        self.keys = keys
        self.newest_by = newest_by

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch, which must contain at most one row per key."""
        batch_ids_to_compact = list(
            _covering_batch_ids(_first_batch_in_folder(batch_id), batch_id - 1)
        )
        if batch_ids_to_compact:
            versioned_df = updates_df.withColumn(VERSION, lit(batch_id))
            updates_df = self._newest(
                versioned_df.unionByName(self.batches.read(batch_ids_to_compact))
            )
        self.batches.write(batch_id, updates_df.write)

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the latest committed batch."""
        latest_batch_id = self.batches.latest()
        if latest_batch_id is None:
            return literal_table(self.batches.spark, [], self.batches.schema)
        return self._newest(self.batches.read(_covering_batch_ids(0, latest_batch_id)))

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.newest_by).drop(VERSION)


def _first_batch_in_folder(batch_id: int) -> int:
    """Return the earliest batch ID whose changes are stored in the directory for ``batch_id``."""
    span = 1
    while (batch_id + 1) % (span * COMPACTION_INTERVAL) == 0:
        span *= COMPACTION_INTERVAL
    return batch_id + 1 - span


def _covering_batch_ids(first_batch_id: int, last_batch_id: int) -> Iterator[int]:
    """Yield the minimal set of batch IDs whose directories cover the given inclusive range."""
    while last_batch_id >= first_batch_id:
        yield last_batch_id
        last_batch_id = _first_batch_in_folder(last_batch_id) - 1
