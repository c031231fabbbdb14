"""Replay a recorded feed through a streaming job, for example to run a backfill."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardlens.sources.versions import VersionedTable

# Approximate minimum number of batches per replay. More are used if the size limits require it.
MIN_BATCHES = 3
MAX_FILE_ROWS = 250_000
MAX_BATCH_FILES = 1_000


def batch_size(n_items: int, max_size: int) -> int:
    """Return the batch size for ``n_items`` rows or files, capped at ``max_size``."""
    return max(min(math.ceil(n_items / MIN_BATCHES), max_size), 1)


def replay(source_df: DataFrame, staging_dir: str) -> DataFrame:
    """Return a stream that replays all rows of ``source_df`` in bounded micro-batches.

    The rows are staged as files in ``staging_dir`` once; later calls reuse the same files.
    """
    spark = source_df.sparkSession
    staging_table = VersionedTable(spark, staging_dir, source_df.schema)
    if staging_table.latest() is None:
        rows_per_file = batch_size(source_df.count(), MAX_FILE_ROWS)
        staging_table.write(
            0, source_df.write.option("maxRecordsPerFile", rows_per_file)
        )
    return (
        spark.readStream.schema(source_df.schema)
        .options(
            maxFilesPerTrigger=batch_size(
                len(staging_table.current().inputFiles()), MAX_BATCH_FILES
            )
        )
        .parquet(staging_table.path(0))
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
