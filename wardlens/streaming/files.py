"""Incrementally ingest patient files as they arrive in the hospital directories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardlens.session import temporary_setting
from wardlens.sources.folders import read_patient_files
from wardlens.sources.patient_files import LINE_SCHEMA, parse_files
from wardlens.sources.storage import qualify_path
from wardlens.streaming.replay import run_available_now

FILES_PER_BATCH = 100_000

UNLIMITED_FILE_AGE = "1000000d"


class FileIngest:
    """Append each new file's lines to one table, committing valid and invalid lines together.

    Spark tracks the names of files modified within ``max_file_age`` of the newest file and skips
    older ones. By default no files are skipped. If modification times reflect arrival times, a
    value such as '30d' bounds the memory used for this tracking.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        headers: Mapping[str, str],
        max_file_age: str = UNLIMITED_FILE_AGE,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.headers = headers
        self.max_file_age = max_file_age

    def writer(
        self, source_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataStreamWriter:
        """Return a writer that ingests files from the hospital directories in ``source_dir``."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=self.max_file_age
        )
        files_df = read_patient_files(reader, qualify_path(self.spark, source_dir))
        # A batch has many small files; coalesce to one task per core to limit output part files.
        files_df = files_df.coalesce(self.spark.sparkContext.defaultParallelism)
        return (
            parse_files(files_df, self.headers)
            .writeStream.format("parquet")
            .partitionBy("verdict")
            .options(
                path=f"{self.folder}/lines",
                checkpointLocation=f"{self.folder}/checkpoint",
            )
        )

    def catch_up(self, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Ingest all files added under ``source_dir`` since the last run, then stop."""
        # By default Spark launches a separate listing task for each file in a batch.
        listing_parallelism_key = (
            "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        )
        n_cores = self.spark.sparkContext.defaultParallelism
        with temporary_setting(self.spark, listing_parallelism_key, n_cores):
            run_available_now(self.writer(source_dir, files_per_batch))

    def result(self) -> DataFrame:
        """Return the parsed lines from all committed batches."""
        return self.spark.read.schema(LINE_SCHEMA).parquet(f"{self.folder}/lines")
