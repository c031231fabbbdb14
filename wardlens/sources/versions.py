"""A versioned table stored as an append-only sequence of numbered Parquet directories.

Each write goes to a new ``version=<n>/attempt=<k>`` directory and is committed once Spark writes
its ``_SUCCESS`` marker. Readers never see a partial update, and an interrupted job can retry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wardlens.sources.storage import list_child_names, is_complete

VERSION = "version"
_ATTEMPT = "attempt"


class VersionedTable:
    """Read and write the versions of a table stored under one directory."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def path(self, version: int) -> str | None:
        """Return the path of the version's latest committed attempt, if any."""
        version_dir = f"{self.folder}/{VERSION}={version}"
        attempt_paths = (
            f"{version_dir}/{_ATTEMPT}={n}"
            for n in self._numbers(version_dir, _ATTEMPT)
        )
        return next(
            (path for path in attempt_paths if is_complete(self.spark, path)), None
        )

    def versions(self) -> Iterator[int]:
        """Return the committed version numbers in descending order."""
        return filter(self.path, self._numbers(self.folder, VERSION))

    def latest(self) -> int | None:
        """Return the latest committed version number, if any."""
        return next(self.versions(), None)

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the given committed versions, including the ``version`` partition column."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*map(self.path, versions)).drop(_ATTEMPT)

    def write(self, version: int, writer: DataFrameWriter) -> None:
        """Write a new attempt for ``version`` using ``writer``."""
        version_dir = f"{self.folder}/{VERSION}={version}"
        attempt = max(self._numbers(version_dir, _ATTEMPT), default=-1) + 1
        writer.parquet(f"{version_dir}/{_ATTEMPT}={attempt}", mode="errorifexists")

    def current(self, initial_df: DataFrame | None = None) -> DataFrame | None:
        """Read the latest version, or return ``initial_df`` if none has been committed."""
        latest_version = self.latest()
        return (
            initial_df
            if latest_version is None
            else self.read([latest_version]).drop(VERSION)
        )

    def publish(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as the next version and return the data read back from storage."""
        latest_version = self.latest()
        self.write(
            0 if latest_version is None else latest_version + 1,
            df.write.partitionBy(*partition_by),
        )
        return self.current()

    def _numbers(self, folder: str, partition_key: str) -> list[int]:
        """Return the values of ``<partition_key>=<number>`` subdirectories in descending order."""
        parsed_names = (
            name.partition("=") for name in list_child_names(self.spark, folder)
        )
        return sorted(
            (int(value) for key, _, value in parsed_names if key == partition_key),
            reverse=True,
        )
