"""Merge-on-read storage for a large table: a base snapshot plus incremental patches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from wardlens.operators.scaling import (
    join_lookup,
    build_bloom_filter,
    split_by_bloom_filter,
)
from wardlens.sources.storage import materialize
from wardlens.sources.versions import VERSION, VersionedTable

# Versions that are multiples of this value are base snapshots. This is part of the storage format.
BASE_STEP = 100


class PatchedTable:
    """A base snapshot plus patches whose rows replace all earlier rows with the same key.

    Reads return ``initial_df`` until the first patch. Key comparison is null-safe. A key may have
    any number of rows, distinguished by the ``spread_by`` columns. Versions older than the latest
    base are retained but no longer read. Rows whose first key column matches no patch skip the
    shuffle, so that column should be coarse-grained, such as the patient ID.
    """

    def __init__(
        self,
        table_dir: str,
        initial_df: DataFrame,
        key: Sequence[str],
        spread_by: Sequence[str],
    ) -> None:
        self._saved = VersionedTable(
            initial_df.sparkSession, table_dir, initial_df.schema
        )
        self._initial = initial_df
        self._spread_by = spread_by
        self._key = struct(*key).alias("_key")
        self._coarse_key = key[0]

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version."""
        latest = self._saved.latest()
        if latest is None:
            return self._initial
        base_df = self._saved.read([latest - latest % BASE_STEP])
        patches = list(
            takewhile(lambda version: version % BASE_STEP, self._saved.versions())
        )
        return (
            self._patched(base_df, self._saved.read(patches))
            if patches
            else base_df.drop(VERSION)
        )

    def patch(self, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df`` and return the updated table, read back from storage.

        An empty patch is a no-op, unless the first base snapshot has yet to be written.
        """
        df = materialize(changes_df.select(*self._initial.columns))
        latest = self._saved.latest()
        if latest is not None and df.isEmpty():
            return self.read()
        version = 0 if latest is None else latest + 1
        if version % BASE_STEP == 0:
            base_df = self.read().withColumn(VERSION, lit(0))
            df = self._patched(base_df, df.withColumn(VERSION, lit(1)))
        self._saved.write(version, df.write)
        return self.read()

    def compact(self) -> DataFrame:
        """Compact any patches into a new base snapshot so that reads are a plain scan again."""
        latest = self._saved.latest() or 0
        if latest % BASE_STEP:
            self._saved.write(
                latest - latest % BASE_STEP + BASE_STEP, self.read().write
            )
        return self.read()

    def _patched(self, base_df: DataFrame, patches_df: DataFrame) -> DataFrame:
        latest_versions_df = patches_df.groupBy(self._key).agg(
            F.max(VERSION).alias("_newest")
        )
        # Align the schemas: equal keys hash to the same value only if their types match.
        base_df, patches_df = base_df.unionByName(patches_df.limit(0)), base_df.limit(
            0
        ).unionByName(patches_df)
        bloom_filter = build_bloom_filter(patches_df, self._coarse_key)
        candidates_df, unchanged_df = split_by_bloom_filter(
            base_df, bloom_filter, self._coarse_key
        )
        combined_df = candidates_df.unionByName(patches_df).select("*", self._key)
        return (
            join_lookup(
                combined_df, latest_versions_df, "_key", "left", self._spread_by
            )
            .filter(col(VERSION) == coalesce("_newest", VERSION))
            .select(*self._initial.columns)
            .union(unchanged_df.select(*self._initial.columns))
        )
