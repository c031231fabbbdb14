"""Remove long repeated byte strings using an incremental, multi-level suffix array index.

Each new batch of documents gets its own suffix array, which is merge-joined against the existing
levels. Two levels with the same number of batches are then merged (Bentley and Saxe 1980), so n
batches occupy at most log2(n) + 1 levels and the index is never re-sorted from scratch.

The arrays are sparse (Grabowski and Raniszewski 2015). They contain only suffixes that start at a
winnowed anchor, sorted by their first ``depth`` bytes. Every string of ``min_bytes`` contains an
anchor at a content-defined position, so no repeat is missed. Matches are then extended and
verified against the source text.

All levels are bucketed identically on that prefix, so scans and merges need no shuffle. Suffixes
with the same prefix share one entry, so frequent strings cannot cause bucket skew.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, pmod, struct, xxhash64

from wardlens.functions.expressions import text_literal
from wardlens.llm.documents import (
    deduplicate_by_id,
    shuffle_cleanup,
    stored_briefly,
    select_texts,
)
from wardlens.llm.extension import (
    filter_by_counted_keys,
    remove_spans,
    match_anchors,
    repeated_spans,
)
from wardlens.llm.symbols import ByteSymbols
from wardlens.llm.winnowing import POSITION_COLUMNS, Winnowing
from wardlens.sources.storage import is_complete, output_folder, prepare_output_path

# An entry represents ``n`` suffixes. Its position is only meaningful when ``n`` is 1: once a
# suffix has a match, its position is recorded in the matches output.
_ENTRY_SCHEMA = "seed binary, n long, doc_id long, " + ", ".join(
    f"{name} int" for name in POSITION_COLUMNS[1:]
)


class SuffixIndex:
    """Suffix arrays persisted in a ``folder`` on shared storage. Reuse the folder to resume.

    Each level is named after the range of batches it contains. Levels merged into a larger one are
    never read again and can be expired. Each parameter combination has its own subfolder.
    """

    def __init__(
        self,
        spark: SparkSession,
        n_buckets: int,
        folder: str | None = None,
        min_bytes: int = 200,
        depth: int = 32,
    ) -> None:
        self._spark, self._n_buckets = spark, n_buckets
        self._winnowing = Winnowing(ByteSymbols, min_bytes, min(depth, min_bytes))
        self._folder = (
            f"{output_folder(spark, folder)}/suffixes-{min_bytes}-{depth}-{n_buckets}"
        )
        self.n_batches = 0
        while is_complete(spark, self._matches_path(self.n_batches)):
            self.n_batches += 1

    def levels(self) -> list[range]:
        """Return each level's batch range, largest first, one per set bit of ``n_batches``."""
        count = self.n_batches
        sizes = [
            1 << bit for bit in reversed(range(count.bit_length())) if count >> bit & 1
        ]
        return [range(count & -2 * size, count & -size) for size in sizes]

    def add(self, docs: DataFrame) -> None:
        """Index documents with new ids, recording matches within the batch and with earlier ones.

        Writing the matches commits the batch. If interrupted, retry with the same documents.
        """
        batch_range = range(self.n_batches, self.n_batches + 1)
        with shuffle_cleanup(self._spark), ExitStack() as stack:
            anchors = self._winnowing.anchors(select_texts(deduplicate_by_id(docs)))
            suffixes = stack.enter_context(stored_briefly(anchors))
            self._write(
                batch_range,
                suffixes.withColumn("n", expr("if(echo_end IS NULL, 1L, 2L)")),
            )
            suffix_array = stack.enter_context(self._open(batch_range))
            duplicate_seeds = suffix_array.filter("n > 1").selectExpr(
                "seed", "n AS n_rows"
            )
            matches = [filter_by_counted_keys(suffixes, duplicate_seeds, "seed")]
            for level in self.levels():
                matches.append(
                    _merge_scan(suffix_array, stack.enter_context(self._open(level)))
                )
            reduce(DataFrame.unionByName, matches).write.parquet(
                prepare_output_path(self._spark, self._matches_path(batch_range.start)),
                compression="zstd",
            )
        self.n_batches += 1

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and zero-based ``start`` and ``end`` of each maximal repeated byte span.

        ``docs`` must contain the documents from all batches.
        """
        paths = map(self._matches_path, range(self.n_batches))
        # A suffix is recorded once per level in which it was first matched, so deduplicate.
        matches = self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
        keyed_matches = matches.select(
            *POSITION_COLUMNS, xxhash64("seed").alias("key")
        ).distinct()
        with stored_briefly(keyed_matches) as anchors:
            matched_anchors = match_anchors(anchors)
        return repeated_spans(
            select_texts(deduplicate_by_id(docs)), matched_anchors, self._winnowing
        )

    def _matches_path(self, batch_id: int) -> str:
        return f"{self._folder}/matches-{batch_id}"

    def _level_path(self, batch_range: range) -> str:
        return f"{self._folder}/level-{batch_range.start}-{batch_range.stop}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        A table is needed because Spark only tracks bucketing through its catalog.
        """
        table_name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write(self, batch_range: range, entries: DataFrame) -> None:
        merged_df = entries.groupBy("seed").agg(
            F.sum("n").alias("n"),
            *(F.min(name).alias(name) for name in POSITION_COLUMNS),
        )
        writer = merged_df.repartition(self._n_buckets, "seed").write.bucketBy(
            self._n_buckets, "seed"
        )
        with self._table_name() as table_name:
            path = prepare_output_path(self._spark, self._level_path(batch_range))
            writer.sortBy("seed").saveAsTable(
                table_name, "parquet", path=path, compression="zstd"
            )

    @contextmanager
    def _open(self, batch_range: range) -> Iterator[DataFrame]:
        """Open a level as a bucketed table, merging its two halves on first use."""
        path = self._level_path(batch_range)
        midpoint = len(batch_range) // 2
        if midpoint and not is_complete(self._spark, path):
            with self._open(batch_range[:midpoint]) as older_df, self._open(
                batch_range[midpoint:]
            ) as newer_df:
                self._write(batch_range, older_df.union(newer_df))
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet "
                "CLUSTERED BY (seed) SORTED BY (seed) "
                f"INTO {self._n_buckets} BUCKETS LOCATION {text_literal(path)}"
            )
            yield self._spark.table(table_name)


def _merge_scan(suffix_array: DataFrame, level_df: DataFrame) -> DataFrame:
    """Return previously unmatched suffixes from either side that have a match on the other."""
    new_df, old_df = (
        df.select("seed", struct("n", *POSITION_COLUMNS).alias(name))
        for df, name in ((suffix_array, "new"), (level_df, "old"))
    )
    joined_df = new_df.join(old_df.hint("merge"), "seed")
    return (
        joined_df.select("seed", inline(array("new", "old"))).filter("n = 1").drop("n")
    )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, depth: int = 32, n_batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    The corpus is hash-partitioned into ``n_batches`` and added to a new ``SuffixIndex``; neither
    ``n_batches`` nor ``depth`` affects the result. Matches never span document boundaries, may
    overlap, include the first occurrence and are computed on the original input.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes,
    which may not be valid UTF-8. Null text is treated as empty. Document ids are handled as in
    ``deduplicate_by_id``; other columns are ignored. Long texts are not truncated, and empty input
    returns an empty DataFrame.
    """
    spark = docs.sparkSession
    corpus = select_texts(deduplicate_by_id(docs))
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(int(spark.conf.get(key)) for key in config_keys)
    index = SuffixIndex(spark, n_buckets, min_bytes=min_bytes, depth=depth)
    for batch_id in range(n_batches):
        index.add(corpus.filter(pmod(xxhash64("doc_id"), lit(n_batches)) == batch_id))
    with shuffle_cleanup(spark):
        cleaned_df = remove_spans(corpus, index.repeated_spans(corpus), ByteSymbols)
    return cleaned_df.selectExpr(
        "row.doc_id", "n_symbols AS n_bytes", "n_removed", "n_spans", "kept"
    )
