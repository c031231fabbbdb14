"""Skew and scaling utilities: size checks, hot key detection, salted joins and tree aggregation."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from wardlens.functions.expressions import quote_identifier
from wardlens.schema import ROW_ID, SEED
from wardlens.sources.storage import materialize, materialize_columns

BROADCAST_BYTES = 16 * 2**20

# Target hash table size per task when a lookup table is too large to broadcast.
HASH_JOIN_BYTES = 16 * 2**20

# Keys above HOT_KEY_ROW_THRESHOLD rows are salted into buckets of about ROWS_PER_SALT_BUCKET rows.
HOT_KEY_ROW_THRESHOLD = 50_000
ROWS_PER_SALT_BUCKET = 20_000
MAX_SALT_BUCKETS = 50_000

# Any key excluded by this limit accounts for less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 4_096

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**18

# Number of task summaries merged at each node of the aggregation tree.
FAN_IN = 64

Summary = dict[Hashable, np.ndarray]
KeyedArrays = Iterable[tuple[Hashable, np.ndarray]]


@contextmanager
def cached(
    table: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``table`` for the duration of the context. Lost blocks are recomputed."""
    table.persist(level)
    try:
        yield table
    finally:
        table.unpersist()


def task_count(n_rows: int, cores: int, fewest_rows: int, most_rows: int) -> int:
    """Choose a task count that fills all cores in whole waves, subject to the per-task row limits."""
    n_waves = math.ceil(n_rows / (most_rows * cores))
    return max(
        min(n_waves * cores, n_rows // fewest_rows), math.ceil(n_rows / most_rows), 1
    )


def ensure_parallelism(table: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition ``table`` if it has fewer partitions than cores. Use before expensive stages."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(cores, *unique_key)
        if table.rdd.getNumPartitions() < cores
        else table
    )


def _field_size_exprs(schema: StructType, parent: str = "") -> Iterator[str]:
    yield f"{8 * (len(schema) + 1)}L"
    for field in schema:
        name = parent + quote_identifier(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            yield f"coalesce(octet_length({name}), 0)"
        elif isinstance(field.dataType, ArrayType):
            yield f"coalesce(8 * array_size({name}), 0)"
        elif isinstance(field.dataType, StructType):
            yield from _field_size_exprs(field.dataType, f"{name}.")


def _measure_size_bytes(table: DataFrame) -> int:
    return (
        table.selectExpr(f"sum({' + '.join(_field_size_exprs(table.schema))})").first()[
            0
        ]
        or 0
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check if a materialized table of scalars and numeric arrays fits in ``BROADCAST_BYTES``."""
    return _measure_size_bytes(table) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is within the threshold."""
    return broadcast(table) if fits_broadcast(table) else table


def _count_rows_by_key(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    non_null_df = df.filter(col(key).isNotNull())
    return non_null_df.groupBy(key).agg(count("*").alias("n_rows"), *extra_aggs)


def find_hot_keys(df: DataFrame, key: str, *extra_aggs: Column) -> list[Row]:
    """Return the keys with too many rows for one task, with ``n_rows`` and any ``extra_aggs``."""
    hot_keys_df = _count_rows_by_key(df, key, *extra_aggs).filter(
        col("n_rows") > HOT_KEY_ROW_THRESHOLD
    )
    return hot_keys_df.orderBy(desc("n_rows")).take(MAX_HOT_KEYS)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] = (ROW_ID,),
    reused: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup table grows with the data, so it is materialized and measured first. It is broadcast
    if small enough; otherwise :func:`salted_join` is used. ``how`` may be 'inner', 'left',
    'left_semi' or 'left_anti'. Set ``reused`` to materialize a salted join's result so that the
    shuffle runs only once. Pass ``sizes`` (``n_rows`` per key) to skip counting the rows.
    """
    lookup_df = materialize(lookup_df)
    lookup_bytes = _measure_size_bytes(lookup_df)
    if lookup_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, how)
    sizes = _count_rows_by_key(df, key) if sizes is None else sizes
    joined_df = salted_join(df, lookup_df, key, sizes, how, spread_by, lookup_bytes)
    return materialize_columns(joined_df) if reused else joined_df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    sizes: DataFrame,
    how: str = "inner",
    spread_by: Sequence[str] = (ROW_ID,),
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys identified from ``sizes`` (``n_rows`` per key).

    Rows with a hot key are assigned to salt buckets by a hash of ``spread_by``, and the matching
    lookup rows are replicated to every bucket. If ``lookup_bytes`` is given, a shuffle hash join
    with bounded hash tables is used, so ``df`` is streamed without sorting or buffering.
    """
    required_buckets = least(
        ceil(col("n_rows") / ROWS_PER_SALT_BUCKET), lit(MAX_SALT_BUCKETS)
    ).alias("_n_parts")
    hot_keys_df = sizes.filter(col("n_rows") > HOT_KEY_ROW_THRESHOLD).select(
        key, required_buckets
    )
    bucket_counts_df = broadcast_if_small(materialize(hot_keys_df))
    n_buckets = coalesce("_n_parts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(bucket_counts_df, key, "left")
            .withColumn("_part", salt)
            .drop("_n_parts")
        )

    salted_df = add_salt(df, pmod(xxhash64(*spread_by), n_buckets))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_buckets - 1)))
    if lookup_bytes is not None:
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(
            math.ceil(lookup_bytes / HASH_JOIN_BYTES), shuffle_partitions
        )
        salted_df = salted_df.repartition(n_partitions, key, "_part")
        replicated_df = replicated_df.repartition(n_partitions, key, "_part").hint(
            "shuffle_hash"
        )
    return salted_df.join(replicated_df, [key, "_part"], how).drop("_part")


def build_bloom_filter(table: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the table's keys, including null, as a ``_bits`` mask per ``_word``."""
    word_index, bit_mask = _bloom_filter_position(key)
    return materialize(
        table.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )


def split_by_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without a shuffle.

    ``bloom_df`` is the output of :func:`build_bloom_filter`.
    """
    word_index, bit_mask = _bloom_filter_position(key)
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bloom_df), "_word", "left"
    )
    might_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).drop(*bloom_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def _bloom_filter_position(key: str) -> tuple[Column, Column]:
    bit_mask = expr(
        f"shiftleft(1L, int(shiftrightunsigned(xxhash64({quote_identifier(key)}), 58)))"
    )
    return pmod(xxhash64(key), lit(FILTER_WORDS)), bit_mask


def sample_for_boundaries(df: DataFrame, n_rows: int, size: int) -> DataFrame:
    """Sample about ``size`` of the ``n_rows`` rows for choosing partition boundaries.

    The boundaries only affect load balancing; all rows are still processed.
    """
    return df.sample(min(1.0, size / max(n_rows, 1)), seed=SEED)


def merge_summaries(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], KeyedArrays],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> Summary:
    """Summarize each Arrow batch as a few keyed, fixed-size arrays, and merge them by key.

    Each task merges its own batches. The task results are then merged on the executors with RDD
    ``treeAggregate``, which has no DataFrame equivalent, so that no process receives more than
    about ``FAN_IN`` summaries.
    """

    def merge_by_key(acc: Summary, keyed_arrays: KeyedArrays) -> Summary:
        for key, array in keyed_arrays:
            acc[key] = merge(acc[key], array) if key in acc else array
        return acc

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc: Summary = {}
        for batch in filter(len, batches):
            merge_by_key(acc, summarize(batch))
        yield pa.record_batch({"summary": [pickle.dumps(acc)]})

    def merge_partition_summary(acc: Summary, row: Row) -> Summary:
        return merge_by_key(acc, pickle.loads(row.summary).items())

    summaries_df = df.mapInArrow(summarize_partition, "summary binary")
    n_partitions = summaries_df.rdd.getNumPartitions()
    if n_partitions <= FAN_IN:
        return reduce(merge_partition_summary, summaries_df.collect(), {})
    depth = math.ceil(math.log(n_partitions, FAN_IN))
    return summaries_df.rdd.treeAggregate(
        {}, merge_partition_summary, lambda a, b: merge_by_key(a, b.items()), depth
    )
