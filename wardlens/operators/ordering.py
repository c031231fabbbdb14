"""Exact running totals and ranks, including for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from wardlens.sources.storage import materialize

_SLICE = "_slice"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``cum_<name>`` (inclusive) and ``total_<name>`` sums for each value column.

    A window partitioned only by ``keys`` would send a whole group to one task. Instead, rows are
    range-partitioned evenly on ``(keys, order_by)``, the window runs within each partition, and
    the group's subtotals from other partitions are added. The partitions are materialized because
    their boundaries are sampled, and both steps must see the same ones.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(_SLICE, spark_partition_id())
    )
    if partitioned_df.rdd.getNumPartitions() <= 1:
        # Spark sizes partitions by bytes, so a single partition means the data is small.
        return bounded_running_totals(
            partitioned_df.drop(_SLICE).coalesce(1), keys, order_by, value_cols
        )

    # Use a struct as a null-safe join key: structs compare equal even when fields are null.
    partitioned_df = partitioned_df.withColumn("_piece", struct(_SLICE, *keys))

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span partitions, so this has at most two rows
    # per partition and is safe to broadcast.
    offsets_df = (
        partitioned_df.groupBy(_SLICE, *keys)
        .agg(*(F.sum(value_col).alias(value_col) for value_col in value_cols))
        .select(
            struct(_SLICE, *keys).alias("_piece"),
            count("*").over(group_window).alias("_n_slices"),
            *(
                F.sum(value_col).over(preceding_window).alias(f"_before_{value_col}")
                for value_col in value_cols
            ),
            *(
                F.sum(value_col).over(group_window).alias(f"_all_{value_col}")
                for value_col in value_cols
            ),
        )
        .filter(col("_n_slices") > 1)
    )

    local_totals_df = bounded_running_totals(
        partitioned_df, [_SLICE, *keys], order_by, value_cols
    )
    total_exprs = {}
    for value_col in value_cols:
        total_exprs[f"cum_{value_col}"] = col(f"cum_{value_col}") + zeroifnull(
            f"_before_{value_col}"
        )
        total_exprs[f"total_{value_col}"] = coalesce(
            f"_all_{value_col}", f"total_{value_col}"
        )
    return local_totals_df.join(broadcast(offsets_df), "_piece", "left").select(
        *df.columns, *(column.alias(name) for name, column in total_exprs.items())
    )


def bounded_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` for groups of bounded size, such as histogram bins."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "cum": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{prefix}_{value_col}": F.sum(value_col).over(frame)
            for value_col in value_cols
            for prefix, frame in frames.items()
        }
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. Scales to groups of any size."""
    numbered_df = running_totals(df.withColumn("one", lit(1)), keys, order_by, ["one"])
    return numbered_df.select(*df.columns, col("cum_one").alias(output_col))


def rank_by(
    df: DataFrame, *order_by: str | Column, within: Sequence[str | Column] = ()
) -> DataFrame:
    """Add a ``rank_no`` row number to a small DataFrame, such as a per-feature summary."""
    window = Window.partitionBy(*within).orderBy(*order_by)
    return df.withColumn("rank_no", row_number().over(window))


def abs_desc_nulls_last(column: str) -> Column:
    """Sort by descending absolute value, nulls last, rounding so float error cannot break ties."""
    return F.round(F.abs(column), 9).desc_nulls_last()


def top_k(
    df: DataFrame, k: int, *order_by: str | Column, within: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group. Each task keeps only its local top ``k`` per group."""
    return rank_by(df, *order_by, within=within).filter(col("rank_no") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Partially aggregates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)
