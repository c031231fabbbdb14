"""Forward-fill and backfill null values within each patient.

A window partitioned by patient would send a hot key, such as a placeholder ID, to a single task.
To avoid this skew, hot keys are split into consecutive segments. Each segment starts with a seed
row holding the last non-null values from the preceding segments, so all segments can be filled
independently in one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import starmap

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    max_by,
    min_by,
    struct,
    when,
)

from wardlens.functions.expressions import unpivot_non_null, quote_identifier
from wardlens.operators import scaling
from wardlens.schema import PATIENT, ROW_ID

# Replaces a null hour so that it sorts after every 32-bit int.
_NULL_HOUR_SENTINEL = 2**31
_SAMPLES_PER_SEGMENT = 20


def fill_within_patient(
    df: DataFrame,
    columns: Sequence[str],
    *,
    time: str | None = None,
    backward: bool = False,
    key: str = PATIENT,
    sequence_col: str = ROW_ID,
) -> DataFrame:
    """Forward-fill nulls in the numeric ``columns`` for each patient, with no lookback limit.

    Rows are ordered by the optional int column ``time`` (nulls last), then by the unique integer
    column ``sequence_col``. If ``backward`` is set, leading nulls are also backfilled with the
    first non-null value, which leaks future values into earlier rows.
    """
    hour = (
        coalesce(col(time).cast("bigint"), lit(_NULL_HOUR_SENTINEL)) if time else lit(0)
    )
    with_hour_df = df.withColumns({"_hour": hour, "_is_row": lit(True)})
    hot_keys = scaling.find_hot_keys(
        df, key, F.min(sequence_col).alias("first"), F.max(sequence_col).alias("last")
    )
    if hot_keys:
        segmented_df = _segment_hot_keys(with_hour_df, hot_keys, key, sequence_col)
        seed_df = _seed_rows(
            segmented_df.filter("_is_hot"), columns, key, sequence_col, backward
        )
        segmented_df = segmented_df.unionByName(seed_df, allowMissingColumns=True)
    else:
        segmented_df = with_hour_df.withColumn("_segment", lit(0))

    segment_window = f"PARTITION BY {quote_identifier(key)}, _segment ORDER BY _is_row, _hour, {quote_identifier(sequence_col)}"
    fill_exprs = {
        name: _build_fill_sql(
            name,
            quote_identifier(name),
            quote_identifier(name) if backward else None,
            segment_window,
            "CURRENT ROW",
        )
        for name in columns
    }
    filled_df = segmented_df.selectExpr(
        "_is_row", *(fill_exprs.get(c, quote_identifier(c)) for c in df.columns)
    )
    return filled_df.filter("_is_row").drop("_is_row")


def _build_fill_sql(
    name: str, ffill_expr: str, bfill_expr: str | None, window: str, frame_end: str
) -> str:
    """Build SQL that selects the last non-null ``ffill_expr`` up to ``frame_end``.

    If ``bfill_expr`` is given, its first non-null value in the partition is the fallback.
    """
    frame = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    fill_expr = f"last({ffill_expr}, true) OVER ({frame} {frame_end})"
    if bfill_expr:
        fill_expr = f"coalesce({fill_expr}, first({bfill_expr}, true) OVER ({frame} UNBOUNDED FOLLOWING))"
    return f"{fill_expr} AS {quote_identifier(name)}"


def _segment_hot_keys(
    df: DataFrame, hot_keys: Sequence[Row], key: str, sequence_col: str
) -> DataFrame:
    """Add an ``_is_hot`` flag and a ``_segment`` ID that is non-decreasing within each hot key."""
    min_seq = min(row.first for row in hot_keys)
    max_seq = max(row.last for row in hot_keys)
    hour_fraction = (col(sequence_col).cast("double") - float(min_seq)) / (
        float(max_seq) - float(min_seq) + 1
    )
    flagged_df = df.withColumn("_is_hot", col(key).isin([row[key] for row in hot_keys]))
    flagged_df = flagged_df.withColumn(
        "_position", when(col("_is_hot"), col("_hour") + hour_fraction).otherwise(0.0)
    )

    n_rows = sum(row.n_rows for row in hot_keys)
    n_segments = min(
        math.ceil(n_rows / scaling.ROWS_PER_SALT_BUCKET), scaling.MAX_SALT_BUCKETS
    )
    sample = scaling.sample_for_boundaries(
        flagged_df.filter("_is_hot").select("_position"),
        n_rows,
        n_segments * _SAMPLES_PER_SEGMENT,
    ).toArrow()
    boundaries = np.unique(
        [0.0, *np.sort(sample["_position"].to_numpy())[::_SAMPLES_PER_SEGMENT]]
    )
    splits = [-math.inf, *boundaries.tolist(), math.inf]
    return Bucketizer(
        splits=splits, inputCol="_position", outputCol="_segment"
    ).transform(flagged_df)


def _seed_rows(
    hot_df: DataFrame,
    columns: Sequence[str],
    key: str,
    sequence_col: str,
    backward: bool,
) -> DataFrame:
    """Build one seed row per segment with its initial fill values.

    A per-patient window is safe here because each patient has few segments.
    """
    group_cols = [key, "_segment", "column_no"]
    # Include a constant column so that all-null segments still get a seed row.
    unpivoted_df = unpivot_non_null(
        hot_df, [*columns, "_is_row"], [key, "_segment", "_hour", sequence_col]
    )
    endpoints_df = (
        unpivoted_df.groupBy(*group_cols, "_hour")
        .agg(
            min_by("value", sequence_col).alias("earliest"),
            max_by("value", sequence_col).alias("latest"),
        )
        .groupBy(*group_cols)
        .agg(
            min_by("earliest", "_hour").alias("earliest"),
            max_by("latest", "_hour").alias("latest"),
        )
    )
    endpoints_by_column = map_from_entries(
        collect_list(struct("column_no", struct("earliest", "latest")))
    )
    dtypes = dict(hot_df.dtypes)

    def build_seed_sql(index: int, name: str) -> str:
        latest, earliest = (
            f"CAST(ends[{index}].{field} AS {dtypes[name]})"
            for field in ("latest", "earliest")
        )
        patient_window = f"PARTITION BY {quote_identifier(key)} ORDER BY _segment"
        return _build_fill_sql(
            name, latest, earliest if backward else None, patient_window, "1 PRECEDING"
        )

    return (
        endpoints_df.groupBy(key, "_segment")
        .agg(endpoints_by_column.alias("ends"))
        .selectExpr(
            quote_identifier(key),
            "_segment",
            "false AS _is_row",
            *starmap(build_seed_sql, enumerate(columns)),
        )
    )
