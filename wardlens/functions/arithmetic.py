"""Ratio, class prediction and number formatting helpers that handle undefined cases explicitly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    format_string,
    lit,
    try_divide,
    when,
)

ALARM_THRESHOLD = 0.5


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + exp(-logit))


def predicted_class(
    score: Column, threshold: float = ALARM_THRESHOLD, *, tie_is_positive: bool = True
) -> Column:
    """Return 1 if the score exceeds the threshold (or equals it if ``tie_is_positive``), else 0."""
    is_positive = score >= threshold if tie_is_positive else score > threshold
    return when(is_positive, 1).otherwise(0)


def format_mean_and_spread(mean_col: str, spread_col: str, decimals: int) -> Column:
    """Format two columns as ``mean ± spread``, or return null if the mean is null."""
    formatted = format_string(f"%.{decimals}f ± %.{decimals}f", mean_col, spread_col)
    return when(col(mean_col).isNotNull(), formatted)
