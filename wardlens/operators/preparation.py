"""Preprocess model features using statistics computed from the training rows only.

MLlib's ``Imputer`` truncates means of integer columns and fails on all-null columns, and its
``StandardScaler`` uses the sample standard deviation. Each would also need one scan per fold.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from wardlens.functions.expressions import (
    array_from_sql,
    double_literal,
    unpivot_non_null,
    quote_identifier,
)
from wardlens.operators.folds import FINAL_FIT, FITS, is_training_row
from wardlens.schema import LABEL

FLAG_SUFFIX = "_missing"


@dataclass(frozen=True)
class PreprocessingParams:
    """Imputation means and scales for one fit. Both are None for an all-null feature."""

    features: tuple[str, ...]
    n_rows: int
    n_observed: tuple[int, ...]
    means: tuple[float | None, ...]
    scales: tuple[float | None, ...]
    """Population standard deviations after imputation; 1 for a constant feature."""

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> PreprocessingParams:
        """Fit the parameters on all rows of ``df``."""
        return _merge_fold_stats(
            _collect_fold_stats(df.withColumn("fold", lit(1)), features), features
        )

    @classmethod
    def per_fit(
        cls, df: DataFrame, features: Sequence[str]
    ) -> dict[int, PreprocessingParams]:
        """Compute parameters for every cross-validation fit and the final fit in a single scan."""
        fold_stats = _collect_fold_stats(
            df.filter(is_training_row(FINAL_FIT)), features
        )
        return {
            fit: _merge_fold_stats(
                (row for row in fold_stats if row.fold != fit), features
            )
            for fit in FITS
        }

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls in each feature with its mean."""
        return self._replace(df, self._filled(empty=None))

    def filled_vector(self) -> Column:
        """Return the imputed features as an array. All-null features are 0 and have no effect."""
        return array_from_sql(self._filled(empty=0.0))

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score, imputing nulls as 0."""
        return self._replace(
            df,
            [
                (
                    double_literal(None)
                    if mean is None
                    else f"coalesce(({quote_identifier(name)} - {double_literal(mean)}) / {double_literal(scale)}, 0)"
                )
                for name, mean, scale in zip(
                    self.features, self.means, self.scales, strict=True
                )
            ],
        )

    def as_rows(self) -> list[tuple]:
        """Serialize to one row per feature, matching ``PREPROCESSING_SCHEMA``."""
        feature_stats = zip(
            self.features, self.n_observed, self.means, self.scales, strict=True
        )
        return [(name, self.n_rows, *stats) for name, *stats in feature_stats]

    @classmethod
    def from_rows(cls, rows: Iterable[Sequence]) -> PreprocessingParams:
        """Deserialize the output of :meth:`as_rows`."""
        features, n_rows, *stats = zip(*rows, strict=True)
        return cls(features, n_rows[0], *stats)

    def _filled(self, empty: float | None) -> list[str]:
        return [
            (
                double_literal(empty)
                if mean is None
                else f"coalesce({quote_identifier(name)}, {double_literal(mean)})"
            )
            for name, mean in zip(self.features, self.means, strict=True)
        ]

    def _replace(self, df: DataFrame, expressions: Sequence[str]) -> DataFrame:
        replacements = dict(zip(self.features, expressions, strict=True))
        return df.selectExpr(
            *(
                f"{replacements.get(c, quote_identifier(c))} AS {quote_identifier(c)}"
                for c in df.columns
            )
        )


PREPROCESSING_SCHEMA = (
    "feature string, n_rows bigint, n_observed bigint, fill_mean double, scale double"
)


def _collect_fold_stats(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect statistics per fold and feature. A trailing constant column gives the row count."""
    return (
        unpivot_non_null(df.withColumn("_row", lit(1)), [*features, "_row"], ["fold"])
        .groupBy("fold", "column_no")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .collect()
    )


def _merge_fold_stats(
    fold_stats: Iterable[Row], features: Sequence[str]
) -> PreprocessingParams:
    stats_by_column = defaultdict(list)
    for row in fold_stats:
        stats_by_column[row.column_no].append(row)
    n_rows = sum(row.n for row in stats_by_column[len(features)])

    def merge_feature_stats(folds: list[Row]) -> tuple[int, float | None, float | None]:
        n = sum(fold.n for fold in folds)
        if n == 0:
            return 0, None, None
        if min(fold.low for fold in folds) == max(fold.high for fold in folds):
            return n, folds[0].low, 1.0
        mean = math.fsum(fold.n * fold.mean for fold in folds) / n
        sum_of_squares = math.fsum(
            fold.n * (fold.variance + (fold.mean - mean) * (fold.mean - mean))
            for fold in folds
        )
        return n, mean, math.sqrt(sum_of_squares / n_rows) or 1.0

    return PreprocessingParams.from_rows(
        (name, n_rows, *merge_feature_stats(stats_by_column[index]))
        for index, name in enumerate(features)
    )


def flag_names(features: Iterable[str]) -> list[str]:
    """Return the missing-value flag column name for each feature."""
    return [name + FLAG_SUFFIX for name in features]


def with_missing_flags(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Append ``<feature>_missing`` for every feature: 1 where it is null, otherwise 0."""
    flags = zip(features, flag_names(features), strict=True)
    return df.selectExpr(
        "*",
        *(
            f"int({quote_identifier(f)} IS NULL) AS {quote_identifier(flag)}"
            for f, flag in flags
        ),
    )


def _class_weights(negatives: Column, positives: Column) -> dict[str, Column]:
    half_total = (negatives + positives) / 2
    return {
        "n_negative": negatives,
        "n_positive": positives,
        "pos_weight": negatives / greatest(positives, lit(1)),
        "balanced_negative": try_divide(half_total, negatives),
        "balanced_positive": try_divide(half_total, positives),
    }


def class_weights(df: DataFrame, label_col: str = LABEL) -> Row:
    """Compute class counts, the positive-class loss weight and balanced class weights."""
    weights = _class_weights(
        count_if(col(label_col) == 0), count_if(col(label_col) == 1)
    )
    return df.agg(*(column.alias(name) for name, column in weights.items())).first()


def class_weights_per_fit(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Compute :func:`class_weights` on each fit's training rows, keyed by ``held_out_fold``."""
    count_exprs = [
        struct(
            lit(fit).alias("held_out_fold"),
            count_if(is_training_row(fit) & (col(label_col) == 0)).alias("n_negative"),
            count_if(is_training_row(fit) & (col(label_col) == 1)).alias("n_positive"),
        )
        for fit in FITS
    ]
    counts_df = df.agg(array(*count_exprs).alias("fits")).select(inline("fits"))
    return counts_df.withColumns(_class_weights(col("n_negative"), col("n_positive")))


def with_balanced_weight(
    df: DataFrame, is_train: Column, label_col: str = LABEL
) -> DataFrame:
    """Add a ``class_weight`` that gives both classes equal total weight; null for non-training rows."""
    weights = class_weights(df.filter(is_train), label_col)
    weight_expr = when(col(label_col) == 1, weights.balanced_positive).otherwise(
        weights.balanced_negative
    )
    return df.withColumn("class_weight", when(is_train, weight_expr).cast("double"))


def select_complete_rows(
    df: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null in any of ``columns``, then select ``passthrough_cols`` and ``columns``."""
    all_not_null = " AND ".join(
        f"{quote_identifier(name)} IS NOT NULL" for name in columns
    )
    return df.filter(all_not_null).select(*passthrough_cols, *columns)
