"""Helpers for building expressions that span many columns.

Wide projections are written as SQL strings: Spark parses them in one call, whereas the Column API
makes several calls into the JVM for every operator of every column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, split
from pyspark.sql.types import DoubleType


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float | None) -> str:
    """Format a double as a SQL expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_from_sql(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"array({', '.join(expressions)})")


def numeric_array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array of any length from one string, avoiding a plan node per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the named columns into an ``array<double>``, preserving nulls."""
    return array_from_sql(f"double({quote_identifier(name)})" for name in columns).cast(
        "array<double>"
    )


def name_at(names: Iterable[str], index_col: str = "column_no") -> Column:
    """Look up a name by the zero-based index in ``index_col``."""
    return array_from_sql(map(text_literal, names))[col(index_col)]


def unpivot_non_null(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``value_cols`` into one ``(*id_cols, column_no, value)`` row per non-null value.

    Aggregating this long format covers all columns in one scan with a few aggregate functions,
    which compiles to much faster code than one function per column and statistic.
    """
    exploded = posexplode(to_double_array(value_cols)).alias("column_no", "value")
    return df.select(*id_cols, exploded).filter(col("value").isNotNull())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since Spark orders NaN above all numbers."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quote_identifier(field.name)}, NULL) AS {quote_identifier(field.name)}"
                if isinstance(field.dataType, DoubleType)
                else quote_identifier(field.name)
            )
            for field in df.schema
        )
    )
