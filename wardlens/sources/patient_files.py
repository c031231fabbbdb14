"""Parse raw patient files: one pipe-delimited file per patient, one directory per hospital.

Spark's CSV reader matches columns by position and does not expose line numbers. These files may
have reordered, missing or extra columns, and invalid lines must be traceable, so each file is read
as whole text and parsed with built-in expressions. The input is a DataFrame with ``folder``,
``file_name`` and ``file_text`` columns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from wardlens.functions import text
from wardlens.functions.expressions import array_from_sql, text_literal
from wardlens.schema import PATIENT, VALUE_COLUMNS, VALUE_SCHEMA, VALUE_TYPES

HOSPITAL_FOLDERS = ("training_setA", "training_setB")
FILE_EXTENSION = ".psv"
SEPARATOR = "|"
MISSING_VALUE_TOKENS = ("NaN", "")

# For cells limited to these characters, a cast accepts only decimals, 'NaN' and '-NaN'.
_NUMERIC_LINE_PATTERN = r"\A[0123456789.|Na-]*\z"

LINE_SCHEMA = (
    f"folder string, patient_id string, line_no int, {VALUE_SCHEMA}, "
    "file_name string, line_text string, verdict string"
)


def is_patient_file() -> Column:
    """Return whether a file is in a hospital directory and has the expected extension."""
    return col("folder").isin(*HOSPITAL_FOLDERS) & col("file_name").endswith(
        FILE_EXTENSION
    )


def _resolve_header_layouts(
    files_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Parse each file's header once to get the expected cell count and the column positions."""
    expected_header = array_from_sql(
        text_literal(headers[name]) for name in VALUE_COLUMNS
    )
    lines, header = col("lines"), col("header")
    header_positions = transform(
        expected_header, lambda name: array_position(header, name).cast("int") - 1
    )
    default_positions = array_from_sql(map(str, range(len(VALUE_COLUMNS))))
    return (
        files_df.filter(is_patient_file())
        .withColumn(
            "lines",
            text.split_nonempty_lines(text.strip_byte_order_mark(col("file_text"))),
        )
        .withColumn("header", text.parse_header(lines, SEPARATOR))
        .withColumn(
            "in_table_order",
            (header == expected_header)
            & (expected_header == array_distinct(expected_header)),
        )
        .select(
            "folder",
            "file_name",
            text.skip_header(lines).alias("body"),
            size(header).alias("n_cells"),
            "in_table_order",
            when(col("in_table_order"), default_positions)
            .otherwise(header_positions)
            .alias("positions"),
            size(
                F.filter(expected_header, lambda name: ~array_contains(header, name))
            ).alias("n_absent_columns"),
            size(
                F.filter(header, lambda name: ~array_contains(expected_header, name))
            ).alias("n_unknown_columns"),
        )
    )


def _parse_cell(position: Column) -> Column:
    """Parse a cell as a double: NaN if the value or column is missing, null if unparseable."""
    cell = get("cells", position)
    return when(~cell.isin(*MISSING_VALUE_TOKENS), text.parse_double(cell)).otherwise(
        math.nan
    )


def _parse_numeric_line() -> Column:
    """Parse a line of plain decimals and 'NaN' in schema order; return null for any other line.

    This fast path uses one compiled cast to get the same result as :func:`_parse_cell`, which
    Spark interprets cell by cell.
    """
    line, cells = col("line"), col("cells")
    is_numeric = (
        line.rlike(_NUMERIC_LINE_PATTERN)
        & ~line.contains("-N")
        & ~array_contains(cells, "")
    )
    return when(col("in_table_order") & is_numeric, cells.try_cast("array<double>"))


def _is_malformed(headers: Mapping[str, str]) -> Column:
    """Return whether a line has the wrong cell count or a non-integer in an integer column."""
    is_malformed = array_size("cells") != col("n_cells")
    header_names = [headers[name] for name in VALUE_COLUMNS]
    for index, data_type in enumerate(VALUE_TYPES.values()):
        if data_type == "int" and header_names.index(header_names[index]) == index:
            cell = get("cells", get("positions", index))
            has_value = cell.isNotNull() & ~cell.isin(*MISSING_VALUE_TOKENS)
            is_malformed |= has_value & text.parse_integer(cell).isNull()
    return is_malformed


def _validate_lines(files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return one row per data line with its parsed ``numbers`` and validation ``verdict``.

    A file with no data lines produces one row with a null ``line_no``.
    """
    parsed_values = coalesce("plain", transform("positions", _parse_cell))
    # array_contains returns null if nothing matches and the array contains a null, so this also
    # detects unparseable cells.
    has_infinity = array_contains("numbers", math.inf) | array_contains(
        "numbers", -math.inf
    )
    is_invalid = coalesce(col("is_malformed") | has_infinity, lit(True))
    return (
        _resolve_header_layouts(files_df, headers)
        .select("*", posexplode_outer("body").alias("index", "line"))
        .withColumn("cells", text.split_fields(col("line"), SEPARATOR))
        .withColumns(
            {"is_malformed": _is_malformed(headers), "plain": _parse_numeric_line()}
        )
        # The explode blocks predicate pushdown, which would parse the line again in later filters.
        .withColumn("numbers", explode(array(parsed_values)))
        .withColumns(
            {
                "line_no": col("index") + 1,
                "verdict": when(col("index").isNull(), None)
                .when(is_invalid, "bad")
                .otherwise("good"),
            }
        )
    )


def parse_files(files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse patient files into ``LINE_SCHEMA`` rows, each with a ``verdict`` of 'good' or 'bad'.

    ``headers`` maps each value column to its header name in the files. A line is bad if its cell
    count differs from the header's, or if a value in a known column is neither missing nor a finite
    number of that column's type. Good lines contain typed values; bad lines keep their raw text.
    """
    value_exprs = (
        f"{data_type}(nanvl(get(numbers, {index}), NULL)) AS {name}"
        for index, (name, data_type) in enumerate(VALUE_TYPES.items())
    )
    return (
        _validate_lines(files_df, headers)
        .filter(col("line_no").isNotNull())
        .withColumn("numbers", when(col("verdict") == "good", col("numbers")))
        .selectExpr(
            "folder",
            f"left(file_name, length(file_name) - {len(FILE_EXTENSION)}) AS {PATIENT}",
            "line_no",
            *value_exprs,
            "file_name",
            "if(verdict = 'bad', line, NULL) AS line_text",
            "verdict",
        )
    )


def good_rows(lines_df: DataFrame) -> DataFrame:
    """Return the valid hourly records from the parsed lines."""
    return lines_df.filter(col("verdict") == "good").drop(
        "file_name", "line_text", "verdict"
    )


def bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, line number and raw text."""
    rejected_df = lines_df.filter(col("verdict") == "bad")
    return rejected_df.select("folder", "file_name", "line_no", "line_text")


def audit_files(files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return each input file's status (ignored, empty, damaged or ok) and validation metrics."""
    is_invalid = col("verdict") == "bad"
    line_counts_df = (
        _validate_lines(files_df, headers)
        .groupBy("folder", "file_name", "n_absent_columns", "n_unknown_columns")
        .agg(
            count_if(col("verdict") == "good").alias("n_good_lines"),
            count_if(is_invalid).alias("n_bad_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
        )
    )
    status = (
        when(col("n_bad_lines") > 0, "damaged")
        .when(col("n_good_lines") > 0, "ok")
        .otherwise("empty")
    )
    # The window covers only patient files, so each file name has at most one row per hospital.
    file_name_count = count("*").over(Window.partitionBy("file_name"))
    audited_df = line_counts_df.select(
        "folder",
        "file_name",
        status.alias("status"),
        "n_good_lines",
        "n_bad_lines",
        "first_bad_line",
        "n_absent_columns",
        "n_unknown_columns",
        (file_name_count > 1).alias("in_both_folders"),
    )
    ignored_df = files_df.filter(~is_patient_file()).select(
        "folder", "file_name", lit("ignored").alias("status")
    )
    return audited_df.unionByName(ignored_df, allowMissingColumns=True)
