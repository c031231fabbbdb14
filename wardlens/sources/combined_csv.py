"""Read and write the combined CSV: all patients' hourly rows, with raw headers and extra columns.

Spark's CSV reader can neither number lines nor preserve the raw text of lines with invalid cells,
so the file is read as text in parallel and parsed with built-in expressions. Multiline cells are
not supported.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zip_with,
)

from wardlens.functions import text
from wardlens.functions.expressions import array_from_sql, text_literal
from wardlens.operators.ordering import running_totals
from wardlens.operators.scaling import join_lookup
from wardlens.schema import PATIENT, ROW_ID, VALUE_TYPES, normalize_extra_column_names
from wardlens.sources.patient_files import MISSING_VALUE_TOKENS
from wardlens.sources.storage import materialize


@dataclass(frozen=True)
class CombinedFile:
    """A parsed CSV file. ``further`` maps each extra column in ``lines`` to its raw header.

    Every data line has a zero-based ``row_id`` and a ``verdict``. A 'good' line has the patient ID,
    typed values and extra columns as strings; a 'bad' line has its raw ``line_text``.
    """

    lines: DataFrame
    further: dict[str, str]

    def rows(self) -> DataFrame:
        """Return the valid rows."""
        return self.lines.filter("verdict = 'good'").drop("line_text", "verdict")

    def typed_rows(self) -> DataFrame:
        """Return the valid rows, casting extra columns with only numbers or nulls to double."""
        valid_df = self.rows()
        parsed_cols = {
            name: text.parse_finite_double(col(name)) for name in self.further
        }
        n_non_numeric = [
            F.count(name) - F.count(parsed) for name, parsed in parsed_cols.items()
        ]
        counts = (
            zip(parsed_cols, valid_df.agg(array(*n_non_numeric)).first()[0])
            if parsed_cols
            else ()
        )
        return valid_df.withColumns(
            {name: parsed_cols[name] for name, count in counts if not count}
        )


def write_ordered_parts(lines_df: DataFrame, output_dir: str) -> None:
    """Write ``line_text`` to part files that preserve ``line_id`` order when sorted by name."""
    line = col("line_text")
    # Readers strip a byte-order mark at the start of a file. Prepend an empty line to preserve it.
    bom_safe_line = when(line.startswith(text.BYTE_ORDER_MARK), concat(lit("\n"), line))
    sorted_df = lines_df.repartitionByRange("line_id").sortWithinPartitions("line_id")
    sorted_df.select(coalesce(bom_safe_line, line)).write.mode("overwrite").text(
        output_dir, lineSep="\n"
    )


def read_combined(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> CombinedFile:
    """Parse a single CSV file, or a directory of part files in file name order.

    ``headers`` maps each value column to its raw header. A line is marked 'bad' if its cell count
    differs from the header's, it has no patient ID, or a non-missing value is not a finite number
    of the expected type.
    """
    lines_df = _read_numbered_lines(spark, path)
    header_expr = text.parse_csv_fields(text.strip_byte_order_mark(col("line")))
    header = next(
        (
            row[0]
            for row in lines_df.filter(col(ROW_ID) < 0).select(header_expr).collect()
        ),
        [],
    )
    required = {PATIENT: PATIENT, **{name: headers[name] for name in VALUE_TYPES}}
    if missing := [
        raw_name for raw_name in required.values() if raw_name not in header
    ]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing)}.")

    normalized = normalize_extra_column_names(
        dict.fromkeys(h for h in header if h not in required.values())
    )
    extra = {name: raw_name for raw_name, name in normalized.items()}
    positions = {
        name: header.index(raw_name) for name, raw_name in (required | extra).items()
    }
    return CombinedFile(
        _parse(lines_df.filter(col(ROW_ID) >= 0), header, positions), extra
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty ``line`` with a sequential ``row_id``, starting at -1 for the header.

    Tasks read input splits sequentially, so only a running total of their line counts is needed.
    """
    value = col("value")
    file_name = col("_metadata.file_name")
    lines_df = materialize(
        spark.read.text(path, lineSep="\n")
        .filter(~value.isin("", "\r"))
        .select(
            left(value, length(value) - value.endswith("\r").cast("int")).alias("line"),
            struct(length(file_name), file_name, "_metadata.file_block_start").alias(
                "split"
            ),
            monotonically_increasing_id().alias("counter"),
        )
    )
    splits_df = lines_df.groupBy("split").agg(
        F.count("*").alias("n"), F.min("counter").alias("first")
    )
    offsets_df = running_totals(splits_df, [], ["split"], ["n"]).selectExpr(
        "split", "cum_n - n - first - 1 AS shift"
    )
    return join_lookup(lines_df, offsets_df, "split", spread_by=["counter"]).selectExpr(
        f"counter + shift AS {ROW_ID}", "line"
    )


def _parse_cell(cell: Column, cell_type: Column) -> Column:
    """Parse a cell as a number.

    Returns null for missing-value tokens and string columns, and NaN for invalid values or when
    the line has too many or too few cells.
    """
    number = text.parse_double(cell)
    return (
        when(cell.isNull() | cell_type.isNull(), math.nan)
        .when(cell.isin(*MISSING_VALUE_TOKENS) | (cell_type == "string"), None)
        .when(cell_type == "double", coalesce(number, lit(math.nan)))
        .when(number == number.try_cast("int"), number)
        .otherwise(math.nan)
    )


def _parse(
    lines_df: DataFrame, header: Sequence[str], positions: Mapping[str, int]
) -> DataFrame:
    dtypes = ["string"] * len(header)
    for name, dtype in VALUE_TYPES.items():
        dtypes[positions[name]] = dtype
    numbers = zip_with("cells", array_from_sql(map(text_literal, dtypes)), _parse_cell)
    # Spark orders NaN above infinity, so this also detects cells that failed to parse.
    has_non_finite = (array_max("numbers") >= math.inf) | (
        array_min("numbers") == -math.inf
    )
    is_invalid = has_non_finite | (get("cells", positions[PATIENT]) == "")

    def build_column_expr(name: str) -> str:
        value = cell = f"get(cells, {positions[name]})"
        if name in VALUE_TYPES:
            value = f"{VALUE_TYPES[name]}(get(numbers, {positions[name]}))"
        elif name != PATIENT:
            value = f"if({cell} IN {MISSING_VALUE_TOKENS}, NULL, {cell})"
        return f"if(verdict = 'good', {value}, NULL) AS {name}"

    # explode() stops the optimizer from inlining these expressions and re-parsing each line.
    return (
        lines_df.withColumn("cells", explode(array(text.parse_csv_fields(col("line")))))
        .withColumn("numbers", explode(array(numbers)))
        .withColumn("verdict", when(is_invalid, "bad").otherwise("good"))
        .selectExpr(
            ROW_ID,
            *map(build_column_expr, positions),
            "if(verdict = 'bad', line, NULL) AS line_text",
            "verdict",
        )
    )
