"""Write study outputs to a results directory and read saved metrics by header name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
)

from wardlens.functions.text import (
    skip_header,
    split_fields,
    parse_double,
    parse_header,
    split_nonempty_lines,
)
from wardlens.session import run_concurrently, temporary_setting
from wardlens.sources.delimited import read_csv, write_csv
from wardlens.sources.storage import is_complete, output_folder
from wardlens.sources.tables import SCHEMAS, literal_table

# Maximum concurrent partition writers per task. A task sorts its rows only if it needs more.
_MAX_OPEN_FILES = 4


class ResultsFolder:
    """A directory of named outputs. Saving overwrites only the output with the same name.

    Every ``save`` method returns the data read back from storage, so downstream steps reuse the
    saved copy instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = output_folder(spark, folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def has_report(self, name: str) -> bool:
        """Return whether ``<name>.csv`` was written successfully."""
        return is_complete(self.spark, self.path(f"{name}.csv"))

    def save_table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Save a DataFrame of any size as Parquet, partitioned by ``partition_by``."""
        with temporary_setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        ):
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(
                self.path(name)
            )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Save a DataFrame of any size as CSV part files in the ``<name>.csv`` directory."""
        write_csv(df, self.path(f"{name}.csv"))
        return read_csv(self.spark, self.path(f"{name}.csv"), df.schema)

    def save_report(
        self, name: str, report_df: DataFrame, *order_by: str | Column
    ) -> DataFrame:
        """Save a report as a single CSV part file. Its row count must not grow with the input."""
        coalesced_df = report_df.coalesce(1)
        return self.save_csv(
            name,
            coalesced_df.sortWithinPartitions(*order_by) if order_by else coalesced_df,
        )

    def save_reports(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save multiple reports concurrently."""
        save_tasks = [
            partial(self.save_report, name, report_df)
            for name, report_df in reports.items()
        ]
        return dict(zip(reports, run_concurrently(self.spark, save_tasks), strict=True))

    def as_study(self, names: Iterable[str], study_id: int = 0) -> DataFrame:
        """Load the named reports using the ``result_files`` schema, skipping missing reports."""
        report_dfs = [
            self.spark.read.text(self.path(f"{name}.csv"), wholetext=True).select(
                lit(study_id).cast("bigint").alias("study_id"),
                lit(f"{name}.csv").alias("file_name"),
                col("value").alias("file_text"),
            )
            for name in names
            if self.has_report(name)
        ]
        empty_df = literal_table(self.spark, [], SCHEMAS["result_files"])
        return reduce(DataFrame.unionByName, report_dfs, empty_df)


def parse_result_lines(files_df: DataFrame) -> DataFrame:
    """Parse result files into rows of ``header``, ``cells`` and a 1-based ``line_no``.

    A file with no data lines produces one row with a null ``line_no``.
    """
    passthrough_columns = [name for name in files_df.columns if name != "file_text"]
    lines = col("lines")
    return (
        files_df.select(
            *passthrough_columns, split_nonempty_lines(col("file_text")).alias("lines")
        )
        .withColumn("header", parse_header(lines, ","))
        .select(
            *passthrough_columns,
            "header",
            posexplode_outer(skip_header(lines)).alias("index", "line"),
        )
        .select(
            *passthrough_columns,
            (col("index") + 1).alias("line_no"),
            "header",
            split_fields(col("line"), ",").alias("cells"),
        )
    )


def get_cell_by_header(header_name: str | Column) -> Column:
    """Return a result line's cell for ``header_name``, or null if it is missing or empty."""
    position = array_position("header", header_name).cast("int") - 1
    return nullif(get("cells", position), lit(""))


def get_metric_by_header(header_name: str | Column) -> Column:
    """Return the cell for ``header_name`` as a double, or null if it is missing or not numeric."""
    return parse_double(get_cell_by_header(header_name))
