"""CSV reader and writer for lossless round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty cell is always read as null. Spark's default nullValue would also turn quoted
# empty strings into nulls, so use Unicode noncharacters, which should never occur in real data.
_NULL_MARKER = "\ufdd0\ufdef"

# Multiline CSV files are not splittable, so each file is always read by a single task.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting ``path``. Nulls are written as empty cells."""
    df.write.mode("overwrite").options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or malformed record."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, nullValue=_NULL_MARKER)
        .options(enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )
