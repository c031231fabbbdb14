"""Read input tables, stored as ``<name>.parquet`` in a data directory, with schema validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from wardlens.functions.expressions import quote_identifier
from wardlens.schema import (
    PATIENT,
    ROW_ID,
    VALUE_COLUMNS,
    VALUE_SCHEMA,
    normalize_extra_column_names,
    numeric_columns,
)

_PREDICTION_KEYS = (
    "row_id bigint, patient_id string, model string, split string, fold int"
)

SCHEMAS = {
    "icu_hours": f"row_id bigint, patient_id string, {VALUE_SCHEMA}",
    "patient_files": "file_name string, folder string, modified_at timestamp, file_text string",
    "ward_feed": (
        "message_id bigint, patient_id string, charted_at timestamp, sent_at timestamp, "
        + VALUE_SCHEMA
    ),
    "risk_scores": f"{_PREDICTION_KEYS}, sepsislabel int, score double",
    "pressure_estimates": f"{_PREDICTION_KEYS}, map_mmhg double, estimate double",
    "result_files": "study_id bigint, file_name string, file_text string",
    "cohort_members": "cohort string, patient_id string",
    "combined_csv": "line_id bigint, line_text string",
    "feature_catalog": (
        "column_name string, file_header string, column_role string, feature_group string, "
        "group_no int, member_no int, lower_bound double, upper_bound double"
    ),
    "saved_models": (
        "model string, task string, "
        "inputs array<struct<feature: string, mean: double, std: double>>, "
        "layers array<struct<weights: array<array<double>>, bias: array<double>>>"
    ),
}

# Stored types that Spark can read losslessly as each declared type.
_COMPATIBLE_TYPES = {
    "timestamp": ("timestamp_ntz",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def _validate_and_get_extra_fields(
    spark: SparkSession, path: str, expected_schema: StructType
) -> list[StructField]:
    """Validate a stored table against ``expected_schema`` and return its extra fields."""
    stored_fields = {
        field.name.lower(): field for field in spark.read.parquet(path).schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        stored_field = stored_fields.pop(field.name, None)
        stored_type = stored_field.dataType.simpleString() if stored_field else "absent"
        if stored_type not in (
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        ):
            errors.append(f"{field.name} is {stored_type} instead of {expected_type}")
    if errors:
        raise ValueError(
            f"{path} does not have the expected columns: {'; '.join(errors)}."
        )
    return list(stored_fields.values())


def read_table(
    spark: SparkSession, data_dir: str, name: str, further: bool = False
) -> DataFrame:
    """Read an input table's declared columns, plus any extra columns if ``further`` is true.

    Raises ``ValueError`` if a declared column is missing or has an incompatible type.
    """
    path = table_path(data_dir, name)
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    extra_fields = _validate_and_get_extra_fields(spark, path, expected_schema)
    schema = (
        StructType([*expected_schema, *extra_fields]) if further else expected_schema
    )
    return spark.read.schema(schema).parquet(path)


def read_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the combined ``icu_hours`` table, with one row per patient and charted hour.

    Extra columns follow the declared ones as ``extra_<name>``. Numeric extras, such as a new lab
    result, are profiled and modelled like any other feature.
    """
    hours_df = read_table(spark, data_dir, "icu_hours", further=True)
    select_exprs = [ROW_ID, PATIENT, *VALUE_COLUMNS]
    numeric_names = numeric_columns(hours_df)
    for column, alias in normalize_extra_column_names(
        hours_df.columns[len(select_exprs) :]
    ).items():
        value_expr = (
            f"nanvl(double({quote_identifier(column)}), NULL)"
            if column in numeric_names
            else quote_identifier(column)
        )
        select_exprs.append(f"{value_expr} AS {alias}")
    return hours_df.selectExpr(*select_exprs)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted parameters, embedded in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
