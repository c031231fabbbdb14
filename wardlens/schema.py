"""Schema of the hourly table and the rules for selecting model features."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

ROW_ID = "row_id"
PATIENT = "patient_id"
HOUR = "iculos"
LABEL = "sepsislabel"
PRESSURE = "map_mmhg"

VITAL_SIGNS = ("hr", "o2sat", "temp_c", "sbp", PRESSURE, "dbp", "resp", "etco2")
LABS = (
    "baseexcess",
    "hco3",
    "fio2",
    "ph",
    "paco2",
    "sao2",
    "ast",
    "bun",
    "alkalinephos",
    "calcium",
    "chloride",
    "creatinine",
    "bilirubin_direct",
    "glucose",
    "lactate",
    "magnesium",
    "phosphate",
    "potassium",
    "bilirubin_total",
    "troponini",
    "hct",
    "hgb",
    "ptt",
    "wbc",
    "fibrinogen",
    "platelets",
)
STAY_DETAILS = ("age", "gender", "unit1", "unit2", "hospadmtime", HOUR)
VALUE_COLUMNS = (*VITAL_SIGNS, *LABS, *STAY_DETAILS, LABEL)
INTEGER_COLUMNS = ("gender", HOUR, LABEL)
VALUE_TYPES = {
    name: "int" if name in INTEGER_COLUMNS else "double" for name in VALUE_COLUMNS
}
VALUE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in VALUE_TYPES.items())

TARGETS = {"regression": PRESSURE, "classification": LABEL}

# Never used as features: IDs, the fold, both targets, and SBP/DBP, which would leak the MAP target.
EXCLUDED_INPUTS = (ROW_ID, PATIENT, "fold", PRESSURE, LABEL, "sbp", "dbp")
FEATURES = tuple(name for name in VALUE_COLUMNS if name not in EXCLUDED_INPUTS)

# Recorded often enough that a model can be trained on complete cases only.
ROUTINE_FEATURES = ("hr", "o2sat", "temp_c", "resp", "age", HOUR)

SEED = 42

# Prefix for non-standard columns, to avoid collisions with column names used by jobs.
EXTRA_COLUMN_PREFIX = "extra_"


def normalize_extra_column_names(headers: Iterable[str]) -> dict[str, str]:
    """Map each header to a unique, normalized column name: 'Ca++ (ion.)' becomes 'extra_ca_ion'."""
    names: dict[str, str] = {}
    for header in headers:
        tokens = re.findall(
            "[a-z0-9]+", header.lower().removeprefix(EXTRA_COLUMN_PREFIX)
        )
        name = EXTRA_COLUMN_PREFIX + "_".join(tokens)
        while name in names.values():
            name += "_2"
        names[header] = name
    return names


def feature_columns(
    df: DataFrame, exclude: Collection[str] = EXCLUDED_INPUTS
) -> list[str]:
    """Return the model feature names: all numeric columns not in ``exclude``, in schema order."""
    return numeric_columns(df, exclude)


def numeric_columns(
    df: DataFrame, exclude: Collection[str] = (ROW_ID, PATIENT)
) -> list[str]:
    """Return the numeric column names in schema order, excluding the ID columns by default."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]
