"""A small synthetic dataset of edge-case records and files.

The data is skewed: one patient ID has a third of the hourly rows. A sixth of the rows are
duplicates, one column is all null, one is constant, and IDs and files contain special characters.
"""

from __future__ import annotations

import csv
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import data_dir
from wardlens.schema import LABS, VALUE_COLUMNS
from wardlens.sources.tables import SCHEMAS, table_path

HOT_ID = "p000000000"
EDGE_CASE_IDS = [
    "",
    " p1",
    "p1 ",
    "P1",
    "007",
    'a,"b"',
    "a\\b",
    "zoë",
    "two\r\nlines",
    "#1",
    "NaN",
]
PATIENT_IDS = [*EDGE_CASE_IDS, *(f"p{number}" for number in range(60))]
EDGE_CASE_COHORTS = [
    "trial",
    "trial ",
    "Trial",
    "a/b=c",
    "",
    "01",
    "__HIVE_DEFAULT_PARTITION__",
    "é" * 260,
]

_HEADER = "HR|O2Sat|Temp|Resp|Age|ICULOS|SepsisLabel"
_LINE = "80|97|36.5|18|60|1|0"
_INVALID_NUMBERS = [
    "ERR",
    "<0.01",
    "37,4",
    " 80",
    "80d",
    "0x10",
    "Infinity",
    "1e999",
    "-1e999",
    "nan",
    ".",
]
EDGE_CASE_FILES = {
    (
        "training_setA",
        "p1.psv",
    ): f"﻿{_HEADER}\r\n\r\n{_LINE}\r\nNaN||+3.65e1|-0|60.|2|1",
    ("training_setB", "p1.psv"): f"\n{_HEADER}\n{_LINE}\n{_LINE}\n",
    ("training_setA", "p2.psv"): "",
    ("training_setA", "p3.psv"): f"{_HEADER}\n",
    ("training_setA", "p4.psv"): f"{_HEADER}\n80|97\n{_LINE}|9\n{_HEADER}\n",
    ("training_setB", "p5.psv"): (
        "Remark|ICULOS|HR|HR|hr\nnörmal|3|70|ERR|x\n|4.0|70||\n|99999999999|70||\n"
    ),
    ("training_setB", "p6.psv"): "\n".join(["HR", *_INVALID_NUMBERS, ".5"]),
    ("training_setB", f"{HOT_ID}.psv"): f"{_HEADER}\n{_LINE}",
    **{
        ("training_setA", name): f"{_HEADER}\n{_LINE}\n"
        for name in (
            "_x.psv",
            ".psv",
            "a b+c%41.psv",
            "a:b/../c.psv",
            "[x]*{y}.psv",
            "zoë.psv",
            "x.psv.psv",
            "я" * 120 + ".psv",
        )
    },
    **{
        path_parts: f"{_HEADER}\n{_LINE}\n"
        for path_parts in [
            ("training_setA", "p7.PSV"),
            ("training_setA", "p7.psv.bak"),
            ("incoming", "p7.psv"),
            ("training_setA/old", "p7.psv"),
            ("training_setA/training_setB", "p7.psv"),
            ("training_setB/a=b", "p7.psv"),
            ("training_setA/", "p7.psv"),
            ("incoming", "ж" * 49 + ".txt"),
            ("../training_setA", "p7.psv"),
        ]
    },
}

EDGE_CASE_RESULTS = {
    (
        1,
        "baseline_regression_metrics.csv",
    ): "split,rmse,r2\r\n\r\ntest,14,0.1\r\ntest,13,1e-1\r\n",
    (1, "ffill_regression_metrics.csv"): "r2,split\n0.12,test",
    (1, "ols_feature_selection_regression_metrics.csv"): (
        "split,rmse,r2,num_features\ntest,14,0.08,37\n"
    ),
    (1, "regression_results.csv"): (
        "Model,Test R^2\nlinear,0.1\nridge,0.12\nlasso,0.11\nbaseline_regression,0.9\n"
    ),
    (
        1,
        "baseline_dt_metrics.csv",
    ): "split,auroc,f1,recall\n,n/a,NaN\ntest,0.7,0.1,0.2,surplus\n",
    (1, "dt_missingness_metrics.csv"): "split,auroc\n",
    (1, "gradient_boosting_metrics.csv"): (
        "split,auroc,f1,recall\ntest,0.8,0.2,0.3\ntest,0.8,,0.3\n"
    ),
    (1, "borderlinesmote_dt_metrics.csv"): "split,f1,recall\ntest,0.1,\n",
    (1, "baseline_nn_confmat_val.csv"): (
        ",pred_sepsis,pred_no_sepsis\ntrue_sepsis,1,2\ntrue_no_sepsis,3,4\n"
    ),
    (1, "deep_nn_confmat_val.csv"): (
        ",pred_no_sepsis,pred_sepsis\ntrue_sepsis,1,2\ntrue_sepsis,1.0,7\n"
    ),
    (1, "deep_nn_confmat_test.csv"): "",
    (2, "nn_pos_weight_metrics.csv"): "split,auroc\ntest,0.8\n",
    (3, "notes.txt"): "nothing to see\n",
}


def _generate_hourly_rows(rng: np.random.Generator, n: int) -> pd.DataFrame:
    pdf = pd.DataFrame(
        rng.normal(50, 10, (n, len(VALUE_COLUMNS))).round(1), columns=VALUE_COLUMNS
    )
    pdf["sepsislabel"] = (rng.random(n) < 0.15).astype(float)
    pdf["hr"] += 12 * pdf.sepsislabel
    pdf["map_mmhg"] += 0.5 * pdf.hr - 0.3 * pdf.age
    pdf["iculos"], pdf["gender"], pdf["unit1"] = (
        rng.integers(0, high, n) * 1.0 for high in (30, 2, 2)
    )
    pdf["map_mmhg"] += 8 * pdf.unit1
    pdf["fio2"], pdf["fibrinogen"] = 0.1, np.nan
    pdf["hospadmtime"] += 1e6
    pdf = pdf.mask(
        rng.random(pdf.shape)
        < [0.8 if name in LABS else 0.08 for name in VALUE_COLUMNS]
    )
    pdf["unit2"] = 1 - pdf.unit1
    pdf["lactate"] = pdf.lactate.mask(pdf.sepsislabel == 1)
    pdf.loc[n // 2, "troponini"] = 1e6
    pdf.loc[
        : n // 6,
        [name for name in VALUE_COLUMNS if name not in ("sepsislabel", "map_mmhg")],
    ] = np.nan
    pdf["patient_id"] = np.where(
        rng.random(n) < 1 / 3, HOT_ID, rng.choice(PATIENT_IDS, n)
    )
    pdf.loc[pdf.patient_id == "p10", "sepsislabel"] = np.nan
    pdf.loc[pdf.patient_id == "p11", "iculos"] = np.nan
    pdf.loc[pdf.patient_id.str.startswith(("p2", "p3")), "sepsislabel"] = 0
    return pdf


def _generate_feed(rng: np.random.Generator, n: int) -> pd.DataFrame:
    start = pd.Timestamp("2024-03-01", tz="UTC")
    feed = _generate_hourly_rows(rng, n).assign(
        message_id=rng.permutation(n),
        charted_at=start + pd.to_timedelta(rng.integers(0, 72, n), "h"),
        sent_at=start + pd.to_timedelta(rng.integers(0, 4, n), "D"),
    )
    feed.loc[::17, "patient_id"] = None
    feed.loc[::19, "charted_at"] = pd.NaT
    return pd.concat([feed, feed[::5], feed[-1:].loc[[n - 1] * 50]]).sample(
        frac=1, random_state=0
    )


def _generate_predictions(
    rng: np.random.Generator, hourly_pdf: pd.DataFrame, n: int
) -> pd.DataFrame:
    pdf = hourly_pdf.sample(n, replace=True, random_state=0).reset_index(drop=True)
    pdf["model"] = rng.choice(
        ["smooth", "tied", "crowded", "Smooth "], n, p=[0.4, 0.3, 0.29, 0.01]
    )
    pdf["split"] = rng.choice(["cv_train", "val", "test"], n)
    pdf["fold"] = np.where(pdf.split == "cv_train", rng.integers(1, 6, n), 0)
    score = (rng.random(n) + 0.3 * pdf.sepsislabel.fillna(0)).clip(0, 1)
    pdf["score"] = np.select(
        [pdf.model == "tied", pdf.model == "crowded"],
        [(score * 4).round() / 4, 0.3 + score * 1e-9],
        score,
    )
    pdf["estimate"] = pdf.map_mmhg + rng.normal(0, 5, n)
    pdf.loc[::23, ["score", "estimate"]] = np.nan
    pdf.loc[::29, "row_id"] = 1
    return pdf


def write_table(output_dir: Path, name: str, pdf: pd.DataFrame) -> None:
    """Write a pandas DataFrame as the named input table, converting NaN to null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pandas(pdf, schema) if len(pdf) else schema.empty_table()
    if name == "ward_feed":
        table = table.set_column(
            schema.get_field_index("hr"), "hr", table["hr"].fill_null(np.nan)
        )
    pq.write_table(table, table_path(str(output_dir), name), row_group_size=400)
