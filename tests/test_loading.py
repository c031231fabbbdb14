"""Test that saved tables are reused only when complete and that updates are idempotent."""

import pandas as pd
import pytest
from tests.support import data_dir, collect_sorted_rows, create_input_df
from wardlens.operators.updates import build_message_upserts
from wardlens.sources.delimited import read_csv
from wardlens.sources.patched import PatchedTable
from wardlens.sources.results import ResultsFolder


def write_files(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)


def test_read_csv_rejects_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("resp,hr\n18,80\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(
            spark, str(tmp_path / "swapped.csv"), "hr double, resp double"
        ).collect()


def test_save_overwrites_only_the_target_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    results = ResultsFolder(spark, str(tmp_path))
    results.save_csv("numbers", spark.range(100))
    assert collect_sorted_rows(results.save_report("numbers", spark.range(2))) == [
        (0,),
        (1,),
    ]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_upsert_ignores_stale_message(spark, tmp_path):
    def create_message_df(message_id, day, hr):
        sent_at = pd.Timestamp(2024, 3, day, tz="UTC")
        row = {
            "message_id": message_id,
            "patient_id": "a",
            "iculos": 1,
            "sent_at": sent_at,
            "hr": hr,
        }
        return create_input_df(spark, "ward_feed", [row])

    duplicate_rows = [
        {"row_id": row_id, "patient_id": "a", "iculos": 1, "hr": 70}
        for row_id in (1, 2)
    ]
    initial_df = create_input_df(spark, "icu_hours", duplicate_rows).selectExpr(
        "*", "bigint(NULL) AS message_id", "timestamp(NULL) AS sent_at"
    )
    table = PatchedTable(
        str(tmp_path), initial_df, ["patient_id", "iculos", "row_id"], ["row_id"]
    )
    for message_df, expected_hr in (
        (create_message_df(1, 5, 90), 90),
        (create_message_df(2, 4, 80), 90),
        (create_message_df(3, 6, 85), 85),
    ):
        merged_df = table.patch(build_message_upserts(table.read(), message_df))
        assert collect_sorted_rows(merged_df.select("row_id", "hr")) == [
            (1, 70),
            (2, expected_hr),
        ]
    assert [
        len(pd.read_parquet(path)) for path in sorted(tmp_path.glob("version=*"))
    ] == [2, 1]
