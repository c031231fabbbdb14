"""Test that per-task and per-process memory stays bounded as data grows. All rows are synthetic."""

import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.support import collect_sorted_rows
from wardlens.functions import matrices
from wardlens.operators import scaling
from wardlens.operators.folds import with_folds
from wardlens.sources import delimited
from wardlens.sources.results import ResultsFolder


def create_hourly_df(spark):
    return spark.range(0, 600, 1, 1).selectExpr(
        "id AS row_id",
        "concat('p', id % 50) AS patient_id",
        "int(id % 2) AS sepsislabel",
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fold_assignment_is_not_reshuffled_on_each_pass(spark, monkeypatch):
    expected = collect_sorted_rows(with_folds(create_hourly_df(spark), "sepsislabel"))
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    df = with_folds(create_hourly_df(spark), "sepsislabel")
    assert "Exchange" not in get_physical_plan(df)
    assert collect_sorted_rows(df) == expected


def test_broadcast_size_includes_composite_key_fields(spark, monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 10_000)
    keys_df = spark.range(10).selectExpr(
        "struct(id, repeat('long', 1000) AS text) AS key"
    )
    assert not scaling.fits_broadcast(keys_df)


def test_partitioned_write_uses_concurrent_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: writer_limits.append(int(spark.conf.get(config_key)))
        or original_write(*args),
    )
    df = create_hourly_df(spark).withColumn("split", col("row_id") % 3)
    saved_df = ResultsFolder(spark, str(tmp_path)).save_table("splits", df, "split")
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(df)
    assert writer_limits[0] > 3 and spark.conf.get(config_key) == "0"


def test_csv_export_limits_rows_per_file(spark, tmp_path):
    df = spark.range(0, delimited.ROWS_PER_FILE + 1, 1, 1)
    saved_df = ResultsFolder(spark, str(tmp_path)).save_csv("long", df)
    assert len(saved_df.inputFiles()) == 2
    assert (
        saved_df.distinct().count() == saved_df.count() == delimited.ROWS_PER_FILE + 1
    )


def test_buffered_output_is_unchanged_after_spilling_to_disk(monkeypatch):
    monkeypatch.setattr(matrices, "HELD_BYTES", 100)
    batches = [pa.record_batch({"piece": [bytes([n]) * 200]}) for n in range(3)]
    assert list(matrices.buffer_output(batches)) == batches
    assert not list(matrices.buffer_output([]))
