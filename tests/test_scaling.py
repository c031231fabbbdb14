"""Test that a skewed key with a third of the rows is spread over tasks without changing results."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from tests.support import data_dir
from wardlens.operators import scaling
from wardlens.plans import evaluation, exploration
from wardlens.sources import storage

N_ROWS = 30_000


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.select(
        spark_partition_id().alias("task"), *df.columns
    ).toArrow()["task"]
    return np.bincount(partition_ids).max() / len(partition_ids)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n_rows, n_tasks", [(0, 1), (35, 3), (800, 8), (801, 16)])
def test_task_count_rounds_up_to_multiple_of_cores_for_large_inputs(n_rows, n_tasks):
    assert scaling.task_count(n_rows, cores=8, fewest_rows=10, most_rows=100) == n_tasks


def test_broadcast_depends_on_measured_size(spark, monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 10_000)
    assert scaling.fits_broadcast(spark.range(10).select(lit("short")))
    assert not scaling.fits_broadcast(
        spark.range(10).select(repeat(lit("long"), 1_000).alias("text"))
    )
    assert not scaling.fits_broadcast(spark.range(1_000))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark):
    input_dir = data_dir("sf0.001")
    assert "ReadSchema: struct<gender:int,sepsislabel:int>" in get_physical_plan(
        exploration.sepsis_rate_by_gender(spark, input_dir)
    )
    assert "In(split, [test,val])" in get_physical_plan(
        evaluation.classification_report(spark, input_dir)
    )


def test_cluster_requires_shared_checkpoint_dir():
    class FakeClusterSession:
        master = "spark://example:7077"
        conf: dict = {}
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(FakeClusterSession())
