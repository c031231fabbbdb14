"""Test that job results can be recomputed after executor loss."""

from __future__ import annotations

from functools import partial

import pytest

from tests.support import data_dir, collect_sorted_rows
from wardlens.llm import jobs
from wardlens.session import run_concurrently

SHUFFLING_JOBS = [
    jobs.lattice_likelihood,
    jobs.line_dedup,
    jobs.sequence_packing,
    jobs.embedding_search,
    jobs.suffix_array_dedup,
    jobs.simhash_groups,
    jobs.passage_dedup,
]


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.fixture(scope="module")
def after_the_loss(spark):
    def run_job(job):
        result_df = job(spark, data_dir("sf0.001"))
        return result_df, collect_sorted_rows(result_df)

    results = run_concurrently(spark, (partial(run_job, job) for job in SHUFFLING_JOBS))
    simulate_executor_loss(spark)
    return dict(zip(SHUFFLING_JOBS, results))


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_result_is_recomputable_after_executor_loss(after_the_loss, job):
    result_df, expected = after_the_loss[job]
    assert expected and collect_sorted_rows(result_df) == expected
