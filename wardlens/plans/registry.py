"""Registry of built-in jobs, used by the CLI to look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import (
    acceptance,
    evaluation,
    exploration,
    importing,
    live,
    loading,
    preparing,
    reports,
    splitting,
)

_MODULES = (
    loading,
    importing,
    splitting,
    exploration,
    reports,
    preparing,
    acceptance,
    evaluation,
    live,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}


def run_job(
    name: str, spark: SparkSession, data_dir: str, results_dir: str | None
) -> DataFrame:
    """Run the named job, passing ``results_dir`` if its signature accepts it."""
    job = JOBS[name]
    if "results_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, results_dir)
    return job(spark, data_dir)
