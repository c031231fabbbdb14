"""Brute-force DuckDB SQL reference implementations of the exact corpus jobs, used in tests."""

from __future__ import annotations

from pathlib import Path


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL for a job. The query refers to input tables by their own names."""
    return (Path(__file__).parent / f"{job_name}.sql").read_text(encoding="utf-8")
