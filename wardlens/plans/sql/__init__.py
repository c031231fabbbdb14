"""DuckDB SQL reference implementations of the jobs, used by tests to verify their results.

``<job>.sql`` reads the input tables by name. It can also depend on the views in ``shared`` and on
other jobs' results by listing them on a line that starts with ``-- uses:``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_query(name: str) -> str:
    """Build the job's query, inlining its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{view} AS (\n{sql})"
        for view, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    views: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            views.update(_load_sql_with_dependencies(dependency))
    return {**views, name: sql}
