"""Reference SQL definitions of each job's output, written for DuckDB with the service desk's tables as views.

The files are in ``sql/`` directories next to the jobs. They favour obvious correctness over performance, and
the tests compare every job against its definition. A ``-- uses: a, b`` line declares the other
definitions that a file reads as tables.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def build_sql_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as CTEs."""
    *dependencies, (_, query) = _load_with_dependencies(name).items()
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    sql_by_name = {}
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                sql_by_name |= _load_with_dependencies(dependency.strip())
    return sql_by_name | {name: sql}
