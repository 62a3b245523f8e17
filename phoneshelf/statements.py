"""Load the DuckDB reference queries stored as ``.sql`` files alongside the jobs.

The queries are independent implementations that the tests compare the jobs against. Each reads the
input tables as views of the same names, and may depend on other files listed in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies by name, dependencies first."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    sql_by_name = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _resolve_dependencies(dependency)
    return sql_by_name | {name: sql}


def build_sql(name: str) -> str:
    """Build a self-contained query for the statement ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
