"""Reference DuckDB SQL queries for the exact jobs; tests compare job output against them.

`sql/<job>.sql` reads the input tables by name. A first line of `-- uses: a, b` includes the shared
tables `sql/shared/a.sql` and `sql/shared/b.sql`, which may have dependencies of their own.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"
_USES_PATTERN = re.compile(r"-- uses: (.+)")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def build_sql_query(name: str) -> str:
    """Build a self-contained query for a job or shared table, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(f"{table} AS (\n{query})" for table, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Recursively add a table's SQL to `ctes`, dependencies first."""
    if name not in ctes:
        query = next(_SQL_FOLDER.rglob(f"{name}.sql")).read_text(encoding="utf-8")
        if uses_match := _USES_PATTERN.match(query):
            for dependency in uses_match[1].split(", "):
                _collect_dependencies(dependency, ctes)
        ctes[name] = query
