"""Reference SQL queries for cross-checking job results on a sample with DuckDB.

Each query lives in a ``sql`` directory next to its job, reads the input tables by name, and may reference another
query by its file name. The queries favour clear correctness over performance.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def build_check_sql(name: str) -> str:
    """Return the named reference query as self-contained SQL."""
    return with_dependencies(statements()[name])


def with_dependencies(sql: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if source in statements() and source not in dependencies:
                collect_dependencies(statements()[source])
                dependencies[source] = statements()[source]

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
