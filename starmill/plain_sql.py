"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark plans.

Each statement lives in the `sql` folder next to its query's code, assumes the default parameters and run time, and
may reference raw tables and other statements by name. A `${name}` placeholder inlines a statement as a subquery
instead, so that it can run on different input: a CTE in an enclosing WITH clause that shadows a raw table.
"""

import re
from functools import cache
from pathlib import Path

TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _render_statement(name: str) -> str:
    return PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{plain_sql(match[1])})", _load_statements()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of statement `name`, in topological order."""
    direct_deps = [
        table
        for table in TABLE_NAME_PATTERN.findall(_load_statements()[name])
        if table in _load_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*_resolve_dependencies(table), table)
        )
    )


def plain_sql(name: str) -> str:
    """Return the named statement as a single query over the raw tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_render_statement(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_render_statement(name)})"
        if ctes
        else _render_statement(name)
    )
