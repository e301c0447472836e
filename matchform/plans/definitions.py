"""Reference implementations of the deterministic jobs, written as plain SQL for DuckDB.

Each file in ``sql/`` references the input tables and the other files by name. The tests compare each job's output
against its SQL definition.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dir = files(__package__).joinpath("sql")
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def _resolve_dependencies(query: str) -> list[str]:
    """Return the definitions that ``query`` transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if name in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
        )
    )


def with_definitions(query: str) -> str:
    """Prepend the definitions that ``query`` depends on as CTEs, so that it needs only the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def get_definition_sql(name: str) -> str:
    """Return the self-contained SQL statement for the definition ``name``."""
    return with_definitions(_load_sql_files()[name])
