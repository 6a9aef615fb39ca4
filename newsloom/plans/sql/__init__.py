"""DuckDB SQL reference implementations of the queries, used to compute expected results in tests.

The statements favor readability over performance. A statement can reference another by its file name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def text(name: str) -> str:
    """Return the raw SQL text of a statement."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    statement_names = names()
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", text(name))
        if table in statement_names
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in dict.fromkeys(direct_deps)
            for dep in [*resolve_dependencies(direct_dep), direct_dep]
        )
    )


def build_statement(name: str) -> str:
    """Inline a statement's dependencies as CTEs so that it requires only the input tables."""
    ctes = ", ".join(
        f"{cte_name} AS (\n{text(cte_name)})"
        for cte_name in [*resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
