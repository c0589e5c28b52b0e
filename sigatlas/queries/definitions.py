"""The SQL definitions of the queries, in DuckDB's dialect.

A definition reads the input tables by name. It may also depend on other definitions, which it
declares in lines of the form `-- uses: first, second`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _with_prerequisites(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", _load_sql_definitions()[name], re.MULTILINE)
    direct_deps = (dep for line in lines for dep in line.split(", "))
    all_deps = (
        dep for direct_dep in direct_deps for dep in _with_prerequisites(direct_dep)
    )
    return [*dict.fromkeys(all_deps), name]


def definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_definitions()[cte]})"
        for cte in _with_prerequisites(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
