"""DuckDB SQL reference implementations of the queries, run over the input tables to verify results in tests.

Each file contains a single ``SELECT`` and is stored in a ``sql`` folder next to the corresponding code. A
``-- uses: a, b`` directive declares other files that it reads as tables.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

_PACKAGES = ("queries", "jobs", "streaming")
_USES_DIRECTIVE = "-- uses:"


@cache
def texts() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files("staywise").joinpath(package, "sql").iterdir()
        if file.name.endswith(".sql")
    }


def load_statement(name: str) -> str:
    """Load the named SQL file as a single statement, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = texts()[name]
    ctes: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {name: sql}
