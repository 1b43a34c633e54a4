"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries are in the ``sql`` directories next to the jobs, one file per result. They favour clarity
over performance, and the tests validate the Spark jobs against them. A file can declare dependencies
on other files with a ``-- uses: first, second`` line.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("ledgerlens.plans", "ledgerlens.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next((sql_file for sql_file in candidates if sql_file.is_file()), None)


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a reference query. Model-based, random and approximate results do not."""
    return _find_sql_file(name) is not None


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the query for ``name`` and its transitive dependencies, in dependency order."""
    sql_file = _find_sql_file(name)
    if sql_file is None:
        raise KeyError(f"There is no SQL definition of {name}.")
    sql = sql_file.read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
