"""Equivalent DuckDB SQL for the named queries. The tests compare the results of both implementations.

A query's SQL lives in ``sql/<name>.sql`` next to its code. A file declares its dependencies in a ``-- uses: a, b``
line. The entry ``a(b)`` expands file ``a`` with ``b`` substituted for ``$input``, as a CTE named ``a_b``.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = (
    "tallyhouse.plans",
    "tallyhouse.reports",
    "tallyhouse.risk",
    "tallyhouse.streaming",
)


def build_equivalent_sql(name: str, *more_packages: str) -> str:
    """Build the complete SQL statement for a query. It expects views named after the source tables."""
    return with_dependencies(sql_files(*more_packages)[name], *more_packages)


def with_dependencies(statement: str, *more_packages: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs."""
    dependencies = _find_dependencies(statement, sql_files(*more_packages))
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


@cache
def sql_files(*more_packages: str) -> dict[str, str]:
    """Return the contents of every SQL file in the library and ``more_packages``, keyed by name."""
    paths = (
        path
        for package in (*_PACKAGES, *more_packages)
        for path in (files(package) / "sql").iterdir()
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def _find_dependencies(statement: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    dependencies = {}
    declarations = ", ".join(re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE))
    for name, source in re.findall(r"(\w+)(?:\((\w+)\))?", declarations):
        body = sql_by_name[name]
        if source:
            name = f"{name}_{source}"
            body = body.replace("$input", source)
        if source in sql_by_name:
            body = f"-- uses: {source}\n{body}"
        dependencies |= {**_find_dependencies(body, sql_by_name), name: body}
    return dependencies
