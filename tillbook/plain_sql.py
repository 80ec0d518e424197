"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps one statement per query in its `sql` folder. The statements favour clarity over
speed and share no code with the Spark jobs, which are tested against them. Two comment directives
at the top of a statement include other files:

    -- uses: cleaning/clean_tables     a list of common table expressions (CTEs)
    -- reads: analytics/revenue_cube   another statement, as a CTE of the same name
"""

import re
from importlib.resources import files

_DIRECTIVE_PATTERN = re.compile(r"^-- (uses|reads): (\w+)/(\w+)\n", re.MULTILINE)


def _read_sql_file(package: str, name: str) -> str:
    return (files("tillbook") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _expand_directive(kind: str, package: str, name: str) -> str:
    return (
        _read_sql_file(package, name)
        if kind == "uses"
        else f"{name} AS (\n{build_statement(package, name)})"
    )


def build_statement(package: str, name: str) -> str:
    """Return a query's SQL with directives expanded. It reads the source tables as views."""
    sql = _read_sql_file(package, name)
    ctes = ",\n".join(
        _expand_directive(*directive).rstrip()
        for directive in _DIRECTIVE_PATTERN.findall(sql)
    )
    body = _DIRECTIVE_PATTERN.sub("", sql)
    return f"WITH\n{ctes}\nSELECT * FROM (\n{body})" if ctes else body
