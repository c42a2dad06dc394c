"""Brute-force DuckDB SQL reference implementations that define each query's expected result.

``sql/<query>.sql`` reads the snapshot's tables by name. Reusable macros are stored in ``sql/shared``:
``@name(a, b)`` expands to the file of that name, with the arguments substituted for ``$1`` and ``$2``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """List the queries that have reference SQL. Approximate queries and ML models have none."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def sql(name: str) -> str:
    """Return the fully expanded reference SQL for a query."""
    return expand_sql((_SQL_DIR / f"{name}.sql").read_text("utf-8"))


def expand_sql(text: str) -> str:
    """Recursively expand the shared macros in the SQL text."""

    def expand_macro(match: re.Match) -> str:
        arguments = match[2].split(", ")
        body = (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text("utf-8")
        return (
            "(\n"
            + expand_sql(
                re.sub(
                    r"\$(\d)",
                    lambda placeholder: arguments[int(placeholder[1]) - 1],
                    body,
                )
            )
            + ")"
        )

    return re.sub(r"@(\w+)\(([\w., ]*)\)", expand_macro, text)
