"""Reference DuckDB SQL for each query's expected result, written independently of the Spark implementation.

Statements are stored in ``sql/``, named after their query, and read the tables as views. Shared subqueries such as
``adjusted_bars`` are stored in ``sql/shared/`` and prepended as common table expressions (CTEs) when referenced.
Statements that cover only part of a result, such as the actual values for a forecast, are stored in ``sql/partial/``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("closebook.queries") / "sql"


def _read_sql_files(directory) -> dict[str, str]:
    sql_files = sorted(
        (entry for entry in directory.iterdir() if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` references, directly or transitively, in dependency order."""
    shared_ctes = _read_sql_files(_SQL_DIR / "shared")
    required_ctes: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for token in re.findall(r"\w+", re.sub(r"--.*", "", text)):
            if token in shared_ctes and token not in required_ctes:
                collect_dependencies(shared_ctes[token])
                required_ctes[token] = shared_ctes[token]

    collect_dependencies(sql)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{text})" for name, text in required_ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{sql}\n)" if required_ctes else sql
    )


def load_statements() -> dict[str, str]:
    """Load the reference statements with their shared CTEs, keyed by query name."""
    return {
        name: with_shared_ctes(text) for name, text in _read_sql_files(_SQL_DIR).items()
    }


def load_partial_statement(name: str) -> str:
    """Load the named statement from ``sql/partial/`` with its shared CTEs."""
    return with_shared_ctes(_read_sql_files(_SQL_DIR / "partial")[name])
