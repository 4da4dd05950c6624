"""Reference implementations of each job in plain DuckDB SQL, using the default dates and rules.

The ``.sql`` files are stored next to the jobs. They define the expected results as directly as possible,
ignoring performance, and the tests compare the Spark output against them.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load ``name``.sql from a package and add the shared CTEs. The query uses the standard table names."""
    return with_shared_ctes(
        files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def with_shared_ctes(query: str) -> str:
    """Wrap a query with the shared CTEs it may reference, such as ``roster`` and ``termination``."""
    ctes = (
        files("musterbook.plans")
        .joinpath("shared_terms.sql")
        .read_text(encoding="utf-8")
    )
    return f"WITH\n{ctes}SELECT * FROM (\n{query})"
