"""Render Python values as Spark SQL. Catalog views can't take bound parameters, so values are quoted here."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

# Braces are escaped too, because both Spark's variable substitution and SparkSession.sql interpret them.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\u007B", "}": "\\u007D"})
# Matches a string literal, or an identifier that isn't a function name.
_LITERAL_OR_IDENTIFIER = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|\b(\w+)\b(?!\s*\()"""
)


def literal(value: object) -> str:
    """Return the SQL literal for a string, date, number, boolean, list or None."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (bool, int, float, Decimal)):
        return str(value)
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"No SQL literal for {type(value).__name__}.")


def day(as_of: date | None) -> str:
    """Return a date literal, or ``current_date()`` (evaluated at query time) if ``as_of`` is None."""
    return "current_date()" if as_of is None else literal(as_of)


def quote_identifier(name: str) -> str:
    """Quote a single identifier with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def in_list(column: str, values: Iterable[object]) -> str:
    """Return ``column IN (...)``, or ``false`` if ``values`` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"{column} IN ({values_sql})" if values_sql else "false"


def case_when(cases: Iterable[tuple[str, object]], otherwise: str) -> str:
    """Build a CASE expression from (condition, value) pairs, defaulting to the SQL expression ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def format_options(options: Mapping[str, str]) -> str:
    """Format the parenthesized key-value list for an OPTIONS, TBLPROPERTIES or WITH clause."""
    return (
        "("
        + ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in options.items()
        )
        + ")"
    )


def extract_identifiers(*expressions: str) -> set[str]:
    """Return the lowercased tokens in the expressions that could be column names."""
    return {
        name.lower()
        for expression in expressions
        for name in _LITERAL_OR_IDENTIFIER.findall(expression)
        if name
    }


def rename_identifiers(expression: str, renames: Mapping[str, str]) -> str:
    """Rename the column references in a SQL expression according to ``renames``."""
    return _LITERAL_OR_IDENTIFIER.sub(
        lambda match: renames.get(match[0].lower(), match[0]), expression
    )


def sql_over(
    dataframes: Mapping[str, DataFrame], build_query: Callable[[Mapping[str, str]], str]
) -> DataFrame:
    """Run a SQL query against DataFrames, binding each one in place of its table name."""
    spark = next(iter(dataframes.values())).sparkSession
    # Spark uncaches a DataFrame that was bound to a query, so bind a no-op filter over it instead.
    bindings = {name: df.where("true") for name, df in dataframes.items()}
    return spark.sql(
        build_query({name: f"{{{name}}}" for name in dataframes}), **bindings
    )


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], **schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Keyword arguments map column names to SQL types."""
    row_literals = [f"({', '.join(map(literal, row))})" for row in rows]
    values_sql = ", ".join(row_literals) or f"({', '.join('NULL' for _ in schema)})"
    columns = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values_sql} AS t({', '.join(schema)}) WHERE {bool(row_literals)}"
    )
