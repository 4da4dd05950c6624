"""Adapters that map source tables to the standard schema, so views and metrics need no source-specific logic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from musterbook.functions.sqltext import case_when, literal
from musterbook.sources.standard import TABLE_SCHEMAS

_MIN_EFFECTIVE_DATE = literal(date.min)


@dataclass(frozen=True)
class Adapter:
    """Maps a source table with a different schema to the standard columns.

    Attributes:
        columns: a SQL expression for each standard column that is missing or stored differently in the source.
        where: a filter predicate on the source rows, for example to select one set ID.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    where: str = "true"

    def select_list(self, standard_name: str) -> list[str]:
        """Return a SQL expression for each column of a standard table, cast to its standard type."""
        columns = TABLE_SCHEMAS[standard_name].columns.items()
        return [
            f"CAST({self.columns.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in columns
        ]

    def apply(self, df: DataFrame, standard_name: str) -> DataFrame:
        """Filter ``df`` and project it to the schema of a standard table."""
        return df.where(self.where).selectExpr(*self.select_list(standard_name))


def recode(column: str, codes: Mapping[object, str]) -> str:
    """Return a SQL expression that maps source values to standard codes. Unmapped values become null."""
    return case_when(
        (
            (f"{column} = {literal(source_value)}", code)
            for source_value, code in codes.items()
        ),
        "NULL",
    )


# Legacy HR systems store one undated row per person. Treat it as the primary name, effective on all dates.
UNDATED_PERSON_ADAPTER = Adapter({"effdt": _MIN_EFFECTIVE_DATE, "name_type": "'PRI'"})
UNDATED_PERSON_TABLE = "ps_personal_data"
PERSON_TABLES = ("ps_person", "ps_names", "ps_pers_data_effdt")


def build_learning_history_adapter(
    columns: Mapping[str, str], codes: Mapping[str, Mapping[object, str]]
) -> Adapter:
    """Build an adapter that maps a learning management system's history table to ``ps_training``.

    ``columns`` maps standard column names to source columns; unmapped standard columns are null.
    ``codes`` maps source values to standard codes, keyed by standard column name.
    """
    expressions = dict.fromkeys(TABLE_SCHEMAS["ps_training"].columns, "NULL")
    unknown_columns = sorted({*columns, *codes} - set(expressions))
    if unknown_columns:
        raise ValueError(f"ps_training has no column {', '.join(unknown_columns)}.")
    for standard_column, source_column in columns.items():
        expressions[standard_column] = (
            recode(source_column, codes[standard_column])
            if standard_column in codes
            else source_column
        )
    return Adapter(expressions)
