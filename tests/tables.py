"""Builders for small HR test tables. All people, names and amounts in the tests are fictitious."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from musterbook.sources.mapping import SITE_PREFIX
from musterbook.sources.standard import TABLE_SCHEMAS, REQUIRED_TABLES

DEFAULT_TABLES = (
    *REQUIRED_TABLES,
    "ps_divers_ethnic",
    "ps_health_benefit",
    "ps_leave_accrual",
    "ps_training",
)
# These tables are stored with the site-specific prefix.
SITE_TABLES = (
    "ps_compensation",
    "tl_rptd_time",
    "tl_payable_time",
    "ps_actn_reason_tbl",
)

_DEFAULTS = dict(
    empl_rcd=0,
    effdt="2020-01-01",
    effseq=0,
    seq_nbr=0,
    empl_status="A",
    eff_status="A",
    name_type="PRI",
)
_ARROW_TYPES = dict(
    STRING=pa.string(),
    INT=pa.int32(),
    BIGINT=pa.int64(),
    DATE=pa.date32(),
    TIMESTAMP_NTZ=pa.timestamp("us"),
)
_PARSERS = dict(
    STRING=str,
    INT=int,
    BIGINT=int,
    DATE=date.fromisoformat,
    TIMESTAMP_NTZ=datetime.fromisoformat,
)


class HrTables:
    """Test rows keyed by standard table name.

    Dates and amounts may be passed as strings. Omitted columns without a default are null.
    """

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {
            name: [] for name in (*DEFAULT_TABLES, *SITE_TABLES)
        }

    def add(self, table: str, **values: object) -> None:
        columns = TABLE_SCHEMAS[table].columns
        assert set(values) <= set(
            columns
        ), f"{table} has no {set(values) - set(columns)}"
        merged_values = _DEFAULTS | values
        row = {
            column: _parse_value(merged_values.get(column), sql_type)
            for column, sql_type in columns.items()
        }
        self.rows.setdefault(table, []).append(row)

    def job(self, emplid: str, effdt: object, **values: object) -> None:
        self.add("ps_job", emplid=emplid, effdt=effdt, **values)

    def hire(self, emplid: str, **values: object) -> None:
        """Add the rows required for a job to appear on the roster, routing each value to the tables with that column."""
        tables = (
            "ps_job",
            "ps_employment",
            "ps_person",
            "ps_names",
            "ps_pers_data_effdt",
        )
        assert set(values) <= {
            column for table in tables for column in TABLE_SCHEMAS[table].columns
        }
        person_exists = any(row["emplid"] == emplid for row in self.rows["ps_person"])
        for table in tables[:2] if person_exists else tables:
            table_values = {
                column: value
                for column, value in values.items()
                if column in TABLE_SCHEMAS[table].columns
            }
            self.add(table, emplid=emplid, **table_values)

    def frames(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {
            name: spark.createDataFrame(make_arrow_table(name, rows))
            for name, rows in self.rows.items()
        }

    def write(self, data_dir: Path, part: str = "part-0") -> str:
        """Write a Parquet part file to each table's directory under ``data_dir``."""
        for name, rows in self.rows.items():
            write_rows(data_dir, name, rows, part)
        return str(data_dir)


def write_rows(data_dir: Path, table: str, rows: Iterable[Mapping], part: str) -> None:
    table_dir = (
        data_dir / f"{SITE_PREFIX if table in SITE_TABLES else ''}{table}.parquet"
    )
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / f"{part}.parquet")


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = [
        (column, _arrow_type(sql_type))
        for column, sql_type in TABLE_SCHEMAS[table].columns.items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def _arrow_type(sql_type: str) -> pa.DataType:
    return _ARROW_TYPES.get(sql_type) or pa.decimal128(
        *map(int, sql_type.removeprefix("DECIMAL").strip("()").split(","))
    )


def _parse_value(value: object, sql_type: str) -> object:
    return None if value is None else _PARSERS.get(sql_type, Decimal)(str(value))
