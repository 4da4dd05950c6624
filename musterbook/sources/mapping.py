"""Mapping from standard table names to physical source tables.

Jobs reference tables by standard name only, so they run unchanged on a folder of files, a catalog
schema, a live database behind a foreign catalog, or DataFrames supplied by the caller.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.sqltext import (
    inline_table,
    literal,
    format_options,
    quote_identifier,
)
from musterbook.sources.adapters import (
    PERSON_TABLES,
    UNDATED_PERSON_ADAPTER,
    UNDATED_PERSON_TABLE,
    Adapter,
)
from musterbook.sources.files import (
    READ_OPTIONS,
    qualify_path,
    base_name,
    detect_file_format,
    is_path,
    list_folder,
    get_modification_time,
)
from musterbook.sources.standard import (
    CANDIDATE_NAMES,
    OPTIONAL_COLUMNS,
    TABLE_SCHEMAS,
    REQUIRED_TABLES,
)
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import Target

MAPPING_TABLE = "table_mapping"
# Conventional prefix for custom tables that a site has added to its HR system.
SITE_PREFIX = "xx_"


class MissingTablesError(KeyError):
    """Raised when required tables are neither discovered nor mapped by an override."""

    def __init__(self, names: Iterable[str]):
        self.names = list(names)
        super().__init__(
            f"No source table is mapped for {', '.join(self.names)}. Add an override for each."
        )

    def __str__(self) -> str:
        return self.args[0]


class MissingColumnsError(ValueError):
    """Raised when mapped tables lack columns the views need. ``columns`` is a sorted list of table.column names."""

    def __init__(self, missing_by_table: Mapping[str, Sequence[str]]):
        self.columns = sorted(
            f"{table}.{column}"
            for table, columns in missing_by_table.items()
            for column in columns
        )
        details = " ".join(
            describe_missing_columns(table, columns)
            for table, columns in missing_by_table.items()
        )
        super().__init__(
            f"{details} Map such a table with an adapter that supplies them."
        )


def describe_missing_columns(table: str, columns: Sequence[str]) -> str:
    return f"{table} lacks the columns {', '.join(columns)}."


@dataclass(frozen=True)
class SourceTable:
    """The location and read configuration of a source table.

    Attributes:
        location: a path or a fully qualified catalog table name.
        format: the file format for a path; inferred from file extensions if omitted.
        options: reader options, such as a CSV delimiter or JDBC partitioning.
        adapter: converts the source schema to the standard schema.
        schema: the file schema, if it differs from the standard one. Optional for Parquet and ORC.
    """

    location: str
    format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    adapter: Adapter | None = None
    schema: str | None = None

    @property
    def name(self) -> str:
        """The lowercase source table name, without folder, extension, catalog or schema."""
        if is_path(self.location):
            return base_name(self.location).partition(".")[0].lower()
        return self.location.rpartition(".")[2].strip("`").lower()

    @property
    def read_options(self) -> dict[str, str]:
        return {**READ_OPTIONS.get(self.format, {}), **self.options}

    def completed(self, spark: SparkSession, standard_name: str) -> SourceTable:
        """Return a copy with defaults resolved: any built-in adapter and, for files, the format and schema."""
        is_undated = (
            standard_name in PERSON_TABLES and self.name == UNDATED_PERSON_TABLE
        )
        adapter = self.adapter or (UNDATED_PERSON_ADAPTER if is_undated else None)
        if not is_path(self.location):
            return replace(self, adapter=adapter)
        file_format = self.format or detect_file_format(spark, self.location)
        if file_format is None:
            raise ValueError(
                f"Can't tell the format of {self.location}; map {standard_name} with one."
            )
        default_schema = None if self.adapter else TABLE_SCHEMAS[standard_name].schema
        location = qualify_path(spark, self.location)
        return replace(
            self,
            location=location,
            format=file_format,
            adapter=adapter,
            schema=self.schema or default_schema,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source table without applying the adapter."""
        reader = spark.read.options(**self.read_options)
        return (
            reader.load(self.location, self.format, self.schema)
            if self.format
            else reader.table(self.location)
        )

    def stored_types(self, spark: SparkSession) -> dict[str, str]:
        """Return the source column types. CSV exposes only column names, and JSON nothing without a full scan."""
        schema_source = self if self.format == "json" else replace(self, schema=None)
        types = {
            column.lower(): dtype.upper()
            for column, dtype in schema_source.read(spark).dtypes
        }
        if self.format == "csv" and self.schema:
            declared_types = {
                column.lower(): dtype.upper()
                for column, dtype in self.read(spark).dtypes
            }
            return {
                column: declared_types.get(column, dtype)
                for column, dtype in types.items()
            }
        return types

    def absent(self, standard_name: str, source_columns: Iterable[str]) -> list[str]:
        """Return the standard columns that are neither in ``source_columns`` nor supplied by the adapter."""
        available_columns = {
            *source_columns,
            *(self.adapter.columns if self.adapter else ()),
        }
        return [
            column
            for column in TABLE_SCHEMAS[standard_name].columns
            if column not in available_columns
        ]

    def standardized(self, df: DataFrame, standard_name: str) -> DataFrame:
        """Convert ``df`` to the standard schema by applying the adapter, if there is one."""
        return self.adapter.apply(df, standard_name) if self.adapter else df


Overrides = Mapping[str, str | SourceTable]


class TableMapping(Mapping[str, DataFrame]):
    """A mapping from standard table names to DataFrames in the standard schema.

    A table's files are listed once, on first access, so all steps of a job see the same files. Its columns
    are validated at the same time, because Spark would silently read a missing column as null.
    """

    def __init__(self, spark: SparkSession, sources: Mapping[str, SourceTable]):
        self.spark = spark
        self.sources = dict(sources)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self.checked(name)
            self._opened[name] = source.standardized(source.read(self.spark), name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self.sources

    def __iter__(self) -> Iterator[str]:
        return iter(self.sources)

    def __len__(self) -> int:
        return len(self.sources)

    def checked(self, name: str) -> SourceTable:
        """Return the source table after validating that it is mapped and has the required columns."""
        require_tables(self, [name])
        _require_columns(self.spark, self.sources[name], name)
        return self.sources[name]

    def only(self, names: Iterable[str]) -> TableMapping:
        """Return a mapping restricted to the given tables."""
        return TableMapping(
            self.spark, {name: self.sources[name] for name in names if name in self}
        )

    def save(self, target: Target) -> None:
        """Overwrite the target's mapping table so that later jobs and other sessions can load it."""
        entries = []
        for name, source in self.sources.items():
            read_config = asdict(source)
            entries.append((name, read_config.pop("location"), json.dumps(read_config)))
        mapping_df = inline_table(
            self.spark,
            entries,
            standard_name="STRING",
            actual_table="STRING",
            reading="STRING",
        )
        StoredTable(
            target, MAPPING_TABLE, "The stored table behind each standard name"
        ).replace(mapping_df.coalesce(1))

    @classmethod
    def load(cls, target: Target) -> TableMapping:
        """Load the mapping saved in the target."""
        if not target.exists(MAPPING_TABLE):
            raise LookupError(
                f"{target.schema} has no table mapping yet; configure the sources first."
            )
        sources = {}
        for name, location, config_json in target.read(MAPPING_TABLE).collect():
            read_config = json.loads(config_json)
            adapter_config = read_config.pop("adapter")
            sources[name] = SourceTable(
                location,
                adapter=adapter_config and Adapter(**adapter_config),
                **read_config,
            )
        return cls(target.spark, sources)

    def relation(self, name: str, target: Target) -> str:
        """Return a SQL relation that lets views in the target read a table in the standard schema."""
        source = self.checked(name)
        if source.format:
            table_ref = _register_external_table(source, name, target)
        else:
            table_ref = (
                f"{source.location} WITH {format_options(source.options)}"
                if source.options
                else source.location
            )
        if source.adapter is None:
            return table_ref
        return f"(SELECT {', '.join(source.adapter.select_list(name))} FROM {table_ref} WHERE {source.adapter.where})"


def _require_columns(
    spark: SparkSession, source: SourceTable, standard_name: str
) -> None:
    """Raise if files read with an explicit schema lack required columns. Other sources fail without this check."""
    if source.format not in (None, "json") and source.schema:
        options = tuple(source.options.items())
        source_columns = _read_column_names(
            spark,
            source.location,
            source.format,
            options,
            get_modification_time(spark, source.location),
        )
        missing = [
            column
            for column in source.absent(standard_name, source_columns)
            if column not in OPTIONAL_COLUMNS
        ]
        if source_columns and missing:
            raise MissingColumnsError({standard_name: missing})


@lru_cache(maxsize=256)
def _read_column_names(
    spark: SparkSession, location: str, kind: str, options: tuple, modified: int
) -> tuple[str, ...]:
    """Return the column names (empty if no files exist yet). Runs a Spark job, so it is cached by modification time."""
    source = SourceTable(location, kind, dict(options))
    return (
        tuple(source.stored_types(spark))
        if replace(source, schema="any STRING").read(spark).inputFiles()
        else ()
    )


def _register_external_table(
    source: SourceTable, standard_name: str, target: Target
) -> str:
    """Register files as an external table. Its name includes a read config hash, so remapping never drops a table."""
    name = f"source_{standard_name}_{sha256(repr(source).encode()).hexdigest()[:8]}"
    if target.exists(name):
        target.spark.catalog.refreshTable(target.qualified(name))
    else:
        columns_clause = f"({source.schema})" if source.schema else ""
        options_clause = (
            f"OPTIONS {format_options(source.read_options)}"
            if source.read_options
            else ""
        )
        target.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {target.qualified(name)} {columns_clause} "
            f"USING {source.format} {options_clause} LOCATION {literal(source.location)}"
        )
    return target.qualified(name)


Tables = Mapping[str, DataFrame]
Source = str | Tables

# Views and streams need table locations, which plain DataFrames don't expose.
StoredSource = str | TableMapping


def list_source_tables(spark: SparkSession, source: str) -> dict[str, SourceTable]:
    """Return all tables in a folder or catalog schema, keyed by lowercase table name."""
    if is_path(source):
        locations = list_folder(spark, source)
    else:
        table_rows = (
            spark.sql(f"SHOW TABLES IN {source}").where("NOT isTemporary").collect()
        )
        locations = sorted(
            f"{source}.{quote_identifier(row.tableName)}" for row in table_rows
        )
    return {table.name: table for table in map(SourceTable, reversed(locations))}


def discover_tables(
    spark: SparkSession, source: StoredSource, overrides: Overrides | None = None
) -> TableMapping:
    """Map each standard name to its override, or else to the first candidate name found in ``source``.

    ``source`` is a folder, a catalog schema, or an existing mapping to which only the overrides are applied.
    """
    overrides = overrides or {}
    unknown_names = sorted(set(overrides) - set(TABLE_SCHEMAS))
    if unknown_names:
        raise ValueError(
            f"Overrides for unknown standard tables: {', '.join(unknown_names)}."
        )
    discovered = (
        _match_candidate_names(list_source_tables(spark, source))
        if isinstance(source, str)
        else source.sources
    )
    override_tables = {
        name: SourceTable(table) if isinstance(table, str) else table
        for name, table in overrides.items()
    }
    return TableMapping(
        spark,
        {
            name: table.completed(spark, name)
            for name, table in (discovered | override_tables).items()
        },
    )


def _match_candidate_names(
    source_tables: Mapping[str, SourceTable],
) -> dict[str, SourceTable]:
    matches = {
        name: [alias for alias in aliases if alias in source_tables]
        for name, aliases in CANDIDATE_NAMES.items()
    }
    return {
        name: source_tables[candidates[0]]
        for name, candidates in matches.items()
        if candidates
    }


class _DataFrameTables(dict[str, DataFrame]):
    """DataFrames keyed by standard name. Like TableMapping, raises MissingTablesError for a missing table."""

    def __missing__(self, name: str) -> DataFrame:
        raise MissingTablesError([name])


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Discover the tables in a folder or schema. A mapping or dict of DataFrames by standard name is used as is."""
    if isinstance(source, str):
        return discover_tables(spark, source)
    return _DataFrameTables(source) if isinstance(source, dict) else source


def open_site_tables(
    spark: SparkSession, source: Source, prefix: str = SITE_PREFIX
) -> Tables:
    """Like :func:`open_tables`, but fall back to the site-prefixed name for tables not otherwise found in ``source``."""
    if not isinstance(source, str):
        return open_tables(spark, source)
    tables = list_source_tables(spark, source)
    unmatched_names = (
        name for name in TABLE_SCHEMAS if name not in _match_candidate_names(tables)
    )
    return discover_tables(
        spark,
        source,
        {
            name: tables[prefix + name]
            for name in unmatched_names
            if prefix + name in tables
        },
    )


def resolve_tables(target: Target, source: Source) -> Tables:
    """Return a job's source tables. A folder or schema is scanned only if the target has no saved mapping."""
    if isinstance(source, str) and target.exists(MAPPING_TABLE):
        return TableMapping.load(target)
    return open_tables(target.spark, source)


def require_tables(tables: Tables, names: Iterable[str] = REQUIRED_TABLES) -> None:
    """Raise :class:`MissingTablesError` if any of the named tables are unmapped, listing all that are."""
    missing = [name for name in names if name not in tables]
    if missing:
        raise MissingTablesError(missing)
