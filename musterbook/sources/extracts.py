"""Load CSV extracts into a standard table exactly once per file, quarantining malformed rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.sqltext import quote_identifier
from musterbook.operators.joins import union_all
from musterbook.sources.files import READ_OPTIONS
from musterbook.sources.standard import TABLE_SCHEMAS
from musterbook.sources.target import TargetLike, open_target
from musterbook.streaming.runner import Pace, run_stream, stream_files

_CORRUPT_RECORD_COLUMN = "unsplit_line"
_OPTIONS = {
    **READ_OPTIONS["csv"],
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "recursiveFileLookup": "true",
}

# Required value formats. Spark's casts alone would accept '2024' or '2024-03-05 junk' as a date, and would round
# an amount with too many decimal places.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    "DATE": _DATE_PATTERN,
    "TIMESTAMP_NTZ": _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(\.\d{1,6}0*)?",
}


@dataclass(frozen=True)
class LoadResult:
    """The valid and quarantined rows from all loads so far. Both include a ``source_file`` column."""

    rows: DataFrame
    quarantined: DataFrame


def load_extracts(
    spark: SparkSession,
    landing: str,
    table: str,
    target: TargetLike = None,
    files_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> LoadResult:
    """Incrementally load new files under ``landing`` into the standard table ``table``.

    A row with the wrong number of fields, or a value that fails strict type validation, is quarantined
    with its raw text and the reason. Valid and invalid rows are written to two partitions in a single file sink
    commit, so an interrupted run can't load a file twice or partially. They are exposed as the views ``<table>``
    and ``<table>_quarantine``, so the target can serve as a source for the setup.

    The files must have the table's columns in order. ``options`` are passed to Spark's CSV reader.
    """
    target = open_target(spark, target)
    columns = TABLE_SCHEMAS[table].columns
    trigger = Pace(files_per_batch=files_per_batch)
    raw_schema = ", ".join(
        f"{column} STRING" for column in (*columns, _CORRUPT_RECORD_COLUMN)
    )
    validated_df = _validate_rows(
        stream_files(
            spark, landing, "csv", raw_schema, {**_OPTIONS, **(options or {})}, trigger
        ),
        columns,
    )

    output_dir = f"{target.folder}/{table}_deliveries"
    writer = (
        validated_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{output_dir}/rows")
    )
    run_stream(writer, f"{output_dir}/checkpoint", trigger)

    committed_sql = _committed_rows_sql(validated_df, f"{output_dir}/rows")
    valid_sql = f"SELECT {', '.join(columns)}, source_file FROM {committed_sql} WHERE outcome = 'loaded'"
    quarantine_sql = f"SELECT raw.*, reason, source_file FROM {committed_sql} WHERE outcome = 'quarantined'"
    target.publish_view(table, valid_sql, "The readable rows of the extracts")
    target.publish_view(
        f"{table}_quarantine",
        quarantine_sql,
        "The unreadable rows of the extracts, as they were delivered",
    )
    return LoadResult(target.read(table), target.read(f"{table}_quarantine"))


def load_training_extracts(
    spark: SparkSession, landing: str, target: TargetLike = None
) -> DataFrame:
    """Load new training extracts from a directory and return control totals for all loads so far.

    Totals are grouped by course start year, for reconciliation against the source system.
    """
    result = load_extracts(spark, landing, "ps_training", target)
    is_loaded = F.col("reason").isNull()
    parsed_start_date = _parse_column("course_start_dt", "DATE").alias(
        "course_start_dt"
    )
    return (
        union_all([result.rows, result.quarantined.select(parsed_start_date, "reason")])
        .groupBy(F.year("course_start_dt").alias("start_year"))
        .agg(
            F.count_if(is_loaded).alias("loaded_rows"),
            F.count_if(~is_loaded).alias("quarantined_rows"),
            F.count_if(is_loaded & F.col("course_title").isNull()).alias("null_titles"),
            F.zeroifnull(F.sum(F.length("course_title"))).alias("title_chars"),
        )
    )


def _parse_column(column: str, dtype: str) -> Column:
    """Strictly cast a string column to ``dtype``. Values that are malformed or would need rounding become null."""
    if dtype == "STRING":
        return F.col(column)
    scale = dtype.rstrip(")").partition(",")[2]
    pattern = _PATTERNS_BY_TYPE.get(dtype) or (
        rf"[+-]?\d*(\.\d{{0,{scale}}}0*)?" if scale else r"[+-]?\d+"
    )
    return F.when(
        F.col(column).rlike(rf"\A\s*{pattern}\s*\z"), F.col(column).try_cast(dtype)
    )


def _validate_rows(raw_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast the columns and tag each row with its ``outcome``, plus its ``raw`` text and ``reason`` if quarantined."""
    typed_columns = {
        column: _parse_column(column, dtype) for column, dtype in columns.items()
    }
    errors = [
        F.when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "wrong number of fields")
    ]
    for column, dtype in columns.items():
        if dtype != "STRING":
            errors.append(
                F.when(
                    F.col(column).isNotNull() & typed_columns[column].isNull(),
                    f"{column} is not a {dtype}",
                )
            )
    is_invalid = F.col("reason").isNotNull()
    return raw_df.withColumn(
        "reason", F.nullif(F.concat_ws("; ", *errors), F.lit(""))
    ).select(
        *(value.alias(column) for column, value in typed_columns.items()),
        F.col("_metadata.file_path").alias("source_file"),
        "reason",
        F.when(is_invalid, F.struct(*columns, _CORRUPT_RECORD_COLUMN)).alias("raw"),
        F.when(is_invalid, "quarantined").otherwise("loaded").alias("outcome"),
    )


def _committed_rows_sql(stream_df: DataFrame, sink_dir: str) -> str:
    """Return a SQL relation for the rows a stream has committed to ``sink_dir``.

    Reading the directory by path makes Spark use the sink's commit log and ignore files from failed batches.
    Until the first file is written there is no schema to infer, so an empty relation is returned instead.
    """
    if (
        stream_df.sparkSession.read.schema(stream_df.schema)
        .parquet(sink_dir)
        .inputFiles()
    ):
        return f"parquet.{quote_identifier(sink_dir)}"
    null_columns_sql = ", ".join(
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in stream_df.dtypes
    )
    return f"(SELECT {null_columns_sql} WHERE false)"
