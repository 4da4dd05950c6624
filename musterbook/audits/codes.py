"""Audits for unmapped codes and orphan keys in the source tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.codes import CODE_LISTS, is_listed, label
from musterbook.operators.joins import broadcast_if_small, union_all
from musterbook.plans.parts import LOOKUPS
from musterbook.sources.mapping import Source, Tables, open_tables

# Foreign key columns that reference the person table, by source table.
PERSON_COLUMNS = {
    "ps_job": ("emplid", "supervisor_id"),
    "ps_health_benefit": ("emplid",),
    "ps_leave_accrual": ("emplid",),
    "ps_training": ("emplid",),
}
_ORPHAN_COLUMNS = ["source_column", "orphan_value"]


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find department, location, job code and person keys with no row of any date in their master table."""
    tables = open_tables(spark, source)
    return _find_orphan_setup_codes(tables).unionByName(_find_orphan_person_ids(tables))


def code_label_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List each code in the columns the views decode, with its label and whether it is in the code list.

    A code that isn't ``listed`` appears in reports as its raw value or is masked by a fallback label.
    """

    def dispatch_by_column(build_expr: Callable[[str, str], str]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("column_name") == name, F.expr(build_expr(name, "code")))
                for name in CODE_LISTS
            )
        )

    tables = open_tables(spark, source)
    key_cols = ["column_name", "code"]
    columns_by_table = defaultdict(dict)
    for column, code_list in CODE_LISTS.items():
        if code_list.table in tables:
            columns_by_table[code_list.table][column] = column
    return (
        union_all(
            [
                tables[table].select(_unpivot_columns(columns, key_cols))
                for table, columns in columns_by_table.items()
            ]
        )
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
        .select(
            *key_cols,
            dispatch_by_column(label).alias("label"),
            dispatch_by_column(is_listed).alias("listed"),
            "row_count",
        )
    )


def _find_orphan_setup_codes(tables: Tables) -> DataFrame:
    """Find codes missing from the setup tables. These tables are small, so the anti join runs before aggregation."""
    lookups = {f"ps_job.{part.on}": part for part in LOOKUPS}
    refs_df = tables["ps_job"].select(
        _unpivot_columns(
            {name: part.on for name, part in lookups.items()}, _ORPHAN_COLUMNS
        ),
        "emplid",
    )
    known_df = union_all(
        [
            tables[part.table].select(
                _unpivot_columns({name: part.on}, _ORPHAN_COLUMNS)
            )
            for name, part in lookups.items()
        ]
    )
    return _count_references(
        refs_df.join(broadcast_if_small(known_df), _ORPHAN_COLUMNS, "left_anti")
    )


def _find_orphan_person_ids(tables: Tables) -> DataFrame:
    """Find IDs missing from the person table. That table is large, so aggregate first and look up each ID once.

    Uses a left join because Spark would push an anti join below the aggregation.
    """
    ref_dfs = [
        tables[table].select(
            _unpivot_columns(
                {f"{table}.{column}": column for column in columns}, _ORPHAN_COLUMNS
            ),
            "emplid",
        )
        for table, columns in PERSON_COLUMNS.items()
        if table in tables
    ]
    counts_df = _count_references(union_all(ref_dfs))
    known_df = tables["ps_person"].select("emplid")
    return (
        counts_df.join(known_df, F.col("orphan_value") == F.col("emplid"), "left")
        .where("emplid IS NULL")
        .drop("emplid")
    )


def _count_references(refs_df: DataFrame) -> DataFrame:
    agg_exprs = (
        F.count("*").alias("row_count"),
        F.count_distinct("emplid").alias("people"),
    )
    return (
        refs_df.dropna(subset=["orphan_value"])
        .groupBy(*_ORPHAN_COLUMNS)
        .agg(*agg_exprs)
    )


def _unpivot_columns(columns: Mapping[str, str], output_cols: Sequence[str]) -> Column:
    """Unpivot ``columns`` into one (tag, value) row per column, aliased as the two ``output_cols``."""
    stack_args = (
        arg for tag, column in columns.items() for arg in (F.lit(tag), F.col(column))
    )
    return F.stack(F.lit(len(columns)), *stack_args).alias(*output_cols)
