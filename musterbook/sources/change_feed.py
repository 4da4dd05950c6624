"""Change data capture (CDC): keep a history table replica in sync with a feed of inserts, updates and deletes."""

from __future__ import annotations

from datetime import date

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.codes import ACTIVE
from musterbook.functions.figures import exact_sum, null_as_false
from musterbook.operators.effective_dating import get_jobs_as_of_sql
from musterbook.rules import REPORT_DATE
from musterbook.session import materialize
from musterbook.sources.standard import TABLE_SCHEMAS
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import Target

ACTIVE_JOBS_VIEW = "vw_active_jobs"
_AMBIGUOUS_UPSERTS_MESSAGE = "The feed has upserts that differ and can't be ordered"


def merge_feed(
    feed: DataFrame, table: str, target: Target, sequence_column: str | None = None
) -> None:
    """Merge a batch of changes into the target's replica of a standard table whose key includes ``effdt``.

    Rows where ``deleted`` is true delete their key; all others are upserted. Within a batch, deletes take precedence
    over upserts and duplicates are dropped. If a key has several upserts, the latest by ``sequence_column`` is applied
    (by default ``lastupddttm``, if present). If the latest upserts tie with different values, the batch is rejected.

    Reapplying a batch is idempotent. The first batch creates the replica, which is partitioned by year so that
    changes to recent rows leave most of the history untouched.
    """
    schema = TABLE_SCHEMAS[table]
    key_columns = list(TABLE_SCHEMAS[table].key)
    if "effdt" not in key_columns:
        raise ValueError(f"{table} is not a history table.")
    feed_columns = {column.lower() for column in feed.columns}
    typed_df = feed.withColumns(
        {column: F.col(column).cast(dtype) for column, dtype in schema.columns.items()}
    )
    is_deleted = null_as_false("deleted") if "deleted" in feed_columns else F.lit(False)
    order_columns = [
        is_deleted.alias("deleted"),
        *([sequence_column] if sequence_column else feed_columns & {"lastupddttm"}),
    ]
    # xxhash64 skips nulls, so hash the null flags too. Tied rows conflict if their max and min hashes differ.
    row_hash = F.xxhash64(*schema.values, *map(F.isnull, schema.values))
    latest_df = typed_df.groupBy(*key_columns).agg(
        F.max(
            F.struct(
                *order_columns,
                row_hash.alias("content"),
                F.struct(*schema.values).alias("row"),
            )
        ).alias("last"),
        F.max(F.struct(*order_columns, F.bitwise_not(row_hash).alias("content"))).alias(
            "rival"
        ),
    )
    # The merge evaluates ``deleted`` for every key before writing, so raising on conflicts there avoids an extra pass.
    has_conflict = F.expr("NOT last.deleted AND last.content <> ~rival.content")
    key_json = F.to_json(F.struct(*key_columns), {"ignoreNullFields": "false"})
    conflict_error = F.raise_error(
        F.format_string(f"{_AMBIGUOUS_UPSERTS_MESSAGE}, such as those of %s.", key_json)
    )
    delete_flag = F.when(has_conflict, conflict_error).otherwise(F.col("last.deleted"))
    changes_df = latest_df.select(
        *key_columns,
        "last.row.*",
        F.year("effdt").alias("effective_year"),
        delete_flag.alias("deleted"),
    )
    replica = StoredTable(
        target, table, "Kept current from the change feed", partition="effective_year"
    )
    try:
        replica.merge(changes_df, key_columns, "deleted")
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if message.startswith(_AMBIGUOUS_UPSERTS_MESSAGE):
            raise ValueError(message) from None
        raise


def merge_source_updates(
    feed: DataFrame, target: Target, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Merge a feed into the target's job table and return headcount and payroll by department, before and after.

    The 'before' and 'after' stages read the same active jobs view, which needs no rebuild after the merge.
    """

    def summarize_departments(stage: str) -> DataFrame:
        return (
            target.read(ACTIVE_JOBS_VIEW)
            .groupBy(F.lit(stage).alias("stage"), "deptid")
            .agg(
                F.count_distinct("emplid").alias("headcount"),
                exact_sum("annual_rt").alias("total_salary_cost"),
            )
        )

    effective_jobs_sql = get_jobs_as_of_sql(target.qualified("ps_job"), as_of)
    active_jobs_sql = (
        f"SELECT * EXCEPT (effective_year) FROM ({effective_jobs_sql}) WHERE {ACTIVE}"
    )
    target.publish_view(
        ACTIVE_JOBS_VIEW, active_jobs_sql, "The job rows in force that are active"
    )
    before_df = materialize(summarize_departments("before"))
    merge_feed(feed, "ps_job", target)
    return before_df.unionByName(summarize_departments("after"))
