"""Incrementally maintain each job's effective row from a stream of job rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.functions.sqltext import literal
from musterbook.operators.effective_dating import (
    JOB_KEY,
    JOB_ORDER,
    job_window,
    get_jobs_as_of,
    get_jobs_as_of_sql,
    get_latest_rows,
)
from musterbook.operators.joins import (
    is_broadcastable,
    filter_by_batch_keys,
    estimate_size_bytes,
)
from musterbook.sources.standard import TABLE_SCHEMAS
from musterbook.sources.stored_table import StoredTable
from musterbook.sources.target import Target

BASE = -1
COMPACT_AFTER_BATCHES = 24
# Compact delta partitions into the base once they are too large to broadcast and reach this fraction of its size.
_BASE_SHARE = 0.05
_AS_OF_PROPERTY = "musterbook.as_of"


class CurrentJobsTable:
    """A table holding the selected ``columns`` of each job's row effective on ``as_of``, created if it doesn't exist.

    It has a base partition and one delta partition per recent batch, each sorted by employee ID. An upsert writes only
    its own rows. Accumulated deltas are compacted into one, and the base is rewritten only once they reach a fraction of
    its size, which bounds amortized write amplification. Future-dated rows are retained so that a later run can
    resume with a later ``as_of``.
    """

    def __init__(self, target: Target, name: str, columns: Sequence[str], as_of: date):
        self.table = StoredTable(
            target,
            name,
            "The job rows that are or will be in force, by batch",
            "batch",
            "emplid",
        )
        self.columns = [*JOB_KEY, *JOB_ORDER, *columns]
        self.as_of = as_of
        schema = ", ".join(
            f"{column} {TABLE_SCHEMAS['ps_job'].columns[column]}"
            for column in self.columns
        )
        self.table.create(StructType.fromDDL(f"{schema}, next_effdt DATE, batch INT"))
        last_as_of = date.fromisoformat(
            self.table.properties().get(_AS_OF_PROPERTY, str(as_of))
        )
        if as_of < last_as_of:
            raise ValueError(
                f"{self.table.qualified} has reached {last_as_of} and can't go back to {as_of}."
            )
        self.table.set_properties({_AS_OF_PROPERTY: str(as_of)})

    def batches(self) -> list[int]:
        """Return the sorted IDs of the batches that have a delta partition."""
        return sorted(set(map(int, self.table.partitions())) - {BASE})

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch to its own partition. A replay overwrites the previous attempt."""
        self._compact(
            [stored_id for stored_id in self.batches() if stored_id < batch_id]
        )
        self.table.replace_partitions(self._survivors(batch_df, batch_id))

    def load_or_upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Like :meth:`upsert`, but write batch 0 directly to the base. :meth:`around` can't be used for that batch."""
        self.upsert(batch_df, batch_id or BASE)

    def in_force(self) -> DataFrame:
        """Return each job's row effective on ``as_of``."""
        return self.table.spark.sql(self.in_force_sql())

    def in_force_sql(self) -> str:
        """Return the view SQL for :meth:`in_force`. Only employees with delta rows are ranked; other base rows are read as is."""
        select_list = ", ".join(self.columns)
        as_of_sql = literal(self.as_of)
        is_effective = (
            f"effdt <= {as_of_sql} AND (next_effdt > {as_of_sql} OR next_effdt IS NULL)"
        )
        base_sql = f"(SELECT {select_list} FROM {self.table.qualified} WHERE batch = {BASE} AND {is_effective})"
        delta_sql = (
            f"(SELECT {select_list} FROM {self.table.qualified} WHERE batch > {BASE})"
        )
        unchanged_sql, affected_sql = (
            f"SELECT * FROM {base_sql} {join_type} JOIN {delta_sql} USING (emplid)"
            for join_type in ("ANTI", "SEMI")
        )
        return f"{unchanged_sql} UNION ALL {get_jobs_as_of_sql(f'({affected_sql} UNION ALL {delta_sql})', self.as_of)}"

    def around(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the effective rows before and after a stored batch, for all jobs of the employees in that batch."""
        batch_df = self.table.read([batch_id])
        prior_df = filter_by_batch_keys(
            self.table.read().where(F.col("batch") < batch_id), batch_df, "emplid"
        )
        return get_jobs_as_of(prior_df, self.as_of), get_jobs_as_of(
            prior_df.unionByName(batch_df), self.as_of
        )

    def _compact(self, prior_batch_ids: Sequence[int]) -> None:
        if not prior_batch_ids:
            return
        delta_df = self.table.read(prior_batch_ids)
        base_df = self.table.read([BASE])
        exceeds_threshold = not is_broadcastable(delta_df) and estimate_size_bytes(
            delta_df
        ) >= _BASE_SHARE * estimate_size_bytes(base_df)
        if exceeds_threshold or str(BASE) not in self.table.partitions():
            self.table.replace_partitions(
                self._survivors(base_df.unionByName(delta_df), BASE), prior_batch_ids
            )
        elif len(prior_batch_ids) >= COMPACT_AFTER_BATCHES:
            self.table.replace_partitions(
                self._survivors(delta_df, prior_batch_ids[-1]), prior_batch_ids
            )

    def _survivors(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate to each job's latest row on or before ``as_of``, plus its latest row per future effective date."""
        keyed_df = df.withColumn("_place", F.greatest("effdt", F.lit(self.as_of)))
        derived_columns = F.lead("effdt").over(job_window()).alias("next_effdt"), F.lit(
            batch_id
        ).alias("batch")
        return get_latest_rows(keyed_df, (*JOB_KEY, "_place"), JOB_ORDER).select(
            *self.columns, *derived_columns
        )
