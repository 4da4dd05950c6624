"""Crash-safe writes to Parquet tables in the target schema.

Spark's built-in overwrite deletes the old files before the new ones are in place. Here data is written to a
new folder first, and ``ALTER TABLE`` then points the table, or its partitions, at that location. Each
partition is swapped atomically for readers, and a rerun completes an interrupted write.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.functions.sqltext import literal, format_options, quote_identifier
from musterbook.operators.effective_dating import get_latest_rows
from musterbook.operators.joins import (
    broadcast_if_small,
    filter_by_batch_keys,
    null_safe_join,
    estimate_size_bytes,
)
from musterbook.session import cached
from musterbook.sources.files import base_name, list_folder, make_folder, remove_folder
from musterbook.sources.target import Target

# After an append, compact a partition whose file count exceeds what its size requires by more than this.
SPARE_FILES = 24
_FILE_BYTES = 8 * 1024 * 1024
_WRITE_PREFIX = "write-"


class StoredTable:
    """A table in the target schema, optionally partitioned by a non-null integer or date column.

    Files are sorted by the ``order`` column, if given, so that filters on it can skip most Parquet pages.
    """

    def __init__(
        self,
        target: Target,
        name: str,
        comment: str,
        partition: str | None = None,
        order: str | None = None,
    ):
        self.target = target
        self.name = name
        self.comment = comment
        self.partition = partition
        self.order = order
        self.spark = target.spark
        self.qualified = target.qualified(name)
        self.folder = f"{target.folder}/{name}"
        self._own_folders: set[str] = set()
        self._own_folder_of: dict[str | None, str] = {}

    def exists(self) -> bool:
        return self.target.exists(self.name)

    def create(
        self, schema: StructType, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            folder = f"{self.folder}/rows-{uuid4().hex}"
            make_folder(self.spark, folder)
            self._register(schema, folder, properties)

    def properties(self) -> dict[str, str]:
        """Return the table properties, which jobs use to track their progress."""
        return (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified}").collect())
            if self.exists()
            else {}
        )

    def set_properties(self, properties: Mapping[str, str]) -> None:
        self._alter(f"SET TBLPROPERTIES {format_options(properties)}")

    def partitions(self) -> set[str]:
        """Return the table's partition values as strings."""
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.qualified}").collect()
            if self.exists()
            else []
        )
        return {spec.partition("=")[2] for (spec,) in partition_rows}

    def partitions_of(self, rows: DataFrame) -> list[object]:
        """Return the distinct partition values in ``rows``."""
        return [value for (value,) in rows.select(self.partition).distinct().collect()]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = self.target.read(self.name)
        return (
            df
            if partitions is None
            else df.where(F.col(self.partition).isin(list(partitions)))
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with ``rows`` and read it back."""
        folder = self._write(rows)
        if self.exists():
            self._alter(f"SET LOCATION {literal(folder)}")
        else:
            self._register(rows.schema, folder)
        self._note_own(folder, [None])
        return self.read()

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop any partitions in ``values`` that receive no rows."""
        folder = self._write(rows)
        new_paths = {
            base_name(path).partition("=")[2]: path
            for path in list_folder(self.spark, folder)
        }
        existing_partitions = self.partitions()
        self.create(rows.schema)
        add_clauses = [
            f"{self._spec(value)} LOCATION {literal(new_paths[value])}"
            for value in new_paths.keys() - existing_partitions
        ]
        if add_clauses:
            self._alter(f"ADD {' '.join(sorted(add_clauses))}")
        for value in new_paths.keys() & existing_partitions:
            self._alter(f"{self._spec(value)} SET LOCATION {literal(new_paths[value])}")
        for value in (
            existing_partitions.intersection(map(str, values)) - new_paths.keys()
        ):
            self._alter(f"DROP {self._spec(value)}")
            self._own_folder_of.pop(value, None)
        self._note_own(folder, new_paths)

    def merge(
        self, changes_df: DataFrame, key: Sequence[str], deleted: str | None = None
    ) -> None:
        """Upsert changes (one row per key), and delete the keys whose ``deleted`` column is true.

        The key must determine the partition. Only affected partitions are rewritten.
        """
        upserts_df = (
            changes_df.where(~F.col(deleted)).drop(deleted) if deleted else changes_df
        )
        if not self.partitions():
            self.replace_partitions(upserts_df.hint("rebalance", self.partition))
            return
        with cached(changes_df):
            affected_partitions = self.partitions_of(changes_df)
            unchanged_df = self.read(affected_partitions).join(
                broadcast_if_small(changes_df.select(*key)), list(key), "left_anti"
            )
            self.replace_partitions(
                unchanged_df.unionByName(upserts_df).hint("rebalance", self.partition),
                affected_partitions,
            )

    def insert_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Idempotently append one row for each key that isn't already in the table.

        The key must determine the partition and include the ``order`` column. The existing-key lookup is limited to
        the batch's partitions and ``order`` values. After an interrupted run, call :meth:`recover` first.
        """
        incoming_df = get_latest_rows(rows, key, order=[self.partition])
        if not self.partitions():
            self._append(incoming_df)
            return
        with cached(incoming_df):
            affected_partitions = self.partitions_of(incoming_df)
            existing_keys_df = filter_by_batch_keys(
                self.read(affected_partitions), incoming_df, self.order
            ).select(*key)
            matched_keys_df = null_safe_join(
                existing_keys_df,
                broadcast_if_small(incoming_df.select(*key)),
                key,
                "left_semi",
            )
            self._append(null_safe_join(incoming_df, matched_keys_df, key, "left_anti"))
        self._compact(affected_partitions)

    def recover(self) -> None:
        """Register partitions that an interrupted :meth:`insert_new` wrote but didn't add to the catalog."""
        self.spark.catalog.recoverPartitions(self.qualified)

    def remove_own_superseded_folders(self) -> None:
        """Delete folders that this instance wrote and has since replaced. A stream creates one per batch."""
        for folder in self._own_folders - set(self._own_folder_of.values()):
            remove_folder(self.spark, folder)
            self._own_folders.remove(folder)

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from any run. A retention job may delete them while no writer is active."""
        referenced_names = {
            segment for path in self.read().inputFiles() for segment in path.split("/")
        }
        write_folders = (
            path
            for path in list_folder(self.spark, self.folder)
            if base_name(path).startswith(_WRITE_PREFIX)
        )
        return [
            path for path in write_folders if base_name(path) not in referenced_names
        ]

    def _write(self, rows: DataFrame) -> str:
        if self.exists() and dict(rows.dtypes) != dict(self.read().dtypes):
            raise ValueError(
                f"{self.qualified} has other columns than {', '.join(rows.columns)}; drop it first."
            )
        folder = f"{self.folder}/{_WRITE_PREFIX}{uuid4().hex}"
        self._sorted(rows).write.parquet(folder, partitionBy=self.partition)
        return folder

    def _note_own(self, folder: str, partitions: Iterable[str | None]) -> None:
        """Track a folder written by this instance. Call only after the table has fully switched to it."""
        self._own_folders.add(folder)
        self._own_folder_of |= dict.fromkeys(partitions, folder)

    def _append(self, rows: DataFrame) -> None:
        rebalanced_df = rows.select(*self.read().columns).hint(
            "rebalance", self.partition
        )
        self._sorted(rebalanced_df).write.insertInto(self.qualified)
        self.spark.catalog.refreshTable(self.qualified)

    def _compact(self, partitions: Sequence[object]) -> None:
        file_counts = Counter(
            path.split("/")[-2].partition("=")[2]
            for path in self.read(partitions).inputFiles()
        )
        excess_counts = {
            value: file_counts[str(value)] - SPARE_FILES
            for value in partitions
            if file_counts[str(value)] > SPARE_FILES
        }
        if to_compact := [
            value
            for value, count in excess_counts.items()
            if count > estimate_size_bytes(self.read([value])) / _FILE_BYTES
        ]:
            self.replace_partitions(
                self.read(to_compact).hint("rebalance", self.partition)
            )

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return (
            rows.sortWithinPartitions(*filter(None, [self.partition, self.order]))
            if self.order
            else rows
        )

    def _register(
        self,
        schema: StructType,
        folder: str,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        columns_ddl = ", ".join(
            f"{quote_identifier(column.name)} {column.dataType.simpleString()}"
            for column in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({self.partition})" if self.partition else ""
        )
        properties_clause = (
            f"TBLPROPERTIES {format_options(properties)}" if properties else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified} ({columns_ddl}) USING parquet {partition_clause} "
            f"COMMENT {literal(self.comment)} LOCATION {literal(folder)} {properties_clause}"
        )

    def _spec(self, value: str) -> str:
        return f"PARTITION ({self.partition} = {literal(value)})"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified} {clause}")
