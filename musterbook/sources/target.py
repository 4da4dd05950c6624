"""The catalog schema into which jobs publish their views and tables."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.sqltext import literal
from musterbook.session import new_scratch_path, new_scratch_schema_name

_COMMENT = "Workforce views, metric views and report tables"


@dataclass(frozen=True)
class Target:
    """An existing catalog schema and the root folder for its table data."""

    spark: SparkSession
    schema: str
    folder: str

    def qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def publish_view(self, name: str, query: str, comment: str) -> None:
        """Create or replace a view. It isn't materialized, so it reflects its sources at query time."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT {literal(comment)} AS {query}"
        )

    def withdraw_view(self, name: str) -> None:
        """Drop a view if it exists. No data is deleted."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def publish_note(self, name: str, content: dict, comment: str) -> None:
        """Persist metadata, such as a definition or settings, as JSON in a single-row view for other sessions."""
        self.publish_view(
            name,
            f"SELECT * FROM VALUES ({literal(json.dumps(content))}) AS note (content)",
            comment,
        )

    def note(self, name: str) -> dict | None:
        """Return the metadata saved under ``name`` by :meth:`publish_note`, or None if there is none."""
        return (
            json.loads(self.read(name).collect()[0][0]) if self.exists(name) else None
        )


TargetLike = Target | str | None


def open_target(
    spark: SparkSession, target: TargetLike = None, folder: str | None = None
) -> Target:
    """Open the ``target`` schema, creating it at ``folder`` or in the warehouse if it doesn't exist.

    If ``target`` is None, ignore ``folder`` and create a scratch schema in the shared folder for a trial
    run. :func:`~musterbook.session.remove_scratch` drops that schema.
    """
    if isinstance(target, Target):
        return target
    if target is None:
        target = new_scratch_schema_name()
        folder = new_scratch_path(spark, "schema")
    location_clause = f"LOCATION {literal(folder)}" if folder else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {target} COMMENT {literal(_COMMENT)} {location_clause}"
    )
    return open_existing_target(spark, target)


def open_existing_target(spark: SparkSession, schema: str) -> Target:
    """Open an existing schema. Intended for readers, so that a typo doesn't create a new schema."""
    return Target(spark, schema, spark.catalog.getDatabase(schema).locationUri)


@contextmanager
def trial_target(spark: SparkSession) -> Iterator[Target]:
    """Yield a scratch schema in the shared folder and drop it on exit. Referenced source files are not deleted."""
    target = open_target(spark)
    try:
        yield target
    finally:
        spark.sql(f"DROP SCHEMA {target.schema} CASCADE")
