"""Utilities for file-based tables on any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CSV_OPTIONS = {"header": "true", "escape": '"'}

# CSV follows RFC 4180. An unquoted empty field is null and "" is an empty string. Spark reads both as null
# if nullValue is left empty, so it is set to a control-character sentinel that never occurs in an extract.
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "\x01\x02null\x02\x01",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
}
CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FORMAT_BY_EXTENSION = {**{name: name for name in READ_OPTIONS}, "jsonl": "json"}


def is_path(location: str) -> bool:
    """Return whether a location is a file path rather than a catalog identifier."""
    return "/" in location


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which resolves the same way in every session."""
    if ":/" in location:
        return location
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def get_modification_time(spark: SparkSession, location: str) -> int:
    file_system, path = _get_filesystem_and_path(spark, location)
    return (
        file_system.getFileStatus(path).getModificationTime()
        if file_system.exists(path)
        else 0
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's direct children, excluding hidden entries and Spark metadata files."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        raise FileNotFoundError(f"There is nothing at {folder}.")
    paths = (status.getPath().toString() for status in file_system.listStatus(path))
    return sorted(path for path in paths if not base_name(path).startswith((".", "_")))


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created in the current run."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


def detect_file_format(spark: SparkSession, path: str) -> str | None:
    """Infer the format from the path's extension, falling back to the first recognized file in a folder."""
    for extension in reversed(base_name(path).lower().split(".")[1:]):
        if extension in _FORMAT_BY_EXTENSION:
            return _FORMAT_BY_EXTENSION[extension]
    child_formats = (
        detect_file_format(spark, entry)
        for entry in list_folder(spark, path)
        if entry != path
    )
    return next(filter(None, child_formats), None)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
