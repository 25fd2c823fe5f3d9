"""Folder listing and marker file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the sorted names of direct children that match a glob. A missing folder has none."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(path, glob_filter)
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partitions directly under a folder."""
    entries = (name.partition("=") for name in list_names(spark, folder))
    return [value for name, _, value in entries if name == column]


def holds_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains anything besides the hidden entries that Spark ignores."""
    return any(not name.startswith(("_", ".")) for name in list_names(spark, folder))


def has_marker(spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER) -> bool:
    """Return whether a folder contains a marker file, ``_SUCCESS`` by default."""
    fs, path = _resolve(spark, f"{folder}/{marker}")
    return fs.exists(path)


def write_marker(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> None:
    """Write a marker file, creating the folder if needed (e.g. after a write with no rows)."""
    fs, path = _resolve(spark, f"{folder}/{marker}")
    fs.create(path).close()


def folder_writer(rows: DataFrame, *, finished: bool = True) -> DataFrameWriter:
    """Return a Parquet writer in overwrite mode that adds a success marker if ``finished``.

    This overrides the session default. Spark writes the marker last, so an interrupted write
    never appears complete.
    """
    writer = rows.write.format("parquet").mode("overwrite")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finished)


def write_folder(rows: DataFrame, folder: str, *, finished: bool = True) -> None:
    """Overwrite a Parquet folder with ``rows``."""
    folder_writer(rows, finished=finished).save(folder)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within the same file system."""
    fs, path = _resolve(spark, source)
    if not fs.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def reads_from(rows: DataFrame, folder: str) -> bool:
    """Return whether any of the DataFrame's input files is under ``folder``."""
    spark = rows.sparkSession
    prefix = f"{qualify_path(spark, folder)}/"
    return any(
        qualify_path(spark, unquote(file)).startswith(prefix)
        for file in rows.inputFiles()
    )


def make_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it when the context exits."""
    folder = make_temp_folder(spark, parent, label)
    try:
        yield folder
    finally:
        fs, path = _resolve(spark, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


class FolderTracker:
    """Track the folders created by this run, so cleanup never deletes any others."""

    def __init__(self) -> None:
        self._created: set[str] = set()

    def claim(self, spark: SparkSession, folder: str) -> str:
        """Track a folder that is about to be written, unless it already exists."""
        fs, path = _resolve(spark, folder)
        if not fs.exists(path):
            self._created.add(folder)
        return folder

    def remove(self, spark: SparkSession, folders: Iterable[str]) -> None:
        """Delete any of ``folders`` that are tracked, removing each one's success marker first."""
        for folder in self._created.intersection(folders):
            for location in (f"{folder}/{SUCCESS_MARKER}", folder):
                fs, path = _resolve(spark, location)
                fs.delete(path, True)
            self._created.remove(folder)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
