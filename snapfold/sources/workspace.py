"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapfold.sources.filesystem import (
    make_temp_folder,
    reads_from,
    temporary_folder,
    write_folder,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_workspace(spark: SparkSession, label: str) -> str:
    """An empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return make_temp_folder(spark, _get_checkpoint_dir(spark), f"snapfold-{label}")


def materialize(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    This truncates the lineage, lets several consumers reuse one computation, and gives the planner
    accurate sizes for later joins. The table is written to a new workspace, or overwrites ``path``.
    """
    spark = df.sparkSession
    if path and reads_from(df, path):
        raise FileExistsError(f"{path} is an input of the table that would replace it.")
    return _write_and_read(df, path or f"{new_workspace(spark, label)}/table")


class ScratchSpace(ExitStack):
    """Context manager that stores a job's intermediate tables and deletes them on exit.

    The job's result must not depend on these tables; ``materialize`` it before the block exits.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__()
        self.spark = spark
        self._label = f"snapfold-{label}"
        self._holders: dict[DataFrame, ExitStack] = {}

    def folder(self) -> str:
        """Create an empty temporary directory for arbitrary files."""
        return self._folder_of(self)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as an intermediate table and clean up its shuffle files."""
        stack = self.enter_context(ExitStack())
        path = f"{self._folder_of(stack)}/table"
        with session_setting(self.spark, _SHUFFLE_CLEANUP_CONF, "true"):
            table = _write_and_read(df, path)
        self._holders[table] = stack
        return table

    def counted(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Return a materialized ``table`` and its row count, counting only ``where`` if given."""
        observation = Observation()
        condition = F.lit(True) if where is None else where
        table = self.table(df.observe(observation, F.count_if(condition).alias("rows")))
        return table, observation.get["rows"]

    def release(self, *tables: DataFrame) -> None:
        """Delete intermediate tables that are no longer needed, e.g. from an earlier iteration."""
        for table in tables:
            self._holders.pop(table).close()

    def _folder_of(self, stack: ExitStack) -> str:
        checkpoint_dir = _get_checkpoint_dir(self.spark)
        return stack.enter_context(
            temporary_folder(self.spark, checkpoint_dir, self._label)
        )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def limit_split_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap file splits at ``max_bytes``, or at the session's limit if that is lower."""
    split_bytes = min(max_bytes, spark._jconf.filesMaxPartitionBytes())
    return session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    write_folder(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
