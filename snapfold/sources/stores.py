"""Create the journal, dimension and snapshot stores from flat tables."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from snapfold.schema import SEQUENCED_RECORD_SCHEMA
from snapfold.sources.filesystem import write_folder
from snapfold.sources.journal import Journal
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.workspace import new_workspace


@dataclass(frozen=True)
class StorePaths:
    """Paths to the journal, dimension and snapshot stores."""

    journal: str
    dimension: str
    snapshots: str

    @classmethod
    def under(cls, root: str) -> "StorePaths":
        """Build the three store paths under a common root."""
        return cls(f"{root}/journal", f"{root}/dimension", f"{root}/snapshots")


def create_stores(
    spark: SparkSession,
    *,
    records: DataFrame | None = None,
    lines: DataFrame | None = None,
    dimension: DataFrame | None = None,
    history: DataFrame | None = None,
    compression: str | None = None,
) -> StorePaths:
    """Write the inputs concurrently to stores in a new workspace. Stores with no input stay empty.

    The journal is built from either typed ``records``, written with their sequence numbers, or raw
    ``lines``, written in their original order. ``compression`` is the codec for the journal files.
    """
    paths = StorePaths.under(new_workspace(spark, "stores"))
    write_fns = []
    if records is not None:
        journal = Journal(spark, paths.journal, SEQUENCED_RECORD_SCHEMA, compression)
        write_fns.append(
            partial(journal.write, records, ["id", "seq"], across_files=False)
        )
    elif lines is not None:
        journal = Journal(spark, paths.journal, compression=compression)
        write_fns.append(partial(journal.write_lines, lines, ["line_id"]))
    if dimension is not None:
        write_fns.append(partial(write_folder, dimension, paths.dimension))
    if history is not None:
        write_fns.append(
            partial(_import_history, SnapshotStore(spark, paths.snapshots), history)
        )
    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(fn)) for fn in write_fns
        ]:
            future.result()
    return paths


def _import_history(store: SnapshotStore, history: DataFrame) -> None:
    store.write_unmarked(history)
    store.adopt()
