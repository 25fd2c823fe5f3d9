"""Pair each row of a snapshot history with its previous version."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.dates import count_dates_before, date_at
from snapfold.operators.compare import normalize_maps


def version_transitions(
    history: DataFrame,
    versions: Sequence[date],
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return one row for each key and version in which the key exists or was just deleted.

    ``before`` and ``after`` are structs of ``columns`` from the previous and current versions,
    null where the key is absent, with maps as sorted entries. ``version_no`` is the index of
    ``snapshot_date`` in ``versions``, which must be in ascending order.

    This takes one shuffle and no self-join. A key has one row per version, so window partitions
    stay small.
    """
    df = normalize_maps(history).select(
        *keys,
        count_dates_before(F.col("snapshot_date"), versions).alias("version_no"),
        F.struct(*columns).alias("image"),
    )
    window = Window.partitionBy(*keys).orderBy("version_no")
    version_no = F.col("version_no")
    image = F.col("image")
    windowed = df.withColumns(
        {
            "previous": F.when(
                F.lag(version_no).over(window) == version_no - 1,
                F.lag(image).over(window),
            ),
            "next_no": F.lead(version_no, default=len(versions)).over(window),
        }
    )
    current = _transition_struct(version_no, F.col("previous"), image)
    deletion = _transition_struct(version_no + 1, image, F.lit(None))
    is_deleted_next = F.col("next_no") > version_no + 1
    transitions = F.when(is_deleted_next, F.array(current, deletion)).otherwise(
        F.array(current)
    )
    return windowed.select(*keys, F.inline(transitions)).withColumn(
        "snapshot_date", date_at(version_no, versions)
    )


def _transition_struct(version_no: Column, before: Column, after: Column) -> Column:
    return F.struct(
        version_no.alias("version_no"), before.alias("before"), after.alias("after")
    )
