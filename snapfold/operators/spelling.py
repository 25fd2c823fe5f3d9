"""Fuzzy-match misspelled names to known names without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.text import normalize_text
from snapfold.operators.joins import broadcast_if_small


def with_nearest_name(
    df: DataFrame, names: DataFrame, column: str, max_edits: int
) -> DataFrame:
    """Add the closest match in ``names`` as ``suggestion``, along with its ``edit_distance``.

    Both tables hold the text in ``column``, and ``df`` must have no duplicate rows. Case and
    surrounding spaces are ignored, ties resolve to the name that sorts first, and both columns are
    null if no name is within ``max_edits``.

    Each name is split into ``max_edits + 1`` segments. Any string within ``max_edits`` edits
    contains at least one segment unchanged, shifted by at most ``max_edits``. An equi-join on the
    segments therefore finds every such pair, and distances are computed only for those candidates.
    """
    text = normalize_text(F.col(column))
    num_segments = max_edits + 1
    segment_indices = F.explode(F.lit(list(range(num_segments))))
    offsets = F.explode(F.lit(list(range(-max_edits, max_edits + 1))))
    index = (
        names.select(
            column, F.length(text).alias("_length"), segment_indices.alias("_piece_no")
        )
        .withColumn("_piece", _piece(text, num_segments, F.lit(0)))
        .withColumnRenamed(column, "suggestion")
    )
    probes = (
        df.withColumn("_growth", offsets)
        .withColumn("_shift", offsets)
        .withColumn("_piece_no", segment_indices)
        .withColumn("_length", F.length(text) + F.col("_growth"))
        .withColumn("_piece", _piece(text, num_segments, F.col("_shift")))
    )
    candidates = probes.join(
        broadcast_if_small(index, bounded_by=names),
        ["_length", "_piece_no", "_piece"],
        "left",
    ).withColumn(
        "edit_distance", F.levenshtein(text, normalize_text(F.col("suggestion")))
    )
    valid_match = F.when(
        F.col("edit_distance") <= max_edits, F.struct("edit_distance", "suggestion")
    )
    best_matches = candidates.groupBy(*df.columns).agg(
        F.min(valid_match).alias("_best")
    )
    return best_matches.select(*df.columns, "_best.suggestion", "_best.edit_distance")


def _piece(text: Column, num_segments: int, shift: Column) -> Column:
    """Extract segment ``_piece_no`` of ``text``, assuming length ``_length``, offset by ``shift``."""
    start = F.floor(F.col("_length") * F.col("_piece_no") / num_segments)
    end = F.floor(F.col("_length") * (F.col("_piece_no") + 1) / num_segments)
    return F.substring(text, F.greatest(start + shift, F.lit(0)) + 1, end - start)
