"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def pack_row(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack the input columns into a ``row`` struct, excluding those the operator will set.

    Packed columns cannot collide with the operator's own columns. Select ``row.*`` to unpack them.
    """
    excluded_names = {name.lower() for name in exclude_cols}
    packed_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in excluded_names
    ]
    return F.struct(*packed_cols).alias("row")


def document_key(id_col: str, text_col: str) -> Column:
    """Build the ``doc`` struct of ``id`` and text hash used to join findings back to their rows.

    Unlike the id alone, this join key is null-safe and distinguishes texts that share an id.
    """
    text_hash = F.xxhash64(quoted_col(text_col))
    return F.struct(quoted_col(id_col).alias("id"), text_hash.alias("text_hash")).alias(
        "doc"
    )


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(quoted_col(text_col), F.lit(""))


def encode_utf8(text_col: str) -> Column:
    """Cast text to bytes for ``decode_utf8`` to read in a task, treating null as empty."""
    return text_or_empty(text_col).cast("binary")


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Lazily decode the output of ``encode_utf8``, replacing invalid bytes with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def sample_by_hash(
    df: DataFrame, keys: Sequence[str], sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest key hashes, out of ``total_rows`` rows.

    A prefilter drops rows whose hashes are too large to be selected, so the final top-k task
    receives about twice the sample size regardless of the number of partitions.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
    return (
        df.filter(uniform * total_rows < 2 * sample_size + 100)
        .orderBy(uniform)
        .limit(sample_size)
    )
