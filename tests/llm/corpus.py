"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, and names that need quoting.
CLASHING_COLUMNS = (
    "id doc row node root hash bytes size rate copy Copies line lines words start first slot "
    "count score label weight fingerprint component_id kept spans leaks shard_id n_lines a.b c`d"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pa ri so tü va".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed: int, count: int = 60) -> str:
    """Generate a single line of synthetic sentences with ``count`` words in total."""
    tokens = words(seed, count)
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, count, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{seed}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) rows."""
    padded = ((*row, "web")[:3] for row in rows)
    full_rows = [
        (doc_id, text, None, source, len(text) if text else None)
        for doc_id, text, source in padded
    ]
    return table(spark, DOCUMENT_SCHEMA, full_rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names are likely to expose collision or quoting bugs."""
    extra_cols = [
        F.lit(name).alias(name) for name in CLASHING_COLUMNS if name not in df.columns
    ]
    return df.select("*", *extra_cols)


# Nulls in every column, blank and very long texts, a tie, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (901, None, "web"),
    (902, "", None),
    (903, " \n\t", "web"),
    (904, make_prose(904, 150_000), "books"),
    (905, make_prose(905), "web"),
    (905, make_prose(905), "web"),
    (906, make_prose(905), None),
    (906, make_prose(906), "web"),
    (None, make_prose(907), "web"),
    (None, None, None),
    (908, "😀 ǅ İ 漢字", "web"),
]
