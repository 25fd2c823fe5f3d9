"""Define holdout folds and draw bounded, stratified training samples from labelled texts."""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.rows import sample_by_hash, quoted_col, encode_utf8
from snapfold.sources.workspace import ScratchSpace


class Fold(NamedTuple):
    """A holdout fold: documents where ``crc32(cast(id as string)) % folds == remainder``."""

    folds: int
    remainder: int

    def holds(self, id_col: str = "doc_id") -> Column:
        """Return whether a row belongs to this fold. Rows with a null id never do."""
        return (F.crc32(quoted_col(id_col).cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )

    def rest(self, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Return the labels available for training when this fold is held out."""
        return labels.filter(~self.holds(id_col))


QUALITY_FOLD = Fold(4, 2)
TOXICITY_FOLD = Fold(5, 0)


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int,
    scratch: ScratchSpace,
    *,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents per label, selected by a hash of their id.

    Returns ``text`` as UTF-8, ``label``, and a ``weight`` that restores the original class
    proportions. Labels other than 0 and 1, and labels with no matching document, are ignored.
    Rows are deduplicated by id, keeping the maximum label and the minimum text.
    """
    texts = docs.select(
        quoted_col(id_col).alias("id"), encode_utf8(text_col).alias("text")
    )
    int_labels = labels.select(
        quoted_col(id_col), quoted_col(label_col).try_cast("int")
    ).toDF("id", "label")
    valid_labels = scratch.table(
        int_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    counts = Counter(dict(valid_labels.groupBy("label").count().collect()))

    def sample_class(label: int) -> DataFrame:
        class_rows = valid_labels.filter(F.col("label") == label)
        sample = sample_by_hash(class_rows, ["id"], rows_per_class, counts[label])
        return sample.withColumn(
            "weight", F.lit(max(1.0, counts[label] / rows_per_class))
        )

    sampled_docs = texts.join(F.broadcast(sample_class(0).union(sample_class(1))), "id")
    return (
        sampled_docs.groupBy("id", "label", "weight")
        .agg(F.min("text").alias("text"))
        .drop("id")
    )
