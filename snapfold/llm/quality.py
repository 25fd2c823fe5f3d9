"""Score document quality with an interpretable additive model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.additive_model import AdditiveModel, fit_additive_model
from snapfold.llm.labelled import sample_by_label
from snapfold.llm.rows import decode_utf8, encode_utf8
from snapfold.llm.text_features import FEATURES, character_classes, feature_matrix
from snapfold.sources.workspace import ScratchSpace

MIN_QUALITY = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    rows_per_class: int = 15_000,
    pairs: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AdditiveModel:
    """Fit a binary classifier on text features, using at most ``rows_per_class`` rows per label.

    Features are extracted on the executors, and only numeric values are collected to the driver for
    training. The model's terms index into ``text_features.FEATURES``.

    Null labels and ids are ignored, and duplicate ids count once. If there are no negative (label
    0) examples, including when the input is empty, every text scores 1. If there are only negative
    examples, every text scores 0.
    """
    char_classes = character_classes()

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(feature_matrix(decode_utf8(texts), char_classes)),
            pa.list_(pa.float64()),
        )

    with ScratchSpace(docs.sparkSession, "quality") as scratch:
        sample = sample_by_label(
            docs,
            labels,
            label_col,
            rows_per_class,
            scratch,
            id_col=id_col,
            text_col=text_col,
        )
        train_row = F.concat(
            extract_features("text"), F.array("label", "weight")
        ).alias("numbers")
        collected = sample.select(train_row).toArrow()["numbers"].combine_chunks()
    train_data = collected.flatten().to_numpy().reshape(-1, len(FEATURES) + 2)
    train_data = train_data[np.lexsort(train_data.T)]
    return fit_additive_model(
        train_data[:, :-2], train_data[:, -2], train_data[:, -1], pairs
    )


def quality_score(model: AdditiveModel, text_col: str = "text") -> Column:
    """Return the probability that each full text is high quality. Null is scored as empty text."""
    char_classes = character_classes()

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(feature_matrix(decode_utf8(texts), char_classes))
        )

    return predict_quality(encode_utf8(text_col))


def drop_low_quality(
    docs: DataFrame,
    model: AdditiveModel,
    min_score: float = MIN_QUALITY,
    text_col: str = "text",
) -> DataFrame:
    """Return rows scoring at least ``min_score``, unchanged. Duplicate rows get the same score."""
    return docs.filter(quality_score(model, text_col) >= min_score)
