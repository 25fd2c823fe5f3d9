"""Tests for the quality classifier. All high- and low-quality text is synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapfold.llm.additive_model import fit_additive_model
from snapfold.llm.labelled import QUALITY_FOLD, sample_by_label
from snapfold.llm.quality import drop_low_quality, fit_quality_model, quality_score
from snapfold.llm.queries import quality_scores
from snapfold.sources.tables import Tables
from snapfold.sources.workspace import ScratchSpace
from tests.helpers import bag, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    tokens = words(seed, 60)
    return [f"{tokens[0]} " * 60, "!! ".join(tokens).upper(), "### ".join(tokens)][
        seed % 3
    ]


ROWS = [(i, make_prose(i, 20 + i) if i % 4 else junk(i)) for i in range(300)]
LABELS = [(i, int(i % 4 > 0)) for i in range(200)]


def test_pairwise_term_learns_feature_interaction():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (4000, 4))
    labels = (
        (features[:, 1] * features[:, 3] > 0) & (np.abs(features[:, 0]) < 0.8)
    ).astype(float)
    main_effects_model, interaction_model = (
        fit_additive_model(features[:3000], labels[:3000], np.ones(3000), n_pairs)
        for n_pairs in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (main_effects_model, interaction_model)
    ]
    assert list(interaction_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert accuracy[0] < 0.7 and accuracy[1] > 0.95


def test_stratified_sample_is_capped_and_reweighted_to_class_proportions(spark):
    docs = documents(spark, ROWS * 2)
    labels_df = table(spark, LABEL_SCHEMA, [*LABELS, (999, 0), (250, 7)])
    with ScratchSpace(spark, "sample") as scratch:
        column_kwargs = {"id_col": "doc_id", "text_col": "text"}
        sample_df = sample_by_label(
            docs, labels_df, "quality", 60, scratch, **column_kwargs
        )
        assert bag(sample_df.select("label", "weight")) == {(0, 1.0): 50, (1, 2.5): 60}


def test_drops_unseen_low_quality_docs_and_scores_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, [*ROWS, *EDGE_CASE_ROWS]))
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [*LABELS, (901, 0), (905, 1), (905, 1), (906, None), (None, 0)],
    )
    model = fit_quality_model(docs, with_clashing_columns(labels_df))

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    retained_ids = {
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 200 AND 299").collect()
    }
    assert retained_ids == {doc_id for doc_id in range(200, 300) if doc_id % 4}
    scores = docs.select("doc_id", quality_score(model)).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[901] == dict(scores)[902]


@pytest.mark.parametrize("labels, score", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ROWS[:5])
    model = fit_quality_model(docs, table(spark, LABEL_SCHEMA, labels))
    assert bag(docs.select(quality_score(model))) == {(score,): 5}
    assert drop_low_quality(documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    docs, labels_df = map(Tables(spark, sample_dir).read, ("documents", "labels"))
    scores_df = quality_scores(spark, sample_dir)
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )

    flipped_label = F.when(QUALITY_FOLD.holds(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert bag(quality_scores(spark, str(tmp_path))) == bag(scores_df)
