"""Tests for the toxic span tagger. Nonsense words stand in for real insults."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from snapfold.llm.crf import Crf
from snapfold.llm.queries import toxicity_scores
from snapfold.llm.toxicity import fit_on_documents, fit_on_tokens, tag_toxicity
from tests.helpers import bag, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    with_clashing_columns,
    words,
)

INSULTS = ["zwork", "Grulm", "snarvle", "blixt"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int) -> str:
    rng, tokens = random.Random(seed), words(seed, 50)
    tokens.insert(rng.randrange(50), " ".join(rng.sample(INSULTS, rng.randint(1, 2))))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, make_prose(i) if i % 5 else make_toxic_text(i)) for i in range(400)]
    rows += [(i, f"{make_prose(i)} Snarvenstein.") for i in range(401, 460, 5)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [
        (901, 1),
        (904, 0),
        (905, 0),
        (905, 0),
        (906, None),
        (None, 1),
        (5000, 1),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, *EDGE_CASE_ROWS]))
    return fit_on_documents(
        docs, with_clashing_columns(table(spark, LABEL_SCHEMA, labels))
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = Crf({}, 2 * rng.standard_normal((3, 2)))
    lengths = [0, 5, 1, 0, 8, 3, 0]
    emissions = 3 * rng.standard_normal(sum(lengths))
    expected = []
    for seq_emissions in np.split(emissions, np.cumsum(lengths)):
        if len(seq_emissions):
            tag_seqs = np.array(list(product((0, 1), repeat=len(seq_emissions))))
            prev_tags = np.hstack([np.full((len(tag_seqs), 1), 2), tag_seqs[:, :-1]])
            weights = np.exp(
                crf.transitions[prev_tags, tag_seqs].sum(axis=1)
                + tag_seqs @ seq_emissions
            )
            expected += list(weights @ tag_seqs / weights.sum())
    assert crf.marginals(emissions, lengths) == pytest.approx(expected)


def test_token_toxicity_depends_on_context(spark):
    rows = [([f"a{n}", "zwork", "face", "here"], [0, 1, 1, 0]) for n in range(40)]
    rows += [([f"a{n}", "kind", "face", "here"], [0, 0, 0, 0]) for n in range(40)]
    rows += [
        (None, [1]),
        (["here"], [1, 1]),
        ([None], [1]),
        (["here"], [None]),
        ([], []),
    ]
    model = fit_on_tokens(table(spark, "tokens array<string>, tags array<int>", rows))
    docs = documents(spark, [(1, "my zwork face here"), (2, "my kind face here")])
    spans = {
        row.doc_id: [s[:2] for s in row.spans]
        for row in tag_toxicity(docs, model).collect()
    }
    assert spans == {1: [(3, 13)], 2: []}


def test_predicts_labels_and_span_offsets_for_unseen_texts(spark, model):
    toxic_texts = {doc_id: make_toxic_text(doc_id) for doc_id in range(1000, 1050)}
    toxic_texts |= {1050: f"😀 İ {make_prose(1, 100_000)} ZWORK!"}
    clean_texts = {
        doc_id: f"{make_prose(doc_id)} Snarvenstein" for doc_id in range(2000, 2050)
    }
    for row in tag_toxicity(
        documents(spark, (toxic_texts | clean_texts).items()), model
    ).collect():
        assert (row.score >= 0.5) == bool(row.spans) == (row.doc_id in toxic_texts)
        for span in row.spans:
            span_tokens = (
                toxic_texts[row.doc_id][span.start : span.end].lower().split(" ")
            )
            assert set(span_tokens) <= {insult.lower() for insult in INSULTS}


def test_handles_edge_case_rows_and_clashing_columns(spark, model):
    tagged_rows = tag_toxicity(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert bag(row[:1] for row in tagged_rows) == bag(row[:1] for row in EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.1 and row.spans == [] for row in tagged_rows)
    assert {row.score for row in tagged_rows if row.doc_id in (901, 902, 903)} == {0}


def test_model_trained_on_empty_input_detects_no_toxicity(spark):
    model = fit_on_documents(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert tag_toxicity(documents(spark, []), model).isEmpty()
    assert (
        tag_toxicity(documents(spark, [(1, make_toxic_text(1))]), model).first().score
        < 1e-9
    )


def test_held_out_accuracy_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = bag((row.toxic, row.predicted) for row in rows if row.held_out)
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.98 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
