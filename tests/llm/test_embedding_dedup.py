"""Test embedding deduplication against an all-pairs comparison. All vectors are synthetic."""

import numpy as np
import pytest

from snapfold.llm.binary_codes import fit_index, learn_rotation, l2_normalize
from snapfold.llm.embedding_dedup import embedding_groups
from snapfold.llm.queries import embedding_near_duplicates
from tests.brute_force import component_roots
from tests.helpers import bag, table
from tests.llm.corpus import with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def as_table(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    return table(spark, EMBEDDING_SCHEMA, rows)


def brute_force_dedup(vectors, labels):
    """Compute the expected rows from the cosine similarity of every pair of vectors."""
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = component_roots(np.argwhere(np.tril(adjacency)).tolist())
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in enumerate(degrees)
    ]


def test_tiled_comparison_is_exact_for_dense_near_duplicate_cluster(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((300, 48))
    cluster = base_vectors[0] + 0.02 * rng.standard_normal((200, 48))
    vectors = np.vstack([base_vectors, cluster, cluster[:20], 3 * base_vectors[1:30]])
    labels = rng.integers(2, size=len(vectors))
    groups = embedding_groups(
        as_table(spark, vectors, labels), block_rows=16, sample_rows=200
    )
    assert bag(groups) == bag(brute_force_dedup(vectors, labels))


@pytest.mark.parametrize("dimensions", [3, 64, 200])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    anchors = l2_normalize(rng.standard_normal((400, dimensions)) + 0.7)
    noise = rng.standard_normal(anchors.shape)
    orthogonal = l2_normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.tile([0.9801, 0.9799], 200)[:, None]
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    labels = np.tile(np.arange(400) % 50, 2)

    actual = sorted(
        embedding_groups(as_table(spark, vectors, labels), sample_rows=300).collect()
    )
    expected = brute_force_dedup(vectors, labels)
    assert all(
        row.n_links <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row.n_links for row in actual) >= 0.96 * sum(
        expected_row[1] for expected_row in expected
    )


def test_handles_edge_case_vectors_labels_ids_and_columns(spark):
    nan, inf = float("nan"), float("inf")
    unmatched_vectors = [
        None,
        [],
        *[[0.0, 0.0]] * 2,
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(unmatched_vectors)]
    rows += [(10, [1.0, 1.0], None), (11, [1.0, 1.0], None), (12, [1.0, 1.0], 2)]
    rows += [(20, [1.0, 1.0], 1), (20, [1.0, 1.0], 1), (21, [1e300, 1e300], 1)]
    rows += [(None, [1e-300, 1e-300], 1), (None, [-1.0, 1.0], 1)]
    groups = embedding_groups(
        with_clashing_columns(table(spark, EMBEDDING_SCHEMA, rows))
    )

    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(8), 10, 11, 12, None)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert bag(groups) == bag(expected)


def test_handles_empty_input(spark):
    assert embedding_groups(table(spark, EMBEDDING_SCHEMA, [])).isEmpty()


def test_rotation_reduces_quantization_loss_and_balances_bits():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((2000, 64)) * np.linspace(2, 0.2, 64)
    initial, learned = (
        learn_rotation(points, np.random.default_rng(2), n) for n in (0, 25)
    )
    assert np.allclose(learned @ learned.T, np.eye(64))
    assert np.abs(points @ learned).sum() > 1.02 * np.abs(points @ initial).sum()

    unit_vectors = l2_normalize(points + 0.5)
    bits = fit_index(unit_vectors, 1, 0.98, 0.99, seed=0).keys(unit_vectors)
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.06


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = sorted(spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect())
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert bag(embedding_near_duplicates(spark, sample_dir)) == bag(
        brute_force_dedup(vectors, labels)
    )
