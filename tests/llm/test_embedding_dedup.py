"""Test embedding similarity edges and connected components against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from cardlake.llm import embedding_dedup
from cardlake.llm.embedding_dedup import find_embedding_components
from cardlake.llm.quantizer import fit_quantizer, learn_rotation
from tests.llm.corpus import find_connected_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def get_actual_and_expected_components(spark, vectors, labels):
    vectors = vectors.astype(np.float32).astype(float)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i)
        for i in range(len(vectors))
    ]
    df = spark.createDataFrame(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    return sorted(find_embedding_components(df).collect()), expected


def test_duplicates_and_dense_cluster_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CHUNK_ROWS", 40)
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(300, 64))
    near_duplicates = originals[[0] * 200 + [*range(1, 41)]] + 0.05 * rng.normal(
        size=(240, 64)
    )
    vectors = np.vstack(
        [originals, near_duplicates, 3 * originals[:20], near_duplicates[[0] * 30]]
    )
    actual, expected = get_actual_and_expected_components(
        spark, vectors, (rng.random(len(vectors)) < 0.2).astype(int)
    )
    assert actual == expected


@pytest.mark.parametrize("offset", [0.0, 2.0])
def test_recall_at_similarity_threshold(spark, offset):
    rng = np.random.default_rng(2)
    originals = normalize_rows(offset + rng.normal(size=(1200, 96)))
    orthogonal = rng.normal(size=(1200, 96))
    orthogonal = normalize_rows(
        orthogonal - originals * (orthogonal * originals).sum(axis=1, keepdims=True)
    )
    cosines = np.resize([0.9801, 0.9801, 0.9799], (1200, 1))
    vectors = np.vstack(
        [originals, cosines * originals + np.sqrt(1 - cosines**2) * orthogonal]
    )
    actual, expected = get_actual_and_expected_components(
        spark, vectors, np.zeros(2400, int)
    )
    assert all(
        row.n_links <= expected_row[1] for row, expected_row in zip(actual, expected)
    )
    assert sum(row.n_links for row in actual) >= 0.99 * sum(row[1] for row in expected)


def test_rotation_reduces_quantization_error_and_bits_are_balanced():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2000, 8)) * np.arange(1, 9)
    rotation = learn_rotation(points, rng)
    assert (
        np.allclose(rotation @ rotation.T, np.eye(8))
        and np.abs(points @ rotation).sum() > np.abs(points).sum()
    )
    codes = fit_quantizer(normalize_rows(points + 3), 0.98, 8, 0.99).encode(
        normalize_rows(points + 3)
    )
    assert all(0.4 < (codes >> bit & 1).mean() < 0.6 for bit in range(8))


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (12, [1.0, 0.0], None)
    ] * 2
    connected = [(20, [1.0, 0.0], 1), (20, [1.0, 0.0], 1), (21, [3e38, 1e30], 1)]
    isolated = [(22, [1.0, 0.0, 0.0], 1), (23, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    df = spark.createDataFrame(
        rows + connected + isolated, EMBEDDINGS_SCHEMA
    ).selectExpr("*", "1 AS node", "2 AS content")
    expected = (
        [(row[0], 0, row[0], True) for row in rows + isolated]
        + [(20, 2, 20, True)] * 2
        + [(21, 2, 20, False)]
    )
    assert sorted(
        map(tuple, find_embedding_components(df).collect()), key=str
    ) == sorted(expected, key=str)
    assert find_embedding_components(df.limit(0)).isEmpty()
