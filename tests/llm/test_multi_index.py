"""Test the inverted multi-index against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from tests.support import to_sorted_tuples, assert_rows_equal
from txrisk.llm import queries
from txrisk.llm.multi_index import MultiIndex, nearest_cells
from txrisk.runtime import create_metadata_df

EMBEDDINGS_SCHEMA = {
    "vec_id": "bigint",
    "embedding": "array<double>",
    "cell": "int",
    "vector": "int",
}


def embeddings(spark, rows):
    return create_metadata_df(
        spark, [dict(zip(EMBEDDINGS_SCHEMA, row)) for row in rows], EMBEDDINGS_SCHEMA
    )


def brute_force(vectors, k=5):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms = np.sqrt(np.square(matrix).sum(axis=1))
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (matrix * matrix[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        order = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx]
        for rank, idx in enumerate(order[:k], start=1):
            yield int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx])


def compute_recall(result, vectors):
    ground_truth = {
        (query, neighbour): score for query, _, neighbour, score in brute_force(vectors)
    }
    scores = [
        (score, ground_truth.get((query, neighbour)))
        for query, _, neighbour, score in to_sorted_tuples(result)
    ]
    assert len(scores) == len(ground_truth)
    assert all(
        exact is None or score == pytest.approx(exact, abs=1e-14)
        for score, exact in scores
    )
    return np.mean([exact is not None for _, exact in scores])


def test_nearest_cells_yields_all_cells_ordered_by_total_distance():
    first = np.random.default_rng(1).random(7)
    second = np.random.default_rng(2).random(4)
    assert (
        list(nearest_cells(first, second))
        == np.add.outer(first, second).argsort(None).tolist()
    )


def test_query_recall_is_at_least_90_percent(spark, medium_dir):
    embeddings_df = queries.read_table(spark, medium_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    result = queries.nearest_neighbours(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert compute_recall(result, dict(embeddings_df.collect())) >= 0.9


def test_recall_holds_with_out_of_sample_queries_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(30, 9))
    points = centroids[rng.integers(30, size=9000)] + rng.normal(size=(9000, 9)) / 2
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(spark, vectors.items())
    index = MultiIndex.build(df, sample_rows=1000, block_values=9 * 500)
    assert index.cells.counts.sum() == 9000
    result = index.search(
        df.filter("vec_id % 50 = 0"), k=5, calibration_queries=60
    ).toArrow()
    assert compute_recall(result, vectors) >= 0.9
    assert [row[2] for row in to_sorted_tuples(result) if row[0] == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 0.0, 0.0],
        -50: [2.0, 0.0, 0.0],
        7: [3.0, 0.0, 0.0],
        8: [-1.0, 1e-30, 5.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [np.nan] * 3,
        [np.inf, 0.0, 0.0],
        [1.0],
    ]
    invalid_rows = [
        (50 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)
    ]
    df = embeddings(
        spark,
        [
            *valid_vectors.items(),
            *valid_vectors.items(),
            *invalid_rows,
            (None, [1.0, 0.0, 0.0]),
        ],
    )
    result = MultiIndex.build(df).search(df.filter("vec_id % 50 = 0"), k=5)
    assert_rows_equal(result, brute_force(valid_vectors))


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert MultiIndex.build(df).search(df, k=5).collect() == []
