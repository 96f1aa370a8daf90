"""Tests for the k-d tree and nearest neighbour search against brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from certloom.llm.kd_tree import KdTree
from certloom.llm.neighbours import chi_square_quantile, nearest_neighbours
from certloom.llm.queries import embedding_neighbours
from tests.builders import collect_sorted_rows, read_input_rows
from tests.llm.corpora import add_conflicting_columns


def make_embeddings_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return add_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def compute_recall(result_df, vectors, query_ids, k):
    """Return recall@k, after asserting that the result has exact scores and is ranked correctly."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_sorted_rows(result_df):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert (rank, score) == (
            len(neighbours_by_query[query_id]),
            pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-12),
        )
    assert list(neighbours_by_query) == query_ids and all(
        len(ranked) == k and ranked == sorted(ranked)
        for ranked in neighbours_by_query.values()
    )
    hits = 0
    for query_id, ranked in neighbours_by_query.items():
        ground_truth = sorted(
            (-(vectors[query_id] @ vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )[:k]
        hits += len(
            {vec_id for _, vec_id in ground_truth} & {vec_id for _, vec_id in ranked}
        )
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize("squared_radius", [math.inf, 2.0])
def test_kd_tree_returns_all_points_within_radius_nearest_first(squared_radius):
    points = np.random.default_rng(10).normal(size=(1000, 4)).round(1)
    distances = ((points - 0.33) ** 2).sum(axis=1)
    batches = KdTree(points, 6).nearest_first(points, np.full(4, 0.33), squared_radius)
    indices = np.concatenate([batch_indices for batch_indices, _ in batches])
    assert sorted(indices) == np.flatnonzero(distances <= squared_radius).tolist()
    assert np.diff(distances[indices]).min() > -1e-12


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.95, dof) for dof in (1, 12)] == pytest.approx(
        [3.841, 21.026], abs=1e-3
    )


def test_recall_across_cells_with_varying_norms_and_duplicate_vectors(
    spark, as_if_huge
):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(8, 24))[rng.integers(8, size=900)]
    matrix = (rng.normal(centres, 0.3) * rng.uniform(0.5, 2, (900, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 10 = 0"),
        embeddings_df,
        10,
        part_rows=64,
        sample_rows=200,
    )
    assert (
        compute_recall(
            result_df,
            dict(enumerate(matrix.astype(float))),
            list(range(0, 900, 10)),
            10,
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0, 4.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_vector_rows, *enumerate(invalid_vectors, start=10)]
    )
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), embeddings_df, 20
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_returns_no_neighbours_without_queries_or_other_candidates(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert (
            collect_sorted_rows(nearest_neighbours(queries_df, candidates_df, 3)) == []
        )


def test_job_meets_recall_target_querying_every_twentieth_id(spark, small_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_input_rows(small_dir, "embeddings")
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert (
        compute_recall(embedding_neighbours(spark, small_dir), vectors, query_ids, 20)
        >= 0.95
    )
