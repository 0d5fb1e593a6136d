"""Test nearest neighbour search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from pricetrail.llm.neighbours import nearest_neighbours
from pricetrail.llm.queries import embedding_neighbours
from tests.brute_force.values import group_by
from tests.llm.support import with_clashing_columns
from tests.support import create_dataframe, collect_dicts, stored, to_sorted_tuples

VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<float>"}


def compute_recall(
    rows: list[dict], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that ranks and scores are correct, then return recall@k."""
    rows_by_query = group_by(rows, lambda row: row["query_id"])
    hits = 0
    assert set(rows_by_query) == set(query_ids)
    for query_id, neighbours in rows_by_query.items():
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -math.inf
        neighbours.sort(key=lambda row: (-row["score"], row["vec_id"]))
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert all(row["score"] == scores[row["vec_id"]] for row in neighbours)
        hits += len(
            {row["vec_id"] for row in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def make_synthetic_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((6000, 32))
    if kind == "clustered":
        vectors = (
            0.3 * vectors + rng.standard_normal((60, 32))[rng.integers(0, 60, 6000)]
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (6000, 1))
    if kind == "a third alike":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


def test_recall_on_sample_data(spark, sample_dir):
    rows = sorted(stored(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = collect_dicts(embedding_neighbours(spark, sample_dir))
    assert compute_recall(neighbours, vectors, range(0, len(rows), 20), 20) >= 0.9


@pytest.mark.parametrize(
    ("kind", "most_examined"),
    [
        ("uniform", 0.5),
        ("clustered", 0.1),
        ("uneven lengths", 1),
        ("a third alike", 0.6),
    ],
)
def test_recall_across_multiple_shards_and_blocks(spark, kind, most_examined):
    vectors = make_synthetic_vectors(kind)
    vectors_df = create_dataframe(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    neighbours = collect_dicts(
        nearest_neighbours(vectors_df, queries_df, 10, shard_rows=3000, block_rows=50)
    )
    assert compute_recall(neighbours, vectors, range(0, 6000, 50), 10) >= 0.93
    assert np.mean([row["examined"] for row in neighbours]) <= most_examined


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *(
            (0, [1.0, 0.0]),
            (2, [2.0, 5.0]),
            (1, [2.0, -1.0]),
            (3, [-1.0, 0.0]),
            (3, [-1.0, 0.0]),
        ),
        *(
            (4, [1.0, 0.0, 0.0]),
            (None, [9.0, 9.0]),
            *enumerate(invalid_vectors, start=5),
        ),
    ]
    vectors_df = with_clashing_columns(create_dataframe(spark, VECTOR_SCHEMA, rows))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3"), 20
    )
    assert to_sorted_tuples(neighbours_df.drop("examined")) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    self_matches_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 4"), 20, skip_own_id=False
    )
    assert to_sorted_tuples(self_matches_df, "query_id", "vec_id") == [(4, 4)]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0), 20).isEmpty()


def test_preserves_double_precision_with_float_queries(spark):
    double_schema = {"vec_id": "bigint", "embedding": "array<double>"}
    vectors_df = create_dataframe(
        spark, double_schema, [(1, [1.0, 0.0]), (2, [1 + 1e-10, 0.0])]
    )
    neighbours_df = nearest_neighbours(
        vectors_df, create_dataframe(spark, VECTOR_SCHEMA, [(0, [1.0, 0.0])]), 2
    )
    assert to_sorted_tuples(neighbours_df, "rank", "vec_id", "score") == [
        (1, 2, 1 + 1e-10),
        (2, 1, 1.0),
    ]
