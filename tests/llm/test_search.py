"""Tests for exact inner product search against a brute-force baseline."""

import duckdb
import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows
from tillbook.llm.kd_tree import MIN_SCORE, KdTree
from tillbook.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tillbook.llm.search import quantize, top_inner_products

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(
    points: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scored = [
        (vec_id, int(score))
        for vec_id, score in enumerate(points @ points[query_id])
        if vec_id != query_id
    ]
    return sorted(scored, key=lambda hit: -hit[1])[:k]


def test_nearest_embeddings_matches_sql_definition(spark, sample_corpus):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{sample_corpus}/embeddings.parquet'"
    )
    expected = connection.execute(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_same_rows(collect_rows(nearest_embeddings(spark, sample_corpus)), expected)


@pytest.mark.parametrize("spread", [3, 10**9])
@pytest.mark.parametrize("size", [7, 33, 4000])
def test_kd_tree_finds_top_k_and_prunes_leaves(size, spread):
    points = np.random.default_rng(size).integers(-spread, spread, (size, 3))
    ids = np.arange(size)
    tree = KdTree.build(ids, points, leaf_size=4)
    scores, hit_ids, leaves_read = tree.search(
        ids[:7], points[:7], 5, np.full(7, MIN_SCORE)
    )
    for query_id in range(7):
        assert list(zip(hit_ids[query_id], scores[query_id])) == brute_force_top_k(
            points, query_id, 5
        )
    assert leaves_read <= 7 * max(16, size // 20)


def test_search_matches_brute_force_with_shards_blocks_and_ties(spark):
    points = np.random.default_rng(0).integers(-2, 3, (300, 4))
    points[::3] = points[0]
    vectors = spark.createDataFrame(
        enumerate(points.tolist()), "vec_id long, vector array<long>"
    )
    sizes = {"shard_size": 40, "block_size": 7, "leaf_size": 4}
    hits = top_inner_products(vectors.filter("vec_id < 30"), vectors, 5, **sizes)
    expected = [
        (q, rank, *hit)
        for q in range(30)
        for rank, hit in enumerate(brute_force_top_k(points, q, 5), 1)
    ]
    assert_same_rows(collect_rows(hits), expected)


def test_large_finite_vectors_are_valid_queries_and_candidates(spark):
    embeddings = np.random.default_rng(0).integers(-128, 128, (40, 64)) / 256
    embeddings[0, 0], embeddings[1, 1], embeddings[2, 1] = 2e6, 2.0**40, -(2.0**40)
    vectors = quantize(
        spark.createDataFrame(enumerate(embeddings.tolist()), EMBEDDINGS_SCHEMA)
    )
    hits = top_inner_products(vectors, vectors, shard_size=20, leaf_size=4)
    points = (256 * embeddings).astype(np.int64).astype(object)
    expected = [
        (q, rank, *hit)
        for q in range(40)
        for rank, hit in enumerate(brute_force_top_k(points, q, 5), 1)
    ]
    assert sorted(collect_rows(hits)) == expected


@pytest.mark.parametrize("large", [1e9, 1e30])
def test_int64_overflow_raises(spark, large):
    vectors = quantize(
        spark.createDataFrame([(0, [1e9, 1.0]), (1, [large, 1.0])], EMBEDDINGS_SCHEMA)
    )
    with pytest.raises(Exception, match="1 overflows 64 bits"):
        top_inner_products(vectors.filter("vec_id = 0"), vectors).collect()


def test_search_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid = [None, [1.0, None], [float("nan"), 1.0], [float("-inf")], [1e30, None]]
    rows = (
        [(0, [1.0, -0.001])] * 2
        + [(1, [0.5])] * 2
        + [(2, []), (3, [0.0, 1.0]), (None, [9.0])]
    )
    embeddings = spark.createDataFrame(
        rows + list(enumerate(invalid, 50)), EMBEDDINGS_SCHEMA
    )
    vectors = quantize(
        embeddings.selectExpr("*", "'extra' AS vector", "'extra' AS score")
    )
    hits = top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors)
    assert sorted(collect_rows(hits)) == [
        (0, 1, 1, 32768),
        (0, 2, 1, 32768),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_hits_without_candidates(spark, rows):
    vectors = quantize(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    assert top_inner_products(vectors, vectors).isEmpty()
