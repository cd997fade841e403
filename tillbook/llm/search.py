"""Exact top-k inner product search, with one KD-tree per shard of vectors.

A task searches one tree for one block of queries, so its memory use is independent of table size.
Each query first searches a single shard. The `k`th best score there becomes a lower bound for all
other shards, which prune bounding boxes below it and return only hits that could reach the top k.
"""

import math
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import matrix_to_list_array
from tillbook.llm.corpus import ROW_HASH, with_row_hash
from tillbook.llm.kd_tree import MIN_SCORE, MAX_SCORE, KdTree
from tillbook.operators.relational import shuffle_partitions
from tillbook.sources.workspace import stage

_QUERY_KEY = ("query_id", "query_hash")
_TASK_KEY = ("shard", "block")
_TREE_FIELDS = [field.name for field in fields(KdTree)]


def quantize(
    vectors: DataFrame, column: str = "embedding", scale: int = 256
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component quantized to `floor(scale * x)`.

    Rows with a null id or vector, or a null or non-finite component, are dropped. All others are
    kept, and a component that overflows 64 bits after scaling raises an error.
    """
    error_msg = F.format_string("A component of vector %s overflows 64 bits", "vec_id")

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            F.raise_error(error_msg)
        )

    is_valid = F.col("vec_id").isNotNull() & F.forall(
        column, lambda x: F.abs(x) < math.inf
    )
    vector = F.transform(column, quantize_component).alias("vector")
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), vector)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_size: int = 8192,
    block_size: int = 4096,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's top `k` candidates: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must be in the format `quantize` returns. Candidates with the query's id are
    excluded, and ties go to the smaller id. Shorter vectors are zero-padded. Queries are
    deduplicated, but a duplicate candidate can occupy several ranks. The size parameters don't
    affect the result. A score that overflows 64 bits raises an error only if it is in the top `k`.
    """
    points = stage(candidates.select("vec_id", "vector"))
    unique_queries = queries.select(
        F.col("vec_id").alias("query_id"), "vector"
    ).distinct()
    unique_queries = stage(
        unique_queries.withColumn(
            "query_hash", F.xxhash64("query_id", F.size("vector"), "vector")
        )
    )
    n_shards, width = _partition_count_and_width(points, shard_size)
    n_blocks, query_width = _partition_count_and_width(unique_queries, block_size)
    width = max(width, query_width)

    trees = stage(_build_trees(points, n_shards, width, leaf_size))
    trees = trees.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    unique_queries = unique_queries.withColumn(
        "block", F.pmod(F.hash("query_hash"), F.lit(n_blocks))
    )
    probe_shard = F.pmod("block", F.lit(n_shards))

    probe_queries = unique_queries.withColumns(
        {"shard": probe_shard, "floor": F.lit(MIN_SCORE)}
    )
    probe_hits = stage(
        _search_shards(
            trees.filter(F.col("shard") == probe_shard), probe_queries, k, width
        )
    )
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    with_bounds = unique_queries.join(
        probe_hits.groupBy(*_QUERY_KEY).agg(kth_score), list(_QUERY_KEY), "left"
    )
    other_shards = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(n_shards - 1)), probe_shard)
    )
    hits = probe_hits.union(
        _search_shards(trees, with_bounds.withColumn("shard", other_shards), k, width)
    )

    rank = F.row_number().over(
        Window.partitionBy(*_QUERY_KEY).orderBy(F.desc("score"), "vec_id")
    )
    top_k = hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
    error_msg = F.format_string(
        "The score of %s and %s overflows 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.abs("score") < MAX_SCORE, F.col("score")).otherwise(
        F.raise_error(error_msg)
    )
    return top_k.withColumn("score", score)


def _partition_count_and_width(
    vectors: DataFrame, partition_size: int
) -> tuple[int, int]:
    """Return the number of partitions needed and the maximum vector length."""
    count, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(-(-count // partition_size), 1), max_length or 1


def _build_trees(
    points: DataFrame, n_shards: int, width: int, leaf_size: int
) -> DataFrame:
    """Build one KD-tree per shard, serialized as a row of flattened arrays."""

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = KdTree.build(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width), leaf_size
        )
        arrays = {
            name: matrix_to_list_array(getattr(tree, name).reshape(1, -1))
            for name in _TREE_FIELDS
        }
        return pa.table({"shard": shard["shard"][:1], **arrays})

    shard = F.pmod(ROW_HASH, F.lit(n_shards)).cast("int")
    schema = ", ".join(["shard int", *(f"{name} array<long>" for name in _TREE_FIELDS)])
    shards = with_row_hash(points).withColumn("shard", shard).groupBy("shard")
    return shards.applyInArrow(build_tree, schema)


def _search_shards(
    trees: DataFrame, queries: DataFrame, k: int, width: int
) -> DataFrame:
    """Return each query's hits in the shard given by its `shard` column."""

    def search_block(tree_rows: pa.Table, block: pa.Table) -> pa.Table:
        scores = ids = np.empty((len(block), 0), np.int64)
        if len(tree_rows) and len(block):
            tree_ids, *matrices = (
                tree_rows[name][0].values.to_numpy() for name in _TREE_FIELDS
            )
            tree = KdTree(tree_ids, *(matrix.reshape(-1, width) for matrix in matrices))
            lower_bounds = block["floor"].fill_null(MIN_SCORE).to_numpy()
            vectors = _to_matrix(block["vector"], width)
            scores, ids, _ = tree.search(
                block["query_id"].to_numpy(), vectors, k, lower_bounds
            )
        is_hit = scores > MIN_SCORE
        query_keys = block.select(_QUERY_KEY).take(np.nonzero(is_hit)[0])
        return pa.table(
            [*query_keys.columns, ids[is_hit], scores[is_hit]],
            [*_QUERY_KEY, "vec_id", "score"],
        )

    # Set the partition count explicitly so AQE doesn't coalesce these small, CPU-heavy partitions.
    n_partitions = shuffle_partitions(trees)
    left, right = (
        df.repartition(n_partitions, *_TASK_KEY).groupBy(*_TASK_KEY)
        for df in (trees, queries)
    )
    schema = "query_id long, query_hash long, vec_id long, score long"
    return left.cogroup(right).applyInArrow(search_block, schema)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    matrix = np.zeros((len(lists), width), np.int64)
    has_value = np.arange(width) < lists.value_lengths().to_numpy()[:, None]
    matrix[has_value] = lists.flatten().to_numpy()
    return matrix
