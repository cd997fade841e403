"""Connected components by randomised contraction.

Each iteration ranks the nodes randomly, merges every node into the lowest-ranked of itself and its
neighbours, and rewrites the edges to connect the merged nodes. The graph shrinks by a constant
factor on average, so even a long chain takes O(log n) iterations, and the edge count never
grows. See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.hot_keys import lookup_join
from tillbook.sources.workspace import materialize, stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, a member node's id."""
    merge_steps = []
    edges_df = materialize(edges_df.select("a", "b"))
    while not merge_steps or not edges_df.isEmpty():
        merge_steps.append(stage(_choose_merges(edges_df, seed=len(merge_steps))))
        edges_df = materialize(_contract(edges_df, merge_steps[-1]))

    labels_df = merge_steps.pop()
    for merges_df in reversed(merge_steps):
        labels_df = _relabel(merges_df, "component", labels_df, row_id="node")
    return labels_df.select("node", "component")


def _choose_merges(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node it merges into."""
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_endpoints).alias("best"),
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by("best.id", "best.rank").alias("component")
    )


def _contract(edges_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    merged_df = _relabel(
        _relabel(edges_df, "a", merges_df, row_id="b"), "b", merges_df, row_id="a"
    )
    cross_edges_df = merged_df.filter(F.col("a") != F.col("b"))
    return cross_edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel(
    df: DataFrame, node_col: str, labels_df: DataFrame, row_id: str
) -> DataFrame:
    """Replace each node in `node_col` with its label, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    labelled_df = lookup_join(df, lookup_df, [node_col], row_id, "left")
    return labelled_df.withColumn(node_col, F.coalesce("_label", node_col)).drop(
        "_label"
    )
