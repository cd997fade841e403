"""Tests comparing skew-resistant operators with native Spark or brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_by_key, collect_rows
from tillbook.operators import sequences
from tillbook.operators.components import connected_components
from tillbook.operators.hot_keys import HotKeys, lookup_join, with_group_aggregates
from tillbook.operators.medians import with_lower_median
from tillbook.operators.near_matches import find_one_edit_edges
from tillbook.operators.ranking import dense_rank_descending, rank_descending
from tillbook.operators.slicing import with_bucket

NUM_ROWS = 30_000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Create skewed data: 50% key 7 and 25% null keys, both starting with a run of null amounts."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN pmod(hash(id), 900) END AS key",
        "CASE WHEN id % 3 > 0 THEN pmod(hash(id, 1), 20) END AS day",
        "CASE WHEN id > 9000 AND id % 7 > 0 THEN hash(id, 2) % 1000 END AS amount",
    )


@pytest.fixture
def largest_task_share(spark):
    """Yield a function measuring the largest partition's share of rows, with AQE disabled."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")

    def measure(df) -> float:
        partition_sizes = Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        )
        return max(partition_sizes.values()) / partition_sizes.total()

    yield measure
    spark.conf.unset("spark.sql.adaptive.enabled")


def in_sequence(rows):
    return sequences.over_sequence(
        rows,
        ["key"],
        ["day", "id"],
        so_far=sequences.running_sum("amount"),
        place=sequences.position(),
        next_day=sequences.next_value("day"),
        first_day=sequences.first_value("day"),
    )


def reference_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 21])
def test_bucket_index_counts_boundaries_below_value(spark, size):
    boundaries = sorted(random.Random(size).choices(range(30), k=size))
    bucketed_df = with_bucket(
        spark.range(-1, 32), "bucket", F.col("id"), list(map(str, boundaries))
    )
    expected = {value: sum(b < value for b in boundaries) for value in range(-1, 32)}
    assert collect_by_key(bucketed_df, "id", "bucket") == expected


@pytest.mark.parametrize("condition", ["true", "day IS NOT NULL", "key <> 7"])
def test_sequence_functions_match_native_window_values_and_order(skewed, condition):
    df = skewed.filter(condition)
    window = Window.partitionBy("key").orderBy("day", "id")
    native_exprs = [F.sum("amount"), F.row_number(), F.lead("day"), F.first("day")]
    expected_df = df.select("*", *[expr.over(window) for expr in native_exprs]).orderBy(
        "key", "day", "id"
    )
    assert_same_rows(
        collect_rows(in_sequence(df)), collect_rows(expected_df), ordered=True
    )


@pytest.mark.parametrize("value", ["coalesce(amount, 0)", "id % 3", "id", "0"])
def test_ranks_match_native_windows_with_and_without_ties(skewed, value):
    df = skewed.select("id", F.expr(value).alias("value"))
    window = Window.orderBy(F.desc("value"))
    for rank_fn, native_fn in [
        (rank_descending, F.rank),
        (dense_rank_descending, F.dense_rank),
    ]:
        expected_df = df.withColumn("place", native_fn().over(window)).orderBy(
            "place", "id"
        )
        actual_df = rank_fn(df, "value", "id", "place")
        assert_same_rows(
            collect_rows(actual_df), collect_rows(expected_df), ordered=True
        )


def test_hot_keys_include_null(skewed):
    hot_df = skewed.filter(HotKeys.find(skewed, ["key"]).is_hot)
    assert set(collect_rows(hot_df, "key")) == {(7,), (None,)}
    assert not HotKeys.find(skewed, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, skewed, how):
    lookup_df = spark.range(1, 900, 2).selectExpr("id AS key", "-id AS found")
    actual_df = lookup_join(skewed, lookup_df, ["key"], "id", how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_group_totals_and_subtotals_match_native_windows(skewed):
    key_window = Window.partitionBy("key")
    key_day_window = Window.partitionBy("key", "day")
    totals_df = skewed.withColumn("total", F.sum("amount").over(key_window))
    actual_df = with_group_aggregates(skewed, ["key"], total=F.sum("amount"))
    assert_same_rows(collect_rows(actual_df), collect_rows(totals_df))

    levels = {(): {"total": F.sum("amount")}, ("day",): {"that_day": F.count("*")}}
    actual_df = HotKeys.find(skewed, ["key"]).with_subtotals(skewed, levels, "id")
    assert_same_rows(
        collect_rows(actual_df),
        collect_rows(totals_df.select("*", F.count("*").over(key_day_window))),
    )


def test_lower_median_matches_reference_for_regular_and_hot_keys(skewed):
    df = skewed.dropna(subset=["amount"])
    groups = {}
    for key, amount in collect_rows(df, "key", "amount"):
        groups.setdefault(key, []).append(amount)
    actual = collect_rows(
        with_lower_median(df, ["key"], "amount"), "key", "group_size", "median"
    )
    assert Counter(actual) == {
        (k, len(v), median_low(v)): len(v) for k, v in groups.items()
    }


@pytest.mark.parametrize(
    "operator",
    [
        in_sequence,
        lambda rows: rank_descending(rows.fillna(0), "key", "id", "place"),
        lambda rows: lookup_join(
            rows, rows.groupBy("key").count(), ["key"], "id", "left"
        ),
        lambda rows: with_group_aggregates(rows, ["key"], size=F.count("*")),
        lambda rows: with_lower_median(rows, ["key"], "id"),
    ],
    ids=["sequence", "rank", "lookup", "totals", "median"],
)
def test_hot_keys_are_split_across_partitions(skewed, largest_task_share, operator):
    assert largest_task_share(skewed.repartition("key")) >= 0.5
    assert largest_task_share(operator(skewed)) < 0.25


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain_edges = list(pairwise(range(1500)))
    star_edges = [(-1, -leaf) for leaf in range(2, 2500)]
    random_edges = [tuple(rng.sample(range(5000, 5400), 2)) for _ in range(200)]
    edges = chain_edges + star_edges + random_edges

    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    members_df = labels_df.groupBy("component").agg(
        F.collect_list("node").alias("nodes")
    )
    assert {
        frozenset(nodes) for (nodes,) in collect_rows(members_df, "nodes")
    } == reference_components(edges)


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    def generate_deletions(word):
        return [word[:i] + word[i + 1 :] for i in range(len(word))]

    def is_one_edit(a, b):
        is_substitution = any(
            x == y for x, y in zip(generate_deletions(a), generate_deletions(b))
        )
        return (
            is_substitution or a in generate_deletions(b) or b in generate_deletions(a)
        )

    rng = random.Random(2)
    words = {"".join(rng.choices("ab😀 ", k=rng.randrange(10))) for _ in range(900)}
    rows = [(word_id, word_id % 5, word) for word_id, word in enumerate(sorted(words))]
    expected_edges = {
        (a, b)
        for (a, block_a, word_a), (b, block_b, word_b) in combinations(rows, 2)
        if block_a == block_b and is_one_edit(word_a, word_b)
    }

    words_df = spark.createDataFrame(rows, "id long, block int, word string")
    actual_edges = {
        (b, a)
        for a, b in collect_rows(find_one_edit_edges(words_df, "id", "block", "word"))
    }
    assert actual_edges <= expected_edges
    assert reference_components(actual_edges) == reference_components(expected_edges)
