"""Running aggregates (prefix scans) over groups of any size, ordered by a known numeric range."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ScanAggregate(NamedTuple):
    """An aggregate over `value`, with a null-safe function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_aggregate(value: Column) -> ScanAggregate:
    return ScanAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def min_aggregate(value: Column) -> ScanAggregate:
    return ScanAggregate(value, F.min, F.least)


def max_aggregate(value: Column) -> ScanAggregate:
    return ScanAggregate(value, F.max, F.greatest)


def with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **aggs: ScanAggregate,
) -> DataFrame:
    """Add each named aggregate over the preceding rows with the same `keys`, sorted by `order_by`.

    `block` must be non-decreasing in that order. A task holds one block of a group, or one summary
    row per block, but never the whole group. Unlike sample-based range partitioning, this needs no
    extra pass over the data, which matters inside a loop.
    """
    preceding = (Window.unboundedPreceding, -1)
    within_block = (
        Window.partitionBy(*keys, "_block").orderBy(*order_by).rowsBetween(*preceding)
    )
    across_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding)
    with_block = df.withColumn("_block", block)
    block_prefixes = with_block.groupBy(*keys, "_block").agg(
        *[
            agg.aggregate(agg.aggregate(agg.value)).over(across_blocks).alias(f"_{n}")
            for n, agg in aggs.items()
        ]
    )
    results = {
        n: agg.merge(agg.aggregate(agg.value).over(within_block), F.col(f"_{n}"))
        for n, agg in aggs.items()
    }
    joined = with_block.join(block_prefixes, [*keys, "_block"]).withColumns(results)
    return joined.select(*df.columns, *aggs)
