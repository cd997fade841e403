"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets take 16 KB and give a standard error of 0.8%.
_LOG2_BUCKETS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate function: build a HyperLogLog sketch of a column's non-null values, of any type."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _LOG2_BUCKETS
    )
