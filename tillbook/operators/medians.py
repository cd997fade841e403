"""Exact medians and other quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.hot_keys import HotKeys, with_group_aggregates
from tillbook.operators.relational import null_safe_join
from tillbook.operators.sequences import over_sequence, running_sum
from tillbook.sources.workspace import materialize, stage


def with_lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each group's `group_size` and `median`, using the lower middle value for even sizes.

    `value_col` must not contain nulls. Each regular group is sorted in one task. Hot groups are
    staged without a shuffle, and their medians are computed from value counts.
    """
    hot_keys = HotKeys.find(df, keys)
    regular_df = _with_median_by_sorting(df.filter(~hot_keys.is_hot), keys, value_col)
    if not hot_keys:
        return regular_df
    hot_df = stage(df.filter(hot_keys.is_hot))
    medians_df = F.broadcast(
        percentiles_by_counting(hot_df, keys, value_col, median=50)
    )
    return regular_df.unionByName(null_safe_join(hot_df, medians_df, keys))


def percentiles_by_counting(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return each group's `group_size` and the named nearest-rank `percentiles`.

    `value_col` must not contain nulls. The input is scanned once and reduced to value counts
    with map-side partial aggregation.
    """
    counts_df = stage(df.groupBy(*keys, value_col).count())
    sized_df = materialize(
        with_group_aggregates(counts_df, keys, group_size=F.sum("count"))
    )
    cumulative_df = over_sequence(
        sized_df, keys, [value_col], reached=running_sum("count")
    )
    cumulative_count = F.col("reached")
    group_size = F.col("group_size")
    percentile_cols = [
        F.min(
            F.when(100 * cumulative_count >= percentile * group_size, F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.groupBy(*keys, "group_size").agg(*percentile_cols)


def _with_median_by_sorting(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.withColumns(
        {
            "group_size": F.count("*").over(group_window),
            "_place": F.row_number().over(ordered_window),
        }
    )
    upper_half = F.when(
        F.col("_place") >= F.col("group_size") - F.col("_place"), F.col(value_col)
    )
    return ranked_df.withColumn("median", F.min(upper_half).over(group_window)).drop(
        "_place"
    )
