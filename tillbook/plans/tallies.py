"""Additive transaction aggregates that support incremental updates.

The aggregates are non-null counts and sums. Aggregating signed changes and adding the result to
the existing aggregates is equivalent to recomputing them from the updated transactions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero, fast_total
from tillbook.operators.spreading import ShuffleParallelism
from tillbook.views.activity import inflow, outflow

_SUM_COLUMNS = ("inflows", "outflows", "volume")


def aggregate_changes(
    changes: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate signed changes by `keys`, along with any `extra_aggs`.

    Each sum has a `<sum>_terms` column counting its non-null inputs, which distinguishes a sum of
    0 from a sum with no inputs.
    """
    sign = F.col("sign")
    measures = dict(zip(_SUM_COLUMNS, (inflow(), outflow(), F.col("amount_abs"))))
    return changes.groupBy(*keys).agg(
        F.sum(sign).alias("transactions_count"),
        *[
            coalesce_zero(fast_total(sign * expr)).alias(name)
            for name, expr in measures.items()
        ],
        *[
            F.sum(F.when(expr.isNull(), 0).otherwise(sign)).alias(f"{name}_terms")
            for name, expr in measures.items()
        ],
        *extra_aggs,
    )


def merge_aggregates(
    old: DataFrame, new: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum two sets of aggregates by `keys`, dropping groups with no remaining transactions."""
    count_cols = ["transactions_count", *[f"{name}_terms" for name in _SUM_COLUMNS]]
    combined_df = old.unionByName(new, allowMissingColumns=True)
    return (
        ShuffleParallelism.of(combined_df)
        .by(combined_df, *keys)
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in (*count_cols, *_SUM_COLUMNS)],
            *extra_aggs,
        )
        .filter(F.col("transactions_count") > 0)
    )


def sum_or_null(name: str) -> Column:
    """Return a sum column with SQL semantics: null if it has no non-null inputs."""
    return F.when(F.col(f"{name}_terms") > 0, F.col(name))
