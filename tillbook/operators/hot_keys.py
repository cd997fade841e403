"""Skew-aware joins and aggregations that distribute hot keys across many tasks.

Hot keys are detected by sampling. The sample only affects the execution strategy: false positives
and false negatives do not change the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.relational import (
    can_broadcast,
    estimated_bytes,
    null_safe_join,
    latest_per_key,
    shuffle_partitions,
    top_per_key,
)
from tillbook.operators.spreading import ShuffleParallelism

SALT = "_salt"

_NEGLIGIBLE_BYTES = 2**20
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# Each salt bucket of the hottest key holds about an eighth of a partition.
_SALTS_PER_HALF_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that would each fill more than half of a shuffle partition.

    The number of hot keys is at most twice the partition count, regardless of data size.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    salts: int = 1

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        parallelism: ShuffleParallelism = ShuffleParallelism(),
    ) -> HotKeys:
        """Detect hot keys, skipping inputs small enough for Spark to process in a single task."""
        if estimated_bytes(df) < _NEGLIGIBLE_BYTES:
            return cls(keys)
        sample_df = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
        counts_df = sample_df.groupBy(F.xxhash64(*keys).alias("hash")).count()
        num_partitions = max(shuffle_partitions(df), parallelism.tasks)
        half_partition_rows = counts_df.select(
            F.sum("count") / (2 * num_partitions)
        ).scalar()
        skew_ratio = F.col("count") / F.greatest(
            half_partition_rows, F.lit(_MIN_SAMPLED_ROWS)
        )
        skew_by_hash = dict(
            counts_df.select("hash", skew_ratio.alias("halves"))
            .filter("halves > 1")
            .collect()
        )
        return cls(
            keys,
            sorted(skew_by_hash),
            _SALTS_PER_HALF_PARTITION
            * math.ceil(max(skew_by_hash.values(), default=1)),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(*self.hashes)

    def scatter(self, df: DataFrame, row_id: str) -> DataFrame:
        """Salt hot-key rows deterministically, so task retries assign the same salts."""
        salt = F.pmod(F.hash(row_id), F.lit(self.salts))
        return df.withColumn(SALT, F.when(self.is_hot, salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        max_salt = F.when(self.is_hot, self.salts - 1).otherwise(0)
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        row_id: str,
        how: str,
        parallelism: ShuffleParallelism = ShuffleParallelism(),
    ) -> DataFrame:
        """Join `df` to a lookup table with few rows per key, salting any hot keys.

        Supports inner, left, semi and anti joins.
        """
        if not self:
            return parallelism.join(df, lookup_df, self.keys, how)
        # Align the join key types, since equal values of different types can hash differently.
        key_casts = {key: F.col(key).cast(df.schema[key].dataType) for key in self.keys}
        replicated_df = self.replicate(lookup_df.withColumns(key_casts))
        return parallelism.join(
            self.scatter(df, row_id), replicated_df, [*self.keys, SALT], how
        ).drop(SALT)

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add per-key aggregates to every row.

        Regular keys use a window. Hot keys use map-side partial aggregation, and the result
        (one row per hot key) is joined back with a broadcast.
        """
        if not self:
            return _aggregate_over_window(df, self.keys, aggregates)
        regular_df = _aggregate_over_window(
            df.filter(~self.is_hot), self.keys, aggregates
        )
        hot_df = df.filter(self.is_hot)
        totals_df = F.broadcast(_aggregate_by_keys(hot_df, self.keys, aggregates))
        return regular_df.unionByName(null_safe_join(hot_df, totals_df, self.keys))

    def with_subtotals(
        self,
        df: DataFrame,
        levels: Mapping[tuple[str, ...], Mapping[str, Column]],
        row_id: str,
    ) -> DataFrame:
        """Add subgroup aggregates per key; `levels` maps extra grouping columns to aggregates.

        Regular keys are shuffled once for all levels. A hot key can have any number of
        subgroups, so its subtotals are added with a salted join.
        """
        regular_df = df.filter(~self.is_hot).repartition(*self.keys)
        hot_df = self.scatter(df.filter(self.is_hot), row_id)
        for subgroup_cols, aggregates in levels.items():
            keys = [*self.keys, *subgroup_cols]
            regular_df = _aggregate_over_window(regular_df, keys, aggregates)
            subtotals_df = self.replicate(
                _aggregate_by_keys(df.filter(self.is_hot), keys, aggregates)
            )
            hot_df = null_safe_join(hot_df, subtotals_df, [*keys, SALT])
        return regular_df.unionByName(hot_df.drop(SALT))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    parallelism: ShuffleParallelism = ShuffleParallelism(),
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with few rows per key.

    A lookup table under Spark's broadcast threshold needs no shuffle. Otherwise hot keys are
    salted and `parallelism` sets the task count. `row_id` must name a column that varies
    within each key.
    """
    if can_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), how)
    return HotKeys.find(df, keys, parallelism).join(
        df, lookup_df, row_id, how, parallelism
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row, handling groups of any size."""
    return HotKeys.find(df, keys).with_totals(df, aggregates)


def latest_in_history(
    df: DataFrame, key: str, order: Sequence[str], row_id: str
) -> DataFrame:
    """Apply `latest_per_key` to a large history table, limiting how much each task sorts.

    Full rows are many times larger in memory than on disk, so they are repartitioned before
    sorting. Hot keys are first reduced to the latest row per salt.
    """
    if parallelism := ShuffleParallelism.of(df):
        salted_df = parallelism.by(
            HotKeys.find(df, [key], parallelism).scatter(df, row_id), key, SALT
        )
        latest_per_salt_df = top_per_key(
            salted_df, [key, SALT], [F.desc(name) for name in order]
        )
        df = parallelism.by(latest_per_salt_df.drop(SALT), key)
    return latest_per_key(df, key, order)


def _aggregate_over_window(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
