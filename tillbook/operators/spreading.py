"""Shuffle parallelism that scales with input size.

Sorts and high-cardinality aggregations buffer a task's entire input. With the session's fixed
partition count, memory per task grows with the table. Spark also coalesces partitions by their
compressed size, which is only a fraction of their in-memory size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.operators.relational import can_broadcast

# About 700,000 stored transactions.
_FILE_BYTES_PER_TASK = 8 * 2**20
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class ShuffleParallelism:
    """The number of shuffle tasks for a workload. A value of 1 leaves partitioning to Spark."""

    tasks: int = 1

    @classmethod
    def of(cls, df: DataFrame) -> ShuffleParallelism:
        """Derive the task count from the size of the input files, without opening them."""
        required_tasks = math.ceil(_estimate_input_bytes(df) / _FILE_BYTES_PER_TASK)
        if required_tasks <= 1:
            return cls()
        return cls(
            min(
                max(required_tasks, df.sparkSession.sparkContext.defaultParallelism),
                _MAX_TASKS,
            )
        )

    def __bool__(self) -> bool:
        return self.tasks > 1

    def by(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by `keys` for an aggregation or window. All rows of a key go to one task."""
        return df.repartition(self.tasks, *keys) if self else df

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join with this parallelism, skipping the repartition if `right_df` can be broadcast."""
        if self and not can_broadcast(right_df):
            left_df = self.by(left_df, *keys)
            right_df = self.by(right_df, *keys)
        return left_df.join(right_df, list(keys), how)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the sizes of the plan's source relations.

    Spark's estimate for the whole plan is unsuitable because it multiplies join input sizes.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    relations = [
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    ]
    return sum(relation.sizeInBytes() for relation in relations)
