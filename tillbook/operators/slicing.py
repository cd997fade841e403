"""Range partitioning of large ordered sequences into slices for parallel processing.

A Spark window sends all rows of a key to one task, or the whole table if there is no partition key.
This module splits oversized keys at boundaries sampled from the sort order. Window functions run
within each slice, and state is carried between slices through one summary row per slice.
Boundaries are fixed as literals before the shuffle, so task retries produce the same slices.
"""

import uuid
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.functions import ColumnOrName
from tillbook.operators.relational import null_safe_join, shuffle_partitions

SLICE = "_slice"

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 50_000
_LEAST_SLICE_ROWS = 10_000
_SAMPLES_PER_SLICE = 20
# The sample size may differ from its target by this factor in either direction.
_COUNT_TOLERANCE_FACTOR = 5


class SlicedSequence:
    """Rows sorted per key in ascending `order`, nulls first, with large keys split into slices.

    `order` must be unique within each key. Without `keys`, all rows form one sequence. The input is
    scanned for sampling, for the shuffle and, unless `estimated_count` is given, for a row count,
    so materialize expensive inputs first. All input columns are shuffled.

    Callers compute window functions on `rows` over `within`, aggregate `slices()` and derive
    carry-over values over `across`, then pass both results to `combine`.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        estimated_count: int | None = None,
    ):
        self._columns = df.columns
        self._piece = [*keys, SLICE]
        self._order = [
            col if isinstance(col, str) else f"_order_{i}"
            for i, col in enumerate(order)
        ]
        named_sort_cols = zip(self._order, order)
        df = df.withColumns(
            {name: col for name, col in named_sort_cols if isinstance(col, Column)}
        )

        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        split_points = _sample_boundaries(
            df.select(*keys, *self._order), key_hash, estimated_count
        )
        # A key containing two boundaries spans at least a full slice; smaller keys are not split.
        split_keys = {
            point.key
            for point, next_point in pairwise(split_points)
            if point.key == next_point.key
        }
        is_split = key_hash.isin(*sorted(split_keys))
        split_sort_cols = [
            F.when(is_split, F.col(name)).alias(name) for name in self._order
        ]
        boundaries = [point.position for point in split_points]
        sliced_df = with_bucket(
            df, SLICE, F.struct(*keys, *split_sort_cols), boundaries
        )

        # Slices are ranges of the sort order, so one shuffle and one sort cover both the windows
        # and the output ordering. `observe` blocks filter and projection pushdown, which lets
        # the summaries reuse that shuffle instead of rescanning the input.
        partitioned_df = sliced_df.repartitionById(
            len(split_points) + 1, SLICE
        ).observe(
            f"slices_{uuid.uuid4().hex}",
            *[F.last(name).alias(name) for name in sliced_df.columns],
        )
        self._long_rows = partitioned_df.filter(is_split)
        self.rows = partitioned_df.sortWithinPartitions(*self._piece, *self._order)
        self.within = Window.partitionBy(*self._piece).orderBy(*self._order)
        self.across = Window.partitionBy(*keys).orderBy(SLICE)

    def slices(self, *extra_cols: str) -> GroupedData:
        """Group the rows of split keys by key, slice and any `extra_cols`."""
        return self._long_rows.groupBy(*self._piece, *extra_cols)

    def combine(
        self, local_df: DataFrame, carry_df: DataFrame, *result_cols: Column
    ) -> DataFrame:
        """Return the sorted input with `result_cols` computed from `local_df` and `carry_df`.

        `carry_df` has one row per slice of a split key, at most two per boundary, so it is
        broadcast. Its columns are null for unsplit keys.
        """
        joined_df = null_safe_join(local_df, F.broadcast(carry_df), self._piece, "left")
        sorted_df = joined_df.sortWithinPartitions(*self._piece, *self._order)
        return sorted_df.select(*self._columns, *result_cols)


def with_bucket(
    df: DataFrame, bucket_col: str, value: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add `bucket_col`, the number of `boundaries` (ascending, JSON-encoded) less than `value`.

    Uses a binary search with one projection per step to stay within whole-stage codegen. Null
    values go to bucket 0.
    """
    df = df.withColumns({"_sought": value, bucket_col: F.lit(0)})
    array_type = ArrayType(df.schema["_sought"].dataType)
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = boundaries[2**power - 1 :: 2 ** (power + 1)]
        midpoint = F.get(
            F.from_json(F.lit(f"[{','.join(midpoints)}]"), array_type), bucket_col
        )
        is_above = (midpoint < F.col("_sought")).eqNullSafe(True)
        df = df.withColumn(bucket_col, 2 * F.col(bucket_col) + is_above.cast("int"))
    return df.drop("_sought")


def _sample_boundaries(
    sort_keys_df: DataFrame, key_hash: Column, estimated_count: int | None
) -> list[Row]:
    """Sample about one boundary per slice, in ascending order, as `key` hash and JSON `position`.

    If the sample size shows that `estimated_count` was far off, count the rows and resample.
    """
    row_count = sort_keys_df.count() if estimated_count is None else estimated_count
    target_slices = _SLICES_PER_PARTITION * shuffle_partitions(sort_keys_df)
    num_slices = min(target_slices, row_count // _LEAST_SLICE_ROWS, _MAX_SLICES)
    if num_slices < 2:
        return []

    target_size = num_slices * _SAMPLES_PER_SLICE
    sample_df = sort_keys_df.sample(min(target_size / row_count, 1.0), seed=0).limit(
        _COUNT_TOLERANCE_FACTOR * target_size
    )
    sort_key = F.struct(*sort_keys_df.columns)
    sorted_sample_df = sample_df.agg(
        F.sort_array(F.collect_list(sort_key)).alias("in_order")
    )
    sample_size = F.size("in_order")
    stride = F.floor(sample_size / num_slices) + 1
    evenly_spaced = F.filter("in_order", lambda _, index: (index + 1) % stride == 0)
    valid_sample_df = sorted_sample_df.filter(
        sample_size.between(
            target_size // _COUNT_TOLERANCE_FACTOR,
            _COUNT_TOLERANCE_FACTOR * target_size - 1,
        )
    )
    boundaries_df = valid_sample_df.select(F.inline(evenly_spaced))
    boundaries = boundaries_df.select(
        key_hash.alias("key"), F.to_json(sort_key).alias("position")
    ).collect()
    return (
        boundaries
        if boundaries or estimated_count is None
        else _sample_boundaries(sort_keys_df, key_hash, None)
    )
