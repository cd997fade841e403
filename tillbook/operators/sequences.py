"""Window functions that scale to any number of rows per key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName
from tillbook.operators.slicing import SlicedSequence


@dataclass(frozen=True)
class SequenceFunction:
    """A window function decomposed so that each slice of a sequence can be computed separately.

    `local` evaluates it within a slice. `summary` aggregates a slice, and `carried` derives a
    slice's carry-over value from those summaries. `result` merges the local and carry-over values.
    """

    local: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, Column], Column]


def over_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    estimated_count: int | None = None,
    **functions: SequenceFunction,
) -> DataFrame:
    """Add a column per named window function, partitioned by `keys` in ascending `order`.

    The result is sorted the same way. Pass `estimated_count` to avoid a scan to count the rows.
    """
    sequence = SlicedSequence(df, keys, order, estimated_count)
    local_cols, carry_cols, result_cols = {}, [], []
    for name, function in functions.items():
        local_cols[name] = function.local(sequence.within)
        carry_cols.append(
            function.carried(function.summary, sequence.across).alias(f"_{name}")
        )
        result_cols.append(function.result(F.col(name), F.col(f"_{name}")).alias(name))
    return sequence.combine(
        sequence.rows.withColumns(local_cols),
        sequence.slices().agg(*carry_cols),
        *result_cols,
    )


def running_sum(value: ColumnOrName) -> SequenceFunction:
    """Return the cumulative sum through the current row; null until the first non-null value."""
    return SequenceFunction(
        local=lambda window: F.sum(value).over(_frame_up_to(window, Window.currentRow)),
        summary=F.sum(value),
        carried=lambda slice_total, window: F.sum(slice_total).over(
            _frame_up_to(window, -1)
        ),
        result=lambda local, offset: F.coalesce(local + offset, local, offset),
    )


def position() -> SequenceFunction:
    """Return the 1-based row number as a 64-bit integer."""
    return running_sum(F.lit(1))


def next_value(sort_col: str) -> SequenceFunction:
    """Return the next row's value of the leading sort column, or null on the last row."""
    # The struct distinguishes a null value in the next row from there being no next row.
    return SequenceFunction(
        local=lambda window: F.lead(_wrap_in_struct(F.col(sort_col))).over(window),
        summary=_wrap_in_struct(_min_nulls_first(sort_col)),
        carried=lambda slice_first, window: F.lead(slice_first).over(window),
        result=lambda local, next_slice_first: F.coalesce(local, next_slice_first)[
            "value"
        ],
    )


def first_value(sort_col: str) -> SequenceFunction:
    """Return the first row's value of the leading sort column, even if it is null."""
    # The struct distinguishes a split key whose first value is null from an unsplit key.
    return SequenceFunction(
        local=lambda window: F.first(sort_col).over(
            _frame_up_to(window, Window.currentRow)
        ),
        summary=_wrap_in_struct(_min_nulls_first(sort_col)),
        carried=lambda slice_first, window: F.first(slice_first).over(window),
        result=lambda local, key_first: F.coalesce(key_first, _wrap_in_struct(local))[
            "value"
        ],
    )


def _frame_up_to(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _wrap_in_struct(value: Column) -> Column:
    return F.struct(value.alias("value"))


def _min_nulls_first(col_name: str) -> Column:
    return F.when(F.count(col_name) == F.count("*"), F.min(col_name))
