"""Exact global ranking, computed in parallel.

Rows are range-partitioned into slices by value and id, so work is distributed even when most rows
are tied. When a tie spans several slices, all its rows get the rank of its first row.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero
from tillbook.operators.slicing import SLICE, SlicedSequence

_NEGATED = "_negated"


def rank_descending(rows: DataFrame, value: str, row_id: str, name: str) -> DataFrame:
    """Add the descending rank of a non-null numeric column, with gaps after ties.

    The result is sorted by rank and `row_id`.
    """
    sequence = _slice_descending(rows, value, row_id)
    local_df = sequence.rows.withColumn("_rank", F.rank().over(_slice_value_window()))

    # When several slices end on the same value, compute its rank from the earliest of them and
    # propagate it to the tied rows at the start of each following slice.
    cumulative_rows = F.sum("rows").over(sequence.across)
    slices_df = _summarise_slices(sequence).withColumn(
        "_before", cumulative_rows - F.col("rows")
    )
    last_tie_start = F.col("_before") + F.col("rows") - F.col("last_tie") + 1
    slices_df = slices_df.withColumn(
        "last_rank", F.min(last_tie_start).over(Window.partitionBy("last"))
    )
    inherited_rank = F.when(
        F.col("continues_tie"), F.lag("last_rank").over(sequence.across)
    )
    carry_df = slices_df.select(SLICE, "_before", inherited_rank.alias("_inherited"))

    rank = F.coalesce(
        F.when(F.col("_rank") == 1, F.col("_inherited")),
        coalesce_zero("_before") + F.col("_rank"),
    )
    return sequence.combine(local_df, carry_df, rank.alias(name)).drop(_NEGATED)


def dense_rank_descending(
    rows: DataFrame, value: str, row_id: str, name: str
) -> DataFrame:
    """Add the descending rank of a non-null numeric column, without gaps after ties.

    The result is sorted by rank and `row_id`.
    """
    sequence = _slice_descending(rows, value, row_id)
    local_df = sequence.rows.withColumn(
        "_rank", F.dense_rank().over(_slice_value_window())
    )

    new_value_count = F.col("values") - F.col("continues_tie").cast("int")
    rank_offset = F.sum(new_value_count).over(sequence.across) - F.col("values")
    carry_df = _summarise_slices(sequence).select(SLICE, rank_offset.alias("_before"))

    rank = coalesce_zero("_before") + F.col("_rank")
    return sequence.combine(local_df, carry_df, rank.alias(name)).drop(_NEGATED)


def _slice_descending(rows: DataFrame, value: str, row_id: str) -> SlicedSequence:
    return SlicedSequence(
        rows.withColumn(_NEGATED, -F.col(value)), [], [_NEGATED, row_id]
    )


def _slice_value_window() -> WindowSpec:
    return Window.partitionBy(SLICE).orderBy(_NEGATED)


def _summarise_slices(sequence: SlicedSequence) -> DataFrame:
    """Return each slice's row count, distinct count, value range and trailing tie size.

    `continues_tie` flags slices whose first value equals the previous slice's last value.
    """
    value_counts_df = sequence.slices(_NEGATED).count()
    slices_df = value_counts_df.groupBy(SLICE).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("values"),
        F.min(_NEGATED).alias("first"),
        F.max(_NEGATED).alias("last"),
        F.max_by("count", _NEGATED).alias("last_tie"),
    )
    continues_tie = F.col("first").eqNullSafe(F.lag("last").over(sequence.across))
    return slices_df.withColumn("continues_tie", continues_tie)
