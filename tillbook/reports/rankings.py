"""Customer rankings by inflows, outflows and volume.

Ranking reads its input more than once, so each report first materializes the columns it needs
to avoid rescanning the transactions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero, safe_divide, total
from tillbook.operators.ranking import dense_rank_descending, rank_descending
from tillbook.operators.sequences import over_sequence, position, running_sum
from tillbook.operators.slicing import with_bucket
from tillbook.sources.workspace import materialize

# Maximum rank error of a percentile boundary, as a fraction of the customer count.
_PERCENTILE_ERROR = 0.0001


def rank_customers_by_inflows(profile: DataFrame) -> DataFrame:
    """Rank customers by descending inflows; totals 9, 9, 5 get ranks 1, 1, 3."""
    totals = materialize(
        profile.select("customer_id", "first_name", "last_name", "total_inflows")
    )
    return rank_descending(totals, "total_inflows", "customer_id", "inflow_rank")


def top_customers_by_inflows(profile: DataFrame) -> DataFrame:
    """Rank all customers by descending inflows, omitting the name columns."""
    totals = materialize(profile.select("customer_id", "total_inflows"))
    return rank_descending(totals, "total_inflows", "customer_id", "rank")


def dense_rank_customers_by_outflows(profile: DataFrame) -> DataFrame:
    """Dense-rank customers by descending outflows; totals 9, 9, 5 get ranks 1, 1, 2."""
    totals = materialize(
        profile.select("customer_id", "first_name", "last_name", "total_outflows")
    )
    return dense_rank_descending(
        totals, "total_outflows", "customer_id", "dense_outflow_rank"
    )


def volume_concentration(activity_profile: DataFrame) -> DataFrame:
    """Return the cumulative share of volume over customers ordered by descending volume."""
    volumes = materialize(
        activity_profile.select("customer_id", coalesce_zero("volume").alias("volume"))
    )
    running_totals = over_sequence(
        volumes,
        keys=[],
        order=[-F.col("volume"), "customer_id"],
        volume_position=position(),
        cumulative_volume=running_sum("volume"),
    )
    total_volume = volumes.select(total("volume")).scalar()
    return running_totals.withColumn(
        "cumulative_share", safe_divide("cumulative_volume", total_volume)
    )


def approx_inflow_percentiles(profile: DataFrame) -> DataFrame:
    """Estimate each customer's inflow percentile (1 = highest), using a sketch to avoid a sort."""
    totals = materialize(profile.select("customer_id", "total_inflows"))
    negated_inflows = -F.col("total_inflows").cast("double")
    boundaries = totals.select(negated_inflows.alias("value")).approxQuantile(
        "value", [percentile / 100 for percentile in range(1, 100)], _PERCENTILE_ERROR
    )
    bucketed = with_bucket(
        totals, "passed", negated_inflows, [repr(boundary) for boundary in boundaries]
    )
    return bucketed.select(
        *totals.columns, (1 + F.col("passed")).alias("inflow_percentile")
    )
