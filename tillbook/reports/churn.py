"""Reports on customer churn risk and how it changes over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_range, month_start
from tillbook.functions.money import coalesce_zero, safe_divide, total
from tillbook.functions.rules import HIGH, LOW, RISK_LEVELS, DEFAULT_RULES, Rules
from tillbook.operators.sequences import over_sequence, position
from tillbook.sources.workspace import materialize
from tillbook.views.activity import customer_activity
from tillbook.views.profiles import with_churn_risk

HISTORY_MONTHS = 12


def churn_watchlist(profile: DataFrame) -> DataFrame:
    """Assign each customer a row number by descending churn risk, then descending days inactive."""
    customers = profile.select(
        "customer_id",
        "first_name",
        "last_name",
        "customer_status",
        "transactions_count",
        "days_since_last_transaction",
        "total_inflows",
        "total_outflows",
        "churn_risk",
    )
    risk_priority = F.array_position(F.lit(list(RISK_LEVELS)), F.col("churn_risk"))
    days_inactive = F.col("days_since_last_transaction")
    sort_keys = [risk_priority, days_inactive.isNull(), -days_inactive, "customer_id"]
    return over_sequence(
        materialize(customers), [], sort_keys, list_position=position()
    )


def high_churn_customers(profile: DataFrame, level: str = HIGH) -> DataFrame:
    """Filter customer profiles to the given churn risk level."""
    if level not in RISK_LEVELS:
        raise ValueError(
            f"The level must be one of {', '.join(RISK_LEVELS)}, not {level!r}"
        )
    return profile.filter(F.col("churn_risk") == level)


def churn_risk_breakdown(profile: DataFrame) -> DataFrame:
    """Count customers per risk level by segment, age group and city, with all subtotals.

    `rolled_up` is a bitmask of the aggregated dimensions: 4 = segment, 2 = age group, 1 = city.
    """
    dimensions = ["customer_segment", "age_group", "city_clean"]
    # Pre-aggregate because the cube expands each input row into eight.
    pre_aggregated = (
        profile.withColumn("customer_segment", F.lower("customer_segment"))
        .groupBy(*dimensions, "churn_risk")
        .agg(F.count("*").alias("customers"), total("total_inflows").alias("inflows"))
    )
    risk = F.col("churn_risk")
    measures = {
        "customers_count": F.sum("customers"),
        **{
            f"{level.lower()}_count": coalesce_zero(
                F.sum(F.when(risk == level, F.col("customers")))
            )
            for level in RISK_LEVELS
        },
        "inflows_at_risk": coalesce_zero(total(F.when(risk != LOW, F.col("inflows")))),
    }
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return cube.select("rolled_up", *dimensions, *measures)


def churn_risk_history(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Return each customer's churn risk at the last `months` month ends since their join date.

    Each month end uses only transactions dated on or before it. Customer status has no history,
    so the current status is used for every month.
    """
    first_month = F.lit(month_start(as_of, -months))
    last_month = F.lit(month_start(as_of, -1))
    past_transactions = transactions.filter(
        F.col("transaction_date") < month_start(as_of)
    )
    # Clamp older transactions to the first month, so each customer has at most `months` map entries.
    clamped_month = F.greatest("transaction_month", first_month)
    measures = F.struct(
        "transactions_count", "inflows", "outflows", "last_transaction_date"
    )
    activity = (
        customer_activity(
            past_transactions.withColumn("month", clamped_month), accounts, "month"
        )
        .groupBy("customer_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", measures))).alias(
                "by_month"
            )
        )
    )

    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = (
        customers.join(activity, "customer_id", "left")
        .withColumn("month", F.explode(month_range(first_month, last_month)))
        .withColumn("added", F.try_element_at("by_month", "month"))
        .withColumns(
            {
                "month_end": F.last_day("month"),
                "transactions_count": F.sum("added.transactions_count").over(
                    customer_window
                ),
                "inflows": F.sum("added.inflows").over(customer_window),
                "outflows": F.sum("added.outflows").over(customer_window),
                "last_transaction_date": F.max("added.last_transaction_date").over(
                    customer_window
                ),
            }
        )
    )
    has_joined = F.col("join_date").isNull() | (
        F.col("join_date") <= F.col("month_end")
    )
    return with_churn_risk(
        running_totals.filter(has_joined), F.col("month_end"), rules
    ).select(
        "customer_id",
        "month_end",
        "transactions_count",
        "days_since_last_transaction",
        "churn_risk",
        F.lag("churn_risk").over(customer_window).alias("previous_churn_risk"),
    )


def churn_risk_transitions(history: DataFrame) -> DataFrame:
    """Count customers by previous and current risk level at each month end in `history`."""
    customer_count = F.count("*")
    previous_level_total = F.sum(customer_count).over(
        Window.partitionBy("month_end", "previous_churn_risk")
    )
    return (
        history.filter(F.col("previous_churn_risk").isNotNull())
        .groupBy("month_end", "previous_churn_risk", "churn_risk")
        .agg(
            customer_count.alias("customers_count"),
            safe_divide(customer_count, previous_level_total).alias(
                "share_of_previous"
            ),
        )
    )
