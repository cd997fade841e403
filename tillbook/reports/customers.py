"""Customer reports: segment and city breakdowns, high-value customers, loan leads and exports."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.rules import HIGH_VALUE_INFLOWS, LEAD_TRANSACTIONS
from tillbook.operators.relational import aggregate_ignoring_case
from tillbook.sources.workspace import materialize
from tillbook.views.catalog import snapshot

_CUSTOMER_NAME_COLUMNS = ("customer_id", "first_name", "last_name")


def customers_by_segment(customers: DataFrame) -> DataFrame:
    """Count customers per segment (case-insensitive), in descending order."""
    case_sensitive_counts = customers.groupBy("customer_segment").count()
    customer_count = F.sum("count").alias("customers_count")
    segment_counts = aggregate_ignoring_case(
        case_sensitive_counts, ["customer_segment"], [customer_count]
    )
    return segment_counts.orderBy(F.desc("customers_count"), "customer_segment")


def customers_by_city(customers: DataFrame) -> DataFrame:
    """Count customers per home city, in descending order."""
    city_counts = customers.groupBy("city_clean").agg(
        F.count("*").alias("customers_count")
    )
    return city_counts.orderBy(F.desc("customers_count"), "city_clean")


def outflows_by_city(profile: DataFrame) -> DataFrame:
    """Sum outflows by customer home city (not transaction location), in descending order."""
    city_totals = profile.groupBy("city_clean").agg(
        total("total_outflows").alias("total_outflows")
    )
    return city_totals.orderBy(F.desc("total_outflows"), "city_clean")


def above_avg_outflow_customers(profile: DataFrame) -> DataFrame:
    """Return profiles with outflows above the average of all customers, including inactive ones."""
    profile = materialize(profile)
    grand_totals = profile.select(
        F.struct(
            total("total_outflows").alias("outflows"), F.count("*").alias("customers")
        )
    ).scalar()
    # Multiply by the count instead of dividing to keep the comparison exact.
    return profile.filter(
        F.col("total_outflows") * grand_totals["customers"] > grand_totals["outflows"]
    )


def high_value_customers(
    profile: DataFrame,
    min_inflows: Decimal = HIGH_VALUE_INFLOWS,
    name: str = "high_value_customers",
) -> DataFrame:
    """Snapshot customers with inflows above `min_inflows` as `name` and return them, largest first."""
    high_value = profile.filter(F.col("total_inflows") > min_inflows).select(
        *_CUSTOMER_NAME_COLUMNS, "total_inflows", "total_outflows", "churn_risk"
    )
    return snapshot(high_value, name).orderBy(F.desc("total_inflows"), "customer_id")


def active_customers_without_loans(
    profile: DataFrame, min_transactions: int = LEAD_TRANSACTIONS
) -> DataFrame:
    """Return loan leads: customers who transact often and never had a loan, most active first."""
    is_lead = (F.col("loans_count") == 0) & (
        F.col("transactions_count") >= min_transactions
    )
    return (
        profile.filter(is_lead)
        .select(
            *_CUSTOMER_NAME_COLUMNS,
            "transactions_count",
            "total_inflows",
            "total_outflows",
        )
        .orderBy(F.desc("transactions_count"), F.desc("total_inflows"), "customer_id")
    )


def customer_export(profile: DataFrame) -> DataFrame:
    """Return a flat extract for dashboards and spreadsheets, sorted by customer ID."""
    return profile.select(
        *_CUSTOMER_NAME_COLUMNS,
        "customer_segment",
        "customer_status",
        "city_clean",
        "age_group",
        "tenure_months",
        "transactions_count",
        "total_inflows",
        "total_outflows",
        "avg_transaction_amount",
        "loans_count",
        "total_loan_amount",
        "avg_interest_rate",
        "days_since_last_transaction",
        "churn_risk",
    ).orderBy("customer_id")
