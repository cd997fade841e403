"""Enrich transactions with the customer attributes used by the transaction models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import UNKNOWN_CITY
from tillbook.operators.hot_keys import lookup_join
from tillbook.sources.workspace import stage
from tillbook.views.activity import account_owners


def with_customer_context(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add `customer_id`, `customer_segment` and `is_at_home`, each null when unknown."""
    known_city = F.nullif("city_clean", F.lit(UNKNOWN_CITY))
    customer_attrs = customers.select(
        "customer_id", "customer_segment", known_city.alias("home_city")
    )
    account_holders = stage(
        lookup_join(
            account_owners(accounts),
            customer_attrs,
            ["customer_id"],
            "account_id",
            "left",
        )
    )
    return (
        lookup_join(
            transactions, account_holders, ["account_id"], "transaction_id", "left"
        )
        .withColumn("is_at_home", known_city == F.col("home_city"))
        .drop("home_city")
    )
