"""Registration of temporary views and snapshots for analysts to query from Spark SQL."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.workspace import materialize
from tillbook.views.bank import Bank
from tillbook.views.profiles import loan_risk_summary, monthly_customer_transactions

VIEWS: dict[str, Callable[[Bank], DataFrame]] = {
    "vw_clean_customers": lambda bank: bank.customers,
    "vw_clean_accounts": lambda bank: bank.accounts,
    "vw_clean_transactions": lambda bank: bank.transactions,
    "vw_clean_loans": lambda bank: bank.loans,
    "vw_customer_360": lambda bank: bank.profile,
    "vw_monthly_customer_transactions": lambda bank: monthly_customer_transactions(
        bank.transactions, bank.accounts
    ),
    "vw_loan_risk_summary": lambda bank: loan_risk_summary(bank.loans),
}


def register_views(bank: Bank) -> None:
    """Register each entry in `VIEWS` as a temporary view, replacing any existing one."""
    drop_views(bank.spark)
    for name, build_view in VIEWS.items():
        build_view(bank).createOrReplaceTempView(name)


def drop_views(spark: SparkSession) -> None:
    """Drop the temporary views in `VIEWS` if they exist. The underlying tables are unaffected."""
    for name in VIEWS:
        spark.catalog.dropTempView(name)


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` and register it as a temporary view, replacing any with the same name.

    Unlike a cached DataFrame, a snapshot is never recomputed from tables that may have changed.
    """
    materialize(df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)
