"""Query entry points that build each view from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.rules import DEFAULT_RULES, Rules
from tillbook.operators.relational import union_all
from tillbook.settings import REPORTING_DATE
from tillbook.views import profiles
from tillbook.views.bank import Bank
from tillbook.views.catalog import VIEWS, register_views


def clean_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return customers with normalized strings, age, tenure and age group."""
    return Bank(spark, data_dir, as_of).customers


def clean_accounts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return accounts with normalized strings and account age in months."""
    return Bank(spark, data_dir, as_of).accounts


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with normalized strings, month keys, and absolute and signed amounts."""
    return Bank(spark, data_dir).transactions


def clean_loans(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return loans with normalized strings and loan duration in months."""
    return Bank(spark, data_dir, as_of).loans


def customer_360(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per customer with transaction totals, loan totals and churn risk."""
    return Bank(spark, data_dir, as_of, rules).profile


def monthly_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, inflows and outflows per customer and month."""
    bank = Bank(spark, data_dir)
    return profiles.monthly_customer_transactions(bank.transactions, bank.accounts)


def loan_risk_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate loans by customer and type, and assign a risk band by average interest rate."""
    return profiles.loan_risk_summary(Bank(spark, data_dir).loans, rules)


def publish_view_layer(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Register the seven views for Spark SQL and return their column and row counts."""
    register_views(Bank(spark, data_dir, as_of, rules))
    views = {name: spark.table(name) for name in VIEWS}
    return union_all(
        view.select(
            F.lit(name).alias("view_name"),
            F.lit(len(view.columns)).alias("columns_count"),
            F.count("*").alias("rows_count"),
        )
        for name, view in views.items()
    )
