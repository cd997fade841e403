"""Loan portfolio reports. All loan statuses are included unless a report states otherwise.

Loans are aggregated by customer before any join to avoid fan-out and to prevent data skew from
customers with many loans.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import (
    mean,
    coalesce_zero,
    safe_divide,
    total,
    truncated_mean,
)
from tillbook.functions.rules import DEFAULT_RULES, Rules
from tillbook.operators.relational import aggregate_ignoring_case
from tillbook.views.activity import customer_activity
from tillbook.views.profiles import loan_risk_summary


def city_loan_totals(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Return loan totals (descending) and customer counts, including non-borrowers, by home city."""
    return (
        customers.join(_loan_totals_by_customer(loans), "customer_id", "left")
        .groupBy("city_clean")
        .agg(
            F.count("*").alias("customers_count"),
            coalesce_zero(total("lent")).alias("total_loan_amount"),
        )
        .orderBy(F.desc("total_loan_amount"), F.desc("customers_count"), "city_clean")
    )


def avg_loan_by_segment(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the average loan amount for each segment with borrowers, in descending order."""
    case_sensitive_totals = (
        customers.join(_loan_totals_by_customer(loans), "customer_id")
        .groupBy("customer_segment")
        .agg(total("lent").alias("lent"), F.sum("amounts_count").alias("amounts_count"))
    )
    avg_amount = truncated_mean(F.sum("lent"), F.sum("amounts_count")).alias(
        "avg_loan_amount"
    )
    segment_averages = aggregate_ignoring_case(
        case_sensitive_totals, ["customer_segment"], [avg_amount]
    )
    return segment_averages.orderBy(F.desc("avg_loan_amount"), "customer_segment")


def loan_distribution_by_type(loans: DataFrame) -> DataFrame:
    """Aggregate loans, borrowers, amount, portfolio share and rates by lowercased loan type."""
    loan_type_total = coalesce_zero(total("loan_amount"))
    # An unpartitioned window is safe here because its input has one row per loan type.
    portfolio_total = F.sum(loan_type_total).over(Window.partitionBy())
    return loans.groupBy(F.lower("loan_type").alias("loan_type")).agg(
        F.count("*").alias("loans_count"),
        F.count_distinct("customer_id").alias("borrowers_count"),
        loan_type_total.alias("total_loan_amount"),
        safe_divide(loan_type_total, portfolio_total).alias("amount_share"),
        F.min("interest_rate").alias("min_interest_rate"),
        F.max("interest_rate").alias("max_interest_rate"),
        mean("interest_rate").alias("avg_interest_rate"),
    )


def loan_exposure_by_risk(
    profile: DataFrame, loans: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate customer count, loan count and loan amount by loan risk band and churn risk."""
    return (
        loan_risk_summary(loans, rules)
        .join(profile.select("customer_id", "churn_risk"), "customer_id")
        .groupBy("loan_risk_band", "churn_risk")
        .agg(
            F.count_distinct("customer_id").alias("customers_count"),
            F.sum("loans_count").alias("loans_count"),
            coalesce_zero(total("total_loan_amount")).alias("total_loan_amount"),
        )
    )


def installment_burden(
    accounts: DataFrame, transactions: DataFrame, loans: DataFrame, as_of: date
) -> DataFrame:
    """Compare annual installments on non-closed loans with inflows in the last 12 complete months."""
    open_loans = loans.filter(
        F.col("customer_id").isNotNull() & ~F.lower("loan_status").eqNullSafe("closed")
    )
    borrowers = open_loans.groupBy("customer_id").agg(
        F.count("*").alias("loans_count"),
        coalesce_zero(total("monthly_installment")).alias("monthly_installments"),
    )
    txn_date = F.col("transaction_date")
    trailing_year = transactions.filter(
        (txn_date >= month_start(as_of, -12)) & (txn_date < month_start(as_of))
    )
    return borrowers.join(
        customer_activity(trailing_year, accounts), "customer_id", "left"
    ).select(
        *borrowers.columns,
        coalesce_zero("inflows").alias("year_inflows"),
        coalesce_zero("outflows").alias("year_outflows"),
        safe_divide(12 * F.col("monthly_installments"), "inflows").alias(
            "burden_ratio"
        ),
    )


def _loan_totals_by_customer(loans: DataFrame) -> DataFrame:
    return loans.groupBy("customer_id").agg(
        total("loan_amount").alias("lent"),
        F.count("loan_amount").alias("amounts_count"),
    )
