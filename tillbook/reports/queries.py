"""Entry points that run each report against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.rules import DEFAULT_RULES, Rules
from tillbook.reports import (
    accounts,
    amortization,
    cash_flow,
    channels,
    churn,
    customers,
    engagement,
    loans,
    rankings,
    spending,
)
from tillbook.settings import REPORTING_DATE
from tillbook.sources.schemas import TRANSACTIONS
from tillbook.views.bank import Bank


def monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total inflows and outflows per month."""
    return cash_flow.monthly_flows(Bank(spark, data_dir).activity("transaction_month"))


def monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total inflows, outflows and net flow per month."""
    return cash_flow.monthly_net_flow(
        Bank(spark, data_dir).activity("transaction_month")
    )


def monthly_cash_flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly time series of inflows and outflows for a trend chart."""
    return cash_flow.monthly_cash_flow_trend(
        Bank(spark, data_dir).activity("transaction_month")
    )


def mom_inflow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in total inflows."""
    return cash_flow.mom_inflow_change(
        Bank(spark, data_dir).activity("transaction_month")
    )


def peak_volume_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest transaction volume by amount."""
    return cash_flow.peak_volume_month(
        Bank(spark, data_dir).activity("transaction_month")
    )


def reconcile_flows_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly net flow by currency against the change in balances."""
    bank = Bank(spark, data_dir)
    return cash_flow.reconcile_flows_by_currency(bank.transactions, bank.accounts)


def avg_amount_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average absolute transaction amount per channel."""
    return channels.avg_amount_by_channel(Bank(spark, data_dir).activity("channel"))


def fraud_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of transactions flagged as fraud per channel."""
    return channels.fraud_rate_by_channel(Bank(spark, data_dir).activity("channel"))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly transaction, customer, volume and fraud metrics per channel."""
    bank = Bank(spark, data_dir)
    return channels.channel_performance(bank.transactions, bank.accounts)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 of absolute transaction amounts per channel."""
    return channels.approx_amount_quantiles(Bank(spark, data_dir).transactions)


def customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment."""
    return customers.customers_by_segment(Bank(spark, data_dir).customers)


def customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per city."""
    return customers.customers_by_city(Bank(spark, data_dir).customers)


def outflows_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum outflows by customer home city, in descending order."""
    return customers.outflows_by_city(Bank(spark, data_dir).activity_profile)


def above_avg_outflow_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the profiles of customers with above-average outflows."""
    return customers.above_avg_outflow_customers(
        Bank(spark, data_dir, as_of, rules).profile
    )


def high_value_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Snapshot customers with high inflows as `high_value_customers` and return them."""
    profile = Bank(spark, data_dir, as_of, rules).activity_profile
    return customers.high_value_customers(profile, rules.high_value_inflows)


def active_customers_without_loans(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return customers who transact often and never had a loan."""
    profile = Bank(spark, data_dir).profile
    return customers.active_customers_without_loans(profile, rules.lead_transactions)


def rank_customers_by_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by inflows, with gaps after ties."""
    return rankings.rank_customers_by_inflows(Bank(spark, data_dir).activity_profile)


def top_customers_by_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by inflows, omitting the name columns."""
    return rankings.top_customers_by_inflows(Bank(spark, data_dir).activity_profile)


def dense_rank_customers_by_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by outflows, without gaps after ties."""
    return rankings.dense_rank_customers_by_outflows(
        Bank(spark, data_dir).activity_profile
    )


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of volume over customers ordered by descending volume."""
    return rankings.volume_concentration(Bank(spark, data_dir).activity_profile)


def approx_inflow_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's approximate inflow percentile, for assigning value tiers."""
    return rankings.approx_inflow_percentiles(Bank(spark, data_dir).activity_profile)


def latest_transaction_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction for each account."""
    return accounts.latest_transaction_per_account(
        Bank(spark, data_dir).stored(TRANSACTIONS)
    )


def next_transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's next transaction date."""
    return accounts.next_transaction_date(Bank(spark, data_dir).transactions)


def first_transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's first transaction date."""
    return accounts.first_transaction_date(Bank(spark, data_dir).transactions)


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's cumulative balance change after every transaction."""
    return accounts.running_balance(Bank(spark, data_dir).transactions)


def month_end_balances(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each account's balance change as of every month end, including inactive months."""
    return accounts.month_end_balances(Bank(spark, data_dir, as_of).transactions, as_of)


def above_avg_activity_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with above-average activity among those with transactions."""
    bank = Bank(spark, data_dir)
    return accounts.above_avg_activity_accounts(
        bank.accounts, bank.activity("account_id")
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return open accounts inactive for over a year, with their remaining balances."""
    bank = Bank(spark, data_dir, as_of)
    return accounts.dormant_accounts(bank.accounts, bank.activity("account_id"), as_of)


def churn_watchlist(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank customers by outreach priority for the retention team."""
    return churn.churn_watchlist(Bank(spark, data_dir, as_of, rules).activity_profile)


def high_churn_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the profiles of customers with high churn risk."""
    return churn.high_churn_customers(Bank(spark, data_dir, as_of, rules).profile)


def churn_risk_breakdown(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return churn risk by segment, age group and city, with subtotals for a dashboard."""
    return churn.churn_risk_breakdown(
        Bank(spark, data_dir, as_of, rules).activity_profile
    )


def churn_risk_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's churn risk at the last 12 month ends."""
    bank = Bank(spark, data_dir, as_of)
    return churn.churn_risk_history(
        bank.customers, bank.accounts, bank.transactions, as_of, rules
    )


def churn_risk_transitions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count monthly customer transitions between churn risk levels."""
    return churn.churn_risk_transitions(
        churn_risk_history(spark, data_dir, as_of, rules)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return monthly retention for each cohort, with customers grouped by the month they joined."""
    bank = Bank(spark, data_dir, as_of)
    return engagement.cohort_retention(
        bank.customers, bank.accounts, bank.transactions, as_of
    )


def inactivity_by_activity_level(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the customer inactivity rate by prior transaction count."""
    bank = Bank(spark, data_dir, as_of)
    return engagement.inactivity_by_activity_level(
        bank.customers, bank.accounts, bank.transactions, as_of
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per month, trailing quarter and trailing year."""
    bank = Bank(spark, data_dir)
    return engagement.approx_active_customers(bank.accounts, bank.transactions)


def overspending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more months in which a customer's outflows exceed inflows."""
    bank = Bank(spark, data_dir)
    return spending.overspending_streaks(bank.accounts, bank.transactions)


def top_spending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three merchant categories by outflows."""
    bank = Bank(spark, data_dir)
    return spending.top_spending_categories(bank.accounts, bank.transactions)


def city_loan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and total loan amount per city."""
    bank = Bank(spark, data_dir)
    return loans.city_loan_totals(bank.customers, bank.loans)


def avg_loan_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average loan amount per customer segment, in descending order."""
    bank = Bank(spark, data_dir)
    return loans.avg_loan_by_segment(bank.customers, bank.loans)


def loan_distribution_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan portfolio breakdown by loan type."""
    return loans.loan_distribution_by_type(Bank(spark, data_dir).loans)


def loan_exposure_by_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the total loan amount by loan risk band and churn risk."""
    bank = Bank(spark, data_dir, as_of, rules)
    return loans.loan_exposure_by_risk(bank.activity_profile, bank.loans, rules)


def installment_burden(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each borrower's ratio of installments to account inflows."""
    bank = Bank(spark, data_dir, as_of)
    return loans.installment_burden(bank.accounts, bank.transactions, bank.loans, as_of)


def loan_outstanding_balances(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the interest charged to date and the outstanding balance for each loan."""
    return amortization.loan_outstanding_balances(
        Bank(spark, data_dir, as_of).loans, as_of
    )
