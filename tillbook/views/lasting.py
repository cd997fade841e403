"""Spark SQL definitions of the seven views, since a catalog can only persist views as SQL text.

Tests verify that these match the DataFrame implementations in `cleaning` and `profiles`.
"""

from datetime import date

from tillbook.functions.rules import (
    AGE_GROUPS,
    HIGH,
    LOW,
    MEDIUM,
    OLDEST_AGE_GROUP,
    Rules,
)
from tillbook.functions.text import UNKNOWN_CITY

_CITY_SQL = f"""if(trim(city) <> '', upper(left(trim(city), 1)) || lower(substr(trim(city), 2)),
               '{UNKNOWN_CITY}') AS city_clean"""

# Pre-aggregate transactions by account so that high-volume accounts don't skew the join.
_ACCOUNT_MEASURES_SQL = """count(*) AS transactions, count(amount_abs) AS amounts,
    sum(if(lower(direction) = 'in', amount_abs, 0)) AS inflows,
    sum(if(lower(direction) = 'out', amount_abs, 0)) AS outflows,
    sum(amount_abs) AS volume, max(transaction_date) AS last_date"""


def view_statements(database: str, as_of: date | None, rules: Rules) -> dict[str, str]:
    """Return each view's SQL query, keyed by view name, in dependency order.

    If `as_of` is None, ages and days of inactivity use the current date at query time.
    """
    as_of_sql = f"DATE '{as_of}'" if as_of else "current_date()"
    age = f"year({as_of_sql}) - year(birth_date)"
    age_groups = " ".join(
        f"WHEN {age} < {end} THEN '{label}'" for label, end in AGE_GROUPS.items()
    )
    loan_metrics = f"""count(*) AS loans_count, {_total_sql("loan_amount")} AS total_loan_amount,
        {_mean_sql("sum(interest_rate)", "count(interest_rate)")} AS avg_interest_rate"""
    return {
        "vw_clean_customers": f"""
            SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
                upper(gender) AS gender, birth_date, {_CITY_SQL},
                trim(customer_segment) AS customer_segment, join_date,
                trim(status) AS customer_status, {age} AS age,
                {_months_between_sql("join_date", as_of_sql)} AS tenure_months,
                CASE {age_groups} ELSE '{OLDEST_AGE_GROUP}' END AS age_group
            FROM {database}.dim_customers""",
        "vw_clean_accounts": f"""
            SELECT account_id, customer_id, trim(account_type) AS account_type, open_date,
                close_date, upper(currency) AS currency_code,
                trim(account_status) AS account_status,
                {_months_between_sql("open_date", f"coalesce(close_date, {as_of_sql})")} AS account_age_months
            FROM {database}.dim_accounts""",
        "vw_clean_transactions": f"""
            SELECT transaction_id, account_id, transaction_date,
                trunc(transaction_date, 'month') AS transaction_month,
                year(transaction_date) AS transaction_year,
                month(transaction_date) AS transaction_month_number,
                trim(transaction_type) AS transaction_type, trim(direction) AS direction,
                trim(merchant_category) AS merchant_category, trim(channel) AS channel, {_CITY_SQL},
                is_fraud_flag, amount, abs(amount) AS amount_abs,
                if(lower(trim(direction)) = 'out', -amount, amount) AS signed_amount
            FROM {database}.fact_transactions""",
        "vw_clean_loans": f"""
            SELECT loan_id, customer_id, trim(loan_type) AS loan_type, loan_amount, interest_rate,
                start_date, end_date, trim(loan_status) AS loan_status, monthly_installment,
                {_months_between_sql("start_date", f"coalesce(end_date, {as_of_sql})")} AS loan_age_months
            FROM {database}.fact_loans""",
        "vw_customer_360": f"""
            WITH by_account AS (
                SELECT account_id, {_ACCOUNT_MEASURES_SQL}
                FROM {database}.vw_clean_transactions GROUP BY account_id
            ), activity AS (
                SELECT customer_id, sum(transactions) AS transactions,
                    {_total_sql("inflows")} AS inflows, {_total_sql("outflows")} AS outflows,
                    {_mean_sql(_total_sql("volume"), "sum(amounts)")} AS mean, max(last_date) AS last_date
                FROM by_account JOIN {database}.dim_accounts USING (account_id) GROUP BY customer_id
            ), borrowing AS (
                SELECT customer_id, {loan_metrics} FROM {database}.fact_loans GROUP BY customer_id
            ), profile AS (
                SELECT customer_id, first_name, last_name, gender, city_clean, customer_segment,
                    customer_status, age, age_group, tenure_months,
                    coalesce(transactions, 0) AS transactions_count,
                    coalesce(inflows, 0) AS total_inflows, coalesce(outflows, 0) AS total_outflows,
                    coalesce(mean, 0) AS avg_transaction_amount, last_date AS last_transaction_date,
                    datediff({as_of_sql}, last_date) AS days_since_last_transaction,
                    coalesce(loans_count, 0) AS loans_count,
                    coalesce(total_loan_amount, 0) AS total_loan_amount,
                    coalesce(avg_interest_rate, 0) AS avg_interest_rate
                FROM {database}.vw_clean_customers
                LEFT JOIN activity USING (customer_id) LEFT JOIN borrowing USING (customer_id)
            )
            SELECT *, CASE
                WHEN lower(customer_status) = 'inactive'
                    AND transactions_count <= {rules.few_transactions} THEN '{HIGH}'
                WHEN days_since_last_transaction > {rules.idle_days}
                    OR total_outflows > total_inflows THEN '{MEDIUM}'
                ELSE '{LOW}' END AS churn_risk
            FROM profile""",
        "vw_monthly_customer_transactions": f"""
            WITH by_account AS (
                SELECT account_id, transaction_month, {_ACCOUNT_MEASURES_SQL}
                FROM {database}.vw_clean_transactions GROUP BY account_id, transaction_month
            )
            SELECT customer_id, transaction_month, sum(transactions) AS transactions_count,
                {_total_sql("inflows")} AS monthly_inflows, {_total_sql("outflows")} AS monthly_outflows
            FROM by_account JOIN {database}.dim_accounts USING (account_id)
            GROUP BY customer_id, transaction_month""",
        "vw_loan_risk_summary": f"""
            WITH by_type AS (
                SELECT customer_id, min(loan_type) AS loan_type, {loan_metrics}
                FROM {database}.vw_clean_loans GROUP BY customer_id, lower(loan_type)
            )
            SELECT *, CASE
                WHEN avg_interest_rate >= {rules.high_risk_rate} THEN '{HIGH}'
                WHEN avg_interest_rate >= {rules.medium_risk_rate} THEN '{MEDIUM}'
                ELSE '{LOW}' END AS loan_risk_band
            FROM by_type""",
    }


def _months_between_sql(start: str, end: str) -> str:
    return f"12 * (year({end}) - year({start})) + month({end}) - month({start})"


def _total_sql(amount: str) -> str:
    return f"CAST(sum({amount}) AS DECIMAL(38, 2))"


def _mean_sql(total: str, count: str) -> str:
    return (
        f"CAST(({total} * 1000000 DIV nullif({count}, 0)) * 0.000001 AS DECIMAL(38, 6))"
    )
