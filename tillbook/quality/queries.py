"""Entry points that run each data quality check against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.quality import checks, constraints, duplicates, profiling
from tillbook.settings import REPORTING_DATE
from tillbook.sources.schemas import TABLES, TRANSACTIONS
from tillbook.sources.tables import read_deliveries, read_table
from tillbook.views.bank import Bank


def dq_future_join_dates(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return customers who joined after `as_of`."""
    return checks.dq_future_join_dates(Bank(spark, data_dir, as_of).customers, as_of)


def dq_future_transactions(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return transactions dated after `as_of`."""
    return checks.dq_future_transactions(
        Bank(spark, data_dir, as_of).transactions, as_of
    )


def dq_customers_without_accounts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return customers with no account."""
    bank = Bank(spark, data_dir, as_of)
    return checks.dq_customers_without_accounts(bank.customers, bank.accounts)


def dq_accounts_without_transactions(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return accounts with no transactions."""
    bank = Bank(spark, data_dir, as_of)
    return checks.dq_accounts_without_transactions(bank.accounts, bank.transactions)


def dq_customer_defects(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report minors and customers with a missing name or an invalid birth date."""
    return checks.dq_customer_defects(Bank(spark, data_dir, as_of).customers, as_of)


def dq_account_defects(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report accounts with a missing owner or inconsistent dates and status."""
    bank = Bank(spark, data_dir, as_of)
    return checks.dq_account_defects(bank.accounts, bank.customers, as_of)


def dq_loan_defects(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report loans with a missing borrower or invalid terms, dates or status."""
    bank = Bank(spark, data_dir, as_of)
    return checks.dq_loan_defects(bank.loans, bank.customers, as_of)


def dq_transaction_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions with an invalid amount, direction, account or date."""
    bank = Bank(spark, data_dir)
    return checks.dq_transaction_defects(bank.transactions, bank.accounts)


def dq_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts far above the median for their account and transaction type."""
    return checks.dq_amount_outliers(Bank(spark, data_dir).transactions)


def dq_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name and birth date pairs shared by multiple customer records."""
    return duplicates.dq_duplicate_customers(Bank(spark, data_dir).customers)


def dq_repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transactions recorded under a new id."""
    return duplicates.dq_repeated_transactions(
        read_table(spark, data_dir, TRANSACTIONS)
    )


def dq_repeated_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate loans recorded under a new id."""
    return duplicates.dq_repeated_loans(Bank(spark, data_dir).loans)


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer to a master record using transitive fuzzy matching."""
    return duplicates.duplicate_customer_clusters(Bank(spark, data_dir).customers)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate primary keys in a delivery."""
    return constraints.primary_key_violations(read_deliveries(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose parent is missing from the delivery."""
    return constraints.foreign_key_violations(read_deliveries(spark, data_dir))


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in a delivery that exceed each string column's maximum length."""
    return constraints.length_violations(read_deliveries(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and approximate distinct counts for each column of the stored tables."""
    return profiling.approx_column_profile(
        {table.name: read_table(spark, data_dir, table) for table in TABLES}
    )
