"""Access to the banking views over a data directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.rules import DEFAULT_RULES, Rules
from tillbook.settings import REPORTING_DATE
from tillbook.sources.schemas import ACCOUNTS, CUSTOMERS, LOANS, TRANSACTIONS, Table
from tillbook.sources.tables import read_table
from tillbook.views import cleaning, profiles
from tillbook.views.activity import (
    activity_by,
    activity_by_grouping_sets,
    customer_activity,
)


@dataclass(frozen=True)
class Bank:
    """The cleaned tables and customer profile for a given as-of date and set of business rules.

    Tables are loaded lazily, so `data_dir` only needs to contain those that a job reads.
    """

    spark: SparkSession
    data_dir: str
    as_of: date = REPORTING_DATE
    rules: Rules = DEFAULT_RULES

    def stored(self, table: Table) -> DataFrame:
        """Read a source table without cleaning it."""
        return read_table(self.spark, self.data_dir, table)

    def activity(self, *keys: str, or_by: Sequence[str] = ()) -> DataFrame:
        """Aggregate the standard metrics over the cleaned transactions, grouped by `keys`.

        `or_by` adds a second grouping set in the same pass; see `activity_by_grouping_sets`.
        """
        if or_by:
            return activity_by_grouping_sets(self.transactions, keys, or_by)
        return activity_by(self.transactions, *keys)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.stored(CUSTOMERS), self.as_of)

    @cached_property
    def accounts(self) -> DataFrame:
        return cleaning.clean_accounts(self.stored(ACCOUNTS), self.as_of)

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.stored(TRANSACTIONS))

    @cached_property
    def loans(self) -> DataFrame:
        return cleaning.clean_loans(self.stored(LOANS), self.as_of)

    @cached_property
    def activity_profile(self) -> DataFrame:
        """The customer profile without its loan columns."""
        activity = customer_activity(self.transactions, self.accounts)
        return profiles.activity_profile(
            self.customers, activity, self.as_of, self.rules
        )

    @cached_property
    def profile(self) -> DataFrame:
        return profiles.customer_360(
            self.customers,
            self.accounts,
            self.transactions,
            self.loans,
            self.as_of,
            self.rules,
        )
