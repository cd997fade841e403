"""Schemas for the bank's four tables, their raw deliveries and the change feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key; all other columns are nullable.

    A table with a `parent` references it through a foreign key with the same name as the parent's
    primary key. Varchar columns are stored as plain strings; length limits are enforced on load.
    """

    name: str
    delivery_name: str
    types: dict[str, DataType]
    parent: Table | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each varchar column, in code points."""
        return {
            name: data_type.length
            for name, data_type in self.types.items()
            if isinstance(data_type, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        storage_types = self.types | dict.fromkeys(self.widths, StringType())
        return StructType(
            [StructField(name, data_type) for name, data_type in storage_types.items()]
        )


CUSTOMERS = Table(
    name="dim_customers",
    delivery_name="raw_customers",
    types={
        "customer_id": LongType(),
        "first_name": VarcharType(50),
        "last_name": VarcharType(50),
        "gender": VarcharType(1),
        "birth_date": DateType(),
        "city": VarcharType(50),
        "customer_segment": VarcharType(20),
        "join_date": DateType(),
        "status": VarcharType(20),
    },
)

ACCOUNTS = Table(
    name="dim_accounts",
    delivery_name="raw_accounts",
    types={
        "account_id": LongType(),
        "customer_id": LongType(),
        "account_type": VarcharType(20),
        "open_date": DateType(),
        "close_date": DateType(),
        "currency": VarcharType(3),
        "account_status": VarcharType(20),
    },
    parent=CUSTOMERS,
)

TRANSACTIONS = Table(
    name="fact_transactions",
    delivery_name="raw_transactions",
    types={
        "transaction_id": LongType(),
        "account_id": LongType(),
        "transaction_date": DateType(),
        "transaction_type": VarcharType(30),
        "amount": DecimalType(12, 2),
        "direction": VarcharType(10),
        "merchant_category": VarcharType(50),
        "channel": VarcharType(20),
        "city": VarcharType(50),
        "is_fraud_flag": BooleanType(),
    },
    parent=ACCOUNTS,
)

LOANS = Table(
    name="fact_loans",
    delivery_name="raw_loans",
    types={
        "loan_id": LongType(),
        "customer_id": LongType(),
        "loan_type": VarcharType(20),
        "loan_amount": DecimalType(14, 2),
        "interest_rate": DecimalType(5, 2),
        "start_date": DateType(),
        "end_date": DateType(),
        "loan_status": VarcharType(20),
        "monthly_installment": DecimalType(12, 2),
    },
    parent=CUSTOMERS,
)

# Listed in load order: parent tables before their children.
TABLES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, LOANS)

# Each change feed event contains a full row image of a transaction.
FEED_NAME = "transaction_feed"
FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("posted_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *TRANSACTIONS.schema,
    ]
)


def delivery_schema(table: Table) -> StructType:
    """Return a table's raw schema: `line_no` plus its columns, with non-id columns as strings."""
    fields = [
        field if field.dataType == LongType() else StructField(field.name, StringType())
        for field in table.schema
    ]
    return StructType([StructField("line_no", LongType()), *fields])
