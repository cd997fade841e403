"""The bank's business rules. Null inputs match no condition and get the default label."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName
from tillbook.functions.text import normalize_text

# Risk labels, in descending order of severity.
HIGH, MEDIUM, LOW = RISK_LEVELS = ("High", "Medium", "Low")

# Age groups with their exclusive upper bounds, and the fallback group.
AGE_GROUPS = {"18-24": 25, "25-34": 35, "35-44": 45, "45-54": 55}
OLDEST_AGE_GROUP = "55+"

# Churn: the maximum transaction count for low activity, and the maximum allowed days of inactivity.
LOW_ACTIVITY_TRANSACTIONS = 3
INACTIVITY_DAYS = 90

# Loan risk: the minimum mean interest rate of each band, in percent.
HIGH_RISK_RATE = Decimal(10)
MEDIUM_RISK_RATE = Decimal(7)

# The inflow threshold (exclusive) for high-value customers, and the transaction count threshold
# for lending leads.
HIGH_VALUE_INFLOWS = Decimal(5000)
LEAD_TRANSACTIONS = 5


@dataclass(frozen=True)
class Rules:
    """Configurable business rule thresholds for a job."""

    few_transactions: int = LOW_ACTIVITY_TRANSACTIONS
    idle_days: int = INACTIVITY_DAYS
    high_risk_rate: Decimal = HIGH_RISK_RATE
    medium_risk_rate: Decimal = MEDIUM_RISK_RATE
    high_value_inflows: Decimal = HIGH_VALUE_INFLOWS
    lead_transactions: int = LEAD_TRANSACTIONS


DEFAULT_RULES = Rules()


def is_incoming(direction: ColumnOrName = "direction") -> Column:
    """Check whether the transaction direction indicates an inflow."""
    return normalize_text(direction) == "in"


def is_outgoing(direction: ColumnOrName = "direction") -> Column:
    """Check whether the transaction direction indicates an outflow."""
    return normalize_text(direction) == "out"


def signed_amount(direction: Column, amount: Column) -> Column:
    """Return the balance change. Outgoing amounts are negated, even if already negative."""
    return F.when(is_outgoing(direction), -amount).otherwise(amount)


def age_group(age: Column) -> Column:
    """Map an age to its reporting group. Minors go in the youngest, null ages in the oldest."""
    cases = [
        F.when(age < upper_bound, label) for label, upper_bound in AGE_GROUPS.items()
    ]
    return F.coalesce(*cases, F.lit(OLDEST_AGE_GROUP))


def churn_risk(
    status: Column,
    transactions_count: Column,
    days_idle: Column,
    inflows: Column,
    outflows: Column,
    *,
    few_transactions: int = LOW_ACTIVITY_TRANSACTIONS,
    idle_days: int = INACTIVITY_DAYS,
) -> Column:
    """Return High if inactive with few transactions, Medium if idle or overspending, else Low."""
    return (
        F.when(
            (normalize_text(status) == "inactive")
            & (transactions_count <= few_transactions),
            HIGH,
        )
        .when((days_idle > idle_days) | (outflows > inflows), MEDIUM)
        .otherwise(LOW)
    )


def loan_risk_band(
    mean_rate: Column,
    *,
    high: Decimal = HIGH_RISK_RATE,
    medium: Decimal = MEDIUM_RISK_RATE,
) -> Column:
    """Map a mean interest rate to its risk band."""
    return (
        F.when(mean_rate >= high, HIGH).when(mean_rate >= medium, MEDIUM).otherwise(LOW)
    )
