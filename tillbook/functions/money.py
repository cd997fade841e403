"""Exact decimal arithmetic for totals, means and percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions import ColumnOrName

TOTAL_TYPE = DecimalType(38, 2)
MEAN_TYPE = DecimalType(38, 6)
PERCENT_TYPE = DecimalType(10, 2)


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient truncated toward zero, or null if the divisor is 0."""
    return F.call_function("div", _to_column(dividend), F.nullif(divisor, F.lit(0)))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (_to_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a `TOTAL_TYPE` decimal."""
    return (_to_column(cents) * F.lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def fast_total(amount: ColumnOrName) -> Column:
    """Aggregate function: sum individual transaction amounts at about half the cost of `total`.

    Spark sums high-precision decimals as objects. This instead sums the low 20 bits and the
    remaining high bits of the cents as integers, which is exact for up to 2^43 amounts of any
    size per group.
    """
    cents = to_cents(amount)
    high_sum = F.sum(F.shiftright(cents, 20))
    low_sum = F.sum(cents.bitwiseAND(2**20 - 1))
    return from_cents(high_sum.cast(DecimalType(19, 0)) * 2**20 + low_sum)


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace a null count or total with 0, preserving its data type."""
    return F.coalesce(value, F.lit(0))


def truncated_mean(summed: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a sum by a count, truncating to six decimal places where `avg` would round."""
    millionths = integer_divide(_to_column(summed) * 1_000_000, count)
    return (millionths * F.lit(Decimal("0.000001"))).cast(MEAN_TYPE)


def mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the truncated mean of non-null values, or null if none exist."""
    return truncated_mean(F.sum(value), F.count(value))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return one count as a percentage of another, rounded half up, or null if `whole` is 0."""
    part, whole = _to_column(part), _to_column(whole)
    return from_cents(integer_divide(20_000 * part + whole, 2 * whole)).cast(
        PERCENT_TYPE
    )


def safe_divide(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part / whole` as a double, or null if `whole` is 0."""
    return F.try_divide(
        _to_column(part).cast("double"), _to_column(whole).cast("double")
    )


def log_size(value: ColumnOrName) -> Column:
    """Return ln(1 + value) as a double, treating null and negative values as 0."""
    return F.log1p(F.greatest(_to_column(value).cast("double"), F.lit(0.0)))
