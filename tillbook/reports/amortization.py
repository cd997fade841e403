"""Monthly loan amortization.

Interest is rounded to cents every month, so the balance has no closed-form solution. Each loan is
computed in integer cents with a per-row array aggregate over its months, which needs no shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import months_crossed
from tillbook.functions.money import from_cents, to_cents, integer_divide

# Converts an annual rate in basis points to a monthly fraction.
_RATE_DIVISOR = 12 * 100 * 100
# A balance above 10^15 currency units is treated as divergent and the loan gets no estimate.
_MAX_BALANCE_CENTS = 10**17


def loan_outstanding_balances(loans: DataFrame, as_of: date) -> DataFrame:
    """Return months due, payment count, total interest and balance, assuming on-time payments.

    All four are null if the start date is missing, if the amount, rate or installment is missing
    or negative, or if the balance exceeds `_MAX_BALANCE_CENTS`.
    """
    months_due = months_crossed("start_date", F.least("end_date", F.lit(as_of)))
    terms = loans.select(
        "loan_id",
        F.when(months_due < 0, 0).otherwise(months_due).alias("months_due"),
        to_cents("loan_amount").alias("principal"),
        to_cents("interest_rate").alias("rate"),
        to_cents("monthly_installment").alias("installment"),
    )
    principal = F.col("principal")
    installment = F.col("installment")
    has_valid_terms = (principal >= 0) & (F.col("rate") >= 0) & (installment >= 0)
    months = F.array_repeat(F.lit(True), F.col("months_due"))
    final_state = F.aggregate(
        months, _loan_state(principal, F.lit(0)), _apply_monthly_payment
    )

    balance = F.col("final.balance")
    payments = F.col("final.payments")
    results = {
        "months_due": F.col("months_due"),
        "payments_count": payments,
        "total_interest": from_cents(balance - principal + payments * installment),
        "outstanding": from_cents(F.greatest(balance, F.lit(0))),
    }
    return terms.withColumn("final", F.when(has_valid_terms, final_state)).select(
        "loan_id",
        *[
            F.when(balance <= _MAX_BALANCE_CENTS, value).alias(name)
            for name, value in results.items()
        ],
    )


def _loan_state(balance: Column, payments: Column) -> Column:
    return F.struct(balance.alias("balance"), payments.alias("payments"))


def _apply_monthly_payment(state: Column, _month: Column) -> Column:
    """Add interest and deduct a full installment. A final overpayment leaves a negative balance."""
    balance = state["balance"]
    next_state = _loan_state(
        balance + _monthly_interest(balance) - F.col("installment"),
        state["payments"] + 1,
    )
    return F.when(balance.between(1, _MAX_BALANCE_CENTS), next_state).otherwise(state)


def _monthly_interest(balance: Column) -> Column:
    """Return one month's interest, rounded half up. Divides first to avoid 64-bit overflow."""
    rate = F.col("rate")
    divisor = F.lit(_RATE_DIVISOR)
    remainder_interest = integer_divide(
        balance % divisor * rate + _RATE_DIVISOR // 2, divisor
    )
    return integer_divide(balance, divisor) * rate + remainder_interest
