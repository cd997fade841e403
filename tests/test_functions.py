"""Tests for column expressions against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType

from tillbook.functions import dates, money, rules, text
from tillbook.functions.parsing import parse


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input (a scalar or tuple) to its expected output."""

    def assert_outputs(column_fn, input_types: str, cases: dict) -> None:
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
        )
        df = spark.createDataFrame(
            [c if isinstance(c, tuple) else (c,) for c in cases], schema
        )
        results = [
            row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_outputs


def test_clean_city_capitalizes_first_character_and_trims_only_spaces(check):
    blank = dict.fromkeys([None, "", "   "], "Unknown")
    non_blank = {" nEW tOWN ": "New town", "łÓDŹ": "Łódź", "\tABC": "\tabc", "x": "X"}
    check(text.clean_city, "string", blank | non_blank)


def test_date_differences_count_calendar_boundaries_not_elapsed_time(check):
    dec_31 = date(2001, 12, 31)
    jan_1 = date(2002, 1, 1)
    mar_31 = date(2002, 3, 31)
    check(dates.years_crossed, "date date", {(dec_31, jan_1): 1, (jan_1, mar_31): 0})
    check(dates.months_crossed, "date date", {(dec_31, jan_1): 1, (mar_31, dec_31): -3})


def test_month_start_crosses_years():
    assert dates.month_start(date(2026, 1, 31), -1) == date(2025, 12, 1)
    assert dates.month_start(date(2025, 12, 15), 13) == date(2027, 1, 1)


def test_timestamp_ntz_to_micros_ignores_dst_transition(check):
    def elapsed_micros(*_):
        return dates.timestamp_ntz_to_micros("c1") - dates.timestamp_ntz_to_micros("c0")

    dst_interval = datetime(2026, 3, 8, 1), datetime(2026, 3, 8, 4, 0, 0, 1)
    check(
        elapsed_micros,
        "timestamp_ntz timestamp_ntz",
        {dst_interval: 3 * 3_600_000_000 + 1},
    )


def test_age_groups(check):
    groups = {
        "18-24": (17, 24),
        "25-34": (25, 34),
        "35-44": (35, 44),
        "45-54": (45, 54),
    }
    cases = {age: group for group, ages in groups.items() for age in ages}
    check(rules.age_group, "int", cases | {55: "55+", None: "55+"})


def test_only_outgoing_amounts_are_negated(check):
    cases = {
        (" oUT ", 10): -10,
        ("Out", -10): 10,
        ("In", 10): 10,
        ("Out\t", 10): 10,
        (None, 1): 1,
    }
    check(rules.signed_amount, "string int", cases)


def test_churn_risk_thresholds(check):
    cases = {
        ("INACTIVE", 3, 0, 1, 0): "High",
        ("Inactive", 4, 0, 1, 0): "Low",
        ("Inactive", 0, None, 0, 0): "High",
        ("Active", 0, None, 0, 0): "Low",
        (None, 1, 90, 1, 1): "Low",
        (None, 1, 91, 1, 1): "Medium",
        ("Active", 1, None, 1, 2): "Medium",
    }
    check(rules.churn_risk, "string int int int int", cases)


def test_loan_risk_thresholds(check):
    bands = {"6.999999": "Low", "7": "Medium", "9.999999": "Medium", "10": "High"}
    cases = {Decimal(rate): band for rate, band in bands.items()}
    check(rules.loan_risk_band, "decimal(38,6)", cases | {None: "Low"})


def test_means_are_truncated_toward_zero(check):
    cases = {
        (Decimal(2), 3): Decimal("0.666666"),
        (Decimal(-2), 3): Decimal("-0.666666"),
        (Decimal("999999999999.99") * 10**12, 10**12): Decimal("999999999999.99"),
        (Decimal(0), 0): None,
    }
    check(money.truncated_mean, "decimal(38,2) long", cases)


def test_percentages_round_half_up(check):
    cases = {(1, 32): Decimal("3.13"), (1, 3): Decimal("33.33"), (10**13, 10**13): 100}
    check(money.percent, "long long", cases | {(0, 0): None})


def test_fast_total_is_exact_beyond_64_bits(spark):
    max_amount = Decimal("9999999999.99")
    amount = F.when(F.col("id") == 0, F.lit(Decimal("-0.01"))).otherwise(
        F.lit(max_amount)
    )
    total = spark.range(10_000_001).select(money.fast_total(amount)).first()[0]
    assert total == max_amount * 10_000_000 - Decimal("0.01")
    assert total * 100 > 2**63


# The malformed values below are synthetic test data.


def test_parse_date_requires_valid_full_iso_date(check):
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-1-1",
        "2025-07",
        " 2025-01-01",
        "2025-01-01\n",
        "",
    ]
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    check(
        lambda value: parse(value, DateType()), "string", dict.fromkeys(invalid) | valid
    )


def test_parse_decimal_rounds_half_up_and_rejects_malformed_or_overflowing_values(
    check,
):
    invalid = [
        "1e3",
        "+1",
        "1.",
        ".5",
        "1,5",
        "NaN",
        "1\n",
        "٣",
        "9999999999.995",
        "9" * 2000,
        "",
    ]
    valid = {"-0.005": "-0.01", "0" * 50 + "7": "7", "1.004" + "9" * 2000: "1.00"}
    cases = dict.fromkeys(invalid) | {
        raw: Decimal(value) for raw, value in valid.items()
    }
    check(lambda value: parse(value, DecimalType(12, 2)), "string", cases)


def test_parse_boolean_and_long(check):
    flags = {"0": False, "1": True, "true": None, "2": None, "01": None}
    check(lambda value: parse(value, BooleanType()), "string", flags)
    check(
        lambda value: parse(value, LongType()),
        "string",
        {"-7": -7, "7.0": None, "9" * 20: None},
    )
