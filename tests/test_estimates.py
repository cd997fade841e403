"""Tests that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from itertools import pairwise

import pytest

from tests.support import (
    collect_by_key,
    documented_columns,
    read_rows,
    collect_rows,
    run_sql,
)
from tillbook.definitions import sql_definition
from tillbook.functions.dates import month_start
from tillbook.jobs import QUERIES
from tillbook.quality.queries import approx_column_profile
from tillbook.reports import queries
from tillbook.sources.schemas import TABLES


@pytest.fixture(params=["sample_bank", "awkward_bank", "empty_bank"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_result(
    data_dir: str, projection: str, name: str, clauses: str = ""
) -> list[tuple]:
    return run_sql(
        data_dir, f"SELECT {projection} FROM ({sql_definition(name)}) {clauses}"
    )[1]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("approx_")]
)
def test_schema_matches_documentation(spark, empty_bank, name):
    assert QUERIES[name](spark, empty_bank).dtypes == documented_columns()[name]


def test_active_customers(spark, data_dir):
    customers_by_month = dict(
        query_exact_result(
            data_dir,
            "transaction_month, list(customer_id)",
            "transaction_flows",
            "WHERE customer_id IS NOT NULL AND transaction_month IS NOT NULL GROUP BY ALL",
        )
    )

    def count_active(end_month, months):
        window = [month_start(end_month, -offset) for offset in range(months)]
        return len(
            {
                customer_id
                for month in window
                for customer_id in customers_by_month.get(month, [])
            }
        )

    estimates = queries.approx_active_customers(spark, data_dir)
    assert collect_by_key(estimates, *estimates.columns) == {
        month: tuple(approx_count(count_active(month, months)) for months in (1, 3, 12))
        for month in customers_by_month
    }


def test_amount_quantiles(spark, data_dir):
    amounts_by_channel = dict(
        query_exact_result(
            data_dir,
            "lower(channel), list(amount_abs ORDER BY amount_abs)",
            "clean_transactions",
            "WHERE amount IS NOT NULL GROUP BY ALL",
        )
    )
    result = queries.approx_amount_quantiles(spark, data_dir)
    estimates = collect_by_key(result, *result.columns)
    assert estimates.keys() == amounts_by_channel.keys()
    for channel, amounts in amounts_by_channel.items():
        count, *quantiles = estimates[channel]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_inflow_percentiles(spark, data_dir):
    totals = dict(
        query_exact_result(data_dir, "customer_id, total_inflows", "customer_360")
    )
    sorted_totals = sorted(totals.values())
    rows = collect_rows(queries.approx_inflow_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(totals.items())

    tiers = sorted({row[1:] for row in rows})
    assert all(low[0] < high[0] and low[1] >= high[1] for low, high in pairwise(tiers))
    for total, percentile in tiers:
        num_greater = len(sorted_totals) - bisect_right(sorted_totals, total)
        assert 1 <= percentile <= 100
        assert abs(percentile - (1 + 100 * num_greater // len(sorted_totals))) <= 1


def test_column_profile(spark, data_dir):
    expected = {}
    for table in TABLES:
        rows = read_rows(data_dir, table.name)
        for column in table.columns:
            values = [row[column] for row in rows if row[column] is not None]
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ") for value in values
            )
            distinct_count = approx_count(len(set(values))) if values else 0
            expected[table.name, column] = (
                len(rows),
                len(rows) - len(values),
                blank_count,
                distinct_count,
            )
    assert {
        row[:2]: row[2:] for row in collect_rows(approx_column_profile(spark, data_dir))
    } == expected
