"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tillbook.jobs import QUERIES

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, awkward_bank, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        QUERIES[name](spark, awkward_bank).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_python_udfs_and_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize("name", ["clean_transactions", "loan_outstanding_balances"])
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["customer_360", "dq_transaction_defects", "channel_performance"]
)
def test_large_tables_are_not_broadcast(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["running_balance", "churn_watchlist", "top_customers_by_inflows"]
)
def test_windows_and_output_ordering_share_one_shuffle_and_sort(plan_of, name):
    main_branch = plan_of(name).split("BroadcastExchange")[0]
    operators = re.findall(r"Exchange \w+|Sort ", main_branch)
    assert operators == ["Sort ", "Exchange shufflepartitionidpassthrough"]


@pytest.mark.parametrize("name", ["approx_amount_quantiles", "approx_column_profile"])
def test_approximate_queries_do_not_coalesce_partitions(plan_of, name):
    assert "Coalesce" not in plan_of(name)


def test_ledger_reports_prune_unused_window_columns(plan_of):
    assert "lead(" not in plan_of("running_balance")
    assert "amount" not in plan_of("next_transaction_date")


def test_profile_report_scans_only_required_columns(plan_of):
    plan = plan_of("outflows_by_city", "formatted")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "customer_id:bigint,city:string",
        "account_id:bigint,customer_id:bigint",
        "account_id:bigint,amount:decimal(12,2),direction:string",
    }


@pytest.mark.parametrize("name", ["dq_future_transactions", "installment_burden"])
def test_date_filters_are_pushed_down(plan_of, name):
    assert re.search(
        r"PushedFilters.*GreaterThan\w*\(transaction_date", plan_of(name, "formatted")
    )
