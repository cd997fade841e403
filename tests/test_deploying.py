"""Tests for deploying the bank database to the Spark catalog."""

from datetime import date

import pytest

from tests.support import (
    assert_matches_definition,
    collect_by_key,
    documented_columns,
    collect_rows,
)
from tillbook.functions.rules import Rules
from tillbook.plans.deploying import deploy_bank_database, install_database
from tillbook.settings import REPORTING_DATE
from tillbook.views.catalog import VIEWS


@pytest.fixture(scope="module")
def analyst(spark, awkward_bank):
    install_database(spark, "awkward", awkward_bank, REPORTING_DATE)
    return spark.newSession()


@pytest.mark.parametrize("view", VIEWS)
def test_view_matches_sql_definition_in_new_session(analyst, awkward_bank, view):
    view_df = analyst.sql(f"SELECT * FROM awkward.{view}")
    name = view.removeprefix("vw_")
    assert view_df.dtypes == documented_columns()[name]
    assert_matches_definition(view_df, name, awkward_bank)


def test_views_reflect_inserts_current_date_and_custom_rules(spark, bank_of):
    data_dir = bank_of(
        dim_customers=[{"customer_id": 1}],
        dim_accounts=[{"account_id": 1, "customer_id": 1}],
    )
    install_database(spark, "current", data_dir, as_of=None, rules=Rules(idle_days=2))
    spark.sql(
        "INSERT INTO current.fact_transactions (transaction_id, account_id, transaction_date)"
        " SELECT 1, 1, current_date() - 5"
    )
    profile = spark.newSession().table("current.vw_customer_360")
    assert collect_rows(profile, "days_since_last_transaction", "churn_risk") == [
        (5, "Medium")
    ]


def test_deploy_is_idempotent_and_preserves_unrelated_objects(spark, bank_of):
    data_dir = bank_of(
        dim_customers=[{"customer_id": 1}],
        raw_customers=[{"line_no": key, "customer_id": key} for key in (1, 2)],
    )
    first_run_rows = collect_rows(deploy_bank_database(spark, data_dir, "twice"))
    spark.range(3).write.saveAsTable("twice.notes")
    rerun_df = deploy_bank_database(spark, data_dir, "twice")
    assert collect_rows(rerun_df) == first_run_rows
    assert collect_by_key(rerun_df, "object_name", "rows_before", "rows_after")[
        "vw_customer_360"
    ] == (1, 2)
    assert spark.table("twice.notes").count() == 3


def test_install_does_not_drop_managed_table(spark, empty_bank):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.fact_loans")
    with pytest.raises(ValueError, match="managed"):
        install_database(spark, "taken", empty_bank, date(2026, 1, 1))
    assert spark.table("taken.fact_loans").count() == 3
