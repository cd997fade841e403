"""Reconcile deliveries against the stored tables and write deduplicated tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField

from tillbook.functions.money import coalesce_zero
from tillbook.functions.parsing import parse
from tillbook.functions.rules import DEFAULT_RULES, Rules
from tillbook.functions.text import normalize_text
from tillbook.operators.hot_keys import lookup_join
from tillbook.operators.relational import filter_by_ids, union_all
from tillbook.plans.parallel import map_concurrently
from tillbook.plans.working_copy import open_bank_table
from tillbook.quality.duplicates import (
    dq_repeated_transactions,
    duplicate_customer_clusters,
)
from tillbook.settings import REPORTING_DATE
from tillbook.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    LOANS,
    TABLES,
    TRANSACTIONS,
    Table,
)
from tillbook.sources.tables import read_deliveries, read_table, store
from tillbook.sources.workspace import output_folder, stage
from tillbook.views.activity import account_owners
from tillbook.views.bank import Bank


def reconcile_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report column-level differences between delivered and stored rows with the same key.

    An append would reject these rows without comparing their values. `difference` is the first
    category that applies: `bad_value` (fails to parse), `filled`, `cleared`, `spelling` (differs
    only in case or padding) or `changed`.
    """
    differences_df = union_all(
        _find_differences(delivery_df, read_table(spark, data_dir, table), table)
        for table, delivery_df in read_deliveries(spark, data_dir).items()
    )
    return store(
        differences_df, f"{output_folder(spark, output_dir)}/delivery_differences"
    )


def consolidate_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the four tables with duplicate customers merged and duplicate transactions removed.

    Accounts and loans in each customer cluster are reassigned to its master record. The merged
    customers and removed transactions are also written. Returns each remaining customer's corrected
    totals and churn risk, along with the master record's risk before the merge.
    """
    output_dir = output_folder(spark, output_dir)
    if output_dir.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError("The consolidated tables need a folder of their own")
    before = Bank(spark, data_dir, as_of, rules)
    clusters_df = stage(duplicate_customer_clusters(before.customers))
    is_master = F.col("customer_id") == F.col("master_customer_id")
    merged_df = before.stored(CUSTOMERS).join(
        clusters_df.filter(~is_master), "customer_id"
    )
    merged_df = store(merged_df.drop("cluster_size"), f"{output_dir}/merged_customers")
    duplicate_txns_df = dq_repeated_transactions(before.stored(TRANSACTIONS))
    duplicate_txns_df = stage(duplicate_txns_df.select("transaction_id", "original_id"))
    removed_df = filter_by_ids(
        before.stored(TRANSACTIONS), duplicate_txns_df, "transaction_id"
    )
    removed_df = store(
        removed_df.join(duplicate_txns_df, "transaction_id"),
        f"{output_dir}/removed_transactions",
    )

    def consolidate_table(table: Table) -> None:
        df = before.stored(table)
        if table in (ACCOUNTS, LOANS):
            df = _reassign_to_masters(df, merged_df, table)
        else:
            duplicates_df = merged_df if table is CUSTOMERS else duplicate_txns_df
            df = filter_by_ids(df, duplicates_df, table.key, keep=False)
        open_bank_table(spark, output_dir, table).replace(df)

    map_concurrently(spark, consolidate_table, TABLES)
    after = Bank(spark, output_dir, as_of, rules)
    removed_counts_df = (
        removed_df.groupBy("account_id")
        .count()
        .join(account_owners(after.accounts), "account_id")
    )
    previous_risk_df = before.activity_profile.select(
        "customer_id", F.col("churn_risk").alias("previous")
    )
    return (
        after.profile.join(clusters_df, "customer_id")
        .join(previous_risk_df, "customer_id")
        .join(
            removed_counts_df.groupBy("customer_id").agg(F.sum("count").alias("lost")),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            F.col("cluster_size").alias("records_count"),
            coalesce_zero("lost").alias("removed_count"),
            "transactions_count",
            "total_inflows",
            "total_outflows",
            "last_transaction_date",
            "loans_count",
            "total_loan_amount",
            "churn_risk",
            F.col("previous").alias("previous_churn_risk"),
        )
    )


def _reassign_to_masters(
    df: DataFrame, merged_df: DataFrame, table: Table
) -> DataFrame:
    master_lookup_df = merged_df.select("customer_id", "master_customer_id")
    joined_df = lookup_join(df, master_lookup_df, ["customer_id"], table.key, "left")
    resolved_id = F.coalesce("master_customer_id", "customer_id")
    return joined_df.withColumn("customer_id", resolved_id).select(*table.columns)


def _find_differences(
    delivery_df: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    matched_df = filter_by_ids(stored, delivery_df, table.key)
    matched_df = stage(matched_df.select(table.key, F.struct("*").alias("stored")))
    comparisons = F.array(
        *[_compare_field(field) for field in table.schema if field.name != table.key]
    )
    return (
        lookup_join(delivery_df, matched_df, [table.key], "line_no")
        .select("line_no", F.col(table.key).alias("key_value"), F.inline(comparisons))
        .dropna(subset="difference")
        .select(
            F.lit(table.name).alias("table_name"),
            "line_no",
            "column_name",
            "key_value",
            "difference",
            "delivered_value",
            "stored_value",
        )
    )


def _compare_field(field: StructField) -> Column:
    raw_value = F.col(field.name).cast("string")
    old = F.col("stored")[field.name]
    is_string = field.dataType == StringType()
    new = raw_value if is_string else parse(raw_value, field.dataType)
    difference = (
        F.when(raw_value.isNotNull() & new.isNull(), "bad_value")
        .when(new.eqNullSafe(old), None)
        .when(old.isNull(), "filled")
        .when(new.isNull(), "cleared")
        .when(
            normalize_text(new) == normalize_text(old) if is_string else F.lit(False),
            "spelling",
        )
        .otherwise("changed")
    )
    display_value = old.cast("int") if field.dataType == BooleanType() else old
    return F.struct(
        F.lit(field.name).alias("column_name"),
        difference.alias("difference"),
        raw_value.alias("delivered_value"),
        display_value.cast("string").alias("stored_value"),
    )
