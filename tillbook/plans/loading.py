"""Load deliveries into the bank tables. Rejected rows are written to `<output_dir>/quarantine`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.relational import latest_per_key, union_all
from tillbook.plans.parallel import map_concurrently
from tillbook.plans.validation import (
    LOADED,
    select_accepted,
    select_outcomes,
    first_row_level_defect,
    select_rejected,
    validate,
    validate_all,
)
from tillbook.plans.working_copy import append_to_copy, open_bank_table, open_copy
from tillbook.sources.conforming import conform_to_schema
from tillbook.sources.published import PublishedTable
from tillbook.sources.schemas import CUSTOMERS, TABLES, TRANSACTIONS, Table
from tillbook.sources.tables import (
    fingerprint,
    read_deliveries,
    read_delivery,
    read_table,
    store,
)
from tillbook.sources.workspace import output_folder


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast delivered transactions to the table schema, reporting values that fail to convert."""
    return conform_to_schema(read_delivery(spark, data_dir, TRANSACTIONS), TRANSACTIONS)


def load_bank_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the four tables from a delivery and return the outcome of every input row.

    Rejections cascade: a row is rejected if its parent was not loaded. After the load,
    `output_dir` can be used as the `data_dir` of any report.
    """
    output_dir = output_folder(spark, output_dir)
    validated_dfs = validate_all(read_deliveries(spark, data_dir))

    def write_table(table: Table) -> None:
        store(
            select_rejected(validated_dfs[table]),
            f"{output_dir}/quarantine/{table.name}",
        )
        open_bank_table(spark, output_dir, table).replace(
            select_accepted(validated_dfs[table], table)
        )

    map_concurrently(spark, write_table, TABLES)
    return union_all(select_outcomes(df, table) for table, df in validated_dfs.items())


def append_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_id: str | None = None,
) -> DataFrame:
    """Append a delivery to the existing tables and return the outcome of every input row.

    The tables in `output_dir` are initialized from those in `data_dir`. Each tracks its applied
    deliveries, so reruns and restarts are idempotent and return the outcomes of the original run.
    `delivery_id` defaults to a fingerprint of the delivered files.
    """
    output_dir = output_folder(spark, output_dir)
    delivery = read_deliveries(spark, data_dir)
    delivery_id = delivery_id or fingerprint(
        spark, data_dir, [t.delivery_name for t in TABLES]
    )
    run_key = f"append/{delivery_id}"

    targets = map_concurrently(
        spark, partial(open_copy, spark, data_dir, output_dir), TABLES
    )
    outcome_dfs = []
    for table, target in targets.items():
        quarantine = PublishedTable(
            spark, f"{output_dir}/quarantine/{run_key}/{table.name}"
        )
        if run_key not in target.marks:
            parent_df = targets[table.parent].read() if table.parent else None
            validated_df = validate(
                delivery[table], table, parent_df, stored=target.read()
            )
            quarantine.replace(select_rejected(validated_df))
            append_to_copy(
                target,
                select_accepted(validated_df, table),
                {run_key: target.version + 1},
            )
        rejected_df = quarantine.read().select("line_no", "outcome")
        delivery_df = (
            delivery[table]
            .join(rejected_df, "line_no", "left")
            .fillna({"outcome": LOADED})
        )
        outcome_dfs.append(select_outcomes(delivery_df, table))
    return union_all(outcome_dfs)


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_id: str | None = None,
) -> DataFrame:
    """Upsert customers, using the valid row with the highest line number for each customer.

    The table in `output_dir` is initialized from the one in `data_dir`. Returns the table after
    the upsert, with each row's `change_kind`: inserted, updated or unchanged. Reruns are
    idempotent and return the result of the original run.
    """
    output_dir = output_folder(spark, output_dir)
    delivery_df = read_delivery(spark, data_dir, CUSTOMERS)
    delivery_id = delivery_id or fingerprint(spark, data_dir, [CUSTOMERS.delivery_name])
    run_key = f"upsert/{delivery_id}"
    target = open_bank_table(spark, output_dir, CUSTOMERS)
    audit_table = PublishedTable(spark, f"{output_dir}/customer_changes/{delivery_id}")

    if run_key not in target.marks:
        outcome = F.coalesce(
            first_row_level_defect(delivery_df, CUSTOMERS), F.lit(LOADED)
        )
        validated_df = delivery_df.withColumn("outcome", outcome)
        store(
            select_rejected(validated_df),
            f"{output_dir}/quarantine/{run_key}/{CUSTOMERS.name}",
        )
        latest_df = latest_per_key(
            select_accepted(validated_df, CUSTOMERS, "line_no"),
            CUSTOMERS.key,
            ["line_no"],
        )
        stored_df = (
            target.read() if target.exists else read_table(spark, data_dir, CUSTOMERS)
        )
        audit_table.replace(_upsert(stored_df, latest_df, CUSTOMERS))
        marks = {**target.marks, run_key: target.version + 1}
        target.replace(audit_table.read().drop("change_kind"), marks)
    return audit_table.read()


def _upsert(stored: DataFrame, updates_df: DataFrame, table: Table) -> DataFrame:
    row_struct = F.struct(*table.columns)
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return (
        stored.select(table.key, row_struct.alias("old"))
        .join(updates_df.select(table.key, row_struct.alias("new")), table.key, "full")
        .select(F.coalesce(new, old).alias("row"), change_kind.alias("change_kind"))
        .select("row.*", "change_kind")
    )
