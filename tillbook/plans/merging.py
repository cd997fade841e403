"""Merge the change feed into the transaction table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.relational import filter_by_ids
from tillbook.plans.changes import as_versions, latest_versions, signed_changes
from tillbook.plans.working_copy import (
    MONTH,
    open_bank_table,
    with_change_version,
    stored_versions,
    with_month,
)
from tillbook.sources.schemas import FEED_NAME, TRANSACTIONS
from tillbook.sources.tables import fingerprint, read_feed, read_table, store
from tillbook.sources.versioned import VersionedTable, partition_values
from tillbook.sources.workspace import materialize, output_folder


def merge_transaction_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_id: str | None = None,
) -> DataFrame:
    """Upsert new and corrected transactions and return the table with each row's latest event ID.

    The table in `output_dir` is initialized from the one in `data_dir`. The first merge partitions
    it by month; later merges rewrite only partitions containing a corrected transaction. Each row
    tracks the event that last updated it, so feeds may overlap or arrive out of order. State that
    other jobs store in the table, such as its applied deliveries, is preserved.

    Events with a null transaction ID are quarantined under `delivery_id`, which defaults to a
    fingerprint of the feed files.
    """
    output_dir = output_folder(spark, output_dir)
    feed_df = read_feed(spark, data_dir)
    delivery_id = delivery_id or fingerprint(spark, data_dir, [FEED_NAME])
    null_key_df = feed_df.filter(F.col(TRANSACTIONS.key).isNull()).distinct()
    store(null_key_df, f"{output_dir}/quarantine/merge/{delivery_id}/{FEED_NAME}")

    table = open_bank_table(spark, output_dir, TRANSACTIONS, partition_by=MONTH)
    events_df = with_change_version(with_month(feed_df.drop("received_at")), table)
    if "event_id" in table.columns:
        _merge_affected_months(
            table, events_df, stored_versions(table, feed_df, output_dir)
        )
    else:
        stored_df = (
            table.read() if table.exists else read_table(spark, data_dir, TRANSACTIONS)
        )
        merged_df = _upsert_versions(
            with_month(as_versions(stored_df)), latest_versions(events_df)
        )
        table.replace(merged_df, table.marks)
    return table.read().select(*TRANSACTIONS.columns, "event_id")


def _merge_affected_months(
    table: VersionedTable, events_df: DataFrame, stored_df: DataFrame
) -> None:
    changes_df = materialize(signed_changes(stored_df, events_df))
    if not changes_df.isEmpty():
        months = partition_values(changes_df.filter(F.col("sign") < 0), MONTH)
        updates_df = filter_by_ids(
            latest_versions(events_df), changes_df, TRANSACTIONS.key
        )
        table.replace_partitions(
            months, _upsert_versions(table.read_partitions(months), updates_df)
        )


def _upsert_versions(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert `updates_df`, which must have one row per transaction ID, into `current_df`.

    Values in columns added by other jobs are preserved.
    """
    key, updates_df = TRANSACTIONS.key, materialize(updates_df)
    unchanged_df = filter_by_ids(current_df, updates_df, key, keep=False)
    if extra_cols := [
        name for name in current_df.columns if name not in updates_df.columns
    ]:
        extra_values_df = current_df.select(key, *extra_cols).dropna(
            how="all", subset=extra_cols
        )
        updates_df = updates_df.join(
            filter_by_ids(extra_values_df, updates_df, key), key, "left"
        )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)
