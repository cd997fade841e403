"""Streaming ingestion of raw transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.validation import select_accepted, select_rejected, validate
from tillbook.plans.working_copy import append_to_copy, open_copy, stored_versions
from tillbook.sources.schemas import ACCOUNTS, TRANSACTIONS, delivery_schema
from tillbook.sources.tables import read_table
from tillbook.sources.versioned import VersionedTable
from tillbook.sources.workspace import output_folder
from tillbook.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)
from tillbook.streaming.sinks import batch_marker, is_batch_committed


def stream_load_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming transactions, append valid rows exactly once and quarantine the rest.

    The target table in `output_dir` starts as a copy of the one in `data_dir`. Incoming ids are
    checked against it, so duplicates are detected however late they arrive. Files must arrive in
    `line_no` order. Return all appended rows with their `line_no`.
    """
    output_dir = output_folder(spark, output_dir)
    accounts_df = read_table(spark, data_dir, ACCOUNTS)
    quarantine_table = VersionedTable(
        spark, f"{output_dir}/quarantine/stream/{TRANSACTIONS.name}"
    )
    target_table = open_copy(spark, data_dir, output_dir, TRANSACTIONS)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(target_table, batch_id):
            return
        existing_df = stored_versions(target_table, batch_df, output_dir)
        validated_df = validate(
            batch_df, TRANSACTIONS, parents=accounts_df, stored=existing_df
        )
        if not is_batch_committed(quarantine_table, batch_id):
            quarantine_table.append(
                select_rejected(validated_df), batch_marker(batch_id)
            )
        append_to_copy(
            target_table,
            select_accepted(validated_df, TRANSACTIONS, "line_no"),
            batch_marker(batch_id),
        )

    schema = delivery_schema(TRANSACTIONS)
    raw_df = read_stream(spark, data_dir, TRANSACTIONS.delivery_name, schema, pace)
    run_stream(
        raw_df, handle_batch, f"{output_dir}/checkpoints/load_transactions", pace
    )
    return (
        target_table.read()
        .filter(F.col("line_no").isNotNull())
        .select(*TRANSACTIONS.columns, "line_no")
    )
