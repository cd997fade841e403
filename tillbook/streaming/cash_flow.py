"""Streaming monthly cash flow that accounts for new, late and corrected transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.changes import ChangeLog
from tillbook.plans.tallies import merge_aggregates, aggregate_changes
from tillbook.sources.schemas import FEED_NAME, FEED_SCHEMA, TRANSACTIONS
from tillbook.sources.tables import read_table
from tillbook.sources.versioned import VersionedTable
from tillbook.sources.workspace import output_folder
from tillbook.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

_MONTH_KEYS = ("transaction_month",)


def stream_monthly_net_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the stored transactions' monthly totals from the change feed.

    A correction can affect any past transaction, and the full history is too large for streaming
    state. Instead, each batch looks up the versions it replaces and writes the deltas to a change
    log, which is then applied to the totals. Both steps are idempotent.
    """
    output_dir = output_folder(spark, output_dir)
    transactions_df = read_table(spark, data_dir, TRANSACTIONS)
    change_log = ChangeLog(transactions_df, f"{output_dir}/monthly_net_flow_changes")
    totals_table = VersionedTable(spark, f"{output_dir}/monthly_net_flow")
    if not totals_table.exists:
        totals_table.replace(aggregate_changes(change_log.opening(), _MONTH_KEYS))

    def handle_batch(events_df: DataFrame, _batch_id: int) -> None:
        change_log.record(events_df)
        deltas_df = aggregate_changes(change_log.since(totals_table), _MONTH_KEYS)
        totals_table.replace(
            merge_aggregates(totals_table.read(), deltas_df, _MONTH_KEYS),
            change_log.position,
        )

    feed_df = read_stream(spark, data_dir, FEED_NAME, FEED_SCHEMA, pace)
    run_stream(
        feed_df, handle_batch, f"{output_dir}/checkpoints/monthly_net_flow", pace
    )
    net_flow = (F.col("inflows") - F.col("outflows")).alias("net_flow")
    return totals_table.read().select(
        *_MONTH_KEYS, "transactions_count", "inflows", "outflows", net_flow
    )
