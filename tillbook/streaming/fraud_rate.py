"""Fraud monitoring on the change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import duration_to_micros, timestamp_ntz_to_micros
from tillbook.functions.money import percent
from tillbook.functions.text import normalize_text
from tillbook.operators.relational import filter_by_ids
from tillbook.sources.schemas import FEED_NAME, FEED_SCHEMA
from tillbook.sources.versioned import VersionedTable, partition_values
from tillbook.sources.workspace import materialize, output_folder
from tillbook.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)
from tillbook.streaming.sinks import KeyedTable, batch_marker, is_batch_committed

LATE_AFTER = timedelta(hours=24)

_GROUP_KEYS = ["hour_start", "channel"]
_COUNT_COLUMNS = ["events_count", "fraud_count", "late_count"]
_DAY = "posted_on"


def stream_fraud_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the fraud rate per hour and channel, counting each event exactly once.

    Events and their duplicates can arrive at any time. Duplicates share a posting time, so
    processed ids are stored in a table partitioned by day, and each batch reads only the partitions
    for its own event dates. The streaming query itself is stateless.
    """
    output_dir = output_folder(spark, output_dir)
    rates_table = KeyedTable(spark, f"{output_dir}/hourly_fraud_rate", _GROUP_KEYS)
    history_table = VersionedTable(
        spark, f"{output_dir}/events_seen", partition_by=_DAY
    )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(history_table, batch_id):
            return
        events_df = _deduplicate_events(batch, history_table)
        if not is_batch_committed(rates_table, batch_id):
            counts_df = _hourly_counts(events_df)
            if rates_table.exists:
                existing_df = rates_table.read().join(
                    counts_df, "hour_start", "left_semi"
                )
                counts_df = counts_df.unionByName(
                    existing_df.select(*counts_df.columns)
                )
            rates_table.upsert(_fraud_rates(counts_df), batch_marker(batch_id))
        history_table.append(events_df.select("event_id", _DAY), batch_marker(batch_id))

    feed_df = read_stream(spark, data_dir, FEED_NAME, FEED_SCHEMA, pace)
    run_stream(
        feed_df, handle_batch, f"{output_dir}/checkpoints/hourly_fraud_rate", pace
    )
    return rates_table.read()


def _deduplicate_events(batch: DataFrame, history_table: VersionedTable) -> DataFrame:
    """Deduplicate events within the batch and against previously processed event ids."""
    events_df = batch.select(
        "event_id", "posted_at", "received_at", "channel", "is_fraud_flag"
    )
    events_df = materialize(
        events_df.distinct().withColumn(_DAY, F.col("posted_at").cast("date"))
    )
    if not history_table.exists:
        return events_df
    duplicates_df = filter_by_ids(
        history_table.read_partitions(partition_values(events_df, _DAY)),
        events_df,
        "event_id",
    )
    return materialize(events_df.join(duplicates_df, "event_id", "left_anti"))


def _hourly_counts(events_df: DataFrame) -> DataFrame:
    """Count events and fraud flags by posting hour and channel, counting late events separately."""
    delay = timestamp_ntz_to_micros("received_at") - timestamp_ntz_to_micros(
        "posted_at"
    )
    is_late = delay > duration_to_micros(LATE_AFTER)
    return (
        events_df.withColumn("hour_start", F.window("posted_at", "1 hour")["start"])
        .groupBy("hour_start", normalize_text("channel").alias("channel"))
        .agg(
            F.count_if(~is_late).alias("events_count"),
            F.count_if(~is_late & F.col("is_fraud_flag")).alias("fraud_count"),
            F.count_if(is_late).alias("late_count"),
        )
    )


def _fraud_rates(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    fraud_rate = percent("fraud_count", "events_count").alias("fraud_rate_pct")
    return totals_df.select(
        *_GROUP_KEYS, "events_count", "fraud_count", fraud_rate, "late_count"
    )
