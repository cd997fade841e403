"""Alerts for payments repeated within minutes under a different transaction id."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import duration_to_micros, timestamp_ntz_to_micros
from tillbook.functions.text import normalize_text
from tillbook.operators.hot_keys import lookup_join
from tillbook.operators.relational import top_per_key
from tillbook.sources.schemas import FEED_NAME, FEED_SCHEMA
from tillbook.sources.versioned import VersionedTable, partition_values
from tillbook.sources.workspace import materialize, output_folder
from tillbook.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)
from tillbook.streaming.sinks import batch_marker, is_batch_committed

REPEAT_WINDOW = timedelta(minutes=10)

_PAYMENT_KEYS = ["account_id", "amount", "direction"]
_ALERT_COLUMNS = ["event_id", "transaction_id", "account_id", "amount", "posted_at"]
_DAY = "posted_on"


def stream_repeated_payment_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert for each event that repeats a payment from the previous ten minutes.

    A late event can reveal that an event processed long ago was a repeat, so payment history is
    stored in a table partitioned by day. Each batch reads only the partitions for its own event
    dates and the adjacent days.
    """
    output_dir = output_folder(spark, output_dir)
    history_table = VersionedTable(
        spark, f"{output_dir}/payments_seen", partition_by=_DAY
    )
    alerts_table = VersionedTable(spark, f"{output_dir}/repeated_payment_alerts")

    def handle_batch(events_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(history_table, batch_id):
            return
        incoming_df = payments_df = materialize(_extract_payments(events_df))
        if history_table.exists:
            history_df = history_table.read_partitions(
                _adjacent_day_partitions(incoming_df)
            )
            keys_df = incoming_df.select(*_PAYMENT_KEYS).distinct()
            matched_df = lookup_join(
                history_df, keys_df, _PAYMENT_KEYS, "event_id", "left_semi"
            )
            payments_df = materialize(incoming_df.unionByName(matched_df).distinct())
        repeats_df = repeated_payments(payments_df)
        alerts_table.append(
            repeats_df.join(alerts_table.read(), "event_id", "anti")
            if alerts_table.exists
            else repeats_df
        )
        history_table.append(incoming_df, batch_marker(batch_id))

    feed_df = read_stream(spark, data_dir, FEED_NAME, FEED_SCHEMA, pace)
    run_stream(
        feed_df, handle_batch, f"{output_dir}/checkpoints/repeated_payment_alerts", pace
    )
    return alerts_table.read()


def repeated_payments(
    payments_df: DataFrame, max_gap: timedelta = REPEAT_WINDOW
) -> DataFrame:
    """Return events posted at most `max_gap` after a matching payment from another transaction.

    Events are grouped into time buckets of length `max_gap`, so any match is in the same bucket or
    the previous one. It is enough to check the first two transactions of the same bucket and the
    last two of the previous one. Each event therefore joins to at most four candidates, however
    often the payment occurs.
    """
    gap_micros = duration_to_micros(max_gap)
    posted_micros = timestamp_ntz_to_micros("posted_at")
    bucketed_df = payments_df.withColumns(
        {
            "time": posted_micros,
            "slot": posted_micros - F.pmod(posted_micros, F.lit(gap_micros)),
        }
    )

    earliest_df = _slot_boundary_events(bucketed_df, F.min, F.asc)
    latest_df = _slot_boundary_events(bucketed_df, F.max, F.desc).withColumn(
        "slot", F.col("slot") + gap_micros
    )
    return (
        lookup_join(
            bucketed_df,
            earliest_df.unionByName(latest_df),
            [*_PAYMENT_KEYS, "slot"],
            "event_id",
        )
        .filter(F.col("other_id") != F.col("transaction_id"))
        .filter(F.col("other") < F.struct("time", "event_id"))
        .filter(F.col("other.time") >= F.col("time") - gap_micros)
        .select(*_ALERT_COLUMNS)
        .distinct()
    )


def _slot_boundary_events(
    bucketed_df: DataFrame, agg_func: Callable, sort_func: Callable
) -> DataFrame:
    """Return the first or last two events of distinct transactions per payment key and bucket."""
    by_transaction = bucketed_df.groupBy(
        *_PAYMENT_KEYS, "slot", F.col("transaction_id").alias("other_id")
    )
    boundary_df = by_transaction.agg(
        agg_func(F.struct("time", "event_id")).alias("other")
    )
    return top_per_key(
        boundary_df, [*_PAYMENT_KEYS, "slot"], [sort_func("other")], count=2
    )


def _extract_payments(events_df: DataFrame) -> DataFrame:
    """Return distinct events with a non-null transaction id, account id, amount and direction."""
    complete_df = events_df.dropna(subset=["transaction_id", *_PAYMENT_KEYS])
    posted_date = F.col("posted_at").cast("date").alias(_DAY)
    return complete_df.select(
        *_ALERT_COLUMNS, normalize_text("direction").alias("direction"), posted_date
    ).distinct()


def _adjacent_day_partitions(payments_df: DataFrame) -> list[date]:
    date_range = F.sequence(F.date_sub(_DAY, 1), F.date_add(_DAY, 1))
    return partition_values(payments_df.select(F.explode(date_range).alias(_DAY)), _DAY)
