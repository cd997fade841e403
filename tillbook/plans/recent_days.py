"""Incrementally maintain each account's last transaction date as corrections arrive.

Unlike a sum, a max date cannot be updated by subtraction. Transaction counts are therefore kept for
each account's most recent active days, so if a correction reduces the latest count to zero, the
previous date is still available. The history is rescanned only for accounts whose retained days
have all dropped to zero.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.hot_keys import lookup_join
from tillbook.plans.changes import ChangeLog
from tillbook.sources.versioned import VersionedTable
from tillbook.sources.workspace import materialize, stage

_MAX_RETAINED_DAYS = 8
_DAY = "transaction_date"


class RecentDays:
    """Persisted transaction counts (`remaining`) per account and day after `uncounted_until`."""

    def __init__(self, change_log: ChangeLog, path: str):
        self._log = change_log
        self._table = VersionedTable(change_log.opening().sparkSession, path)
        if not self._table.exists:
            self._table.replace(
                _retain_latest_days(_count_by_day(change_log.opening()))
            )

    def last_dates(self) -> DataFrame:
        """Return the `last_transaction_date` of each `account_id` with a dated transaction."""
        by_account = self._table.read().groupBy("account_id")
        return by_account.agg(F.max(_DAY).alias("last_transaction_date"))

    def catch_up(self) -> None:
        """Apply pending change log entries to the table.

        All windows share the same partitioning and ordering, so they need one shuffle and one sort.
        """
        combined_df = self._table.read().unionByName(
            _count_by_day(self._log.since(self._table))
        )
        same_day_window = _latest_first_window().rangeBetween(
            Window.currentRow, Window.currentRow
        )
        merged_df = combined_df.select(
            "account_id",
            _DAY,
            F.sum("remaining").over(same_day_window).alias("remaining"),
            F.max("uncounted_until")
            .over(_full_account_window())
            .alias("uncounted_until"),
            F.lag(_DAY)
            .over(_latest_first_window())
            .eqNullSafe(F.col(_DAY))
            .alias("is_repeat"),
        )
        has_full_history = F.col("uncounted_until").isNull()
        is_active_day = (F.col("remaining") > 0) & (
            has_full_history | (F.col(_DAY) > F.col("uncounted_until"))
        )
        flagged_df = (
            merged_df.filter(~F.col("is_repeat"))
            .drop("is_repeat")
            .withColumn(
                "known",
                F.max(is_active_day | has_full_history).over(_full_account_window()),
            )
        )
        latest_df = materialize(
            _retain_latest_days(flagged_df.filter(is_active_day | ~F.col("known")))
        )
        rescan_ids_df = stage(
            latest_df.filter(~F.col("known")).select("account_id").distinct()
        )

        counts_df = latest_df.filter("known").drop("known")
        if not rescan_ids_df.isEmpty():
            history_df = self._log.history()
            rescan_df = lookup_join(
                history_df, rescan_ids_df, ["account_id"], "transaction_id", "left_semi"
            )
            counts_df = counts_df.unionByName(
                _retain_latest_days(
                    _count_by_day(rescan_df).filter(F.col("remaining") > 0)
                )
            )
        self._table.replace(counts_df, self._log.position)


def _count_by_day(changes_df: DataFrame) -> DataFrame:
    by_account_day = changes_df.dropna(subset=["account_id", _DAY]).groupBy(
        "account_id", _DAY
    )
    return by_account_day.agg(
        F.sum("sign").alias("remaining"),
        F.lit(None).cast("date").alias("uncounted_until"),
    )


def _retain_latest_days(counts_df: DataFrame) -> DataFrame:
    is_retained = F.col("place") <= _MAX_RETAINED_DAYS
    max_dropped_date = F.max(F.when(~is_retained, F.col(_DAY))).over(
        _full_account_window()
    )
    cutoff_date = F.greatest("uncounted_until", max_dropped_date)
    ranked_df = counts_df.withColumn(
        "place", F.row_number().over(_latest_first_window())
    )
    return (
        ranked_df.withColumn("uncounted_until", cutoff_date)
        .filter(is_retained)
        .drop("place")
    )


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy(F.desc(_DAY))


def _full_account_window() -> WindowSpec:
    return _latest_first_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
