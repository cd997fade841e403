"""Conversion of the change feed into signed deltas for incremental aggregation.

The most recently posted version of a transaction wins, with ties broken by the highest event id.
Stored rows have no posting time, so any event supersedes them. A change is a version with a `sign`:
+1 for the new version and -1 to retract the version it replaces.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import filter_by_ids, latest_per_key
from tillbook.sources.id_index import IdIndex
from tillbook.sources.schemas import FEED_SCHEMA, TRANSACTIONS
from tillbook.sources.versioned import CommitMarkers, VersionedTable
from tillbook.views.cleaning import clean_transactions

PRECEDENCE = ("posted_at", "event_id")

_KEY = TRANSACTIONS.key


def as_versions(stored: DataFrame) -> DataFrame:
    """Convert stored transactions to versions by adding missing precedence columns as nulls."""
    missing_fields = [
        FEED_SCHEMA[name] for name in PRECEDENCE if name not in stored.columns
    ]
    return stored.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, dropping rows with a null transaction id."""
    return latest_per_key(versions_df.filter(F.col(_KEY).isNotNull()), _KEY, PRECEDENCE)


def signed_changes(existing_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the changes from applying events to the existing versions of their transactions.

    The result has the columns of `existing_df` plus `sign`. Duplicate and stale events are ignored.
    """

    def get_latest_as_struct(versions_df: DataFrame, alias: str) -> DataFrame:
        version = F.struct(*existing_df.columns)
        precedence = F.struct(*PRECEDENCE)
        return latest_versions(versions_df).select(
            _KEY, version.alias(alias), precedence.alias(f"{alias}_at")
        )

    return (
        get_latest_as_struct(events_df, "new")
        .join(get_latest_as_struct(existing_df, "old"), _KEY, "left")
        .filter(F.col("old").isNull() | (F.col("new_at") > F.col("old_at")))
        .select(
            F.explode(F.create_map(F.lit(1), "new", F.lit(-1), "old")).alias(
                "sign", "version"
            )
        )
        .filter(F.col("version").isNotNull())
        .select("version.*", "sign")
    )


class ChangeLog:
    """An append-only log of feed changes on top of a read-only stored transaction table.

    Changes are cleaned and keep only the columns needed for aggregation. Those columns of the
    stored table are indexed on the first run, and the table is never read again. An aggregate table
    is initialised from `opening`, catches up with `since`, and saves the log's `position` in its
    commit markers.
    """

    _MARK = "change_log"

    def __init__(self, stored: DataFrame, path: str):
        self._stored = IdIndex(stored.sparkSession, f"{path}_index", _KEY)
        if not self._stored.exists:
            self._stored.build(self._essentials(as_versions(stored)))
        self._log = VersionedTable(stored.sparkSession, path)

    @property
    def position(self) -> CommitMarkers:
        return {self._MARK: self._log.version}

    def opening(self) -> DataFrame:
        """Return the initial snapshot of stored transactions as inserts (`sign` = 1)."""
        return self._stored.read().withColumn("sign", F.lit(1))

    def record(self, events_df: DataFrame) -> None:
        """Append the changes produced by the events. Replaying the same events adds no rows."""
        existing_df = self._stored.read_ids_of(events_df)
        if self._log.exists:
            logged_df = (
                self._log.read().filter(F.col("sign") > 0).select(*existing_df.columns)
            )
            existing_df = existing_df.unionByName(
                filter_by_ids(logged_df, events_df, _KEY)
            )
        changes_df = signed_changes(existing_df, self._essentials(events_df))
        self._log.append(changes_df.withColumn("entry", F.lit(self._log.version + 1)))

    def since(self, aggregate_table: VersionedTable) -> DataFrame:
        """Return the changes not yet applied to `aggregate_table`."""
        return self._log.read().filter(
            F.col("entry") > aggregate_table.marks.get(self._MARK, 0)
        )

    def history(self) -> DataFrame:
        """Return the initial snapshot and all logged changes, which sum to the current state."""
        if not self._log.exists:
            return self.opening()
        return self.opening().unionByName(self._log.read().drop("entry"))

    @staticmethod
    def _essentials(versions_df: DataFrame) -> DataFrame:
        date_cols = ("transaction_date", "transaction_month")
        cleaned_df = clean_transactions(versions_df, *PRECEDENCE)
        return cleaned_df.select(
            _KEY, "account_id", *date_cols, "direction", "amount_abs", *PRECEDENCE
        )
