"""Sinks for writing micro-batches to tables with exactly-once semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.relational import filter_by_ids
from tillbook.sources.versioned import CommitMarkers, VersionedTable

_BATCH_MARKER = "batch"
_WRITTEN = "_written"


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the changed rows, not the table size.

    Upserts append rows, and reads return each key's rows from the latest upsert containing that
    key. Once the table has `compact_every` data directories, it is compacted to remove
    superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self._table = VersionedTable(spark, path)
        self._keys = list(keys)
        self._compact_every = compact_every

    @property
    def exists(self) -> bool:
        return self._table.exists

    @property
    def marks(self) -> CommitMarkers:
        return self._table.marks

    def read(self) -> DataFrame:
        return self._newest(self._table.read())

    def read_ids_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the IDs in `batch_df`. Requires a single ID key column."""
        (key,) = self._keys
        return self._newest(filter_by_ids(self._table.read(), batch_df, key))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, preserving its commit markers."""
        self._table.replace(self._stamped(df), self.marks)

    def upsert(self, df: DataFrame, markers: CommitMarkers | None = None) -> None:
        """Upsert `df`, replacing all existing rows for the keys it contains."""
        if len(self._table.paths) >= self._compact_every:
            self.replace(self.read())
        self._table.append(self._stamped(df), markers)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_WRITTEN, F.lit(self._table.version))

    def _newest(self, df: DataFrame) -> DataFrame:
        if len(self._table.paths) == 1:
            return df.drop(_WRITTEN)
        version_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc(_WRITTEN))
        )
        return (
            df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age", _WRITTEN)
        )


def batch_marker(batch_id: int) -> CommitMarkers:
    """Return the commit marker to write with a batch's rows."""
    return {_BATCH_MARKER: batch_id}


def is_batch_committed(table: VersionedTable | KeyedTable, batch_id: int) -> bool:
    """Return whether this batch was already committed and is being replayed after a restart."""
    return table.marks.get(_BATCH_MARKER) == batch_id
