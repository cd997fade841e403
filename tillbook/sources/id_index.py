"""Bucketed index for looking up a batch's ids in a large table without shuffling the table."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.relational import filter_by_ids, shuffle_partitions
from tillbook.operators.spreading import ShuffleParallelism
from tillbook.sources.published import PublishedTable

_BUCKETS = "buckets"
_MAX_BUCKETS = 100_000


class IdIndex:
    """A copy of selected columns of a table, bucketed and sorted by `key`.

    Building the index shuffles those columns once. Later lookups shuffle only the batch,
    regardless of its size.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._files = PublishedTable(spark, path)
        self._key = key

    @property
    def exists(self) -> bool:
        return self._files.exists

    @property
    def marks(self) -> Mapping[str, int]:
        return self._files.marks

    def build(self, df: DataFrame, marks: Mapping[str, int] | None = None) -> None:
        num_buckets = min(
            max(shuffle_partitions(df), ShuffleParallelism.of(df).tasks), _MAX_BUCKETS
        )

        def write_bucketed(df: DataFrame, path: str, file_format: str) -> None:
            writer = df.repartition(num_buckets, self._key).write.bucketBy(
                num_buckets, self._key
            )
            with _temporary_table(df.sparkSession) as table_name:
                writer.sortBy(self._key).saveAsTable(table_name, file_format, path=path)

        self._files.replace(
            df, {**(marks or {}), _BUCKETS: num_buckets}, write=write_bucketed
        )

    def read(self) -> DataFrame:
        return self._files.read()

    def read_ids_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the indexed rows whose key appears in the batch."""
        spark = batch_df.sparkSession
        location = self._files.path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.read().schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({self._key}) SORTED BY ({self._key})"
                f" INTO {self.marks[_BUCKETS]} BUCKETS LOCATION '{location}'"
            )
            bucketed_df = spark.table(table_name)
        return filter_by_ids(bucketed_df, batch_df, self._key)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it
    does not delete its files.
    """
    table_name = f"tillbook_index_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
