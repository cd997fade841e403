"""Working copies of the bank tables in the output directory, shared by load, append and merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import truncate_to_month
from tillbook.operators.relational import filter_by_ids
from tillbook.plans.changes import PRECEDENCE, as_versions, latest_versions
from tillbook.sources.id_index import IdIndex
from tillbook.sources.schemas import TRANSACTIONS, Table
from tillbook.sources.tables import read_table
from tillbook.sources.versioned import CommitMarkers, VersionedTable

MONTH = "transaction_month"

# The table version that inserted or last updated a row; null for rows from the initial load.
_CHANGED_IN = "changed_in"
_VERSIONS_PER_INDEX = 256


def open_bank_table(
    spark: SparkSession, output_dir: str, table: Table, partition_by: str | None = None
) -> VersionedTable:
    """Open one of the four tables in `output_dir`. Reading its path directly yields unique keys."""
    path = f"{output_dir}/{table.name}"
    return VersionedTable(spark, path, partition_by=partition_by, hide_superseded=True)


def open_copy(
    spark: SparkSession, data_dir: str, output_dir: str, table: Table
) -> VersionedTable:
    """Open the working copy in `output_dir`, initializing it from `data_dir` if it is missing."""
    target = open_bank_table(spark, output_dir, table)
    if not target.exists:
        target.replace(read_table(spark, data_dir, table))
    return target


def append_to_copy(
    target: VersionedTable, df: DataFrame, markers: CommitMarkers
) -> None:
    """Append rows, adding the month column if an earlier job partitioned the table by month."""
    target.append(
        with_change_version(with_month(df) if MONTH in target.columns else df, target),
        markers,
    )


def with_change_version(df: DataFrame, target: VersionedTable) -> DataFrame:
    """Set `changed_in` to the version that the next write to `target` will create."""
    return df.withColumn(_CHANGED_IN, F.lit(target.version + 1))


def with_month(transactions: DataFrame) -> DataFrame:
    """Add the `transaction_month` partition column."""
    return transactions.withColumn(MONTH, truncate_to_month("transaction_date"))


def stored_versions(
    target: VersionedTable, batch: DataFrame, output_dir: str
) -> DataFrame:
    """Return the id, month and precedence of each stored transaction whose id is in `batch`.

    Combines a periodically rebuilt index with the rows changed since the last rebuild.
    """

    def select_index_columns(df: DataFrame) -> DataFrame:
        return with_month(as_versions(df)).select(TRANSACTIONS.key, MONTH, *PRECEDENCE)

    index = IdIndex(
        batch.sparkSession, f"{output_dir}/transaction_index", TRANSACTIONS.key
    )
    indexed_version = index.marks.get(target.origin)
    if (
        indexed_version is None
        or target.version - indexed_version >= _VERSIONS_PER_INDEX
    ):
        indexed_version = target.version
        index.build(
            select_index_columns(target.read()), {target.origin: indexed_version}
        )
    versions = index.read_ids_of(batch)
    if target.version == indexed_version:
        return versions
    changes = select_index_columns(
        target.read().filter(F.col(_CHANGED_IN) > indexed_version)
    )
    return latest_versions(
        versions.unionByName(filter_by_ids(changes, batch, TRANSACTIONS.key))
    )
