"""Read inputs from a data directory and write results.

A data directory holds each input as `<name>.parquet`, `<name>.csv` or `<name>.json`, either a
single file or a directory of files. The four stored tables may instead be versioned tables named
`<name>`, as written by the load jobs.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.files import (
    FORMATS,
    read_files,
    raise_if_missing_columns,
    require_file_columns,
)
from tillbook.sources.folders import Folder
from tillbook.sources.published import PublishedTable
from tillbook.sources.schemas import (
    FEED_NAME,
    FEED_SCHEMA,
    TABLES,
    Table,
    delivery_schema,
)
from tillbook.sources.versioned import VersionedTable


def find_input(folder: Folder, name: str) -> tuple[str, str]:
    """Return the relative path and file format of an input in a data directory."""
    for file_format in FORMATS:
        if folder.exists(f"{name}.{file_format}"):
            return f"{name}.{file_format}", file_format
    raise FileNotFoundError(
        f"{folder.path} holds no {name} as any of {', '.join(FORMATS)}"
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a stored table with its declared schema."""
    folder = Folder(spark, data_dir)
    if folder.exists(table.name):
        return VersionedTable(spark, folder / table.name).read().select(*table.columns)
    return _read_input(spark, folder, table.name, table.schema)


def read_delivery(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's raw, unvalidated rows. Raise an error if a required column is missing."""
    folder = Folder(spark, data_dir)
    schema = delivery_schema(table)
    entry, file_format = find_input(folder, table.delivery_name)
    if file_format != "parquet":
        require_file_columns(spark, folder / entry, schema.names, file_format)
        return read_files(spark, [folder / entry], schema, file_format)
    # With an explicit schema, Spark would fill a missing Parquet column with nulls.
    return require_columns(
        spark.read.parquet(folder / entry), schema.names, table.delivery_name
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    """Read the raw, unvalidated rows for all four tables, parent tables first."""
    return {table: read_delivery(spark, data_dir, table) for table in TABLES}


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction change feed."""
    return _read_input(spark, Folder(spark, data_dir), FEED_NAME, FEED_SCHEMA)


def require_columns(df: DataFrame, columns: list[str], source: str) -> DataFrame:
    """Select `columns`, raising a `ValueError` that lists any missing from `source`."""
    raise_if_missing_columns(columns, df.columns, source)
    return df.select(*columns)


def fingerprint(spark: SparkSession, data_dir: str, input_names: Iterable[str]) -> str:
    """Hash the input files' paths, sizes and modification times without opening the files."""
    folder = Folder(spark, data_dir)
    entries = [
        name if folder.exists(name) else find_input(folder, name)[0]
        for name in input_names
    ]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([folder / entry for entry in entries])
    combined_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.select(F.lower(F.hex(F.xxhash64(combined_hash)))).first()[0]


def store(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Publish `df` to `path`, replacing any previous version, and read it back."""
    table = PublishedTable(df.sparkSession, path)
    table.replace(df, file_format=file_format)
    return table.read()


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a published or versioned output table, preserving its exact column types."""
    published_table = PublishedTable(spark, path)
    return (
        published_table if published_table.exists else VersionedTable(spark, path)
    ).read()


def _read_input(
    spark: SparkSession, folder: Folder, name: str, schema: StructType
) -> DataFrame:
    entry, file_format = find_input(folder, name)
    return read_files(spark, [folder / entry], schema, file_format)
