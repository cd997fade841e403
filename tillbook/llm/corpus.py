"""Utilities for reading a corpus, sampling training rows and joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Composite key that distinguishes documents even when their ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

MAX_CLASSES = 256

ROW_HASH = "row_hash"

_UNIFORM_HASH_BUCKETS = 2**40


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> list[Column]:
    """Return the column expressions that compute `DOCUMENT_KEY`."""
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join documents to `results_df`, which must be unique on `DOCUMENT_KEY`.

    Results are added as a uniquely named struct column, which is null for unmatched documents.
    Return the joined DataFrame and the name of that column.
    """
    result_col = unique_column_name(docs_df, "found")
    doc_id = F.col(f"{result_col}.doc_id")
    text_hash = F.col(f"{result_col}.text_hash")
    condition = F.col("doc_id").eqNullSafe(doc_id) & (
        F.xxhash64(text_or_empty()) == text_hash
    )
    return (
        docs_df.join(
            results_df.select(F.struct("*").alias(result_col)), condition, "left"
        ),
        result_col,
    )


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    fields = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_row_hash(staged_df: DataFrame, name: str = ROW_HASH) -> DataFrame:
    """Add a hash of each staged row's file name and row index, which differs even for duplicates."""
    metadata = staged_df.metadataColumn("_metadata")
    return staged_df.withColumn(
        name, F.xxhash64(metadata["file_name"], metadata["row_index"])
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string maps to `fold`. Null ids match no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `key`, keeping all rows if within the limit.

    Rows are filtered within their partitions first, so the sort input doesn't grow with the table.
    """
    fraction = 1.2 * max_rows / max(df.count(), 1)
    return (
        df.filter(deterministic_uniform(key) < fraction)
        .orderBy(deterministic_uniform(key))
        .limit(max_rows)
    )


def sample_per_class(
    docs_df: DataFrame, label_col: str, docs_per_class: int
) -> tuple[dict[str, int], DataFrame]:
    """Return class sizes by name and a stratified sample of about `docs_per_class` rows per class.

    Documents are sampled by a hash of their id. The sample has the columns `text` and `label`, an
    index into the sorted class names. Unlabelled documents are dropped, and more than
    `MAX_CLASSES` classes raise a ValueError.
    """
    class_name = F.col(label_col).cast("string")
    labelled_df = docs_df.select("doc_id", "text", class_name.alias("name")).dropna(
        subset="name"
    )
    sizes = dict(
        sorted(labelled_df.groupBy("name").count().limit(MAX_CLASSES + 1).collect())
    )
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    class_index = (
        F.array_position(F.lit(list(sizes)).cast("array<string>"), F.col("name")) - 1
    )
    fractions = F.lit([docs_per_class / size for size in sizes.values()]).cast(
        "array<double>"
    )
    indexed_df = labelled_df.withColumn("label", class_index.cast("int"))
    return sizes, indexed_df.filter(
        deterministic_uniform("doc_id") < F.get(fractions, "label")
    ).select("text", "label")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return (
        F.pmod(F.xxhash64(*columns), F.lit(_UNIFORM_HASH_BUCKETS))
        / _UNIFORM_HASH_BUCKETS
    )
