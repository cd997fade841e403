"""Helpers built on Spark's relational operators."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# This many 64-bit ids take about 100 MB as a broadcast hash table.
_MOST_BROADCAST_IDS = 2_000_000
# The Bloom filter uses one 64-bit word for this many ids, for a false positive rate of about 1/30.
# Once it reaches its maximum size the rate rises, which affects performance but not correctness.
_IDS_PER_WORD = 8
_BITS_PER_ID = 4
_MAX_BLOOM_WORDS = 2_000_000


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins. PySpark has no public API for it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits within Spark's automatic broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, so null keys match as they do in `groupBy`."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def filter_by_ids(
    df: DataFrame, batch_df: DataFrame, key: str, keep: bool = True
) -> DataFrame:
    """Semi-join a large table against a batch's ids, or anti-join if `keep` is false.

    The batch is counted, so it should be cheap to read. A small batch's ids are broadcast to
    avoid shuffling the table. For a larger batch a Bloom filter is broadcast instead, and only
    the rows that pass it are shuffled for an exact join.
    """
    ids_df = batch_df.select(key)
    batch_size = batch_df.count()
    how = "left_semi" if keep else "left_anti"
    if batch_size <= _MOST_BROADCAST_IDS:
        return df.join(F.broadcast(ids_df.distinct()), key, how)
    flagged_df = _with_bloom_filter_flag(
        df, ids_df, key, min(batch_size // _IDS_PER_WORD + 1, _MAX_BLOOM_WORDS)
    )
    joined_df = (
        flagged_df.filter("_possible")
        .drop("_possible")
        .join(ids_df.distinct(), key, how)
    )
    return (
        joined_df
        if keep
        else joined_df.unionByName(flagged_df.filter("NOT _possible").drop("_possible"))
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key according to `order`.

    Spark also applies the limit before the shuffle, so each task emits at most `count` rows per
    key, regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order` values. Nulls rank lowest."""
    return top_per_key(df, [key], [F.desc(name) for name in order])


def aggregate_ignoring_case(
    df: DataFrame,
    text_cols: Sequence[str],
    aggregates: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by `keys` and case-insensitively by `text_cols`.

    Each text column keeps the lexicographically smallest spelling in its group.
    """
    lowercase_cols = {f"_lower_{name}": F.lower(name) for name in text_cols}
    spellings = [F.min(name).alias(name) for name in text_cols]
    grouped = df.withColumns(lowercase_cols).groupBy(*keys, *lowercase_cols)
    return grouped.agg(*spellings, *aggregates).drop(*lowercase_cols)


def _with_bloom_filter_flag(
    df: DataFrame, ids_df: DataFrame, key: str, num_words: int
) -> DataFrame:
    """Add a `_possible` flag that is false only when the key is definitely not in `ids_df`."""
    # Cast to a common type, since equal values of different types can hash differently.
    key_hash = F.xxhash64(
        F.col(key).cast(df.select(key).union(ids_df).schema[0].dataType)
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_ID) % num_words
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_ID)
    ]
    one = F.lit(1).cast("long")
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )
    bloom_filter_df = ids_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left")
        .withColumn("_possible", F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask))
        .drop("_word", "_bits")
    )
