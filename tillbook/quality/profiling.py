"""Column profiling of the stored tables, before any cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillbook.functions.money import coalesce_zero
from tillbook.functions.sketches import distinct_sketch
from tillbook.operators.relational import union_all

# Each scan task emits full HLL sketches, so they are merged in two stages: first into this many
# groups, then globally.
_MERGE_GROUPS = 1024


def approx_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact null and blank counts and approximate distinct counts per column.

    Each table is scanned once.
    """
    return union_all(_table_profile(name, df) for name, df in tables.items())


def _table_profile(table_name: str, df: DataFrame) -> DataFrame:
    grouped = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    partial_df = grouped.agg(
        F.count("*").alias("_rows"), *map(_partial_profile, df.schema)
    )
    profiles = F.array(*[_merged_profile(table_name, name) for name in df.columns])
    return partial_df.agg(profiles.alias("columns")).select(F.inline("columns"))


def _partial_profile(field: StructField) -> Column:
    is_string = isinstance(field.dataType, StringType)
    return F.struct(
        F.count_if(F.isnull(field.name)).alias("nulls"),
        F.count_if(F.trim(field.name) == "" if is_string else F.lit(False)).alias(
            "blanks"
        ),
        distinct_sketch(field.name).alias("sketch"),
    ).alias(field.name)


def _merged_profile(table_name: str, column_name: str) -> Column:
    partial_stats = F.col(column_name)
    return F.struct(
        F.lit(table_name).alias("table_name"),
        F.lit(column_name).alias("column_name"),
        coalesce_zero(F.sum("_rows")).alias("rows_count"),
        coalesce_zero(F.sum(partial_stats["nulls"])).alias("null_count"),
        coalesce_zero(F.sum(partial_stats["blanks"])).alias("blank_count"),
        F.hll_sketch_estimate(F.hll_union_agg(partial_stats["sketch"])).alias(
            "distinct_estimate"
        ),
    )
