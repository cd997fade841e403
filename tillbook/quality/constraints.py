"""Pre-load checks of a delivery against primary key, foreign key and length constraints.

Every row is checked regardless of its other defects. The stored tables are not read.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.hot_keys import lookup_join
from tillbook.operators.relational import union_all
from tillbook.sources.conforming import exceeds_max_length
from tillbook.sources.schemas import Table


def primary_key_violations(delivery: Mapping[Table, DataFrame]) -> DataFrame:
    """Return null and duplicate primary key values with their row counts."""
    counts = union_all(
        df.groupBy(
            F.lit(table.delivery_name).alias("table_name"),
            F.col(table.key).alias("key_value"),
        ).agg(F.count("*").alias("rows_count"))
        for table, df in delivery.items()
    )
    return counts.filter(F.col("key_value").isNull() | (F.col("rows_count") > 1))


def foreign_key_violations(delivery: Mapping[Table, DataFrame]) -> DataFrame:
    """Return rows whose parent is missing from the delivery. Null foreign keys are allowed."""
    return union_all(
        _find_orphans(table, df, delivery[table.parent])
        for table, df in delivery.items()
        if table.parent
    )


def length_violations(delivery: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the values in each string column that exceed its maximum length."""
    return union_all(
        _count_length_violations(table, df) for table, df in delivery.items()
    )


def _find_orphans(table: Table, df: DataFrame, parents: DataFrame) -> DataFrame:
    key = table.parent.key
    children = df.filter(F.col(key).isNotNull())
    return lookup_join(
        children, parents.select(key).distinct(), [key], "line_no", "left_anti"
    ).select(
        F.lit(table.delivery_name).alias("table_name"),
        "line_no",
        F.col(table.key).alias("key_value"),
        F.col(key).alias("missing_parent"),
    )


def _count_length_violations(table: Table, df: DataFrame) -> DataFrame:
    violation_counts = [
        F.struct(
            F.lit(table.delivery_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(table.widths[name]).alias("declared_width"),
            F.count_if(is_too_long).alias("rows_count"),
        )
        for name, is_too_long in exceeds_max_length(table).items()
    ]
    return df.agg(F.array(*violation_counts).alias("columns")).select(
        F.inline("columns")
    )
