"""Validate delivered rows against a table's schema and key constraints.

Each row is assigned the first outcome that applies:

    null_key        the primary key is null
    bad_value       a date, number or flag can't be cast to its declared type
    too_long        a string exceeds its column's maximum length
    missing_parent  the customer or account foreign key has no match in the parent table
    duplicate_key   the key is already stored, or an earlier line with the same key is loaded
    loaded          the row passed all checks
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.hot_keys import HotKeys, lookup_join
from tillbook.operators.relational import filter_by_ids
from tillbook.sources.conforming import (
    bad_columns,
    conform_to_schema,
    exceeds_max_length,
)
from tillbook.sources.schemas import Table
from tillbook.sources.workspace import materialize

LOADED = "loaded"


def first_row_level_defect(delivered_df: DataFrame, table: Table) -> Column:
    """Return the outcome of the first failed row-level check, or null if all pass."""
    return (
        F.when(F.col(table.key).isNull(), "null_key")
        .when(bad_columns(delivered_df, table) != "", "bad_value")
        .when(
            F.array_contains(F.array(*exceeds_max_length(table).values()), True),
            "too_long",
        )
    )


def validate(
    delivered_df: DataFrame,
    table: Table,
    parents: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add an `outcome` column to the delivered rows and materialize the result.

    `parents` holds the parent table's keys and `stored` the target table's. Both must be unique.
    """
    df = delivered_df.withColumn("outcome", first_row_level_defect(delivered_df, table))
    if parents is not None:
        parent_key = table.parent.key
        df = lookup_join(
            df,
            _select_keys_with_match_flag(parents, parent_key),
            [parent_key],
            "line_no",
            "left",
        )
        is_orphan = F.col(parent_key).isNotNull() & F.col("_found").isNull()
        df = _reject_where(df, is_orphan, "missing_parent").drop("_found")

    hot_keys = HotKeys.find(delivered_df, [table.key])
    if stored is not None:
        # The stored table is much larger than a delivery, so shuffle only the keys present in both.
        existing_keys_df = filter_by_ids(stored, delivered_df, table.key)
        df = hot_keys.join(
            df,
            _select_keys_with_match_flag(existing_keys_df, table.key),
            "line_no",
            "left",
        )
        df = _reject_where(df, F.col("_found"), "duplicate_key").drop("_found")

    first_valid_line = F.min(F.when(F.col("outcome").isNull(), F.col("line_no")))
    df = hot_keys.with_totals(df, {"_first": first_valid_line})
    df = _reject_where(df, F.col("line_no") > F.col("_first"), "duplicate_key")
    outcome = F.coalesce("outcome", F.lit(LOADED)).alias("outcome")
    return materialize(df.select(*delivered_df.columns, outcome))


def validate_all(delivery: dict[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Validate a delivery for empty target tables. Parent tables must precede their children."""
    validated_dfs = {}
    for table, delivered_df in delivery.items():
        parent_df = (
            select_accepted(validated_dfs[table.parent], table.parent)
            if table.parent
            else None
        )
        validated_dfs[table] = validate(delivered_df, table, parent_df)
    return validated_dfs


def select_outcomes(
    validated_df: DataFrame, table: Table, *extra_cols: Column | str
) -> DataFrame:
    """Return each row's validation outcome in a schema shared by all tables."""
    key = F.col(table.key).alias("key_value")
    return validated_df.select(
        F.lit(table.name).alias("table_name"), "line_no", key, "outcome", *extra_cols
    )


def select_accepted(
    validated_df: DataFrame, table: Table, *extra_cols: str
) -> DataFrame:
    """Return accepted rows cast to the table's schema, with any `extra_cols` appended."""
    accepted_df = validated_df.filter(F.col("outcome") == LOADED)
    return conform_to_schema(accepted_df, table).select(*table.columns, *extra_cols)


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Return rejected rows with their original values and outcome."""
    return validated_df.filter(F.col("outcome") != LOADED)


def _select_keys_with_match_flag(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, F.lit(True).alias("_found"))


def _reject_where(df: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return df.withColumn("outcome", F.coalesce("outcome", F.when(condition, outcome)))
