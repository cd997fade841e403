"""Enforce a table's declared types and maximum lengths on raw text input. Values are not trimmed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.functions.parsing import parse
from tillbook.sources.schemas import Table
from tillbook.sources.tables import require_columns


def conform_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return `line_no`, the table's columns cast to their declared types, and `bad_columns`.

    A value that fails to cast becomes null, and its column is listed in `bad_columns`. Invalid
    values never fail the job, but a missing column raises an error.
    """
    df = require_columns(raw_df, ["line_no", *table.columns], table.delivery_name)
    return df.withColumns(
        {**_conversions(df, table), "bad_columns": bad_columns(df, table)}
    )


def bad_columns(raw_df: DataFrame, table: Table) -> Column:
    """Return the comma-separated names of columns that fail to cast in a row; empty if none do."""
    cast_failures = [
        F.when(F.col(name).isNotNull() & converted.isNull(), name)
        for name, converted in _conversions(raw_df, table).items()
    ]
    return F.concat_ws(",", *cast_failures)


def exceeds_max_length(table: Table) -> dict[str, Column]:
    """Map each string column to a predicate for values over its maximum length in code points."""
    return {
        name: F.length(name) > max_length for name, max_length in table.widths.items()
    }


def _conversions(raw_df: DataFrame, table: Table) -> dict[str, Column]:
    """Build cast expressions for the columns whose type differs from the declared schema."""
    conversions = {}
    for field in table.schema:
        if raw_df.schema[field.name].dataType != field.dataType:
            string_col = F.col(field.name).cast("string")
            is_string_field = field.dataType == StringType()
            conversions[field.name] = (
                string_col if is_string_field else parse(string_col, field.dataType)
            )
    return conversions
