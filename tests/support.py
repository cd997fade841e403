"""Helpers for writing small test datasets and comparing results with their SQL definitions."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.definitions import sql_definition
from tillbook.sources.schemas import FEED_NAME, FEED_SCHEMA, TABLES, delivery_schema
from tillbook.sources.tables import read_stored

SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{table.delivery_name: delivery_schema(table) for table in TABLES},
    FEED_NAME: FEED_SCHEMA,
}


def make_transaction(
    account_id, transaction_date=None, amount=None, direction=None
) -> dict:
    """Build a transaction row without a transaction ID."""
    return dict(
        account_id=account_id,
        transaction_date=transaction_date,
        amount=amount,
        direction=direction,
    )


def with_transaction_ids(*transactions: Mapping) -> list[dict]:
    """Return the transactions with sequential IDs starting at 1."""
    return [{"transaction_id": key, **row} for key, row in enumerate(transactions, 1)]


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write an input table to Parquet. Missing values are null; dates and amounts may be strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    typed_rows = [
        {key: _coerce_value(row[key], schema.field(key).type) for key in row}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_bank_dataset(data_dir: Path, **inputs: Iterable[Mapping]) -> str:
    """Write every input table to `data_dir`, leaving unspecified tables empty."""
    assert set(inputs) <= set(SCHEMAS)
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, inputs.get(table_name, [])
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def stored(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read a job's output table."""
    return read_stored(spark, f"{output_dir}/{table_name}")


def force_large_table_paths(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force joins and sequence operations to use their large-table code paths."""
    monkeypatch.setattr("tillbook.operators.slicing._LEAST_SLICE_ROWS", 20)
    monkeypatch.setattr("tillbook.operators.hot_keys._NEGLIGIBLE_BYTES", 0)
    monkeypatch.setattr("tillbook.operators.relational._MOST_BROADCAST_IDS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    result = connection.execute(sql)
    return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Map each key to its value, or a tuple for multiple columns. Fail on duplicate keys."""
    rows = collect_rows(df, key_column, *value_columns)
    values_by_key = {
        row[0]: row[1:] if len(value_columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered=False
) -> None:
    """Assert that types and values match, allowing a small relative tolerance for doubles."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(
    result: DataFrame, name: str, data_dir: str, check_order: bool = True
) -> None:
    """Assert that the result matches its SQL definition.

    Row order is also compared if `check_order` is set and the definition ends in an ORDER BY.
    """
    sql = sql_definition(name)
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    ordered = check_order and sql.splitlines()[-1].startswith("ORDER BY")
    assert_same_rows(collect_rows(result), expected, ordered)


def documented_columns() -> dict[str, list[tuple[str, str]]]:
    """Parse each job's output column names and types from docs/results.md."""
    text = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "results.md")
        .read_text(encoding="utf-8")
    )
    return {
        name: re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", columns)
        for name, columns in re.findall(r"### (\w+).*?```(.*?)```", text, re.DOTALL)
    }


def _coerce_value(value, arrow_type: pa.DataType):
    if not isinstance(value, str) or pa.types.is_string(arrow_type):
        return value
    if pa.types.is_decimal(arrow_type):
        return Decimal(value)
    return (date if pa.types.is_date(arrow_type) else datetime).fromisoformat(value)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
