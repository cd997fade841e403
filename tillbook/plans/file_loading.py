"""Load CSV and JSON files by reading values as strings and parsing them strictly.

Boolean columns accept 0, 1, `false` or `true`. Inputs missing a schema column are rejected.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField

from tillbook.functions.parsing import parse
from tillbook.operators.hot_keys import with_group_aggregates
from tillbook.operators.relational import union_all
from tillbook.plans.parallel import map_concurrently
from tillbook.plans.validation import (
    LOADED,
    select_accepted,
    select_outcomes,
    select_rejected,
    validate_all,
)
from tillbook.plans.working_copy import MONTH, open_bank_table, with_month
from tillbook.sources.files import IS_BROKEN, RECORD, read_as_text, require_file_columns
from tillbook.sources.folders import Folder
from tillbook.sources.schemas import TABLES, TRANSACTIONS, Table, delivery_schema
from tillbook.sources.tables import store
from tillbook.sources.workspace import output_folder, stage

_REPORTED_COLUMNS = ("transaction_date", "amount", "is_fraud_flag")


def load_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the transaction table, partitioned by month, from the `csv` and `json` directories.

    At least one directory must exist. Corrupt records and records with unparseable values are
    quarantined. This is meant for restoring a previously valid table: unlike `load_delivery_files`,
    it does not validate keys or column widths. Returns a scan of the new table.
    """
    output_dir = output_folder(spark, output_dir)
    parsed_df = _read_records(spark, data_dir, "", TRANSACTIONS.schema)
    # The raw text is much larger than the parsed values, so keep it only for quarantined records.
    staged_df = stage(
        parsed_df.withColumn(RECORD, F.when(F.isnotnull("outcome"), F.col(RECORD)))
    )
    # Unlike `dropna`, this filter is pushed down to Parquet, which skips fully valid row groups.
    invalid_df = staged_df.filter(F.col("outcome").isNotNull()).select(
        "source_format", RECORD, "outcome"
    )
    store(invalid_df, f"{output_dir}/quarantine/transaction_files")

    valid_df = staged_df.filter(F.col("outcome").isNull()).select(
        *TRANSACTIONS.columns, "source_format"
    )
    table = open_bank_table(spark, output_dir, TRANSACTIONS, partition_by=MONTH)
    table.replace(with_month(valid_df))
    return table.read()


def load_delivery_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the four tables from files, validating values, widths, and primary and foreign keys.

    Each table is read from `<delivery>.csv`, `<delivery>.json` or both. Rejected records are
    quarantined with their raw text and outcome. The outcomes are those of `load_bank_tables`, plus
    `unreadable` (corrupt record) and `unnumbered` (line number missing or duplicated within a
    key). Returns every record's outcome, along with the stored date, amount and fraud flag of
    loaded transactions.
    """
    output_dir = output_folder(spark, output_dir)
    delivery_dfs = map_concurrently(
        spark, lambda table: _read_delivery(spark, data_dir, table), TABLES
    )
    candidate_dfs = {
        table: delivery_dfs[table].filter(F.isnull("outcome")).drop("outcome")
        for table in TABLES
    }
    validated_dfs = validate_all(candidate_dfs)

    def write_table(table: Table) -> DataFrame:
        outcomes_df = validated_dfs[table].unionByName(
            delivery_dfs[table].dropna(subset="outcome")
        )
        rejected_df = select_rejected(outcomes_df).select(
            "line_no", table.key, "source_format", RECORD, "outcome"
        )
        store(rejected_df, f"{output_dir}/quarantine/{table.name}")
        open_bank_table(spark, output_dir, table).replace(
            select_accepted(validated_dfs[table], table)
        )
        return select_outcomes(
            outcomes_df, table, "source_format", *_reported_values(table)
        )

    return union_all(map_concurrently(spark, write_table, TABLES).values())


def _read_delivery(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read records in the format `load_bank_tables` expects, setting `outcome` on invalid ones."""
    prefix = f"{table.delivery_name}."
    records_df = stage(_read_records(spark, data_dir, prefix, delivery_schema(table)))
    boolean_cols = [
        field.name for field in table.schema if field.dataType == BooleanType()
    ]
    valid_count = F.count_if(F.col("outcome").isNull())
    counted_df = with_group_aggregates(
        records_df, ["line_no", table.key], alike=valid_count
    )
    line_no_error = F.when(
        F.col("line_no").isNull() | (F.col("alike") > 1), "unnumbered"
    )
    return (
        counted_df.withColumns(
            {name: _flag_as_digit(F.col(name)) for name in boolean_cols}
        )
        .withColumn("outcome", F.coalesce("outcome", line_no_error))
        .drop("alike")
    )


def _read_records(
    spark: SparkSession, data_dir: str, prefix: str, fields: Iterable[StructField]
) -> DataFrame:
    """Read and parse `<prefix>csv` and `<prefix>json`, setting `outcome` on invalid records.

    Parsing is the expensive part of a load, so callers should stage the result.
    """
    input_folder = Folder(spark, data_dir)
    columns = [field.name for field in fields]
    raw_dfs = []
    for file_format in ("csv", "json"):
        if input_folder.exists(entry := prefix + file_format):
            require_file_columns(spark, input_folder / entry, columns, file_format)
            raw_df = read_as_text(spark, input_folder / entry, columns, file_format)
            raw_dfs.append(raw_df.withColumn("source_format", F.lit(file_format)))
    if not raw_dfs:
        raise FileNotFoundError(
            f"{data_dir} holds neither {prefix}csv nor {prefix}json"
        )

    parsed_cols = {
        field.name: _parse_field(field)
        for field in fields
        if field.dataType != StringType()
    }
    parse_failures = [
        F.col(name).isNotNull() & value.isNull() for name, value in parsed_cols.items()
    ]
    outcome = F.when(F.col(IS_BROKEN), "unreadable").when(
        F.greatest(*parse_failures), "bad_value"
    )
    return (
        union_all(raw_dfs)
        .withColumns({**parsed_cols, "outcome": outcome})
        .drop(IS_BROKEN)
    )


def _parse_field(field: StructField) -> Column:
    text = F.col(field.name)
    return parse(
        _flag_as_digit(text) if field.dataType == BooleanType() else text,
        field.dataType,
    )


def _flag_as_digit(text: Column) -> Column:
    return F.when(text == "false", "0").when(text == "true", "1").otherwise(text)


def _reported_values(table: Table) -> list[Column]:
    fields = [TRANSACTIONS.schema[name] for name in _REPORTED_COLUMNS]
    if table is not TRANSACTIONS:
        return [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    is_loaded = F.col("outcome") == LOADED
    return [
        F.when(is_loaded, _parse_field(field)).alias(field.name) for field in fields
    ]
