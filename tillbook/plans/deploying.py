"""Deploy the bank tables and views to a Spark catalog database for SQL analysts."""

import re
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.rules import DEFAULT_RULES, Rules
from tillbook.plans.parallel import map_concurrently
from tillbook.plans.validation import select_accepted, select_rejected, validate
from tillbook.settings import REPORTING_DATE
from tillbook.sources.schemas import TABLES, Table
from tillbook.sources.tables import read_deliveries, read_table, store
from tillbook.views.catalog import VIEWS
from tillbook.views.lasting import view_statements

_OBJECTS = {table.name: "table" for table in TABLES} | dict.fromkeys(VIEWS, "view")
_SUMMARY = "object_name string, object_type string, columns_count int, rows_before long, rows_after long"


def deploy_bank_database(
    spark: SparkSession,
    data_dir: str,
    database: str = "tillbook",
    as_of: date | None = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Create the four tables and seven views in a database, then insert the `data_dir` delivery.

    Any session sharing the catalog can query them. The views are not materialized, so they reflect
    later inserts. If `as_of` is None (`today` on the command line), they use the date at query
    time. Returns each object's column count and its row counts before and after the insert, as
    seen from a new session.
    """
    delivery = read_deliveries(spark, data_dir)
    install_database(spark, database, data_dir, as_of, rules)
    before = _get_object_sizes(spark.newSession(), database)
    insert_delivery(spark, database, delivery)
    after = _get_object_sizes(spark.newSession(), database)
    rows = [
        (name, obj_type, *before[name], after[name][1])
        for name, obj_type in _OBJECTS.items()
    ]
    return spark.createDataFrame(rows, _SUMMARY)


def install_database(
    spark: SparkSession,
    database: str,
    data_dir: str,
    as_of: date | None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Copy the tables into the database and create the views, replacing any existing ones.

    Each deployment writes external tables to new directories, so replacing them deletes no files.
    Raises ValueError if a managed table has a conflicting name, since dropping it would delete
    its data.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} isn't a plain name for a database")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for existing in spark.catalog.listTables(database):
        if existing.name in _OBJECTS and existing.tableType == "MANAGED":
            raise ValueError(
                f"{database}.{existing.name} is a managed table of other origin"
            )
    deployment_dir = (
        f"{_get_database_location(spark, database)}/deployment-{uuid.uuid4().hex[:12]}"
    )

    def create_external_table(table: Table) -> None:
        qualified_name = f"`{database}`.{table.name}"
        path = f"{deployment_dir}/{table.name}"
        read_table(spark, data_dir, table).write.parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.catalog.createTable(qualified_name, path, "parquet", table.schema)

    map_concurrently(spark, create_external_table, TABLES)
    for view, query in view_statements(f"`{database}`", as_of, rules).items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{view} AS {query}")


def insert_delivery(
    spark: SparkSession, database: str, delivery: dict[Table, DataFrame]
) -> None:
    """Idempotently insert the rows that `append_delivery` would accept.

    Rejected rows are written to the `quarantine` directory under the database location.
    """
    for table, delivery_df in delivery.items():
        qualified_name = f"`{database}`.{table.name}"
        parent_df = (
            spark.table(f"`{database}`.{table.parent.name}") if table.parent else None
        )
        validated_df = validate(
            delivery_df, table, parent_df, stored=spark.table(qualified_name)
        )
        store(
            select_rejected(validated_df),
            f"{_get_database_location(spark, database)}/quarantine/{table.name}",
        )
        select_accepted(validated_df, table).write.insertInto(qualified_name)


def _get_database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri


def _get_object_sizes(spark: SparkSession, database: str) -> dict[str, tuple[int, int]]:
    """Return the column count and row count of each table and view."""

    def get_size(name: str) -> tuple[int, int]:
        df = spark.table(f"`{database}`.{name}")
        return len(df.columns), df.count()

    return map_concurrently(spark, get_size, _OBJECTS)
