"""Parquet, CSV and JSON Lines readers and writers, configured for lossless round trips."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

RECORD, IS_BROKEN = "record", "is_broken"

# Two Unicode noncharacters, so the sentinel doesn't collide with real values.
_TEXT_SENTINEL = chr(0xFDD0) + chr(0xFDD1)

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Spark writes timestamps with only millisecond precision.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_WRITE_OPTIONS = {
    "parquet": {},
    # Write null fields explicitly, because a column absent from every record is treated as missing.
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    # Multiline CSV files are not splittable, so cap the number of records per file.
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "lineSep": "\n",
        "maxRecordsPerFile": 1_000_000,
    },
}

# Gzipped text files are not splittable either.
_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}

_READ_OPTIONS = {
    "parquet": {},
    "json": {},
    # Null is an empty field and an empty string is "". Spark distinguishes them only when
    # `nullValue` is set to something else.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": _TEXT_SENTINEL,
    },
}

FORMATS = tuple(_WRITE_OPTIONS)

_JSON_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*)'


def write_files(
    rows: DataFrame, path: str, file_format: str = "parquet", compressed: bool = False
) -> None:
    """Write rows to a directory that must not already exist, using gzip if `compressed`."""
    options = _WRITE_OPTIONS[file_format] | (_COMPRESSION_OPTIONS if compressed else {})
    rows.write.format(file_format).options(**options).save(path)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_format: str,
) -> DataFrame:
    """Read files with an explicit schema, failing on malformed records."""
    reader = spark.read.format(file_format).options(
        **_READ_OPTIONS[file_format], mode="FAILFAST"
    )
    return reader.schema(schema).load(list(paths))


def stream_reader(
    spark: SparkSession, schema: StructType, file_format: str
) -> DataStreamReader:
    """Return a streaming reader with the same options as `read_files`."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(**_READ_OPTIONS[file_format], mode="FAILFAST")


def read_as_text(
    spark: SparkSession, path: str, columns: Sequence[str], file_format: str
) -> DataFrame:
    """Read CSV or JSON `columns` as strings, with the full `record` and `is_broken` if malformed."""
    schema = ", ".join(f"{name} string" for name in [*columns, RECORD])
    parse_options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD}
    if file_format == "json":
        record_text = F.col("value")
        # Quote numbers so they aren't parsed as doubles first, which would turn 1e3 into 1000.0.
        quoted_json = F.regexp_replace(record_text, _JSON_STRING_OR_NUMBER, '"$1$2"')
        parsed = _read_json_lines(spark, path).withColumn(
            "row", F.from_json(quoted_json, schema, parse_options)
        )
        rows = parsed.select("row.*", record_text)
    else:
        rows = spark.read.options(**_READ_OPTIONS["csv"], **parse_options).csv(
            path, schema
        )
        csv_options = {name: str(value) for name, value in _CSV_DIALECT.items()}
        record_text = F.coalesce(RECORD, F.to_csv(F.struct(*columns), csv_options))
    return rows.select(
        *columns, record_text.alias(RECORD), F.col(RECORD).isNotNull().alias(IS_BROKEN)
    )


def require_file_columns(
    spark: SparkSession, path: str, columns: Sequence[str], file_format: str
) -> None:
    """Raise if the files lack any of `columns`, which an explicit schema would fill with nulls.

    A JSON column is present if any record has its key. Inputs with no files or records pass.
    """
    if spark.read.format("binaryFile").load(path).isEmpty():
        return
    if file_format == "json":
        actual_columns = _find_json_keys(spark, path, columns)
    else:
        actual_columns = spark.read.load(
            path, file_format, **_READ_OPTIONS[file_format]
        ).columns
    raise_if_missing_columns(
        columns, actual_columns, path.rpartition("/")[2].removesuffix(f".{file_format}")
    )


def raise_if_missing_columns(
    columns: Sequence[str], actual_columns: Iterable[str], source: str
) -> None:
    """Raise a `ValueError` listing all `columns` missing from `source`, if any."""
    actual_names = {name.lower() for name in actual_columns}
    if missing := [name for name in columns if name not in actual_names]:
        raise ValueError(f"{source} lacks the declared columns: {', '.join(missing)}")


def _read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).filter(F.trim("value") != "")


def _find_json_keys(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> Sequence[str]:
    """Return the `columns` found in any record, skipping the full scan if the first has them all."""
    keys = (
        _read_json_lines(spark, path)
        .select(F.json_object_keys("value").alias("keys"))
        .dropna()
    )
    first_row = keys.first()
    if first_row is None or set(columns) <= set(first_row["keys"]):
        return columns
    presence_flags = keys.agg(
        *[F.max(F.array_contains("keys", name)) for name in columns]
    ).first()
    return [name for name, is_present in zip(columns, presence_flags) if is_present]
