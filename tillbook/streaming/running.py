"""Helpers for reading file streams and running them with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.files import require_file_columns, stream_reader
from tillbook.sources.folders import Folder
from tillbook.sources.tables import find_input

# Metadata column holding each row's source file path and format. Dropped by `run_stream`.
_ORIGIN = "_origin"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming job.

    `files_per_batch` splits a backlog into micro-batches, oldest files first, so an interruption
    loses less work. `interval`, such as "1 minute", keeps the job polling for new files; without
    it, the job exits once the backlog is processed.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    pace: TriggerConfig,
) -> DataFrame:
    """Read an input in `data_dir` as a stream, from a landing directory or a single file.

    Raises if the input is missing a required column. If the result is passed to `run_stream`
    unchanged, files that arrive later are validated too.
    """
    folder = Folder(spark, data_dir)
    entry, file_format = find_input(folder, name)
    require_file_columns(spark, folder / entry, schema.names, file_format)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = stream_reader(spark, schema, file_format).option("maxFileAge", "36500d")
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # The streaming file source requires a directory or glob, so wrap a single file in a glob.
    stream_df = reader.load(
        folder / (f"{{{entry}}}" if folder.is_file(entry) else entry)
    )
    if folder.is_file(entry):
        return stream_df
    return stream_df.withColumn(
        _ORIGIN, F.struct("_metadata.file_path", F.lit(file_format))
    )


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Run the streaming query, calling `batch_handler` with each micro-batch and its ID.

    Delivery is at least once: the last batch may be replayed after a restart. If no data has ever
    arrived, the handler is called with one empty batch so that it creates its output tables.
    """

    def validate_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _ORIGIN in batch_df.columns:
            _require_columns_of_each_file(batch_df)
        batch_handler(batch_df.drop(_ORIGIN), batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(validate_and_process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if (
        Folder(stream_df.sparkSession, checkpoint_dir).find_last("commits/[0-9]*")
        is None
    ):
        batch_handler(empty_batch(stream_df).drop(_ORIGIN), -1)


def empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in stream_df.schema
    ]
    return stream_df.sparkSession.range(0).select(*null_cols).limit(0)


def _require_columns_of_each_file(batch_df: DataFrame) -> None:
    """Check source files for missing columns. Only files with an all-null column need checking."""
    columns = batch_df.drop(_ORIGIN).columns
    min_non_null_count = F.array_min(F.array(*map(F.count, columns))).alias("values")
    files_to_check = (
        batch_df.groupBy(_ORIGIN).agg(min_non_null_count).filter(F.col("values") == 0)
    )
    for (path, file_format), _ in files_to_check.toLocalIterator():
        require_file_columns(batch_df.sparkSession, unquote(path), columns, file_format)
