"""Working space in the folder that all executors share, named by `spark.checkpoint.dir`."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a unique path under the shared directory."""
    return (
        output_dir or f"{shared_folder(spark).rstrip('/')}/tillbook-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as a temporary Parquet table that is deleted when the application exits.

    Unlike `materialize`, this gives Spark an accurate size for join planning and allows column
    pruning.
    """
    spark = df.sparkSession
    path = Folder(spark, shared_folder(spark)).create_temporary_folder()
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
