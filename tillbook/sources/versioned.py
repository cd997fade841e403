"""Versioned output tables with atomic commits.

Spark's `overwrite` mode deletes a table before writing the new one, and its `append` mode
duplicates rows when a job is retried. Here every write goes to a new directory and is committed by
a small manifest that lists the table's data directories. Readers see either the old version or the
new one, never a mixture, and nothing is deleted. Concurrent writers to a table are not supported.

Each version also stores commit markers (`marks`): named integers, such as the last batch id
applied, that are committed with the data so that a restarted job can skip completed work.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.files import read_files, write_files
from tillbook.sources.folders import SUPERSEDED, Folder

logger = logging.getLogger(__name__)

CommitMarkers = Mapping[str, int]

_MERGE_EVERY = 16
_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    origin: str = ""


class VersionedTable:
    """A snapshot of a table as of when it was opened or last written through this instance.

    `file_format` and `partition_by` (a date column used to partition a Parquet table) apply when
    the table is created or replaced. Other writes use the table's existing layout.

    With `hide_superseded`, unreferenced directories are moved under `_superseded` after each
    write. Other tools can then read the table directory directly, but readers of the previous
    version can no longer find its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        file_format: str = "parquet",
        partition_by: str | None = None,
        hide_superseded: bool = False,
    ):
        self._spark = spark
        self._hide_superseded = hide_superseded
        self._root = Folder(spark, path)
        self._blank = _Version(file_format=file_format, partition_by=partition_by)
        self._current = self._blank
        if manifest_path := self._root.find_last("_versions/*.json"):
            self._current = _Version(**json.loads(self._root.read_text(manifest_path)))

    @property
    def version(self) -> int:
        """The current version number, or 0 if nothing has been committed."""
        return self._current.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def columns(self) -> list[str]:
        return list(self._current.columns)

    @property
    def marks(self) -> CommitMarkers:
        return self._current.marks

    @property
    def origin(self) -> str:
        """An id that changes only when the table is fully overwritten."""
        return self._current.origin

    @property
    def paths(self) -> list[str]:
        """The current version's data directories, for tools that read files directly."""
        return [self._root / folder for folder in self._current.folders]

    def superseded_paths(self) -> list[str]:
        """Return the directories left by old versions and interrupted writes, for cleanup."""
        unused_folders = self._unused_folders() + self._root.find(SUPERSEDED)
        return [self._root / folder for folder in unused_folders]

    def read(self) -> DataFrame:
        return self._scan(self._current.folders)

    def read_partitions(self, values: Iterable[date | None]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._scan(self._folders_of(values))

    def replace(self, df: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Overwrite the table with `df` and replace all commit markers with `marks`."""
        self._add_to(replace(self._blank, origin=uuid.uuid4().hex), df, marks)

    def append(self, df: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Append `df`, merging schemas. Columns missing from a write are null for its rows.

        Every 16th version compacts the previous 15, every 256th the previous 255, and so on. This
        keeps both the directory count and write amplification low under frequent small appends.
        """
        folders_to_compact = self._due_for_merging()
        if folders_to_compact:
            df = self._scan(folders_to_compact).unionByName(
                df, allowMissingColumns=True
            )
        self._add_to(self._without(folders_to_compact), df, marks)

    def replace_partitions(
        self,
        values: Iterable[date | None],
        df: DataFrame,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, dropping those that have no rows in it."""
        self._add_to(self._without(self._folders_of(values)), df, marks)

    def _due_for_merging(self) -> list[str]:
        """Return the directories to compact on the next append, excluding the oldest write."""
        next_version = self.version + 1
        compaction_span = 1
        while next_version % (compaction_span * _MERGE_EVERY) == 0:
            compaction_span *= _MERGE_EVERY
        folder_versions = {
            name: int(re.search(r"=v(\d+)-", name)[1]) for name in self._current.folders
        }
        cutoff = max(
            next_version - compaction_span, min(folder_versions.values(), default=0)
        )
        return [name for name, version in folder_versions.items() if version > cutoff]

    def _without(self, folders: list[str]) -> _Version:
        return replace(
            self._current, folders=sorted(set(self._current.folders) - set(folders))
        )

    def _add_to(
        self, base_version: _Version, df: DataFrame, marks: CommitMarkers | None
    ) -> None:
        new_version = replace(
            base_version,
            number=self.version + 1,
            columns=base_version.columns | dict(df.dtypes),
            folders=base_version.folders + self._write(df, base_version),
            marks=base_version.marks | dict(marks or {}),
        )
        self._root.create_text(
            f"_versions/{new_version.number:010d}.json", json.dumps(asdict(new_version))
        )
        self._current = new_version
        logger.info("Committed version %d of %s", new_version.number, self._root.path)
        if self._hide_superseded:
            for folder in self._unused_folders():
                self._root.move(folder, f"{SUPERSEDED}/{folder}")

    def _unused_folders(self) -> list[str]:
        all_folders = self._root.find(f"{_WRITE_ID}=*") + self._root.find(
            f"*=*/{_WRITE_ID}=*"
        )
        return sorted(set(all_folders) - set(self._current.folders))

    def _write(self, df: DataFrame, layout: _Version) -> list[str]:
        write_id = f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        folder = f"{_WRITE_ID}={write_id}"
        partition_col = layout.partition_by
        if partition_col is None:
            write_files(df, self._root / folder, layout.file_format)
            return [folder]
        # Rebalance to avoid small files while still splitting partitions too large for one task.
        rebalanced_df = df.hint("rebalance", partition_col).withColumn(
            _WRITE_ID, F.lit(write_id)
        )
        rebalanced_df.write.mode("append").partitionBy(
            partition_col, _WRITE_ID
        ).parquet(self._root.path)
        return self._root.find(f"{partition_col}=*/{folder}")

    def _scan(self, folders: list[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self._root.path}")
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in self._current.columns.items()
        )
        paths = [self._root / folder for folder in folders]
        if self._current.partition_by is None:
            return read_files(self._spark, paths, schema, self._current.file_format)
        reader = self._spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(*paths).select(*self._current.columns)

    def _folders_of(self, values: Iterable[date | None]) -> list[str]:
        partition_dirs = {
            f"{self._current.partition_by}={value or _NULL_PARTITION}"
            for value in values
        }
        return [
            folder
            for folder in self._current.folders
            if folder.split("/")[0] in partition_dirs
        ]


def partition_values(df: DataFrame, column: str) -> list[date | None]:
    """Collect a date column's distinct values. Days and months are few enough for the driver."""
    return [row[column] for row in df.select(column).distinct().collect()]
