"""Output tables published as plain directories of current rows, readable by any tool.

Output is written to a staging directory and then renamed into place, so an interrupted job leaves
no partial result. The previous version is archived intact under a sibling `_superseded` directory.
Readers ignore names that start with an underscore, and nothing is ever deleted. Concurrent writers
to the same directory are not supported.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import read_files, write_files
from tillbook.sources.folders import SUPERSEDED, Folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    schema: str = ""
    file_format: str = "parquet"
    marks: dict[str, int] = field(default_factory=dict)


class PublishedTable:
    """An overwrite-only table whose commit markers (`marks`) are published with the data."""

    def __init__(self, spark: SparkSession, path: str):
        table_dir = Folder(spark, path)
        self._spark, self.path = spark, table_dir.uri
        parent, _, self._name = self.path.rpartition("/")
        self._parent = Folder(spark, parent)
        self._current = _Manifest()
        if manifest_path := table_dir.find_last("_edition/*.json"):
            self._current = _Manifest(**json.loads(table_dir.read_text(manifest_path)))

    @property
    def version(self) -> int:
        """The current version number, or 0 if the table has never been published."""
        return self._current.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def marks(self) -> Mapping[str, int]:
        return self._current.marks

    def read(self) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return read_files(
            self._spark, [self.path], self._current.schema, self._current.file_format
        )

    def replace(
        self,
        df: DataFrame,
        marks: Mapping[str, int] | None = None,
        file_format: str = "parquet",
        write: Callable[[DataFrame, str, str], None] = write_files,
    ) -> None:
        """Overwrite the table with `df`.

        If the path exists but is not a published table, leave it as is and raise `FileExistsError`.
        """
        if not self.exists and self._parent.exists(self._name):
            raise FileExistsError(f"{self.path} exists and isn't a published table")
        manifest = _Manifest(
            self.version + 1, df.schema.toDDL(), file_format, dict(marks or {})
        )
        write_id = uuid.uuid4().hex[:12]
        staging_dir = f"_drafts/{self._name}/{write_id}"
        write(df, self._parent / staging_dir, file_format)
        manifest_path = f"{staging_dir}/_edition/{manifest.number:010d}.json"
        self._parent.create_text(manifest_path, json.dumps(asdict(manifest)))

        if self.exists:
            self._parent.move(
                self._name, f"{SUPERSEDED}/{self._name}/{self.version}-{write_id}"
            )
        self._parent.move(staging_dir, self._name)
        self._current = manifest
        logger.info("Published edition %d of %s", manifest.number, self.path)
