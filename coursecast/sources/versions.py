"""Tables that are replaced or changed as a whole while others read them.

A versioned table is a folder of data folders and of small version files.  A
version file names the data folders that make up the table.  New data is written
in full to folders of its own; then the next version file appears in one rename,
and readers that come later follow it.  A job that dies halfway leaves the last
version in force.  Data folders of earlier versions stay for readers that began
with them, and can be removed once there are none.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass
class Version:
    """Data folders by part name, and what the writer wants to remember with them."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions/{name}")

    def current(self) -> Version:
        """The latest version; number 0 without parts if nothing was ever stored."""
        folder = self._path("")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return Version()
        numbers = [int(name[:-5]) for f in files.listStatus(folder) if (name := f.getPath().getName())[:-5].isdigit()]
        if not numbers:
            return Version()
        stream = files.open(self._path(f"{max(numbers)}.json"))
        try:
            return Version(**json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def publish(self, version: Version) -> bool:
        """Put the version file in place; false if another writer has taken its number."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        target, draft = self._path(f"{version.number}.json"), self._path(f".{uuid.uuid4().hex}")
        stream = draft.getFileSystem(conf).create(draft)
        stream.write(json.dumps(asdict(version)).encode())
        stream.close()
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, options)
        except Exception:
            if draft.getFileSystem(conf).exists(target):
                return False
            raise
        return True

    def change(self, edit: Callable[[Version], Version | None]) -> Version:
        """Publish what ``edit`` makes of the latest version; it is asked again if another writer was faster.

        If ``edit`` returns None the table stays as it is.
        """
        while True:
            latest = self.current()
            edited = edit(latest)
            if edited is None:
                return latest
            edited = Version(latest.number + 1, edited.parts, edited.notes)
            if self.publish(edited):
                return edited

    def new_folder(self) -> str:
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def replace(self, rows: DataFrame, write: Callable[[DataFrame, str], None] | None = None) -> Version:
        """Store ``rows`` as the whole table, as Parquet unless ``write`` (rows, folder) says otherwise."""
        folder = self.new_folder()
        if write:
            write(rows, folder)
        else:
            rows.write.parquet(folder)
        return self.change(lambda _: Version(parts={"all": folder}, notes={"schema": rows.schema.json()}))

    def read(self, version: Version | None = None, parts: list[str] | None = None) -> DataFrame:
        """The rows of a version (default: the latest) or of some of its parts, stored as Parquet."""
        version = version or self.current()
        if "schema" not in version.notes:
            raise AnalysisException(f"nothing was stored under {self.path}")
        schema = StructType.fromJson(json.loads(version.notes["schema"]))
        folders = [folder for name, folder in version.parts.items() if parts is None or name in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
