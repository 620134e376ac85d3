"""A folder of shop tables that changes from one version to the next as a whole.

Parquet has no transaction over several tables. Here every version is one small file that
names the data folders of all tables. A run first writes its data to new folders and then
publishes the version by renaming that file into place, so readers see all tables of a run
or none. Data folders are never changed; a version may take over those of the one before,
and so keeps rows without copying them.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class Version:
    """``parts``: the data folders of each table; ``run``: what the run worked on; ``schemas``: the
    tables' columns as JSON."""

    number: int
    run: str
    parts: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)


class VersionStore:
    """The versions under ``folder``, which may lie on any storage that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._list = self._hadoop.Path(f"{self.folder}/versions")
        self._files = self._list.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._unpublished: set[str] = set()  # data folders written here that no version names yet

    def versions(self) -> list[int]:
        """The numbers of all published versions, in order."""
        if not self._files.exists(self._list):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(self._list)]
        return sorted(int(name.removesuffix(".json")) for name in names if name[:1].isdigit() and name.endswith(".json"))

    def version(self, number: int) -> Version:
        text = self.spark.read.text(f"{self.folder}/versions/{number:08d}.json", wholetext=True).first()["value"]
        return Version(**json.loads(text))

    def current(self) -> Version | None:
        """The latest version, or none if nothing was published yet."""
        numbers = self.versions()
        return self.version(numbers[-1]) if numbers else None

    def read(self, version: Version, table: str) -> DataFrame:
        """All rows of a table as of ``version``."""
        schema = StructType.fromJson(json.loads(version.schemas[table]))
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{part}" for part in version.parts[table]])

    def write(self, tables: dict[str, DataFrame]) -> Version:
        """Write tables to new data folders, side by side. The result is not published: it is a
        version without a number, to be read or taken over."""
        parts = {name: f"data/{uuid.uuid4().hex}/{name}" for name in tables}

        def save(name: str) -> None:
            tables[name].write.mode("errorifexists").parquet(f"{self.folder}/{parts[name]}")

        with ThreadPoolExecutor(4) as pool:
            list(pool.map(save, tables))
        self._unpublished.update(parts.values())
        columns = {name: StructType([StructField(f.name, f.dataType) for f in df.schema]) for name, df in tables.items()}
        return Version(0, "", {name: [part] for name, part in parts.items()}, {name: schema.json() for name, schema in columns.items()})

    def discard(self, written: Version) -> None:
        """Remove data that this store wrote and has not published."""
        for part in {part for parts in written.parts.values() for part in parts} & self._unpublished:
            self._files.delete(self._hadoop.Path(f"{self.folder}/{part}"), True)
            self._unpublished.remove(part)

    def publish(self, run: str, *written: Version) -> Version:
        """Make the data of ``written`` the next version. Tables that several of them hold have the
        rows of all. Fails if another run has published that version in the meantime."""
        number = max(self.versions(), default=0) + 1
        parts: dict[str, list[str]] = {}
        schemas: dict[str, str] = {}
        for one in written:
            for name, folders in one.parts.items():
                if schemas.setdefault(name, one.schemas[name]) != one.schemas[name]:
                    raise ValueError(f"parts of {name} have different columns")
                parts[name] = parts.get(name, []) + folders
        version = Version(number, run, parts, schemas)
        draft = self._hadoop.Path(f"{self.folder}/versions/_{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(version.__dict__).encode()))
        finally:
            stream.close()
        # Unlike FileSystem.rename, this never replaces a file that is there.
        options = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        context = self._hadoop.FileContext.getFileContext(self._files.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        try:
            context.rename(draft, self._hadoop.Path(f"{self.folder}/versions/{number:08d}.json"), options)
        except Py4JJavaError as error:
            raise RuntimeError(f"version {number} of {self.folder} was published by another run") from error
        self._unpublished.difference_update(*parts.values())
        return version


def common_schema(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` with the columns and types of ``stored``; columns that ``rows`` lacks are null."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.schema])
