"""Stored tables in versions, of which one small pointer file names the current ones.

Every load of a table goes to a folder of its own.  A pointer, written last,
lists the version of each table; readers follow the newest pointer.  So a
load that is interrupted changes nothing for them, tables loaded together
appear together, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stayflow.sources.sinks import write_text
from stayflow.sources.tables import Tables


def new_version() -> str:
    """A name for a version; later ones sort after earlier ones."""
    return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"


class TableStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, table: str, version: str) -> str:
        return f"{self.path}/{table}/{version}"

    def history(self) -> list[dict[str, str]]:
        """The version of every table after each load, oldest first."""
        try:
            rows = self.spark.read.text(f"{self.path}/published/*").collect()  # one line for each load
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        pointers = sorted((json.loads(row.value) for row in rows), key=lambda pointer: pointer["published"])
        return [pointer["versions"] for pointer in pointers]

    def current(self) -> dict[str, str]:
        """The current version of each stored table."""
        return (self.history() or [{}])[-1]

    def point_to(self, versions: dict[str, str]) -> None:
        """Make these versions the current ones of their tables; others stay as they are."""
        published = new_version()
        pointer = {"published": published, "versions": {**self.current(), **versions}}
        write_text(self.spark, f"{self.path}/published/{published}", json.dumps(pointer, sort_keys=True))

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Store new versions of tables, then make all of them current at once."""
        version = new_version()
        for name, rows in tables.items():
            rows.write.parquet(self.folder(name, version))
        self.point_to({name: version for name in tables})

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """A stored table as of `version`, or else its current one."""
        return self.spark.read.parquet(self.folder(table, version or self.current()[table]))

    def tables(self) -> StoredTables:
        return StoredTables(self)


class StoredTables(Tables):
    """The tables of a store as they were when this object was made, so that one job reads one state."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.path)
        self._store, self._versions = store, store.current()

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._store.read(name, self._versions[name])
        return self._cache[name]
