"""Tables that change together: readers see one complete version of a set, never a mixture.

Each version is a small commit file that names the folders of every table.
New data goes to new folders first; the set changes when the commit file
appears, in one step.  A run that fails before that leaves the old version in
place, and folders of older versions stay for readers that began with them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMIT = "version long, name string, folders array<string>"


class TableSet:
    """Named tables under the folder ``place``, which stays the same from version to version.

    Only one run at a time may write to a set; any number may read.
    """

    def __init__(self, spark: SparkSession, place: str):
        self.spark, self.place = spark, place.rstrip("/")

    def _current(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the newest version, and each table's folders; one row per table comes to the driver."""
        try:
            commits = self.spark.read.schema(_COMMIT).parquet(f"{self.place}/commits")
        except AnalysisException:  # nothing has been committed yet
            return 0, {}
        newest = commits.groupBy("version").agg(F.collect_list(F.struct("name", "folders")).alias("tables"))
        row = newest.orderBy(F.desc("version")).first()
        return (row["version"], {t["name"]: list(t["folders"]) for t in row["tables"]}) if row else (0, {})

    def version(self) -> int:
        """Number of the newest version; 0 before the first."""
        return self._current()[0]

    def folders(self, name: str) -> list[str]:
        """Folders that make up a table now; none if there is no such table."""
        return self._current()[1].get(name, [])

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """A table as of now; later commits don't change it.  A table that was never written is empty."""
        folders = self.folders(name)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, name: str, rows_per_file: int = 1_000_000) -> str:
        """Writes ``df`` to a new folder, which no reader sees before it is committed, and returns the folder."""
        folder = f"{self.place}/{name}/{uuid.uuid4().hex[:12]}"
        df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(folder)
        return folder

    def commit(self, replace: dict[str, str] | None = None, append: dict[str, str] | None = None) -> None:
        """Switches to a new version: some tables replaced by one folder, some extended by one, the others as they are."""
        version, tables = self._current()
        tables |= {name: [folder] for name, folder in (replace or {}).items()}
        tables |= {name: [*tables.get(name, []), folder] for name, folder in (append or {}).items()}
        rows = [(version + 1, name, folders) for name, folders in tables.items()]
        self.spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.place}/commits")
