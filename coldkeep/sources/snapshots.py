"""Live tables kept as Parquet snapshots, replaced together by one commit.

``<root>/commits`` holds one small Parquet file a commit, naming the newest snapshot of each
table it replaces.  Readers see a commit whole or not at all, so parents and their children
change together.  Snapshots are never overwritten.  One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.operators.publish import fresh
from coldkeep.session import path_exists

COMMITS = "version long, snapshots map<string,string>"


class StaleSnapshot(RuntimeError):
    """Another commit came first; nothing was changed."""


class SnapshotTables:
    """The live tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _current(self) -> tuple[int, dict[str, str]]:
        if not path_exists(self.spark, f"{self.root}/commits"):
            return 0, {}
        last = self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits").orderBy(F.desc("version")).first()
        return last.version, last.snapshots

    def version(self) -> int:
        """Number of the last commit; 0 before the first."""
        return self._current()[0]

    def read(self, table: str) -> DataFrame:
        """The table as of the last commit."""
        return self.spark.read.parquet(self._current()[1][table])

    def commit(self, tables: dict[str, DataFrame], expected: int) -> None:
        """Replace ``tables`` at once, if the last commit is still ``expected``."""
        written = {name: fresh(f"{self.root}/{name}") for name in tables}
        for name, rows in tables.items():
            rows.write.parquet(written[name])
        version, snapshots = self._current()
        if version != expected:
            raise StaleSnapshot(f"commit {version} came after {expected}")
        row = self.spark.createDataFrame([(version + 1, snapshots | written)], COMMITS)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
