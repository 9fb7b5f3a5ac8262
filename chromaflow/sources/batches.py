"""A table that grows by batches, each applied once.

A batch is written into a folder named by its identity, so adding one costs no more than the batch itself
and never rewrites what is there.  Each attempt to write has its own subfolder and counts once Spark marked
it complete: a batch stopped halfway is written anew, and one that is already there changes nothing.

Now and then the batches are merged into one table, so that reading does not slow down with their number.  The list of
merged batches is written last: without it the merged table counts for nothing, and with it those batches are no longer read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: So many batches are read one by one before they are merged.
MERGE_AFTER = 50


class BatchTable:
    """``combine`` merges the rows of several batches; merging merged rows again must give the same as merging all at once."""

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.path, self.combine = spark, path.rstrip("/"), combine

    def _complete(self, tables: str) -> list[str]:
        """The complete tables that match a glob below the folder, last name first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{tables}/_SUCCESS")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        return sorted((f.getPath().getParent().toString() for f in found), reverse=True)

    def _written(self, batch: str) -> dict[str, str]:
        """One complete attempt per batch folder that matches the glob ``batch``."""
        return {p.split("/")[-2]: p for p in self._complete(f"{batch}/*")}

    def _parts(self) -> tuple[list[str], dict[str, str]]:
        """Names of the merged batches, and the tables to read by name: the merged one and every later batch."""
        batches, merged = self._written("batch-*"), self._complete("merged-*/batches")
        if not merged:
            return [], batches
        names = [r["name"] for r in self.spark.read.parquet(merged[0]).collect()]
        return names, {"merged": merged[0].removesuffix("batches") + "rows"} | {n: p for n, p in batches.items() if n not in set(names)}

    def add(self, rows: DataFrame, identity: str | int) -> bool:
        """Write the batch unless it is there already; says whether it was written."""
        name = "batch-" + hashlib.sha256(str(identity).encode()).hexdigest()[:32]  # any text makes a folder name
        if self._written(name):
            return False
        rows.write.parquet(f"{self.path}/{name}/{uuid.uuid4().hex}")
        return True

    def merge(self) -> None:
        """Merge all batches into one table.  Their folders stay, as they tell which batches are known."""
        names, parts = self._parts()
        names = names + [n for n in parts if n != "merged"]
        # the name grows with the number of batches, so the fullest table comes first
        path = f"{self.path}/merged-{len(names):012d}-{uuid.uuid4().hex}"
        self.combine(self.spark.read.parquet(*parts.values())).write.parquet(f"{path}/rows")
        self.spark.createDataFrame([(n,) for n in names], "name STRING").coalesce(1).write.parquet(f"{path}/batches")

    def read(self) -> DataFrame | None:
        """The rows of all batches; None before the first."""
        parts = self._parts()[1]
        if self.combine and len(parts) > MERGE_AFTER:
            self.merge()
            parts = self._parts()[1]
        return self.spark.read.parquet(*parts.values()) if parts else None
