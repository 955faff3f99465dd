"""Publishing views and tables, and replacing tables safely on plain Parquet.

Plain Parquet has no transactions: ``mode("overwrite")`` deletes the old
files before the new ones are complete, so a job stopped midway leaves an
empty or partial table.  :class:`TableStore` therefore never overwrites.
Each write goes to a new version folder under the table's root, and a
version counts only once Spark's job commit has written its ``_SUCCESS``
marker.  Readers take the newest committed version; a stopped write leaves
an uncommitted folder that readers ignore, and the previous version stays
intact.  Old versions are kept; pruning them is left to the operator.

:class:`AppendStore` is the append-only variant used by incremental loads:
each run adds one increment plus a manifest of the input files it loaded,
and an increment counts only when its manifest is committed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class _FileSystem:
    """The Hadoop file system of a path, reached through the session's JVM."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = self._jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(conf)

    def path(self, *parts: str):
        p = self._root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def children(self) -> list[str]:
        if not self._fs.exists(self._root):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._root) if s.isDirectory())

    def exists(self, *parts: str) -> bool:
        return bool(self._fs.exists(self.path(*parts)))

    def create(self) -> None:
        """Make the root; fails if it exists."""
        if self.exists() or not self._fs.mkdirs(self._root):
            raise FileExistsError(self._root.toString())

    def remove(self) -> None:
        self._fs.delete(self._root, True)


@contextmanager
def removed_after_use(spark: SparkSession, folder: str) -> Iterator[str]:
    """Make a new folder and remove it at the end, also after an error."""
    made = _FileSystem(spark, folder)
    made.create()
    try:
        yield folder
    finally:
        made.remove()


def _new_version_name(tag: str | None = None) -> str:
    stamp = f"{int(time.time() * 1000):015d}"
    suffix = uuid.uuid4().hex[:8]
    return f"v{stamp}-{tag}-{suffix}" if tag else f"v{stamp}-{suffix}"


class TableStore:
    """A table replaced whole by writing a new committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def committed_versions(self) -> list[str]:
        return [v for v in self._fs.children() if v.startswith("v") and self._fs.exists(v, "_SUCCESS")]

    def latest_path(self, tag: str | None = None) -> str | None:
        versions = [v for v in self.committed_versions() if tag is None or f"-{tag}-" in v]
        return f"{self.root}/{versions[-1]}" if versions else None

    def read(self, tag: str | None = None) -> DataFrame | None:
        path = self.latest_path(tag)
        return self.spark.read.parquet(path) if path else None

    def write(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Write ``df`` as the newest version and return it read back."""
        path = f"{self.root}/{_new_version_name(tag)}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


_FILES_SCHEMA = T.StructType([T.StructField("file", T.StringType(), False)])


class AppendStore:
    """An append-only table of increments, each committed with its input-file manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def committed_runs(self) -> list[str]:
        return [r for r in self._fs.children() if r.startswith("run=") and self._fs.exists(r, "files", "_SUCCESS")]

    def read(self, schema: T.StructType) -> DataFrame:
        runs = [f"{self.root}/{r}/data" for r in self.committed_runs() if self._fs.exists(r, "data", "_SUCCESS")]
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*runs)

    def loaded_files(self) -> DataFrame:
        runs = [f"{self.root}/{r}/files" for r in self.committed_runs()]
        if not runs:
            return self.spark.createDataFrame([], _FILES_SCHEMA)
        return self.spark.read.schema(_FILES_SCHEMA).parquet(*runs)

    def append(self, rows: DataFrame, files: list[str]) -> None:
        """Add one increment; it becomes visible when its manifest is committed."""
        run = f"{self.root}/run={_new_version_name()}"
        rows.write.mode("errorifexists").parquet(f"{run}/data")
        manifest = self.spark.createDataFrame([(f,) for f in files], _FILES_SCHEMA)
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{run}/files")
