"""The table store: typed Parquet tables under one root folder.

Every write goes through the table's declared schema, so all files of a table read
with one schema. Inserts only ever append rows whose key is not stored yet; a table
that was never written reads as empty with its declared columns. A table can also be
replaced as a whole: the new content goes to a fresh version folder and becomes
visible only when its commit marker is created, so a reader sees either the old or
the new rows, never a mix.

The store assumes one writer at a time; concurrent jobs need their own stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from placetrail import schemas
from placetrail.session import keep

# Stored tables whose files total at most this many bytes have their key column
# broadcast to the batch; larger ones are narrowed to the batch's keys first.
SMALL_TABLE_BYTES = 4 * 1024 * 1024


class Store:
    """Typed Parquet tables in folders ``<root>/<TABLE>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending_rejects: list[DataFrame] | None = None

    # --- file-system helpers (Hadoop FileSystem, so any cluster store works) --------

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def has_folder(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def _versions(self, name: str) -> list[str]:
        base = f"{self.root}/{name}"
        p, fs = self._fs_path(base)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            file_name = status.getPath().getName()
            if file_name.startswith("_v") and file_name.endswith(".committed"):
                found.append(file_name[:-len(".committed")])
        return sorted(found)

    # --- reading ---------------------------------------------------------------------

    def path(self, name: str) -> str:
        """The folder that holds the table's current rows."""
        versions = self._versions(name)
        base = f"{self.root}/{name}"
        return f"{base}/{versions[-1]}" if versions else base

    def exists(self, name: str) -> bool:
        """Whether the table was written; a folder left by an interrupted first write is no table."""
        return bool(self._versions(name)) or self.has_folder(f"{self.root}/{name}/_SUCCESS")

    def size_bytes(self, name: str) -> int:
        """Total size of the table's current files (0 when it does not exist)."""
        p, fs = self._fs_path(self.path(name))
        return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0

    def unseen(self, name: str, rows: DataFrame, key: list[str] | None = None) -> DataFrame:
        """The rows whose key is not stored in the table yet.

        A small table (by its file size) has its key column broadcast to the rows; a large
        one is first narrowed to the rows' keys, so its key column is never shuffled.
        """
        from placetrail.operators.dedup import new_rows

        key = key or schemas.TABLE_KEYS[name]
        if not self.exists(name):
            return rows
        stored = self.read(name).select(*key)
        if self.size_bytes(name) <= SMALL_TABLE_BYTES:
            stored = F.broadcast(stored)
            return rows.join(stored, on=[rows[k].eqNullSafe(stored[k]) for k in key], how="left_anti")
        return new_rows(rows, stored, key)

    def read(self, name: str) -> DataFrame:
        """The table under its declared schema; a table never written has no rows."""
        schema = schemas.table_schema(name)
        try:
            # Partition columns come back last; restore the declared order.
            return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    # --- writing ---------------------------------------------------------------------

    def _typed(self, name: str, df: DataFrame) -> DataFrame:
        # to() reorders, casts and checks: a column that cannot be cast is an error.
        return df.to(schemas.table_schema(name))

    def append(self, name: str, df: DataFrame) -> bool:
        """Append rows under the declared schema; an empty batch writes nothing."""
        typed = self._typed(name, df)
        if typed.isEmpty():
            return False
        self._writer(name, typed).mode("append").parquet(self.path(name))
        return True

    @staticmethod
    def _writer(name: str, typed: DataFrame) -> DataFrameWriter:
        """Writes few files of even size, in the table's own layout."""
        parts = schemas.TABLE_PARTITIONS.get(name)
        return typed.hint("rebalance", *parts).write.partitionBy(*parts) if parts else typed.hint("rebalance").write

    def insert_new(self, name: str, rows: DataFrame, key: list[str] | None = None) -> bool:
        """Append the rows whose key is not stored yet. Rows must be unique by key already."""
        fresh = self.unseen(name, rows, key)
        # Stored keys are looked up once, not for the emptiness check and again for the write.
        return self.append(name, fresh if fresh is rows else keep(fresh))

    def insert_rejects(self, rows: DataFrame) -> None:
        """Record rejected input; inside ``collect_rejects()`` the write waits for the block's end."""
        if "group_pos" not in rows.columns:
            rows = rows.withColumn("group_pos", F.lit(None).cast("int"))
        if self._pending_rejects is not None:
            self._pending_rejects.append(rows)
        else:
            self.insert_new("REJECTS", rows)

    @contextmanager
    def collect_rejects(self):
        """Write all rejects of a block of jobs as one insert when the block ends."""
        self._pending_rejects = []
        try:
            yield self
            pending = self._pending_rejects
        finally:
            self._pending_rejects = None
        if pending:
            out = pending[0]
            for df in pending[1:]:
                out = out.unionByName(df)
            self.insert_new("REJECTS", keep(out.dropDuplicates(schemas.TABLE_KEYS["REJECTS"])))

    def create_if_absent(self, name: str, df: DataFrame) -> bool:
        """Bulk-write a table only when it does not exist; True when it was written."""
        if self.exists(name):
            return False
        self.replace(name, df)
        return True

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table; later appends go on from the new content."""
        typed = self._typed(name, df)
        self._new_version(name, lambda folder: self._writer(name, typed).parquet(folder))

    def replace_lines(self, name: str, lines: DataFrame) -> None:
        """Replace a table of text lines, given as ``value`` and the ``batch`` that wrote it."""
        self._new_version(name, lambda folder: lines.select("value", "batch").write.partitionBy("batch").text(folder))

    def compact(self, name: str) -> tuple[int, int]:
        """Rewrite a table into fewer files; returns how many files a reader reads before and after.

        The new version only becomes current if it has fewer files."""
        current = self.read(name)
        before = after = len(current.inputFiles())

        def fewer(folder: str) -> bool:
            nonlocal after
            self._writer(name, current).parquet(folder)
            written = len(self.spark.read.schema(current.schema).parquet(folder).inputFiles())
            after = min(before, written)
            return written < before

        if before > 1:
            self._new_version(name, fewer)
        return before, after

    def superseded(self, name: str) -> list[str]:
        """Files and folders of a table that hold replaced content only. The store never removes
        them, as readers may still use them; remove them when no reader that old is left."""
        versions = self._versions(name)
        if not versions:
            return []
        p, fs = self._fs_path(f"{self.root}/{name}")
        names = [status.getPath().getName() for status in fs.listStatus(p)]
        return [f"{self.root}/{name}/{n}" for n in sorted(names) if n in versions[:-1] or not n.startswith(("_", "."))]

    def _new_version(self, name: str, write: Callable[[str], bool | None]) -> None:
        """Let ``write`` fill a fresh version folder, which becomes current only once its commit marker
        exists. Nothing is committed if it returns False; the folder is removed again then. The
        folder's name is used once, so what a failed write leaves behind never stands in the way."""
        versions = self._versions(name)
        number = int(versions[-1][2:8]) + 1 if versions else 1
        version = f"_v{number:06d}-{uuid.uuid4().hex[:12]}"
        base = f"{self.root}/{name}"
        folder = f"{base}/{version}"
        if write(folder) is False:
            made, fs = self._fs_path(folder)
            fs.delete(made, True)
            return
        marker_tmp, fs = self._fs_path(f"{base}/_tmp-{uuid.uuid4().hex}")
        fs.create(marker_tmp, False).close()
        marker, _ = self._fs_path(f"{base}/{version}.committed")
        if not fs.rename(marker_tmp, marker):
            raise RuntimeError(f"could not commit version {number} of {name}")

    def register_views(self) -> list[str]:
        """Expose every table under its own name to SQL in this session."""
        names = []
        for name in schemas.TABLES:
            self.read(name).createOrReplaceTempView(name)
            names.append(name)
        return names
