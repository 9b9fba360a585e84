"""Tables whose readers see either the old content or the new, never part of a write.

Every write goes to a new folder.  A small pointer file lists the folders that
make up each table, and a new pointer takes effect in one step, when all data
are complete.  A job that stops half-way leaves the pointer as it was, so a
rerun starts from the same tables.  Replaced folders stay on disk until
``tidy`` removes those that this store wrote itself; ``unused`` lists all others.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders of one table before an append rewrites them as one.
MOST_FOLDERS = 32


class TableStore:
    """Parquet tables under one root folder, published together.  One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._changed: dict | None = None
        self._written: set[str] = set()  # folders that this store made, and may remove

    def _files(self, path: str):
        """Hadoop's file system for ``path``, which may be local, HDFS or an object store."""
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _names(self, path: str) -> list[str]:
        files, place = self._files(path)
        return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []

    def _pointers(self) -> list[str]:
        return [n for n in self._names(f"{self.root}/_current") if n.endswith(".json")]

    def _tables(self) -> dict:
        """Each table's folders: the pointer's, or what the open change has made of them."""
        if self._changed is not None:
            return self._changed
        pointers = self._pointers()
        if not pointers:
            return {}
        files, place = self._files(f"{self.root}/_current/{pointers[-1]}")
        stream = files.open(place)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, tables: dict) -> None:
        latest = self._pointers()
        version = int(latest[-1].split(".")[0]) + 1 if latest else 0
        files, draft = self._files(f"{self.root}/_current/draft-{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(tables).encode()))
        stream.close()
        _, final = self._files(f"{self.root}/_current/{version:012d}.json")
        if not files.rename(draft, final):
            raise RuntimeError(f"another writer has changed {self.root}")

    @contextmanager
    def changes(self) -> Iterator[None]:
        """Publish all writes of this block together at its end, or none if it raises."""
        if self._changed is not None:  # part of a larger change
            yield
            return
        self._changed = self._tables()
        try:
            yield
            self._publish(self._changed)
        finally:
            self._changed = None

    def exists(self, table: str) -> bool:
        return table in self._tables()

    def folders(self, table: str) -> list[str]:
        """The folders that hold the table's rows now, relative to ``root``/``table``."""
        tables = self._tables()
        if table not in tables:
            raise FileNotFoundError(f"there is no table {table} in {self.root}")
        return list(tables[table].values())

    def load(self, table: str, schema: str, part: str | None = None) -> DataFrame:
        """The table's rows; ``part`` names the INT column by which it is partitioned, if it is."""
        base, folders = f"{self.root}/{table}", self.folders(table)
        full = f"{schema}, {part} INT" if part else schema
        if not folders:
            return self.spark.createDataFrame([], full)
        reader = self.spark.read.schema(f"{full}, run STRING").option("basePath", base)
        return reader.parquet(*[f"{base}/{f}" for f in folders]).drop("run")

    def store(self, table: str, df: DataFrame, part: str | None = None, keep: bool = False,
              gone: Iterable[int] = (), order: Column | None = None, rows_per_file: int = 0) -> None:
        """Write ``df`` as the table.

        With ``keep`` the old rows stay: all of them, or with ``part`` those of
        the parts that ``df`` has no rows of, except those listed in ``gone``.
        ``order`` sorts a part's rows over its files, of ``rows_per_file`` at most.
        """
        run = f"run={uuid.uuid4().hex}"
        path = f"{self.root}/{table}/{run}"
        with self.changes():
            self._written.add(f"{table}/{run}")
            if part:
                if order is None:  # one shuffle by part keeps the number of files near the number of parts
                    placed = df.hint("rebalance", part)
                else:
                    placed = df.repartitionByRange(part, order).sortWithinPartitions(part, order)
                placed.write.option("maxRecordsPerFile", rows_per_file).partitionBy(part).parquet(path)
                fresh = {n.split("=")[1]: f"{run}/{n}" for n in self._names(path) if n.startswith(f"{part}=")}
            else:
                df.write.parquet(path)
                fresh = {run: run}
            dropped = {str(g) for g in gone}
            old = {k: v for k, v in self._changed.get(table, {}).items() if k not in dropped} if keep else {}
            self._changed[table] = {**old, **fresh}

    def add(self, table: str, df: DataFrame, schema: str) -> None:
        """Append rows; ``df`` may read the table itself."""
        if df.isEmpty():
            return
        with self.changes():
            if len(self._changed.get(table, {})) >= MOST_FOLDERS:
                self.store(table, self.load(table, schema).unionByName(df.select(*_names_of(schema))))
            else:
                self.store(table, df, keep=True)

    def unused(self, older_than: float = 0) -> list[str]:
        """Folders under the root that no table uses any more, last changed over ``older_than`` seconds ago.

        For a partitioned table a folder counts as a whole: it is in use while one of its parts is.
        """
        used = {f"{table}/{folder.split('/')[0]}" for table, folders in self._tables().items() if not table.startswith("#")
                for folder in folders.values()}
        found, before = [], 1000 * (time.time() - older_than)
        for table in self._names(self.root):
            for run in self._names(f"{self.root}/{table}"):
                files, place = self._files(f"{self.root}/{table}/{run}")
                if run.startswith("run=") and f"{table}/{run}" not in used and files.getFileStatus(place).getModificationTime() <= before:
                    found.append(f"{table}/{run}")
        return found

    def tidy(self, older_than: float = 0) -> list[str]:
        """Remove the unused folders that this store wrote itself, and return them.

        Give the time that the longest reader of an older state of the tables may still need.
        """
        gone = [f for f in self.unused(older_than) if f in self._written]
        for folder in gone:
            files, place = self._files(f"{self.root}/{folder}")
            files.delete(place, True)
            self._written.discard(folder)
        return gone

    def note(self, name: str, value: int) -> None:
        """Keep a number with the tables, published with them."""
        with self.changes():
            self._changed[f"#{name}"] = {"value": value}

    def forget(self) -> None:
        """Begin anew: no table and no number is left."""
        with self.changes():
            self._changed.clear()

    def noted(self, name: str) -> int | None:
        return self._tables().get(f"#{name}", {}).get("value")


def _names_of(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(",")]


def largest(df: DataFrame, column: str) -> int:
    """Largest value of a key column, 0 for an empty table."""
    return int(df.agg(F.max(column)).first()[0] or 0)
