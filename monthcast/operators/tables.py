"""Parquet tables that change by whole commits.

A table is partitioned by one column. A change writes the new state of the partitions it touches into a
folder of its own, ``VERSION=<id>/<column>=<value>/``, and then adds a small commit file that says, for
every partition, in which version its rows are. Adding the commit is one rename, so a change that stops at
any point leaves the table as it was, and readers see either the old or the new rows. No partition is ever
written in place, so a job can read a table and write its changes to it without a copy in between.

Folders of stopped changes and of earlier versions are not part of the table; an object deletes those it
made itself once two newer commits have replaced them. One writer at a time per table.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMITS = "_commits"


class CommittedTable:
    """The table at ``path``, partitioned by ``part``."""

    def __init__(self, spark: SparkSession, path: str, part: str):
        self.spark, self.path, self.part = spark, path, part
        self.made: set[str] = set()
        root = self._hadoop(path)
        self.fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _hadoop(self, *names: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(*names))

    def _names(self, folder: str) -> list[str]:
        at = self._hadoop(self.path, folder)
        return sorted(s.getPath().getName() for s in self.fs.listStatus(at)) if self.fs.exists(at) else []

    def _commit_numbers(self) -> list[int]:
        return [int(n) for n in self._names(COMMITS) if n.isdigit()]

    def exists(self) -> bool:
        return bool(self._commit_numbers())

    def state(self) -> dict:
        """The newest commit: the table's ``schema`` and the version of every partition folder."""
        numbers = self._commit_numbers()
        if not numbers:
            raise FileNotFoundError(f"no table at {self.path}")
        stream = self.fs.open(self._hadoop(self.path, COMMITS, f"{max(numbers):012d}"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, schema: StructType, parts: dict[str, str]) -> None:
        number = max(self._commit_numbers(), default=0) + 1
        name, written = f"{number:012d}", self._hadoop(self.path, COMMITS, f"new-{uuid.uuid4().hex}")
        stream = self.fs.create(written)
        stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "parts": parts}).encode()))
        stream.close()
        target = self._hadoop(self.path, COMMITS, name)
        if self.fs.exists(target) or not self.fs.rename(written, target):
            raise RuntimeError(f"another writer has changed {self.path}")

    def read(self, values: list | None = None) -> DataFrame:
        """All current rows, or those of the partitions with one of ``values``, with the columns of the newest
        write. Only the folders of these partitions are listed."""
        state = self.state()
        schema = StructType.fromJson(state["schema"])
        wanted = None if values is None else {f"{self.part}={value}" for value in values}
        parts = {n: v for n, v in state["parts"].items() if wanted is None or n in wanted}
        if not parts:
            return self.spark.createDataFrame([], schema)
        folders = [os.path.join(self.path, f"VERSION={version}", part) for part, version in parts.items()]
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(*schema.names)

    def replace(self, rows: DataFrame, emptied: list = ()) -> None:
        """Replaces the partitions that ``rows`` has rows for; other partitions stay. Partitions with a value
        in ``emptied`` are replaced even if ``rows`` has none for them."""
        version = f"v{uuid.uuid4().hex[:16]}"
        rows.write.partitionBy(self.part).parquet(os.path.join(self.path, f"VERSION={version}"))
        self.made.add(version)
        held = self.state()["parts"] if self.exists() else {}
        written = [n for n in self._names(f"VERSION={version}") if n.startswith(f"{self.part}=")]
        gone = {f"{self.part}={value}" for value in emptied}
        parts = {n: v for n, v in held.items() if n not in gone} | dict.fromkeys(written, version)
        self._commit(rows.schema, parts)
        # Readers of the commit before this one may still be at work, so its versions stay for now.
        for old in self.made - set(held.values()) - set(parts.values()):
            self.fs.delete(self._hadoop(self.path, f"VERSION={old}"), True)
            self.made.discard(old)

    def upsert(self, updates: DataFrame, keys: list[str]) -> list:
        """Puts ``updates`` (one full row per key) in the place of stored rows with the same keys. Only the
        partitions they fall into are rewritten. Returns those partitions' values."""

        def newer(stored: DataFrame, rows: DataFrame) -> DataFrame:
            # Each partition is gathered before it is written; else every task adds a file to every partition.
            return stored.join(rows.select(*keys), keys, "left_anti").unionByName(rows).repartition(self.part)

        return self.merge(updates, newer)

    def merge(self, updates: DataFrame, combine) -> list:
        """Rewrites the partitions that ``updates`` touches as ``combine(stored rows, updates)``. Returns their
        values (bounded by what one load touches, for instance its days)."""
        updates = updates.persist()
        try:
            touched = [r[0] for r in updates.select(self.part).distinct().collect()]
            if touched:
                stored = self.read(touched) if self.exists() else updates.limit(0)
                self.replace(combine(stored.select(*updates.columns), updates), emptied=touched)
            return touched
        finally:
            updates.unpersist()
