"""Intermediate tables of one operator call, and blocks of text for work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from monthcast.plans.common import scratch_dir

BLOCK_BYTES = 8_000_000


class Scratch:
    """Parquet tables in the shared checkpoint folder that belong to one operator call.

    A table written here cuts the lineage: it is computed once and survives lost executors.
    ``drop`` deletes a table that no later step reads; it only knows tables made by this object.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_dir(spark, purpose)
        self.made: set[str] = set()

    def path(self, name: str) -> str:
        if name in self.made:
            raise ValueError(f"scratch table {name} exists")
        self.made.add(name)
        return f"{self.root}/{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            self.made.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_blocks(batch: pa.RecordBatch, text_col: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``max_bytes`` of text each (one row at least), so that the
    memory a task needs follows the block and not the batch."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return pc.fill_null(texts.cast(kind), b"").to_pylist()
