"""Token ids of a corpus as an ORC table.

One row per document in ascending ``doc_id`` order: ``doc_id`` and ``ids`` with the end id. ORC
keeps the ids as run-length encoded integers; each stripe is a unit that one task can read, and its
row index and Bloom filter on ``doc_id`` let a reader skip stripes and row groups that cannot hold
the documents it asks for.

A null text is empty and has the end id only. Rows that repeat a document are written as often as
they occur. An empty table gives an empty token table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.numbering import total_before
from monthcast.llm.scratch import Scratch, text_blocks
from monthcast.llm.tokens import ids_crc32, tokenizer_file, with_end, word_encoder

BLOCK_BYTES = 8_000_000
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(16 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encodes every text (``doc_id``, ``text``) and writes the ids to ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, max_bytes=BLOCK_BYTES):
                ids, starts = with_end(*word_encoder(tokenizer).encode(block.column("text")), end_id)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists], names=["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"doc_id {id_type}, ids array<int>")
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_table(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """The token table, or only the given documents, found through the files' metadata."""
    table = spark.read.orc(path)
    return table if doc_ids is None else table.where(F.col("doc_id").isin(*doc_ids))


def token_extents(table: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of every
    document of a token table, from the ids it stores."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = [ids_crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                names=["file", "doc_id", "n_tokens", "ids_crc32"],
            )

    id_type = table.schema["doc_id"].dataType.simpleString()
    named = table.select(F.col("_metadata.file_path").alias("file"), "doc_id", "ids")
    scratch = Scratch(table.sparkSession, "token-extents")
    measured = scratch.table(named.mapInArrow(measure, f"file string, doc_id {id_type}, n_tokens long, ids_crc32 long"), "measured")
    # Files hold ranges of ids, so their first ids give their order.
    files = measured.groupBy("file").agg(F.min("doc_id").alias("first_id"))
    placed = measured.join(files, "file").withColumn("part", F.struct("first_id", "file"))
    return total_before(placed, "start", F.col("n_tokens"), "part", ["doc_id"]).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_table(spark, tables_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the token table of all documents and describes what it holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = Scratch(spark, "token-table").path("ids")
    write_token_table(docs, path, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id)
    return token_extents(read_token_table(spark, path))
