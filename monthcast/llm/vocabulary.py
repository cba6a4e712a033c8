"""Word counts over all documents. Words are the runs between ASCII white space, A-Z in lower case."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.scratch import text_blocks, utf8


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def word_counts(docs: DataFrame, per_document: bool = False, hashed: bool = False, held: int = 500_000) -> DataFrame:
    """``word`` (binary, or a 64-bit hash as long) and ``n``: how often it occurs in ``text``, or in how many texts.

    Every task sums up before the shuffle, so a frequent word is one row per task; a task passes on
    its counts whenever it holds ``held`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for block in text_blocks(batch):
                for text in utf8(block.column("text")):
                    words = words_of(text)
                    counts.update(set(words) if per_document else words)
                if len(counts) > held:
                    yield as_rows(counts)
                    counts.clear()
        yield as_rows(counts)

    def as_rows(counts: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array(word_hashes(counts).view(np.int64)) if hashed else pa.array(counts.keys(), pa.binary())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, f"word {'long' if hashed else 'binary'}, n long").groupBy("word").agg(F.sum("n").alias("n"))


def lowest_frequency(counts: DataFrame, most: int, pieces: int = 256) -> int:
    """The lowest ``n`` that at most ``most`` rows of ``counts`` reach, which bounds how many words a limit lets
    through. Searches ranges of frequencies, so only ``pieces`` sums at a time reach the driver."""
    low, high, above = 1, (counts.agg(F.max("n")).first()[0] or 0) + 1, 0
    while True:
        step = -(-(high - low) // pieces) or 1
        within = counts.where((F.col("n") >= low) & (F.col("n") < high))
        sums = within.groupBy(F.floor((F.col("n") - low) / step).alias("piece")).count().orderBy(F.desc("piece")).collect()
        for piece, words in sums:
            if above + words > most:
                low, high = low + piece * step, min(high, low + (piece + 1) * step)
                break
            above += words
        else:
            return low
        if step == 1:
            return high
