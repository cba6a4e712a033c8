"""Stated sets of texts (a benchmark, a list of queries) that every task holds while it reads the corpus.

Only sets of a known size are sent to the tasks: a larger one is dealt into blocks, and the corpus is
read once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes that separate words, and what all bytes become: A-Z in lower case, separators as spaces.
# Letters, digits and everything outside ASCII make up words.
LETTERS = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
FOLD = bytes(b if b in LETTERS else 0x20 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8: runs of letters, digits and characters beyond ASCII."""
    return text.translate(FOLD).split()


def text_sets(items: DataFrame, max_bytes: int = 32_000_000) -> Iterator[list[tuple[object, bytes]]]:
    """``(item_id, text)`` of all ``items``, in blocks of about ``max_bytes`` of text. Items without
    text are left out."""
    known = items.select("item_id", F.col("text").cast("binary").alias("text")).where("length(text) > 0")
    blocks = -(-(known.agg(F.sum(F.length("text"))).first()[0] or 0) // max_bytes)
    for block in range(blocks):
        mine = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else known
        yield [(item, bytes(text)) for item, text in mine.collect()]
