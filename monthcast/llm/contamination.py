"""Benchmark passages in training text.

The benchmark is held as a set of windows of consecutive words, which every task keeps in memory while
it scans the windows of its texts. Words are compared in lower case (A-Z only) and without the marks and
white space between them. A word of a text is hit if it lies inside any occurrence of a benchmark window.
An item shorter than a window is one window of its own length.

Sums over windows only propose hits; each is confirmed word by word. A null text, and one without words,
has no hits. Rows that repeat a document are reported as often as they occur; items that share an id count
once. An empty table gives an empty result; without benchmark items, no text is hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from monthcast.llm.query_sets import terms_of, text_sets
from monthcast.llm.scratch import Scratch, text_blocks, utf8

WINDOW = 10
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SPAN = StructType().add("first", LongType()).add("last", LongType())
ARROW_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def windows_at(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return codes[starts[:, None] + np.arange(size)]


def window_sums(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit sum of each window of word numbers, which depends on their order."""
    sums = np.zeros(len(starts), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            sums = (sums ^ (sums >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[starts + k].astype(np.uint64)
    return sums


class WindowSet:
    """The distinct windows of a benchmark and the items that hold them, by window length."""

    def __init__(self, items: list[tuple[object, bytes]], window: int = WINDOW):
        held = [(str(item), terms) for item, text in items if (terms := terms_of(text))]
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(terms for _, terms in held)))}
        holders: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, terms in held:
            codes, size = [self.numbers[w] for w in terms], min(window, len(terms))
            for i in range(len(codes) - size + 1):
                holders.setdefault(size, {}).setdefault(tuple(codes[i : i + size]), set()).add(item)
        self.by_size = {}
        for size, found in holders.items():
            flat = np.array(list(found), np.int64).reshape(-1)
            sums = window_sums(flat, np.arange(0, len(flat), size), size)
            order = np.argsort(sums)
            self.by_size[size] = sums[order], flat.reshape(-1, size)[order], [list(found.values())[i] for i in order]

    def find(self, texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, set[str]]]:
        """Per text, which of its words are hit, and the items whose windows occur in it."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ends, owner = np.cumsum(lengths), np.repeat(np.arange(len(texts)), lengths)
        get = self.numbers.get
        codes = np.fromiter((get(w, -1) for w in chain.from_iterable(texts)), np.int64, len(owner))
        unknown = np.concatenate([[0], np.cumsum(codes < 0)])
        edges, items = np.zeros(len(codes) + 1, np.int64), [set() for _ in texts]
        for size, (sums, windows, holders) in self.by_size.items():
            if len(codes) < size:
                continue
            # Windows inside one text whose words all occur in the benchmark.
            starts = np.flatnonzero((unknown[size:] == unknown[:-size]) & (owner[: len(owner) - size + 1] == owner[size - 1 :]))
            wanted = window_sums(codes, starts, size)
            first, last = np.searchsorted(sums, wanted, "left"), np.searchsorted(sums, wanted, "right")
            proposed = np.repeat(np.arange(len(starts)), last - first)
            window = np.arange(len(proposed)) - np.repeat(np.cumsum(last - first) - last, last - first)
            same = (windows_at(codes, starts[proposed], size) == windows[window]).all(axis=1)
            hits, window = starts[proposed[same]], window[same]
            np.add.at(edges, hits, 1)
            np.add.at(edges, hits + size, -1)
            for text, w in np.unique(np.stack([owner[hits], window], axis=1), axis=0):
                items[text] |= holders[w]
        covered = np.cumsum(edges[:-1]) > 0
        for end, length, found in zip(ends, lengths, items):
            yield covered[end - length : end], found


def spans_of(hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words, each from its first word to one past its last."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"first": a, "last": b} for a, b in edges.reshape(-1, 2).tolist()]


def _scan(docs: DataFrame, windows: WindowSet) -> DataFrame:
    """Adds the hits of ``windows`` to those that ``docs`` already carries."""
    held = docs.sparkSession.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                texts = [terms_of(t) for t in utf8(block.column("text"))]
                spans, items = [], []
                earlier = zip(block.column("spans").to_pylist(), block.column("items").to_pylist())
                for (hit, found), (old_spans, old_items) in zip(held.value.find(texts), earlier):
                    for span in old_spans:
                        hit[span["first"] : span["last"]] = True
                    spans.append(spans_of(hit) if hit.any() else [])
                    items.append(sorted(found.union(old_items)))
                made = {"n_words": pa.array(map(len, texts), pa.int64()), "spans": pa.array(spans, ARROW_SPANS), "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([made.get(c, block.column(c)) for c in block.schema.names], names=block.schema.names)

    return docs.mapInArrow(scan, docs.schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_bytes: int = 8_000_000) -> DataFrame:
    """All rows of ``docs`` with ``n_words``, ``spans`` (runs of hit words by number, from the first to one
    past the last) and ``items`` (ids of the benchmark items that occur, as sorted text).

    The benchmark (``item_id``, ``text``) goes to every task in blocks of about ``max_bytes`` of text; with
    more than one block, the documents are scanned once for each. Columns of ``docs`` that have the names
    of the results are replaced."""
    scratch, blocks = Scratch(docs.sparkSession, "contamination"), text_sets(benchmark, max_bytes)
    empty = {"n_words": F.lit(0).cast(LongType()), "spans": F.array().cast(ArrayType(SPAN)), "items": F.array().cast(ArrayType(StringType()))}
    found = _scan(docs.withColumns(empty), WindowSet(next(blocks, []), window))
    for number, items in enumerate(blocks):
        found = _scan(scratch.table(found, f"scan-{number}"), WindowSet(items, window))
    return found


def without_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """``text`` without the given runs of words and the marks inside them; a space stands in their place."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : words[span["first"]][0]].rstrip(b" "))
        at = words[span["last"] - 1][1]
    return b" ".join([*kept, text[at:].lstrip(b" ")]).strip(b" ") if spans else text


def remove_contamination(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages: the hit words are cut out of the texts, or, with
    ``whole_documents``, documents with a hit are left out. Columns stay as they are."""
    found = find_contamination(docs.select(F.struct("*").alias("row"), "text"), benchmark, window)
    if whole_documents:
        return found.where(F.size("spans") == 0).select("row.*")

    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_spans(t, s).decode() for t, s in zip(utf8(texts), spans.to_pylist())], pa.string())

    clean = F.when(F.size("spans") > 0, cut("text", "spans")).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits of every document: words, hit words, items found and a digest of their ids."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
