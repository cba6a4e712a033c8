"""The best documents for each of a set of texts, by weighted common words.

Both sides are kept as trees. A node of the item tree covers several items, a node of a document tree
several documents, and each holds the largest value of every word below it. The sum of products of two
nodes is therefore a bound for every pair of an item and a document below them: if it does not reach the
weakest score that one of these items still accepts, the whole batch is passed over. Nothing is lost by
that, and pairs that remain are scored exactly in integers.

Each task searches its own documents; the best of each task then meet per item. A search of a sample
comes first, so that tasks start with scores to beat (the sample decides how much is passed over, not what
is found).

Score of a document: for every word of the item, repeats included, its weight times its frequency in the
document damped by the document's length. Words are runs of letters, digits and characters beyond ASCII,
A-Z in lower case. A text that is null or has no words matches nothing. Rows that repeat a document are
documents of their own, items that repeat an id are ranked each by itself; empty tables give an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.llm.query_sets import terms_of, text_sets
from monthcast.llm.scratch import Scratch, text_blocks, utf8

CELLS = 4_000_000  # documents times words held at once


@dataclass
class ItemNode:
    """Items below a node (by number), their words, and the largest weight of each."""

    items: list[int]
    terms: np.ndarray
    weights: np.ndarray
    children: list[ItemNode] = field(default_factory=list)

    @classmethod
    def over(cls, children: list[ItemNode]) -> ItemNode:
        terms = np.unique(np.concatenate([c.terms for c in children]))
        weights = np.zeros(len(terms), np.int64)
        for c in children:
            at = np.searchsorted(terms, c.terms)
            weights[at] = np.maximum(weights[at], c.weights)
        return cls([i for c in children for i in c.items], terms, weights, children)


def item_tree(items: list[Counter], weight: np.ndarray, fan: int = 6) -> ItemNode | None:
    """Items with the same heaviest word come to stand side by side."""
    nodes = []
    for number, counts in enumerate(items):
        terms = np.array(sorted(counts), np.int64)
        nodes.append(ItemNode([number], terms, weight[terms] * np.array([counts[t] for t in terms.tolist()], np.int64)))
    nodes = sorted((n for n in nodes if len(n.terms)), key=lambda n: int(n.terms[n.weights.argmax()]))
    while len(nodes) > 1:
        nodes = [ItemNode.over(nodes[i : i + fan]) for i in range(0, len(nodes), fan)]
    return nodes[0] if nodes else None


def document_tree(impacts: np.ndarray, fan: int) -> list[np.ndarray]:
    """Maxima of ``fan`` rows each, level by level, from the documents up to one node."""
    levels = [impacts]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), fan), axis=0))
    return levels


class Search:
    """The ``k`` best documents per item among those it is shown, as (score, id) lists."""

    def __init__(self, tree: ItemNode, n_items: int, weight: np.ndarray, k: int, at_least: dict[int, int], fan: int = 16):
        self.tree, self.weight, self.k, self.fan = tree, weight, k, fan
        self.best: list[list[tuple[int, object]]] = [[] for _ in range(n_items)]
        self.weakest = np.array([at_least.get(i, 1) for i in range(n_items)], np.int64)

    def show(self, ids: list, impacts: np.ndarray) -> None:
        """Searches documents given by ``impacts``: a row per document, a column per word."""
        order = (impacts * self.weight).argmax(axis=1).argsort(kind="stable")
        self.ids, self.levels = [ids[i] for i in order], document_tree(impacts[order], self.fan)
        self._visit(self.tree, np.zeros(1, np.int64), len(self.levels) - 1)

    def _visit(self, node: ItemNode, docs: np.ndarray, level: int) -> None:
        bounds = self.levels[level][docs[:, None], node.terms] @ node.weights
        near = bounds >= self.weakest[node.items].min()
        docs = docs[near]
        if not len(docs):
            return
        if level:
            level -= 1
            docs = (docs[:, None] * self.fan + np.arange(self.fan)).ravel()
            docs = docs[docs < len(self.levels[level])]
        elif not node.children:
            self._keep(node.items[0], bounds[near], docs)
            return
        for child in node.children or [node]:
            self._visit(child, docs, level)

    def _keep(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        if len(scores) > self.k:
            docs, scores = (x[scores >= np.partition(scores, -self.k)[-self.k]] for x in (docs, scores))
        found = chain(self.best[item], ((s, self.ids[d]) for s, d in zip(scores.tolist(), docs.tolist())))
        self.best[item] = heapq.nsmallest(self.k, found, key=lambda x: (-x[0], x[1] is None, x[1]))
        if len(self.best[item]) == self.k:
            self.weakest[item] = max(self.weakest[item], self.best[item][-1][0])


def word_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (words in the text), and the numbers and frequencies of those in ``numbers``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                texts = [terms_of(t) for t in utf8(block.column("text"))]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                codes = np.fromiter((numbers.get(w, -1) for w in chain.from_iterable(texts)), np.int64, int(sizes.sum()))
                owner = np.repeat(np.arange(len(texts)), sizes)[codes >= 0]
                cells, times = np.unique(owner * len(numbers) + codes[codes >= 0], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(len(texts) + 1) * len(numbers)), pa.int32())
                terms, times = (pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (cells % max(len(numbers), 1), times))
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(sizes), terms, times], names=["doc_id", "n", "terms", "times"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n long, terms array<int>, times array<int>")


def _best_in_parts(vectors: DataFrame, make: callable, width: int, documents: int, words: int) -> DataFrame:
    """The best documents of each part of ``vectors`` for each item (by number)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows, id_type = make(), max(16, CELLS // width), pa.int64()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                block = batch.slice(at, rows)
                terms, times = (block.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                n, held = block.column("n").to_numpy(), np.diff(block.column("terms").offsets.to_numpy())
                damping = 25 + 75 * n * documents // words
                impacts = np.zeros((block.num_rows, width), np.int64)
                owner = np.repeat(np.arange(block.num_rows), held)
                impacts[owner, terms] = 1_000_000_000 * times // (1000 * times + 8 * damping[owner])
                id_type = block.column("doc_id").type
                found.show(block.column("doc_id").to_pylist(), impacts)
        best = [(item, doc, score) for item, docs in enumerate(found.best) for score, doc in docs]
        item, doc, score = zip(*best) if best else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, id_type), pa.array(score, pa.int64())], names=["item", "doc_id", "score"])

    id_name = vectors.schema["doc_id"].dataType.simpleString()
    return vectors.mapInArrow(search, f"item int, doc_id {id_name}, score long")


def search_texts(docs: DataFrame, items: DataFrame, k: int = 10, sample: int = 20_000, max_bytes: int = 500_000) -> DataFrame:
    """For each item (``item_id``, ``text``) its ``k`` best documents (``doc_id``, ``text``) with a score above
    0: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores by ascending ``doc_id``.

    Items go to every task in blocks of about ``max_bytes`` of text. About ``sample`` documents give the scores
    to beat."""
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "search")
    types = [items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()]
    results = spark.createDataFrame([], "item_id {}, rank int, doc_id {}, score long".format(*types))
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for block, texts in enumerate(text_sets(items, max_bytes)):
        words = [terms_of(text) for _, text in texts]
        numbers = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        vectors = scratch.table(word_vectors(docs, numbers), f"vectors-{block}")
        documents, total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not total or not numbers:
            continue
        weight = np.zeros(len(numbers), np.int64)
        for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        tree = item_tree([Counter(map(numbers.get, w)) for w in words], weight)

        def best(part: DataFrame, at_least: dict[int, int]) -> DataFrame:
            held = spark.sparkContext.broadcast((tree, len(texts), weight, k, at_least))
            ranked = _best_in_parts(part, lambda: Search(*held.value), len(numbers), documents, total)
            return ranked.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

        beat = {r["item"]: r["score"] for r in best(vectors.sample(min(1.0, sample / documents), 1), {}).where(F.col("rank") == k).collect()}
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(texts)], f"item int, item_id {types[0]}")
        results = results.union(best(vectors, beat).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return results


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_texts(docs, items)
