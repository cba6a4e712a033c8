"""Packing of tokenized documents into training sequences.

Everything about a packing follows from how many pieces there are of each length, so it is planned
on the histogram of lengths, which has at most ``capacity`` rows however large the corpus is:

1. Long pieces are sorted and cut into groups of equal cardinality, and every length is rounded up
   to the largest of its group. That leaves few sizes.
2. The mixes of those sizes that fit into a sequence are optimised by column generation.
3. Actual pieces take the places of the rounded sizes.
4. What is left over, and all short pieces, go where they fit best.

The plan says for each length which ranks go to which sequences; pieces get their rank within their
length in a distributed count and look up their place.

Documents are only cut if they are longer than a sequence: into full pieces, after a first piece
that may be shorter. A null text is empty and consists of its end id. Rows that repeat a document
are packed as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.numbering import total_before
from monthcast.llm.scratch import Scratch, text_blocks
from monthcast.llm.tokens import BLOCK_BYTES, ids_crc32, tokenizer_file, with_end, word_encoder


def best_mixes(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 2000) -> list[tuple[np.ndarray, float]]:
    """Mixes of ``sizes`` (how many of each fit together) and how often to use each, so that the
    demand is met with the fewest sequences; a linear programme solved by column generation."""
    n = len(sizes)
    mixes = np.diag(capacity // sizes)
    # The inverse of the mixes in use follows each exchange by one pivot. Sums of products instead of
    # matrix products: those start threads of their own, which a process with a Spark session may not end.
    inverse = np.diag(1.0 / (capacity // sizes))
    for _ in range(rounds):
        price = inverse.sum(axis=0)
        # The most valuable mix at these prices: best[c] is the value within c tokens.
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for c in range(int(sizes.min()), capacity + 1):
            best[c], last[c] = best[c - 1], -1
            fits = np.flatnonzero(sizes <= c)
            values = best[c - sizes[fits]] + price[fits]
            top = values.argmax()
            if values[top] > best[c] + 1e-12:
                best[c], last[c] = values[top], fits[top]
        # No plan needs fewer than this many sequences over the best value, so stop when that is near.
        needed = float((price * demand).sum())
        if needed - needed / best[capacity] < max(0.5, 0.0005 * needed):
            break
        mix, c = np.zeros(n), capacity
        while c > 0:
            if last[c] < 0:
                c -= 1
            else:
                mix[last[c]] += 1
                c -= int(sizes[last[c]])
        uses, change = (inverse * demand).sum(axis=1), (inverse * mix).sum(axis=1)
        ratios = np.full(n, np.inf)
        np.divide(uses, change, out=ratios, where=change > 1e-9)
        out = ratios.argmin()
        mixes[:, out] = mix
        pivot = inverse[out] / change[out]
        inverse -= change[:, None] * pivot
        inverse[out] = pivot
    uses = (inverse * demand).sum(axis=1)
    return [(mixes[:, i], float(uses[i])) for i in range(n)]


@dataclass
class Plan:
    """Places: pieces of ``length`` with ranks from ``rank`` on, ``count`` of them, go to as many
    sequences from ``sequence`` on, each at ``offset``."""

    capacity: int
    places: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    ranks: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    room: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    sequences: int = 0

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.places.append((length, self.ranks[length], count, sequence, offset))
        self.ranks[length] += count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def best_fit(self, length: int, count: int) -> None:
        """Places ``count`` pieces, each where the least room is left; new sequences if none has."""
        while count:
            left = next((r for r in range(length, self.capacity + 1) if self.room.get(r)), None)
            if left is None:
                many = max(1, count // (self.capacity // length))
                self.room[self.capacity].append((self.open(many), many))
                left = self.capacity
            sequence, many = self.room[left].pop()
            used = min(many, count)
            if used < many:
                self.room[left].append((sequence + used, many - used))
            self.place(length, used, sequence, self.capacity - left)
            self.room[left - length].append((sequence, used))
            count -= used


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 100, short: float = 0.25) -> Plan:
    """Plans sequences of ``capacity`` tokens for ``counts[length]`` pieces of each length."""
    plan = Plan(capacity)
    counts = {k: v for k, v in counts.items() if v}
    if full := counts.pop(capacity, 0):
        plan.place(capacity, full, plan.open(full), 0)
    long = sorted((k for k in counts if k > short * capacity), reverse=True)
    total = sum(counts[k] for k in long)
    if total:
        # Group of each run of equal lengths, longest first.
        members: list[list[list[int]]] = [[] for _ in range(min(groups, total))]
        seen = 0
        for length in long:
            left = counts[length]
            while left:
                g = seen * len(members) // total
                take = min(left, -(-(g + 1) * total // len(members)) - seen)
                members[g].append([length, take])
                seen, left = seen + take, left - take
        members = [m for m in members if m]
        sizes = np.array([m[0][0] for m in members])
        demand = np.array([sum(n for _, n in m) for m in members])
        for mix, uses in best_mixes(sizes, demand, capacity):
            slots = [g for g, n in enumerate(mix) for _ in range(n)]
            wanted = int(uses + 1e-6)
            while wanted and slots:
                # The next pieces of each group; a run ends where one of them changes its length.
                heads, run = [], wanted
                for g in set(slots):
                    times = slots.count(g)
                    if not members[g]:
                        run = 0
                        break
                    run = min(run, members[g][0][1] // times)
                if not run:
                    # Fewer pieces of a length than places: one sequence with mixed lengths.
                    if any(sum(n for _, n in members[g]) < slots.count(g) for g in set(slots)):
                        break
                    run = 1
                sequence, offset = plan.open(run), 0
                for g in slots:
                    length, n = members[g][0]
                    plan.place(length, run, sequence, offset)
                    offset += length
                    members[g][0][1] -= run
                    if n == run:
                        members[g].pop(0)
                plan.room[capacity - offset].append((sequence, run))
                wanted -= run
        for m in members:
            for length, n in m:
                plan.best_fit(length, n)
    for length in sorted((k for k in counts if k <= short * capacity), reverse=True):
        plan.best_fit(length, counts[length])
    return plan


def cut_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of every piece; only the first may be short."""
    pieces = -(-lengths // capacity)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = (lengths - (pieces - 1) * capacity)[owner]
    return owner, number, np.where(number, first + (number - 1) * capacity, 0), np.where(number, capacity, first)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """One row per piece of every document (``doc_id``, ``text``): ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, max_bytes=BLOCK_BYTES):
                ids, begins = with_end(*word_encoder(tokenizer).encode(block.column("text")), end_id)
                owner, number, start, length = cut_pieces(np.diff(begins), capacity)
                at = begins[owner] + start
                sums = [ids_crc32(ids[a : a + n]) for a, n in zip(at, length)]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")
    pieces = scratch.table(pieces.withColumn("part", F.spark_partition_id()), "pieces")
    plan = plan_packing({r[0]: r[1] for r in pieces.groupBy("length").count().collect()}, capacity)
    # A few thousand places at most: their number follows from the lengths and groups, not the rows.
    places = docs.sparkSession.createDataFrame(
        plan.places, "length long, first_rank long, many long, first_sequence long, offset long"
    )
    ranked = total_before(pieces, "rank", F.lit(1), "part", ["doc_id", "piece"], ["length"])
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("many"))
    return (
        ranked.join(F.broadcast(places.withColumnRenamed("length", "place_length")), (F.col("length") == F.col("place_length")) & inside)
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )


def packed_documents(spark, tables_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id)
