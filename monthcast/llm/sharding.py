"""Shards of near-equal bytes by k-d tree partitioning.

The corpus is split again and again: each node takes the dimension of its documents that spreads
widest and splits at the weighted median, so that both sides get their share of the bytes. The
dimensions describe the text (length, share of non-ASCII bytes, lines), so a shard holds similar
documents; a hash of the text orders those that are equal in a dimension. Medians come from
distributed histograms that are refined until the bin at the median is light.

Equal texts land in the same shard. Groups of them that weigh more than ``heavy`` of a shard are
placed first, each into the shard with most room, and the tree fills what room is left; only groups
that fit into no shard are spread by document. A null text has no bytes. Rows that repeat a document are placed like
documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.numbering import total_before
from monthcast.llm.scratch import Scratch

DIMENSIONS = ("length_rank", "foreign_share", "line_rate")
HASH_BITS = 40
BINS = 1024


@dataclass
class Node:
    """A node that ``shards`` shards starting at ``first`` will come from."""

    first: int
    shards: int
    dimension: str = DIMENSIONS[0]
    low: int = 0
    high: int = 0
    cut: int = 0
    before: int = 0
    goal: float = 0.0


def describe_texts(text: Column) -> dict[str, Column]:
    """Dimensions of a text, each as a whole number from 0 to 1023."""
    n_bytes = F.greatest(F.octet_length(text), F.lit(1))
    lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    return {
        "length_rank": F.least(F.log2(n_bytes) * 32, F.lit(1023)).cast("long"),
        "foreign_share": (1023 * (1 - F.length(text) / n_bytes)).cast("long"),
        "line_rate": F.least(F.log2(1 + 1000 * lines / n_bytes) * 100, F.lit(1023)).cast("long"),
    }


def _by_node(nodes: list[Node], value) -> Column:
    """``value(node)`` for each row, by the node that the row is in."""
    return F.element_at(F.create_map(*(F.lit(x) for n in nodes for x in (n.first, value(n)))), F.col("node"))


def place_groups(groups: dict[int, int], shards: int, capacity: float) -> tuple[dict[int, int], list[float]]:
    """The shard of each group (given with its size) that fits into one whole, and the room left in each shard."""
    homes, room = {}, [capacity] * shards
    for group, size in sorted(groups.items(), key=lambda g: (-g[1], g[0])):
        emptiest = max(range(shards), key=room.__getitem__)
        if size <= room[emptiest]:
            homes[group] = emptiest
            room[emptiest] -= size
    return homes, room


def _split(table: DataFrame, nodes: list[Node], tolerance: int, room: list[float]) -> Column:
    """The node of each row after every node in ``nodes`` is split in two, in proportion to the room of its shards."""
    spans = table.where(F.col("node").isin([n.first for n in nodes])).groupBy("node")
    found = {r["node"]: r for r in spans.agg(F.sum("size").alias("size"), *(f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max))).collect()}
    nodes = [n for n in nodes if n.first in found]
    if not nodes:
        return F.col("node")
    for n in nodes:
        r = found[n.first]
        n.dimension = max(DIMENSIONS, key=lambda d: r[f"max_{d}"] - r[f"min_{d}"])
        n.low, n.high = r[f"min_{n.dimension}"] << HASH_BITS, (r[f"max_{n.dimension}"] + 1) << HASH_BITS
        first, both = (sum(room[n.first : n.first + k]) for k in (n.shards // 2, n.shards))
        n.goal = r["size"] * first / both if both else 0.0
    dimension = _by_node(nodes, lambda n: n.dimension)
    value = F.coalesce(*(F.when(dimension == d, F.col(d)) for d in DIMENSIONS))
    key = F.shiftleft(value, HASH_BITS) + F.col("tie")
    keyed = table.withColumn("key", key)
    open_nodes = list(nodes)
    while open_nodes:
        step = {n.first: max(1, -(-(n.high - n.low) // BINS)) for n in open_nodes}
        low, high = _by_node(open_nodes, lambda n: n.low), _by_node(open_nodes, lambda n: n.high)
        place = F.floor((F.col("key") - low) / _by_node(open_nodes, lambda n: step[n.first]))
        rows = keyed.where((F.col("key") >= low) & (F.col("key") < high)).withColumn("bin", place)
        weights: dict[int, list] = {n.first: [] for n in open_nodes}
        for r in rows.groupBy("node", "bin").agg(F.sum("size").alias("size")).collect():
            weights[r["node"]].append((r["bin"], r["size"]))
        refined = []
        for n in open_nodes:
            for at, size in sorted(weights[n.first]):
                if n.before + size >= n.goal:
                    start = n.low + at * step[n.first]
                    if size > tolerance and step[n.first] > 1:
                        n.low, n.high = start, start + step[n.first]
                        refined.append(n)
                    else:  # the edge of this bin that is nearer to the goal
                        n.cut = start + (step[n.first] if n.before + size - n.goal < n.goal - n.before else 0)
                    break
                n.before += size
        open_nodes = refined
    return F.when(key >= _by_node(nodes, lambda n: n.cut), F.col("node") + _by_node(nodes, lambda n: n.shards // 2)).otherwise(F.col("node"))


def shard_documents(docs: DataFrame, shards: int, heavy: float = 0.1, precision: float = 0.001) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard`` and ``slot`` (place in
    the shard, gapless from 0) of every document (``doc_id``, ``text``)."""
    text = F.coalesce("text", F.lit(""))
    scratch = Scratch(docs.sparkSession, "sharding")
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        *(c.alias(name) for name, c in describe_texts(text).items()),
        F.spark_partition_id().alias("part"),
    )
    table = scratch.table(sized, "sized")
    total = table.agg(F.sum("size")).first()[0] or 0
    # At most shards / heavy texts can be this heavy.
    copied = table.groupBy("text_hash").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    heavy_groups = copied.where((F.col("n") > 1) & (F.col("size") > heavy * total / shards)).select("text_hash", "size").collect()
    homes, room = place_groups({r[0]: r[1] for r in heavy_groups}, shards, total / shards)
    spread = [r[0] for r in heavy_groups if r[0] not in homes]
    tie = F.when(F.col("text_hash").isin(spread), F.xxhash64("doc_id", "text_hash")).otherwise(F.col("text_hash"))
    # Rows that have their shard already are in nodes below zero, which the tree leaves alone.
    node = F.coalesce(*(F.when(F.col("text_hash") == group, F.lit(-1 - shard)) for group, shard in homes.items()), F.lit(0))
    table = table.withColumn("tie", F.shiftrightunsigned(tie, 64 - HASH_BITS)).withColumn("node", node).drop("text_hash")
    nodes, level = [Node(0, shards)], 0
    while nodes := [n for n in nodes if n.shards > 1]:
        table = scratch.table(table.withColumn("node", _split(table, nodes, int(precision * total / shards), room)), f"level{level}")
        scratch.drop("sized" if level == 0 else f"level{level - 1}")
        nodes = [Node(*x) for n in nodes for x in ((n.first, n.shards // 2), (n.first + n.shards // 2, n.shards - n.shards // 2))]
        level += 1
    shard = F.when(F.col("node") < 0, -1 - F.col("node")).otherwise(F.col("node"))
    return total_before(table.withColumn("shard", shard).drop("node"), "slot", F.lit(1), "part", ["doc_id"], ["shard"]).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def document_shards(spark, tables_dir: str, shards: int = 8) -> DataFrame:
    """All documents in shards of near-equal bytes. Another number of shards deals all documents
    anew, so there is no ``grown_shard``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
