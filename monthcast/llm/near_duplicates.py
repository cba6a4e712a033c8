"""Near-duplicate documents by circulant MinHash.

A document is its set of word shingles. Two permutations of a fixed range make the whole signature:
the first spreads the shingles over the range, the second gives coordinate k when shifted by k
places, so that a shingle's values for all coordinates lie side by side in memory. Documents that
agree in a band of coordinates share a bucket.

Buckets only propose links; each link is confirmed on the full shingle sets. Equal sets are one
candidate. A bucket does not pair up its members: in each of two rounds they are compared with one of
them, and buckets that the first round connects throughout drop out. All documents in the other buckets
go through an exact search: each lists its rarest shingles, as many as it must share one of with any
similar document, and documents of different components that list the same shingle are compared. So
every link between documents that share a bucket counts. With ``BANDS`` and ``ROWS`` as set, a pair at
the threshold of 0.8 misses every bucket with a probability of about two in a million.

A document with fewer words than a shingle has its whole word sequence as its only shingle. Texts
without words, and nulls, have no shingle and no links. Rows that repeat a ``doc_id`` get the same
result each; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from monthcast.llm.components import merge_components
from monthcast.llm.scratch import Scratch, text_blocks, utf8
from monthcast.llm.vocabulary import words_of

BANDS, ROWS = 72, 8
RANGE = 1 << 20


@functools.cache
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and all shifts of the second as rows of one view."""
    rng = np.random.default_rng(42)
    first, second = rng.permutation(RANGE), rng.permutation(RANGE).astype(np.int32)
    around = np.concatenate([second, second[: BANDS * ROWS]])
    return first, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def _mix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
        return x ^ (x >> np.uint64(27))


def shingle_hashes(words: list[bytes], k: int) -> np.ndarray:
    """Distinct hashes of the ``k``-word shingles. Python's own hash of bytes is the same in all
    workers, since Spark starts them with one hash seed."""
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = max(1, len(hashes) - k + 1)
    mixed = np.full(n, min(len(words), k), np.uint64)
    for i in range(min(k, len(words))):
        with np.errstate(over="ignore"):
            mixed = _mix(mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n])
    return np.unique(mixed)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the signature."""
    first, shifts = permutations()
    places = first[(shingles % np.uint64(RANGE)).astype(np.int64)]
    signature = np.full(BANDS * ROWS, RANGE, np.int32)
    for i in range(0, len(places), 256):
        np.minimum(signature, shifts[places[i : i + 256]].min(axis=0), out=signature)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        with np.errstate(over="ignore"):
            keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + row.astype(np.uint64))
    return keys.view(np.int64)


def _sign(docs: DataFrame, k: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                sets = [shingle_hashes(words_of(t), k) for t in utf8(block.column("text"))]
                keys = [band_keys(s) if len(s) else None for s in sets]
                with np.errstate(over="ignore"):
                    same = [int(_mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(same, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "bands"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, n_shingles long, set_key long, bands array<long>")


def are_similar(k: int, percent: int):
    """Whether two texts' sets of ``k``-word shingles have a Jaccard similarity of ``percent``."""

    def shingles(text: str) -> set:
        words = words_of(text.encode())
        return set(zip(*(words[i:] for i in range(k)))) if len(words) >= k else {tuple(words)}

    @F.arrow_udf(BooleanType())
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a, b):
            x, y = shingles(x.as_py()), shingles(y.as_py())
            common = len(x & y)
            found.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(found, pa.bool_())

    return compare


def _propose(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs to test. At first, the leader of a bucket is the member with the most company in all its
    buckets, and a document meets the one leader that it shares most buckets with. Later, every
    bucket draws its own leader, and the documents not connected to it yet meet all of theirs."""
    drawn = F.xxhash64("id", "bucket", F.lit(turn)) if turn else -F.col("company")
    order = F.struct(drawn.alias("order"), "id", "n_shingles", "root")
    leaders = members.groupBy("bucket").agg(F.min(order).alias("leader"))
    pairs = (
        members.join(leaders, "bucket")
        .where("root != leader.root")
        .where(100 * F.least("n_shingles", "leader.n_shingles") >= percent * F.greatest("n_shingles", "leader.n_shingles"))
        .groupBy("id", F.col("leader.id").alias("other"))
        .count()
    )
    if turn:
        return pairs.select("id", "other")
    return pairs.groupBy("id").agg(F.max(F.struct("count", "other"))["other"].alias("other"))


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    now = members.drop("root").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    return now.select(*members.columns)


def _undecided(now: DataFrame) -> DataFrame:
    """The buckets that still hold members of different components."""
    mixed = now.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return now.join(mixed.select("bucket"), "bucket", "left_semi").select(*now.columns)


def _slot_counts(texts: DataFrame, k: int) -> np.ndarray:
    """In how many texts the shingles of each slot occur; a shingle's slot is its remainder by ``RANGE``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RANGE, np.int64)
        for batch in batches:
            for block in text_blocks(batch):
                for text in utf8(block.column("text")):
                    np.add.at(counts, (shingle_hashes(words_of(text), k) % np.uint64(RANGE)).astype(np.int64), 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RANGE, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rare_shingles(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """``shingle``, ``id``, ``root``, ``n`` and ``rest`` of every text (``id``, ``root``, ``text``): its
    rarest shingles, its number of shingles, and how many of them are no rarer than this one.

    All texts sort their shingles alike, so two texts have no more shingles in common than the smaller
    ``rest`` at the first one they share. That one is in both lists if the texts are similar."""
    counts = _slot_counts(texts, k)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                listed, rests, sizes = [], [], []
                for text in utf8(block.column("text")):
                    shingles = shingle_hashes(words_of(text), k)
                    n = len(shingles)
                    often = counts[(shingles % np.uint64(RANGE)).astype(np.int64)]
                    order = np.lexsort((shingles, often))[: n * (100 - percent) // 100 + 1]
                    shared = often[order] > 1
                    listed.append(shingles[order][shared].view(np.int64))
                    rests.append((n - np.arange(len(order)))[shared])
                    sizes.append(n)
                lengths = np.fromiter(map(len, listed), np.int64, len(listed))
                owner = np.repeat(np.arange(len(listed)), lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(listed)), block.column("id").take(pa.array(owner)), block.column("root").take(pa.array(owner)),
                        pa.array(np.array(sizes, np.int64)[owner]), pa.array(np.concatenate(rests)),
                    ],
                    names=["shingle", "id", "root", "n", "rest"],
                )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "root", "text").mapInArrow(pick, f"shingle long, id {id_type}, root {id_type}, n long, rest long")


def _all_candidates(listed: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that can be similar by the shingles they list. Members of a
    shingle's largest component need not meet each other, so only the others look for partners."""
    sizes = listed.groupBy("shingle", "root").count()
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("count", "root"))["root"].alias("top"), F.count(F.lit(1)).alias("roots"))
    held = listed.join(largest.where("roots > 1").drop("roots"), "shingle")
    others = held.where("root != top").select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "root", "n", "rest")))
    return (
        held.join(others, "shingle")
        .where("root != other_root and (root = top or id < other_id)")
        .where((100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("n") + F.col("other_n")))
        .select("id", F.col("other_id").alias("other"))
        .distinct()
    )


def link_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable over links) and
    ``kept`` (whether that is the document itself) of every document (``doc_id``, ``text``)."""
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    signed = scratch.table(_sign(docs, k), "signed")
    sets = scratch.table(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("id")), "sets"
    )
    spread = signed.join(sets.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    spread = spread.select(F.col("doc_id").alias("id"), "n_shingles", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = scratch.table(spread.join(shared, "bucket"), "members")
    company = members.groupBy("id").agg(F.sum("size").alias("company"))
    members = scratch.table(members.drop("size").join(company, "id").withColumn("root", F.col("id")), "members0")
    scratch.drop("members")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(members.select("id"), "id", "left_semi").dropDuplicates(["id"])
    texts = scratch.table(texts, "texts")
    similar, roots = are_similar(k, percent), None

    def link(pairs: DataFrame, name: str) -> bool:
        """Tests the pairs and merges what the similar ones connect; whether there were any."""
        nonlocal roots
        result = (
            scratch.table(pairs, f"pairs-{name}")
            .join(texts, "id")
            .join(texts.select(F.col("id").alias("other"), F.col("text").alias("other_text")), "other")
            .where(similar("text", "other_text"))
        )
        links = scratch.table(result.select(F.col("id").alias("a"), F.col("other").alias("b")), f"links-{name}")
        if found := links.limit(1).count() > 0:
            roots = merge_components(roots, links, scratch, f"roots-{name}")
        return found

    # The first round connects nearly all that belongs together.
    if link(_propose(members, 0, percent), "0"):
        members = scratch.table(_undecided(_with_roots(members, roots)), "members1")
        scratch.drop("members0")
    if link(_propose(members, 1, percent), "1"):
        members = _with_roots(members, roots)
    left = scratch.table(texts.join(members.select("id", "root").distinct(), "id"), "left")
    if left.limit(1).count():
        link(_all_candidates(scratch.table(_rare_shingles(left, k, percent), "listed"), percent), "2")
    if roots is not None:
        sets = sets.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    else:
        sets = sets.withColumn("root", F.col("id"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(sets.select("set_key", "n_shingles", "root"), ["set_key", "n_shingles"], "left")
        .withColumn("component_id", F.coalesce("root", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    dropped = link_near_duplicates(docs, k, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of words."""
    return link_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), k=2)
