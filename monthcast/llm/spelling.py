"""Groups of spelling variants: words of a corpus that are one edit apart.

All words are held as one trie in a table: a row per node and step, where a step is the next two letters
below the node. The search walks the trie level by level. A state is (word, position in it, node, edits):
words without an edit so far stand on their own path; there they may replace a letter or leave one out,
and then have to follow the trie letter by letter to the end of another word. What does not find its next
step drops out, so the frontier stays small. Inserted letters need no steps of their own, since the longer
of two words finds the shorter one.

An edit leaves either the first or the second half of a word as it is. So every word stands in the trie
forwards and backwards, and edits start only behind the first half, where few words share a node.

Words longer than ``MAX_LETTERS`` would need a level for every letter. They are found by another exact
way: two words are one edit apart if they are equal once each has lost a letter at the same place, or one
of them has.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.scratch import Scratch, text_blocks, utf8

MAX_LETTERS = 40
END = "."  # below every letter
LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")


def misspelled(word: str, number: int) -> str:
    """``word`` without the letter that ``number`` picks."""
    at = number % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2, drop_one_in: int = 31, held: int = 300_000) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences in whole texts.

    Words are runs of Latin letters, A-Z in lower case. With ``drop_one_in``, a run loses a letter where
    the CRC-32 of ``<doc_id>:<run>`` is divisible by it (0: never); this puts known misspellings into a clean
    corpus. A null text has no words. Tasks sum up before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for block in text_blocks(batch):
                for doc, text in zip(block.column("doc_id").to_pylist(), utf8(block.column("text"))):
                    runs, start = Counter(LETTER_RUN.findall(text.lower().decode())), zlib.crc32(f"{doc}:".encode())
                    for run, n in runs.items():
                        if drop_one_in and len(run) >= min_letters and not (h := zlib.crc32(run.encode(), start)) % drop_one_in:
                            run = misspelled(run, h)
                        if len(run) >= min_letters:
                            counts[run] += n
                    if len(counts) > held:
                        yield as_rows(counts)
                        counts.clear()
        yield as_rows(counts)

    def as_rows(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(path: str, at: Column, many: int) -> Column:
    """``many`` letters of a path from position ``at`` (0: the first letter of its word)."""
    return F.substring(F.col(path), at + 2, F.lit(many))


def _paths(words: DataFrame) -> DataFrame:
    """Every word twice, as a path from one of two roots to an end: forwards and backwards."""
    ends = F.lit(END * 2)
    both = F.array(F.concat(F.lit(">"), "word", ends), F.concat(F.lit("<"), F.reverse("word"), ends))
    return words.select(F.explode(both).alias("path"), F.length("word").alias("letters"))


def _word_of(path: Column) -> Column:
    word = F.regexp_replace(path, "[<>.]", "")
    return F.when(path.startswith("<"), F.reverse(word)).otherwise(word)


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (``a``, ``b``) of different words in ``words`` (``word``, distinct) that are one inserted, deleted or
    replaced letter apart; each pair once."""
    paths = scratch.table(_paths(words.where(F.length("word") <= MAX_LETTERS)), "paths")
    first, last = paths.agg(F.min(F.floor(F.col("letters") / 2)), F.max("letters")).first()
    depth = F.explode(F.sequence(F.floor(F.col("letters") / 2).cast("int"), "letters")).alias("depth")
    steps = paths.select("path", depth).select(
        "depth",
        F.substring("path", F.lit(1), F.col("depth") + 1).alias("node"),
        _letters("path", F.col("depth") + 1, 1).alias("second"),
        _letters("path", F.col("depth"), 1).alias("letter"),
    )
    where = scratch.path("trie")
    nodes = steps.distinct()
    nodes.write.partitionBy("depth").parquet(where)
    trie = words.sparkSession.read.schema(nodes.schema).parquet(where)

    found, waiting = [], {}
    for level in range(first, last + 1) if last else ():
        # Words on their own path: another letter in place of the next one, or the next one left out.
        here, position = F.lit(level), F.lit(level + 1)
        own = paths.where((F.floor(F.col("letters") / 2) <= level) & (F.col("letters") > level))
        replace = own.select(
            "path", F.lit(level + 2).alias("position"), _letters("path", position, 1).alias("second"),
            F.lit(None).cast("string").alias("next"), _letters("path", here, 1).alias("above"),
        )
        leave_out = own.where(_letters("path", here, 1) != _letters("path", position, 1)).select(
            "path", F.lit(level + 3).alias("position"), _letters("path", F.lit(level + 2), 1).alias("second"),
            _letters("path", position, 1).alias("next"), F.lit(None).cast("string").alias("above"),
        )
        states = replace.union(leave_out).withColumn("node", F.substring("path", F.lit(1), F.lit(level + 1)))
        if level in waiting:
            at = F.col("position")
            edited = waiting.pop(level).where(~F.col("node").endswith(END)).select(
                "path", (at + 2).alias("position"), _letters("path", at + 1, 1).alias("second"),
                _letters("path", at, 1).alias("next"), F.lit(None).cast("string").alias("above"), "node",
            )
            states = states.union(edited)
        below = trie.where(F.col("depth") == level).drop("depth")
        # A replacement is looked for in one direction only: by a letter further on in the alphabet.
        fits = F.coalesce(F.col("letter") == F.col("next"), F.col("letter") > F.col("above"))
        reached = states.join(below, ["node", "second"]).where(fits).select("path", "position", F.concat("node", "letter", "second").alias("node"))
        waiting[level + 2] = scratch.table(reached, f"level-{level}")
        found.append(waiting[level + 2].where(F.col("node").endswith(END)).select(_word_of(F.col("path")).alias("a"), _word_of(F.col("node")).alias("b")))
    if words.where(F.length("word") > MAX_LETTERS).limit(1).count():
        found.append(_near_long_words(words.where(F.length("word") >= MAX_LETTERS)))
    pairs = words.sparkSession.createDataFrame([], "a string, b string")
    for part in found:
        pairs = pairs.union(part)
    return pairs.distinct()


def _shortened_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word a sum of its letters without the one at each ``place``, and that of all (place -1)."""
    base = 0x9E3779B97F4A7C15
    back = np.uint64(pow(base, -1, 1 << 64))
    for batch in batches:
        for number, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
            letters = np.frombuffer(word.encode("latin-1"), np.uint8).astype(np.uint64) + np.uint64(0xBF58476D1CE4E5B9)
            with np.errstate(over="ignore"):
                upto = np.cumsum(letters * np.multiply.accumulate(np.full(len(letters), base, np.uint64)))
                before = np.concatenate([np.zeros(1, np.uint64), upto[:-1]])
                sums = np.concatenate([upto[-1:], before + (upto[-1] - upto) * back])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sums), number)), pa.array(np.arange(-1, len(letters))), pa.array(sums.view(np.int64))], names=["id", "place", "sum"]
            )


def _near_long_words(words: DataFrame) -> DataFrame:
    """``near_words`` by letters left out. Equal sums propose pairs, which are then compared letter by letter."""
    known = words.select(F.xxhash64("word").alias("id"), "word")
    sums = known.mapInArrow(_shortened_sums, "id long, place long, sum long")
    a, b = (sums.select(F.col("id").alias(x), F.col("place").alias(f"{x}_place"), "sum") for x in "ab")
    same_place = (F.col("a_place") == F.col("b_place")) & (F.col("a") < F.col("b"))
    proposed = a.where("a_place >= 0").join(b, "sum").where(same_place | (F.col("b_place") == -1))
    pairs = proposed.groupBy("a", "b", "b_place").agg(F.min("a_place").alias("place")).select("a", "b", "place", (F.col("b_place") == -1).alias("whole"))
    left, right = (known.select(F.col("id").alias(x), F.col("word").alias(f"{x}_word")) for x in "ab")

    def without_letter(word: str) -> Column:
        at = F.col("place").cast("int")
        return F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))

    equal = without_letter("a_word") == F.when(F.col("whole"), F.col("b_word")).otherwise(without_letter("b_word"))
    return pairs.join(left, "a").join(right, "b").where(equal).select(F.col("a_word").alias("a"), F.col("b_word").alias("b"))


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word of ``words`` (``word``, ``n``; distinct) with its usual form.

    ``form`` is the near word with the largest ``n`` (equal ones: the first in code-point order), if it occurs
    ``ratio`` times as often; ``root`` follows forms to the last one. Also ``n``, ``n_near`` (near words) and ``form_n``."""
    scratch = Scratch(words.sparkSession, "spelling")
    words = scratch.table(words.select("word", "n"), "words")
    pairs = near_words(words, scratch)
    both = pairs.union(pairs.select("b", "a"))
    counted = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = counted.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form"))).alias("top")
    )
    usual = -F.col("top.less") >= ratio * F.col("n")
    formed = scratch.table(
        words.join(best, "word", "left").select(
            "word", F.when(usual, F.col("top.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("top.less")).alias("form_n"),
        ),
        "forms",
    )
    # Each form is ``ratio`` times as frequent as the word before it, so a chain is short; a step doubles its reach.
    roots, step = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step, moved = step + 1, roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = scratch.table(moved, f"roots-{step}")
        roots = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, with one letter dropped in some of them."""
    return group_spellings(count_words(spark.read.parquet(f"{tables_dir}/documents.parquet")))
