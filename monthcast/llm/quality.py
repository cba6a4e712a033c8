"""Text quality by weak supervision.

Every rule looks at one sign of broken text (symbols, repetition, capitals, ...) and votes good,
votes bad or abstains. How far each rule can be trusted is not set by hand: expectation
maximisation estimates from the votes of all documents how often each rule votes each way on good
and on bad text, and a document is judged by the resulting posterior probability of being good.
Votes of n rules take at most 3**n patterns, so the estimate needs only the count of documents per
pattern, however large the corpus is.

Texts that are null or empty have no words: they fail the base limits and are not kept. Rows that
repeat a document are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.scratch import Scratch, text_blocks, utf8

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
CONTINUATION = bytes(range(0x80, 0xC0))

# Texts below this many words, or with a larger share of repeated words, fail whatever the votes.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: bytes, chars: bytes) -> int:
    return len(text.translate(None, chars))


def repeated_word_counts(hashes: np.ndarray, n_words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Per text, the words inside windows of ``window`` words that occur twice or more in it.
    ``hashes`` holds the word hashes of all texts one after the other."""
    total, owner = len(hashes), np.repeat(np.arange(len(n_words)), n_words)
    if total < window:
        return np.zeros(len(n_words), np.int64)
    mixed = np.zeros(total - window + 1, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(window):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : total - window + 1 + k]
            mixed ^= mixed >> np.uint64(29)
        mixed = (mixed + owner[: len(mixed)].astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    starts = np.flatnonzero(owner[: len(mixed)] == owner[window - 1 :])
    mixed = mixed[starts]
    ordered = np.sort(mixed)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(n_words), np.int64)
    at = np.searchsorted(twice, mixed)
    hits = starts[twice[np.minimum(at, len(twice) - 1)] == mixed]
    edges = np.zeros(total + 1, np.int32)
    np.add.at(edges, hits, 1)
    np.add.at(edges, hits + window, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return np.bincount(owner[covered], minlength=len(n_words))


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """What the rules look at, counted over whole texts."""
    words = [t.split() for t in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(hash, chain.from_iterable(words)), np.int64, int(n_words.sum())).view(np.uint64)
    owner = np.repeat(np.arange(len(texts)), n_words)
    same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    lines = [[x for x in t.split(b"\n") if x and not x.isspace()] for t in texts]
    per_text = lambda f: np.fromiter(map(f, texts), np.int64, len(texts))
    return {
        "n_words": n_words,
        "word_chars": per_text(lambda t: _without(t, SPACES + CONTINUATION)),
        "n_symbols": per_text(lambda t: len(t) - _without(t, SYMBOLS)),
        "n_dup_lines": np.fromiter((len(x) - len(set(x)) for x in lines), np.int64, len(texts)),
        "n_repeat_words": repeated_word_counts(hashes, n_words),
        "n_lines": np.fromiter(map(len, lines), np.int64, len(texts)),
        "n_stutters": np.bincount(owner[1:][same], minlength=len(texts)),
        "n_upper": per_text(lambda t: len(t) - _without(t, UPPER)),
        "n_lower": per_text(lambda t: len(t) - _without(t, LOWER)),
        "n_shouts": per_text(lambda t: t.count(b"!")),
        "n_stops": per_text(lambda t: t.count(b".") + t.count(b"?") + t.count(b"!")),
    }


def rule_votes(c: dict[str, np.ndarray]) -> np.ndarray:
    """One column per rule: 1 votes good, 2 votes bad, 0 abstains."""
    words, letters = np.maximum(c["n_words"], 1), np.maximum(c["n_upper"] + c["n_lower"], 1)
    shares = [
        # share of the sign in the text, good up to, bad from
        (c["n_symbols"] / words, 0.05, 0.25),
        (c["n_dup_lines"] / np.maximum(c["n_lines"], 1), 0.35, 0.60),
        (c["n_upper"] / letters, 0.20, 0.50),
        (c["n_shouts"] / words, 0.05, 0.20),
        (c["n_stutters"] / words, 0.05, 0.15),
        (np.abs(np.log2(np.maximum(c["word_chars"], 1) / words / 5.5)), 1.0, 1.6),
        (words / np.maximum(c["n_stops"], 0.5), 60.0, 200.0),
    ]
    return np.stack([np.where(x >= bad, 2, np.where(x <= good, 1, 0)) for x, good, bad in shares], axis=1)


N_RULES = 7


def base_failed(c: dict[str, np.ndarray]) -> np.ndarray:
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])


def vote_pattern(votes: np.ndarray) -> np.ndarray:
    """The votes as one number in base 3."""
    return votes @ (3 ** np.arange(votes.shape[1]))


def fit_posteriors(
    counts: dict[int, int], n_rules: int = N_RULES, rounds: int = 50, max_false_alarm: float = 0.002
) -> dict[int, float]:
    """Posterior probability of good text for each vote pattern.

    ``counts`` holds the documents per pattern. Starts from "any bad vote means bad text", then
    alternates between each rule's rate of bad votes on good and on bad text and the posteriors.
    Abstentions carry no evidence. ``max_false_alarm`` states what a rule is: on good text it
    votes bad at most this often. Without it the two classes can settle on any other contrast in
    the corpus, such as texts with and without a repeated licence line."""
    if not counts:
        return {}
    patterns = np.array(sorted(counts))
    n = np.array([counts[p] for p in patterns], float)
    votes = patterns[:, None] // 3 ** np.arange(n_rules) % 3
    bad, voted = (votes == 2).astype(float), (votes > 0).astype(float)
    good = np.where(bad.any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        detects, alarms = (
            ((n * share) @ bad + 0.5) / ((n * share) @ voted + 1.0) for share in (1 - good, good)
        )
        alarms = np.minimum(alarms, max_false_alarm)
        prior = (n @ good + 1) / (n.sum() + 2)
        log_odds = np.log(prior / (1 - prior)) + bad @ np.log(alarms / detects)
        log_odds += (voted - bad) @ np.log((1 - alarms) / (1 - detects))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
    return dict(zip(patterns.tolist(), good.tolist()))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            c = text_counts(utf8(block.column("text")))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *(pa.array(c[k]) for k in COUNTS), pa.array(base_failed(c)), pa.array(vote_pattern(rule_votes(c)))],
                names=["doc_id", *COUNTS, "base_failed", "votes"],
            )


def _count_schema(docs: DataFrame) -> str:
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return ", ".join([f"doc_id {id_type}", *(f"{k} long" for k in COUNTS), "base_failed boolean", "votes long"])


def _posteriors(counted: DataFrame) -> dict[int, float]:
    """Fits on the vote patterns of all documents (at most ``3**N_RULES`` rows reach the driver)."""
    return fit_posteriors({r[0]: r[1] for r in counted.groupBy("votes").count().collect()})


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts, posterior quality and verdict of every document (``doc_id``, ``text``).

    Returns ``doc_id``, the counts, ``base_failed``, ``quality`` (posterior probability of good
    text) and ``kept``: false if the base limits fail, else ``quality >= threshold``."""
    scratch = Scratch(docs.sparkSession, "quality")
    counted = scratch.table(docs.select("doc_id", "text").mapInArrow(_count_batches, _count_schema(docs)), "counts")
    posteriors = _posteriors(counted)
    good = F.broadcast(docs.sparkSession.createDataFrame(list(posteriors.items()), "votes long, quality double"))
    return (
        counted.join(good, "votes", "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
        .select("doc_id", *COUNTS, "base_failed", "quality", "kept")
    )


def keep_good_text(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns. The rules are counted once to fit
    the estimate and once to filter, so that no text is shuffled or stored."""
    posteriors = _posteriors(docs.select("doc_id", "text").mapInArrow(_count_batches, _count_schema(docs)))
    good = np.array([p for p, quality in posteriors.items() if quality >= threshold], np.int64)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                c = text_counts(utf8(block.column("text")))
                yield block.filter(pa.array(~base_failed(c) & np.isin(vote_pattern(rule_votes(c)), good)))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
