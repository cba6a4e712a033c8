"""Log-likelihood of whole documents under a recurrent language model of the corpus.

All training documents take part: their words are counted, and every task trains a copy of the model
on the documents it reads, all copies starting from one that has seen a small sample; their average,
weighted by tokens, is the model. It knows the most frequent words one by one. All rarer words are
one token to it, and which rare word it is follows from the counts.

A text is its words (between ASCII white space, A-Z in lower case) and an end token. A null text is
empty: an end token alone. Rows that repeat a document get the same score; an empty table gives an
empty result. Without training documents, every token has probability 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.language import is_held_out
from monthcast.llm.recurrent import RecurrentModel
from monthcast.llm.scratch import Scratch, text_blocks, utf8
from monthcast.llm.vocabulary import lowest_frequency, word_counts, words_of

BLOCK_BYTES = 16_000_000


@dataclass
class Corpus:
    """Counts of the training tokens, and those of the ``common`` words (sorted by falling count)."""

    tokens: int
    distinct: int
    documents: int
    common: dict[bytes, int]


def count_corpus(counts: DataFrame, documents: int, max_common: int) -> Corpus:
    """Words more frequent than a limit, chosen so that at most ``max_common`` of them come to the
    driver and go to every task."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    low = lowest_frequency(counts, max_common)
    common = {bytes(r[0]): r[1] for r in counts.where(F.col("n") >= low).collect()}
    ordered = sorted(common.items(), key=lambda x: (-x[1], x[0]))
    return Corpus(tokens + documents, distinct + (documents > 0), documents, dict(ordered))


class Scorer:
    """Turns texts into the model's tokens: frequent words, the end, and one for all rarer words."""

    def __init__(self, corpus: Corpus, known: int, **model):
        self.corpus = corpus
        named = list(corpus.common.items())[:known]
        left = corpus.tokens - corpus.documents - sum(n for _, n in named)
        counts = [(n, w) for w, n in named] + [(left, "rare"), (corpus.documents, "end")]
        counts.sort(key=lambda x: -x[0])
        places = {w: i for i, (_, w) in enumerate(counts)}
        self.rare, self.end = places.pop("rare"), places.pop("end")
        # A rare word's share among all rare words, one place being left for unseen words.
        self.rare_total = left + (corpus.distinct - len(named) - (corpus.documents > 0)) + 1
        self.base_total = corpus.tokens + corpus.distinct + 1
        # Per common word: the model's token and the count.
        self.number = {w: i for i, w in enumerate(corpus.common)}
        self.token = np.array([places.get(w, self.rare) for w in corpus.common] + [self.rare], np.int32)
        self.log_count = np.log10(np.array([*corpus.common.values(), 0], float) + 1)
        self.model = RecurrentModel(np.array([n for n, _ in counts], float), self.end, **model)

    def encode(self, text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Words, their numbers among the common words (-1: not one of them), and model tokens. Words take
        many times the memory of their tokens, so callers keep those of one text at a time."""
        words = words_of(text)
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int32, len(words))
        tokens = np.full(len(words) + 1, self.end, np.int32)
        tokens[:-1] = self.token[numbers]
        return words, numbers, tokens

    def tokens_of(self, texts: list[bytes]) -> list[np.ndarray]:
        return [self.encode(t)[2] for t in texts]


def train_scorer(training: DataFrame, scorer: Scorer, first_texts: int = 1000, first_steps: int = 600) -> None:
    """Trains ``scorer.model``: first for ``first_steps`` steps on about ``first_texts`` texts on the
    driver, so that all copies start alike, then on all of ``training`` in its tasks."""
    total = max(1, scorer.corpus.documents)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    sample = [bytes(r[0]) for r in training.where(chance < first_texts / total).select(F.encode("text", "utf-8")).collect()]
    if sample:
        tokens = scorer.tokens_of(sample)
        while scorer.model.steps < first_steps:
            scorer.model.train(tokens, width=128)
        scorer.model.moments, scorer.model.steps = [], 0

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            for block in text_blocks(batch, max_bytes=BLOCK_BYTES):
                tokens = scorer.tokens_of(utf8(block.column("text")))
                scorer.model.train(tokens, rate=0.003)
                seen += sum(map(len, tokens))
        if seen:
            flat = scorer.model.weights.flat().astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat), pa.array(np.full(len(flat), seen), pa.int64())],
                names=["at", "value", "seen"],
            )

    # One value per weight comes back, however many tasks there were.
    trained = training.select("text").mapInArrow(train, "at int, value double, seen long")
    rows = trained.groupBy("at").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas()
    if len(rows):
        scorer.model.weights = scorer.model.weights.like(rows.sort_values("at")["value"].to_numpy())


def score_documents(docs: DataFrame, held_out, max_common: int = 150_000, known: int = 1022) -> DataFrame:
    """Scores every document (``doc_id``, ``text``); those for which the column ``held_out`` is true
    are not learned from. See ``document_likelihoods`` for the result."""
    scratch = Scratch(docs.sparkSession, "language-model")
    training = docs.where(~held_out).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = scratch.table(word_counts(training), "counts")
    corpus = count_corpus(counts, training.count(), max_common)
    scorer = Scorer(corpus, known)
    train_scorer(training, scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, max_bytes=BLOCK_BYTES):
                texts, sums, other = [], [], []
                for text in utf8(block.column("text")):
                    words, numbers, tokens = scorer.encode(text)
                    rare, log_counts = tokens[:-1] == scorer.rare, scorer.log_count[numbers]
                    texts.append(tokens)
                    sums.append((len(tokens), (numbers >= 0).sum(), log_counts.sum(), log_counts[rare].sum(), rare.sum()))
                    other.append([words[i] for i in np.flatnonzero(numbers < 0)])
                n_tokens, n_common, log_counts, rare_log_counts, n_rare = map(np.array, zip(*sums))
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"),
                        pa.array(n_tokens),
                        pa.array(n_common),
                        pa.array(log_counts),
                        pa.array(rare_log_counts),
                        pa.array(n_rare),
                        pa.array(scorer.model.score(texts)),
                        pa.array(other, pa.list_(pa.binary())),
                    ],
                    names=["doc_id", "n_tokens", "n_common", "log_counts", "rare_log_counts", "n_rare", "model_score", "words"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, n_tokens long, n_common long, log_counts double, rare_log_counts double, n_rare long, "
        "model_score double, words array<binary>"
    )
    parts = scratch.table(docs.select("doc_id", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    # The words that are not common: each is rare, so joining on them meets no frequent key.
    others = parts.select("row", F.explode("words").alias("word")).join(counts, "word")
    found = others.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("found_log_counts"))
    end_known = int(corpus.documents > 0)
    log_count = F.coalesce("found_log_counts", F.lit(0.0))
    return (
        parts.drop("words").join(found, "row", "left")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            (F.col("n_common") + F.coalesce("found", F.lit(0)) + end_known).alias("n_known"),
            F.lit(corpus.tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts") + log_count + math.log10(corpus.documents + 1) - F.col("n_tokens") * math.log10(scorer.base_total)).alias("base_score"),
            (F.col("model_score") + F.col("rare_log_counts") + log_count - F.col("n_rare") * math.log10(scorer.rare_total)).alias("score"),
        )
    )


def document_likelihoods(spark, tables_dir: str) -> DataFrame:
    """Log10-likelihood of every document, learned from six sevenths of them: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by smoothed token counts alone) and ``score`` (by the model)."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), is_held_out(F.col("doc_id"), 7))
