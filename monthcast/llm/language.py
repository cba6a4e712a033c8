"""Language identification with a small byte convolutional network.

The network reads windows of ``WINDOW`` bytes: byte embeddings, filters of several widths, the
maximum of each filter over the window, then a softmax over the languages. It is trained in numpy
on the driver from a bounded sample of labelled texts (``max_rows`` windows in expectation, spread
evenly over the languages) and applied to every window of every text; the windows' probabilities,
weighted by their bytes, decide on the language of a text.

A text that is null or has no letter is ``und`` with score 0, and so is every text when there is
nothing to learn from. Rows that repeat a text get the same answer; an empty table gives an empty
result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from monthcast.llm.scratch import text_blocks, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights: ``embed`` (256, E), ``filters[width]`` (width, E, F), ``out`` (sum of F + 1, languages)."""

    languages: list[str]
    embed: np.ndarray
    filters: dict[int, np.ndarray]
    out: np.ndarray

    def tables(self) -> dict[int, list[np.ndarray]]:
        """What a byte, or a pair of bytes, adds to each filter at each place under it."""
        made = {}
        for width, w in self.filters.items():
            single = np.einsum("be,kef->kbf", self.embed, w)
            pairs = [(single[k + 1][:, None] + single[k][None]).reshape(65536, -1) for k in range(0, width - 1, 2)]
            made[width] = pairs + ([single[-1]] if width % 2 else [])
        return made

    def probabilities(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of each row of ``windows`` (n, WINDOW) of bytes."""
        places = np.ascontiguousarray(windows.T).astype(np.intp)  # by place first: the maximum then runs over whole rows
        pairs = places[:-1] | (places[1:] << 8)
        pooled = []
        for width, parts in tables.items():
            n = len(places) - width + 1
            total = None
            for i, table in enumerate(parts):
                codes = pairs if len(table) == 65536 else places
                found = table.take(codes[2 * i : 2 * i + n], axis=0)
                total = found if total is None else np.add(total, found, out=total)
            pooled.append(total.max(axis=0))
        return softmax(self.logits(np.concatenate(pooled, axis=1)))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled, 0) @ self.out[:-1] + self.out[-1]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, languages: list[str], embed: int = 8, filters: int = 8, epochs: int = 6, seed: int = 0
) -> ByteNetwork:
    """Adam on the cross entropy of minibatches of windows."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        languages,
        rng.normal(0, 0.5, (256, embed)).astype(np.float32),
        {k: rng.normal(0, (k * embed) ** -0.5, (k, embed, filters)).astype(np.float32) for k in WIDTHS},
        np.zeros((len(WIDTHS) * filters + 1, len(languages)), np.float32),
    )
    params = [net.embed, *net.filters.values(), net.out]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            x, n = windows[rows], len(rows)
            vectors = net.embed[x]
            pooled, places = [], []
            for width, w in net.filters.items():
                under = np.lib.stride_tricks.sliding_window_view(vectors, width, axis=1)  # n, places, E, width
                scores = np.ascontiguousarray(under.transpose(0, 1, 3, 2)).reshape(n, under.shape[1], -1) @ w.reshape(-1, filters)
                places.append(scores.argmax(axis=1))
                pooled.append(scores.max(axis=1))
            pooled = np.concatenate(pooled, axis=1)
            active = np.maximum(pooled, 0)
            off = softmax(net.logits(pooled))
            off[np.arange(n), labels[rows]] -= 1
            off /= n
            d_out = np.concatenate([active.T @ off, off.sum(axis=0, keepdims=True)])
            d_pooled = (off @ net.out[:-1].T) * (pooled > 0)
            d_embed, d_filters = np.zeros_like(net.embed), []
            for i, (width, w) in enumerate(net.filters.items()):
                d = d_pooled[:, i * filters : (i + 1) * filters]
                seen = x[np.arange(n)[:, None, None], places[i][:, :, None] + np.arange(width)]  # n, F, width
                d_filters.append(np.einsum("nfke,nf->kef", net.embed[seen], d))
                np.add.at(d_embed, seen.ravel(), np.einsum("nf,kef->nfke", d, w).reshape(-1, embed))
            step += 1
            for p, g, m, v in zip(params, [d_embed, *d_filters, d_out], first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def as_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows, padded with spaces, and each window's text and bytes of text."""
    padded = [t.lower().ljust(-(-len(t) // WINDOW) * WINDOW) for t in texts]
    counts = np.fromiter((len(p) // WINDOW for p in padded), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), counts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW), owner, np.minimum(lengths[owner] - place * WINDOW, WINDOW)


def sample_windows(labelled: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """One window from each of about ``max_rows`` texts, as many of each language as there are, up
    to an even share. Chosen by hash, so that a rerun takes the same ones."""
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_rows).collect()}
    if not counts:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, np.int64), []
    share = max_rows / len(counts)
    rates = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, share / n))))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64("text", "doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    rows = (
        labelled.where(chance < rates[F.col("lang")])
        .select("lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text"))
        .collect()
    )
    languages = sorted({r["lang"] for r in rows})
    texts = [r["text"].encode()[:WINDOW] for r in rows]
    return (
        np.frombuffer(b"".join(t.lower().ljust(WINDOW) for t in texts), np.uint8).reshape(-1, WINDOW),
        np.array([languages.index(r["lang"]) for r in rows], np.int64),
        languages,
    )


def learn_languages(labelled: DataFrame, max_rows: int = 4000) -> ByteNetwork | None:
    """Trains on ``labelled`` (``doc_id``, ``text``, ``lang``); None if no row has a text and a label."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    windows, labels, languages = sample_windows(rows, max_rows)
    return train_network(windows, labels, languages) if languages else None


PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def predict_language(text: Column, network: ByteNetwork | None) -> Column:
    """Struct of ``lang_pred`` and ``score``, the probability of that language."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        tables, names, scores = network.tables(), [], []
        for block in text_blocks(pa.RecordBatch.from_arrays([texts], names=["text"])):
            windows, owner, weight = as_windows(utf8(block.column("text")))
            total = np.zeros((block.num_rows, len(network.languages)))
            for i in range(0, len(windows), 256):
                part = network.probabilities(windows[i : i + 256], tables)
                np.add.at(total, owner[i : i + 256], part * weight[i : i + 256, None])
            total /= np.maximum(total.sum(axis=1, keepdims=True), 1)
            names.append(total.argmax(axis=1))
            scores.append(total.max(axis=1))
        picked = np.concatenate(names) if names else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(network.languages, pa.string()).take(pa.array(picked)), pa.array(np.concatenate(scores) if scores else np.zeros(0))],
            names=["lang_pred", "score"],
        )

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def is_held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(docs: DataFrame, max_rows: int = 4000) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` of every document; the network learns from
    the labelled documents outside the held-out quarter."""
    held_out = is_held_out(F.col("doc_id"), 4)
    network = learn_languages(docs.where(~held_out), max_rows)
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), network).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def keep_known_languages(docs: DataFrame, min_score: float = 0.3, max_rows: int = 4000) -> DataFrame:
    """The documents whose language is found with at least ``min_score``, with all their columns.
    Texts without a letter go; without any labelled text all others stay."""
    network = learn_languages(docs, max_rows)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predict_language(F.col("text"), network)["score"] >= min_score)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
