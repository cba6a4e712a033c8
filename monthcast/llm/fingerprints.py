"""Document fingerprints from terms of medium rarity (I-Match with several lexicons).

The lexicon holds the terms whose inverse document frequency lies in a band: not the words that
every text has, and not the ones that hardly any other text could share. A fingerprint hashes the
sorted distinct lexicon terms of a text once for each of several random subsets of the lexicon, so
that an edit changes some of the hashes and leaves the others. Subsets come in densities from all
terms down to one in 2**15; a text uses the two at which about one of its terms falls into a subset.

Equal texts have equal fingerprints. A text without any lexicon term is hashed as a whole, and a
null text counts as empty. Rows that repeat a text get the same fingerprint; an empty table gives an
empty lexicon and an empty result. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from monthcast.llm.scratch import text_blocks, utf8
from monthcast.llm.vocabulary import word_counts, word_hashes, words_of

SUBSETS = 32
DENSITIES = 16


def _mix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Lexicon:
    """Hashes of the terms in sorted order, the place of each, and how sparse a subset it still belongs to."""

    number: dict[int, int]
    hashes: np.ndarray
    depth: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Lexicon:
        hashes = np.sort(hashes)
        drawn = _mix(hashes[:, None] + np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        share = (drawn >> np.uint64(11)).astype(float) / 2**53
        depth = np.minimum(-np.log2(np.maximum(share, 2.0**-DENSITIES)), DENSITIES).astype(np.uint8)
        return cls({h: i for i, h in enumerate(hashes.tolist())}, hashes, depth)

    def fingerprint(self, text: bytes) -> str:
        words = set(words_of(text))
        found = set(map(self.number.get, word_hashes(words).tolist()))
        found.discard(None)
        if not found:
            return "w" + hashlib.blake2b(b" ".join(sorted(words)), digest_size=8).hexdigest()
        terms = np.sort(np.fromiter(found, np.int64, len(found)))
        density = min(int(np.log2(len(terms))), DENSITIES - 1)
        depth, hashes = self.depth[terms], self.hashes[terms]
        parts = []
        for d in (density, density + 1):
            # The hashes of a subset's terms in sorted order, folded into one.
            inside = depth >= d
            with np.errstate(over="ignore"):
                place = np.cumsum(inside, axis=0).astype(np.uint64)
                folded = _mix((hashes[:, None] * (2 * place + np.uint64(1)) * inside).sum(axis=0, dtype=np.uint64))
            codes = np.where(inside.any(axis=0), folded % np.uint64(65535) + np.uint64(1), np.uint64(0))
            parts.append(f"{d:02x}" + codes.astype(">u2").tobytes().hex())
        return "".join(parts)


def learn_lexicon(docs: DataFrame, min_share: float = 0.0005, max_share: float = 0.1) -> Lexicon:
    """The terms that between ``min_share`` and ``max_share`` of the documents hold, counted over all of them.

    The band bounds the lexicon at any corpus size: it has at most as many terms as a document has
    distinct words on average, divided by ``min_share``."""
    n_docs = docs.count()
    band = F.col("n").between(F.lit(min_share * n_docs), F.lit(max_share * max(n_docs, 10)))
    terms = word_counts(docs, per_document=True, hashed=True).where(band).select("word").collect()
    return Lexicon.of(np.array([r[0] for r in terms], np.int64).view(np.uint64))


def fingerprint(text: Column, lexicon: Lexicon) -> Column:
    @F.arrow_udf(StringType())
    def of(texts: pa.Array) -> pa.Array:
        blocks = text_blocks(pa.RecordBatch.from_arrays([texts], names=["text"]))
        return pa.array([lexicon.fingerprint(t) for b in blocks for t in utf8(b.column("text"))], pa.string())

    return of(text)


def likeness_of(a: str, b: str) -> float:
    """Share of equal hashes among the subsets that hold a term of either text, at the density the
    two fingerprints share; the higher one if they share both."""
    if a == b:
        return 1.0
    if a[0] == "w" or b[0] == "w":
        return 0.0
    half, best = 2 + 4 * SUBSETS, 0.0
    for x in (a[:half], a[half:]):
        for y in (b[:half], b[half:]):
            if x[:2] == y[:2]:
                pairs = [(x[i : i + 4], y[i : i + 4]) for i in range(2, half, 4)]
                held = [p == q for p, q in pairs if p != "0000" or q != "0000"]
                best = max(best, sum(held) / len(held) if held else 0.0)
    return best


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprints from 0 to 1; null if one of them is null."""
    return pa.array([None if x is None or y is None else likeness_of(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def fingerprint_documents(docs: DataFrame, text_cols: tuple[str, ...] = ("text",)) -> DataFrame:
    """Adds ``<column>_fingerprint`` for each text column; the lexicon is learned from the first."""
    lexicon = learn_lexicon(docs.select(F.col(text_cols[0]).alias("text")))
    return docs.withColumns({f"{c}_fingerprint": fingerprint(F.col(c), lexicon) for c in text_cols})
