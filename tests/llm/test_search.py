"""Ranked search of made-up texts against scoring every pair of an item and a document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from monthcast.llm.search import search_texts

RNG = np.random.default_rng(5)
WORDS = np.array([f"w{i}é" if i % 5 == 0 else f"W{i}" for i in range(400)])
SHARES = 1 / np.arange(1, 401)


def prose(n: int) -> str:
    return ", ".join(RNG.choice(WORDS, n, p=SHARES / SHARES.sum()))


# Made-up documents: copies that tie, a very long one, null, empty and wordless ones, a repeated row.
TEXTS = [prose(int(n)) for n in RNG.integers(3, 80, 3000)]
DOCS = [*enumerate(TEXTS, 100), *((i, TEXTS[7]) for i in range(30, 0, -1)), (40, prose(20_000)), (41, None), (42, ""), (43, "--"), (44, TEXTS[8]), (44, TEXTS[8])]
ITEMS = [(i, prose(int(n))) for i, n in enumerate(RNG.integers(1, 40, 50))] + [(60, TEXTS[7]), (61, None), (62, "!"), (63, "unseen"), (64, "w5é " * 50 + "unseen")]


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force() -> list[tuple[int, int, int, int]]:
    docs = [(i, Counter(t), len(t)) for i, text in DOCS if (t := terms(text))]
    n_docs, length, df = len(docs), sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    out = []
    for item, text in ITEMS:
        scored = []
        for doc, counts, n in docs:
            m = 25 + 75 * n * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms(text) if t in counts
            )
            scored.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:10], 1) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("max_bytes", [500_000, 2_000])
def test_best_documents_match_brute_force(spark, max_bytes):
    docs = spark.createDataFrame([(*d, 1, "x") for d in DOCS], "doc_id long, text string, n int, item string").repartition(5)
    items = spark.createDataFrame([(*i, 0) for i in ITEMS], "item_id long, text string, score int")
    found = search_texts(docs, items, sample=500, max_bytes=max_bytes)
    assert sorted(map(tuple, found.collect())) == brute_force()
    assert search_texts(docs.limit(0), items).count() == search_texts(docs, items.limit(0)).count() == 0
