"""Spelling variants in made-up texts, against comparing every pair of words."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from monthcast.llm.spelling import MAX_LETTERS, count_words, group_spellings

RNG = np.random.default_rng(3)
ROOTS = ["".join(RNG.choice(list("aabcéÿ"), RNG.integers(6, 12))) for _ in range(60)] + ["l" * 9, "x" * 45, "ab" * 20, "ab" * 19 + "a", "qwertzuiop"]


def variant(word: str) -> str:
    """A made-up misspelling: a letter lost, doubled or replaced."""
    at = int(RNG.integers(len(word)))
    return [word[:at] + word[at + 1 :], word[:at] + word[at] + word[at:], word[:at] + "b" + word[at + 1 :]][RNG.integers(3)]


LONG = "z" * 3000 + "y"
TEXTS = [" ".join(r if RNG.random() < 0.6 else variant(r) for r in RNG.choice(ROOTS, 150)) for _ in range(60)]
TEXTS += [None, "", "123 !!", f"{LONG} {LONG}", f"z{LONG}-z{LONG}", ("QWERTZUIOP " * 300), "qwertzuio " * 25, "qwertzui " * 2, "Éclairs Éclairs éclairs éclairs"]


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and a[i + 1 :] == b[i + (len(a) == len(b)) :]


def expected() -> dict[str, tuple]:
    counts: Counter[str] = Counter()
    for doc, text in enumerate(TEXTS):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            counts[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if words[v] >= 10 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n int, word string").repartition(4)


def test_variants_match_brute_force(docs):
    rows, wanted = group_spellings(count_words(docs, held=50)).collect(), expected()
    assert {r["word"]: tuple(r)[1:] for r in rows} == wanted and len(rows) == len(wanted)
    assert any(len(w) > MAX_LETTERS and v[3] for w, v in wanted.items()) and any(v[0] and v[0] != v[1] for v in wanted.values())


def test_empty_table(docs):
    assert group_spellings(count_words(docs.limit(0))).count() == 0
