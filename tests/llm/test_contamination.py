"""Benchmark passages in made-up texts, against a search that compares every window with every item."""

from __future__ import annotations

import re

import numpy as np
import pytest

from monthcast.llm.contamination import find_contamination, remove_contamination

RNG = np.random.default_rng(11)
WORDS = ["al", "be", "ço", "d1", "e"]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


# Made-up benchmark items and documents: planted passages, odd cases and plain text of few words.
ITEMS = [(1, prose(25)), (2, prose(12)), (10, "Only, four! words? HERE"), (3, None), (4, " ... "), (2, prose(11)), (5, "al be ço d1 e al be ço d1 e al")]
DOCS = [
    (1, "before " + ITEMS[0][1].replace("al", "AL").replace(" ", " -- ") + " after"), (2, None), (3, ""), (4, "?!\n"), (5, "x only four words here y only FOUR words"),
    (6, "al be ço d1 e " * 500), (6, "al be ço d1 e " * 500), (7, " ".join(ITEMS[1][1].split()[:9])), *((10 + i, prose(400)) for i in range(60)),
]


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text: str | None) -> tuple[int, set[int], list[str]]:
    words, hit, items = words_of(text), set(), set()
    for item, passage in ITEMS:
        held = words_of(passage)
        size = min(10, len(held))
        windows = {tuple(held[i : i + size]) for i in range(len(held) - size + 1)} if held else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                items.add(str(item))
    return len(words), hit, sorted(items)


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(*d, 7, "kept") for d in DOCS], "doc_id long, text string, n_words int, row string").repartition(3)
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_bytes", [8_000_000, 60])
def test_hits_match_brute_force(tables, max_bytes):
    found = find_contamination(*tables, max_bytes=max_bytes).collect()
    assert len(found) == len(DOCS) and any(r["spans"] for r in found) and not all(r["spans"] for r in found)
    for r in found:
        hit = {i for first, last in r["spans"] for i in range(first, last)}
        assert (r["n_words"], hit, r["items"]) == brute_force(r["text"]) and r["row"] == "kept"


def test_passages_are_cut_and_other_text_stays(tables):
    docs, items = tables
    clean = remove_contamination(docs, items)
    assert clean.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts[1] == "before after" and texts[2] is None and texts[4] == "?!\n" and texts[5] == "x y only FOUR words"
    assert all(texts[i] == t for i, t in DOCS if not brute_force(t)[1])


def test_contaminated_documents_are_left_out(tables):
    kept = remove_contamination(*tables, whole_documents=True)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, t in DOCS if not brute_force(t)[1])


def test_empty_tables(tables):
    docs, items = tables
    assert find_contamination(docs.limit(0), items).count() == 0
    found = find_contamination(docs, items.limit(0)).collect()
    assert len(found) == len(DOCS) and not any(r["spans"] or r["items"] for r in found)
