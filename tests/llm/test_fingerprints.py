"""The lexicon's band and the likeness of fingerprints, against plain counts on made-up texts."""

from __future__ import annotations

from collections import Counter

import numpy as np

from monthcast.llm.fingerprints import fingerprint_documents, learn_lexicon, likeness_of
from monthcast.llm.vocabulary import word_hashes

RNG = np.random.default_rng(3)
TEXTS = [" ".join(f"w{n}" for n in RNG.zipf(1.3, 80).clip(1, 5000)) for _ in range(300)]


def test_lexicon_is_the_band_of_document_frequencies(spark):
    docs = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string").repartition(3)
    frequency = Counter(w for t in TEXTS for w in set(t.encode().split()))
    band = [w for w, n in frequency.items() if 0.01 * 301 <= n <= 0.2 * 301]
    lexicon = learn_lexicon(docs, 0.01, 0.2)
    assert lexicon.hashes.tolist() == sorted(word_hashes(band).tolist())


def test_edited_texts_are_closer_than_others(spark):
    rows = [(i, t, " ".join(t.split()[:-8])) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    made = fingerprint_documents(docs, ("text", "edited")).orderBy("doc_id").collect()
    near = [likeness_of(r["text_fingerprint"], r["edited_fingerprint"]) for r in made]
    apart = [likeness_of(a["text_fingerprint"], b["text_fingerprint"]) for a, b in zip(made, made[1:])]
    assert np.mean(near) > 0.6 and np.mean(apart) < 0.2
