"""Corpus operators on small made-up tables: null, empty and long texts, repeated rows, columns with
clashing names, empty tables; results against brute force, exact round trips and library encoders."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthcast.llm import bpe, fingerprints, html_text, language, language_model, near_duplicates, packing, quality, sharding, token_files
from monthcast.llm.tokens import WordEncoder, tokenizer_file

# Made-up texts: two invented "languages", copies, a near copy, junk, and odd rows.
RNG = np.random.default_rng(7)
SYLLABLES = {"aa": ["the", "ing", "er", "on", "st"], "bb": ["queux", "ça", "é", "ou", "ère"]}


def prose(lang: str, words: int) -> str:
    return " ".join("".join(RNG.choice(SYLLABLES[lang], RNG.integers(1, 5))) + "." * (i % 9 == 8) for i in range(words))


BASE = prose("aa", 200)
TEXTS = [
    (0, BASE, "aa"), (1, BASE, "aa"), (2, BASE.replace("the", "zz", 1), "aa"), (3, None, "aa"), (4, "", None), (5, "  \n ", "bb"),
    (6, "Word", "aa"), (7, "### *** " * 30, "bb"), (8, prose("bb", 6000), "bb"), (9, "a  b \n c\td 'll <|endoftext|> 漢字 😀", None),
    (9, "a  b \n c\td 'll <|endoftext|> 漢字 😀", None), *((10 + i, prose(lang, 60), lang) for i in range(40) for lang in [["aa", "bb"][i % 2]]),
]


@pytest.fixture(scope="module")
def docs(spark):
    extra = ", ".join(f"{c} string" for c in ("size", "part", "node", "bucket", "id", "root", "votes", "n", "word", "row"))
    rows = [(*t, *("x" * 10)) for t in TEXTS]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, {extra}").repartition(3)


def text_of() -> dict[int, str]:
    return {i: t or "" for i, t, _ in TEXTS}


def test_quality_counts_and_verdicts(docs):
    rows = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    assert (rows[3]["n_words"], rows[3]["kept"], rows[6]["base_failed"], rows[7]["n_symbols"]) == (0, False, True, 180)
    assert rows[7]["n_repeat_words"] == 60 and rows[9]["word_chars"] == len("".join(text_of()[9].split()))
    assert rows[0]["kept"] and rows[8]["kept"] and not rows[7]["kept"]
    kept = quality.keep_good_text(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.select("doc_id").collect()} == {i for i, r in rows.items() if r["kept"]}


def test_repeated_words_match_brute_force():
    words = [int(x) for x in RNG.integers(0, 3, 60)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(56))
    covered = {i + k for i in range(56) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    assert quality.repeated_word_counts(np.array(words, np.uint64), np.array([60])).tolist() == [len(covered)]


def test_language_is_found_on_held_out_texts(docs):
    rows = {r["doc_id"]: r for r in language.identify_languages(docs).collect()}
    assert rows[3]["lang_pred"] == rows[4]["lang_pred"] == rows[7]["lang_pred"] == "und"
    held_out = [(i, lang) for i, _, lang in TEXTS if i >= 10 and zlib.crc32(str(i).encode()) % 4 == 2]
    assert held_out and all(rows[i]["held_out"] and rows[i]["lang_pred"] == lang for i, lang in held_out)


def test_sql_bpe_matches_tiktoken_and_decodes(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    encoding = tiktoken.Encoding("check", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.encode_texts(docs, path).collect():
        text = text_of()[row["doc_id"]]
        ids = encoding.encode_ordinary(text)
        assert row["n_tokens"] == len(ids) and row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_sql_bpe_of_very_long_pieces():
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    encoding = tiktoken.Encoding("check", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    letters = "".join(np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz"), 100_000))
    pieces = ["a" * 100_000, "-" * 99_999, " " * 100_001, "ing" * 5000, letters, "é" * 3001, "the"]
    for piece, found in bpe.SqlEncoder(path).encode_pieces(pieces).items():
        ids, decoded = found.split("|")
        assert list(map(int, ids.split())) == encoding.encode_ordinary(piece) and bytes.fromhex(decoded) == piece.encode()


def library_ids(name: str) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in text_of().items()}


def test_token_table_round_trip(docs, spark, tmp_path):
    expected, path = library_ids("word_bpe_49k.json"), str(tmp_path / "ids")
    token_files.write_token_table(docs, path, tokenizer_file("word_bpe_49k.json"), 2)
    one = token_files.read_token_table(spark, path, [8]).collect()
    assert [r["ids"] for r in one] == [expected[8].tolist()]
    start = 0
    for r in token_files.token_extents(token_files.read_token_table(spark, path)).orderBy("start").collect():
        ids = expected[r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("remember", [0, 20, 100_000])
def test_word_encoder_matches_the_library_whatever_it_remembers(name, remember):
    expected, encoder = library_ids(name), WordEncoder(tokenizer_file(name), remember)
    for group in ([8, 3], [0, 4, 9, 5], [3], [8, 2, 7, *range(10, 50)], []):
        ids, starts = encoder.encode(pa.array([text_of()[i] or None for i in group], pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [expected[i][:-1].tolist() for i in group]


def test_word_encoder_remembers_words_in_little_memory():
    letters, n = np.array(list("abcdefghij")), 300_000
    words = ["".join(letters[list(map(int, f"{i:06d}"))]) for i in range(n)]  # made-up words
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"), n)
    texts, arrow = pa.array([" ".join(words)]), pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(texts)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held < 200 * n


def test_packing_places_every_token_once(docs):
    expected, rows = library_ids("byte_bpe_50k.json"), packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2).collect()
    used = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += r["length"]
        assert zlib.crc32(expected[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
    total = sum(len(expected[i]) for i, _, _ in TEXTS)
    assert sum(used.values()) == total and max(used.values()) <= 1024 and len(used) <= math.ceil(total / 1024) + 2


@pytest.mark.parametrize("n, high", [(20_000, 1023), (300, 1023), (3000, 90)])
def test_packing_plan_is_near_the_bound(n, high):
    lengths = Counter(RNG.integers(1, high + 1, n).tolist())
    plan = packing.plan_packing(lengths, 1024)
    assert {k: v for k, v in plan.ranks.items() if v} == lengths
    assert plan.sequences <= 1.05 * sum(k * v for k, v in lengths.items()) / 1024 + 2


def test_shards_are_balanced_and_keep_copies_together(docs):
    rows = sharding.shard_documents(docs.where("doc_id != 8"), 4, heavy=0.9).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == len(TEXTS) - 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 2 * sum(sizes.values()) / 4
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert shard[0] == shard[1]


def test_a_large_group_of_copies_fits_into_one_shard(spark):
    # Made-up texts: copies of one that fill half a shard, of another that fill more than two, and others.
    texts = ["half a shard " * 10] * 50 + ["more than two shards " * 10] * 200 + [prose("aa", n) for n in RNG.integers(5, 60, 400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows, sizes, shards = sharding.shard_documents(docs, 8).collect(), Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(rows) == len(texts) and len(sizes) == 8 and max(sizes.values()) < 1.05 * sum(sizes.values()) / 8
    assert {t for t, s in shards.items() if len(s) > 1} == {texts[50]}


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for i, text in text_of().items():
        words = text.encode().lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    rows = {r["doc_id"]: r for r in near_duplicates.link_near_duplicates(docs, k=2).collect()}
    for i, s in sets.items():
        linked = [j for j, t in sets.items() if s and t and 100 * len(s & t) >= 80 * len(s | t)]
        assert rows[i]["n_shingles"] == len(s) and rows[i]["component_id"] == min([i, *linked])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and not {1, 2} & {r[0] for r in kept.select("doc_id").collect()}


def test_links_inside_a_crowded_bucket_are_found(spark):
    # Made-up texts: all share a passage and so their buckets, but only a few pairs are similar enough.
    passage, texts = [f"p{i}" for i in range(200)], {}
    for i in range(400):
        pair = [f"c{i // 2}a", f"c{i // 2}b"] if i < 20 else [f"d{i}a", f"d{i}b"]
        texts[i] = " ".join(passage + pair + [f"o{i}-{j}" for j in range(24)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r["component_id"] for r in near_duplicates.link_near_duplicates(docs, k=1).collect()}
    assert rows == {i: i - i % 2 if i < 20 else i for i in texts}


def test_fingerprints_survive_edits(docs):
    rows = {r["doc_id"]: r["text_fingerprint"] for r in fingerprints.fingerprint_documents(docs, ("text",)).collect()}
    assert rows[0] == rows[1] and rows[3] == rows[4] and fingerprints.likeness_of(rows[0], rows[2]) > 0.5
    assert fingerprints.likeness_of(rows[0], rows[8]) < 0.3


def test_language_model_counts_and_beats_them(docs):
    rows = language_model.score_documents(docs, F.col("doc_id") % 7 == 2).collect()
    words = {i: [*t.encode().lower().split(), None] for i, t in text_of().items()}
    counts = Counter(w for i, _, _ in TEXTS if i % 7 != 2 for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = words[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_language_model_reads_texts_in_little_memory():
    scorer = language_model.Scorer(language_model.Corpus(110, 3, 10, {b"the": 60, b"thing": 40}), 1)
    texts, words = [b"the Thing other " * 1000] * 200, 3000 * 200
    tracemalloc.start()
    tokens = scorer.tokens_of(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(map(len, tokens)) == words + 200 and peak < 10 * words
    assert tokens[0].tolist() == [*[scorer.token[0], scorer.rare, scorer.rare] * 1000, scorer.end]


def test_main_text_of_a_page(spark):
    html = (  # a made-up page
        "<body><nav><a href=/>Home</a></nav><div class=content><h2>Title</h2><p>First &amp; best, with 3 < 4.<p>Short."
        "<div class='ad'>Buy this very good thing now, it really is a very good thing for you.</div><p>Last\n paragraph.</div>"
        "<div id=comments><p>I liked this story very much, says a reader here.</div><footer>(c)"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "plain")], "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in html_text.extract_main_text(pages).collect()}
    assert rows[1]["text"] == "Title\n\nFirst & best, with 3 < 4.\n\nShort.\n\nLast paragraph."
    assert (rows[2]["text"], rows[3]["n_chars"], rows[4]["text"]) == ("", 0, "plain")


def test_cut_matches_brute_force():
    for _ in range(60):
        n = int(RNG.integers(1, 9))
        scores = RNG.uniform(-2, 2, n).tolist()
        edges = {(i, j): float(RNG.uniform(0, 1)) for i in range(n) for j in range(i + 1, min(n, i + 4))}

        def cost(content: set[int]) -> float:
            wrong = sum(abs(x) for i, x in enumerate(scores) if (x > 0) != (i in content))
            return wrong + sum(c for (i, j), c in edges.items() if (i in content) != (j in content))

        best = min(cost({i for i in range(n) if mask >> i & 1}) for mask in range(2**n))
        assert math.isclose(cost(html_text.content_side(scores, edges)), best, abs_tol=1e-6)


def test_main_text_of_a_page_with_very_many_blocks():
    # A made-up page; a cut that grew with the square of the blocks would take minutes.
    html = "<main>" + "".join(f"<p>Paragraph {i} has some words.<div class=ad>Buy</div>" for i in range(30_000))
    assert html_text.main_text(html).count("\n\n") == 29_999


def test_empty_tables_give_empty_results(docs, spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string")
    none, byte = docs.limit(0), tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_table(none, str(tmp_path / "ids"), byte, 2)
    for result in (
        quality.judge_quality(none), quality.keep_good_text(none), language.identify_languages(none), language.keep_known_languages(none),
        bpe.encode_texts(none, os.path.join(os.path.dirname(byte), "byte_bpe_50k.tiktoken")), packing.pack_documents(none, byte, 2),
        sharding.shard_documents(none, 8), near_duplicates.link_near_duplicates(none), near_duplicates.drop_near_duplicates(none),
        fingerprints.fingerprint_documents(none), language_model.score_documents(none, F.lit(False)),
        html_text.extract_main_text(pages),
    ):
        assert result.count() == 0
