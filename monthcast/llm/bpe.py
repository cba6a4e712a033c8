"""Byte-level BPE encoding and decoding as repeated SQL steps.

A text is split by the vocabulary's pattern, and each distinct piece is encoded once: every task
holds its pieces in an embedded DuckDB as rows of token and position, joins neighbours with the
merge table, contracts each piece's pairs of lowest rank, and repeats until no pair merges. Only the
current step's tokens are kept, so memory follows the bytes of the pieces. Decoding aggregates the tokens' bytes in order of position.

A null text is empty and has no tokens. Rows that repeat a text get the same ids; an empty table
gives an empty result.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from monthcast.llm.scratch import text_blocks
from monthcast.llm.tokens import split_words, tokenizer_file

# How the vocabulary's authors split text before merging: endings, letters, numbers, marks, space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# A part is a stretch of a piece that no token reaches across. A spot numbers the bytes of all parts,
# with a gap after each part. The pairs to contract are those of the part's lowest rank: every second one
# where they overlap.
CHOOSE = """
CREATE OR REPLACE TEMP TABLE chosen AS
WITH pairs AS (
    SELECT a.part, a.spot, a.until AS gone, b.until, m.id
    FROM tokens a JOIN tokens b ON b.spot = a.until JOIN merges m ON m.pair = ((a.id << 20) | b.id)
), lowest AS (
    SELECT p.*, row_number() OVER w AS nr, lag(p.gone) OVER w IS DISTINCT FROM p.spot AS apart
    FROM pairs p JOIN (SELECT part, min(id) AS id FROM pairs GROUP BY part) USING (part, id)
    WINDOW w AS (ORDER BY p.spot)
), counted AS (
    SELECT *, nr - max(CASE WHEN apart THEN nr END) OVER (ORDER BY spot) AS place FROM lowest
)
SELECT part, spot, gone, until, id FROM counted WHERE place % 2 = 0
"""

# A new token that makes a pair of lower rank with a neighbour merges further before its equals on the right are made.
WAIT = """
DELETE FROM chosen WHERE spot IN (
    WITH several AS (SELECT * FROM chosen SEMI JOIN (SELECT part FROM chosen GROUP BY part HAVING count(*) > 1) USING (part)),
    beside AS (
        SELECT c.part, c.spot, c.id, (c.id << 20) | t.id AS pair FROM several c JOIN tokens t ON t.spot = c.until
        UNION ALL SELECT c.part, c.spot, c.id, (t.id << 20) | c.id FROM several c JOIN tokens t ON t.until = c.spot
        UNION ALL SELECT part, spot, id, (id << 20) | id FROM several
    ), first AS (SELECT b.part, min(b.spot) AS spot FROM beside b JOIN merges m ON m.pair = b.pair AND m.id < b.id GROUP BY b.part)
    SELECT c.spot FROM several c JOIN first f ON f.part = c.part AND c.spot > f.spot
)
"""

FINISH = "INSERT INTO finished SELECT spot, id FROM tokens ANTI JOIN chosen USING (part)"

CONTRACT = """
CREATE OR REPLACE TEMP TABLE tokens AS
SELECT t.part, t.spot, coalesce(c.until, t.until) AS until, coalesce(c.id, t.id) AS id
FROM (SELECT * FROM tokens SEMI JOIN chosen USING (part)) t
LEFT JOIN (SELECT spot, until, id FROM chosen UNION ALL SELECT gone, -1, -1 FROM chosen) c ON c.spot = t.spot
WHERE c.until IS NULL OR c.until >= 0
"""

DECODE = """
SELECT piece, string_agg(id::VARCHAR, ' ' ORDER BY spot) AS ids, string_agg(v.hex, '' ORDER BY spot) AS hex
FROM (SELECT piece, f.spot, id FROM finished f ASOF JOIN pieces p ON f.spot >= p.spot) JOIN vocabulary v USING (id)
GROUP BY piece
"""


class SqlEncoder:
    """Encodes pieces with the ranks in ``path`` and remembers the recent ones."""

    def __init__(self, path: str, remember: int = 300_000):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bytes_to_id = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.spill = tempfile.TemporaryDirectory(prefix="bpe-")
        self.db.execute(f"SET temp_directory = '{self.spill.name}'")
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self._load("merges", pair=[(a << 20) | b for a, b, _ in merges], id=[rank for *_, rank in merges])
        self.inside = np.zeros(65536, bool)
        self.inside[[(a << 8) | b for token in ranks for a, b in zip(token, token[1:])]] = True
        self._load("vocabulary", id=list(ranks.values()), hex=[t.hex() for t in ranks])
        self.remember, self.recent, self.older = remember, {}, {}

    def _load(self, table: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {table} AS SELECT * FROM given")
        self.db.unregister("given")

    def _encode(self, pieces: list[str]) -> Iterator[tuple[str, str]]:
        raw = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        flat, starts = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths) - lengths
        cut = np.ones(len(flat), bool)
        cut[1:] = ~self.inside[(flat[:-1].astype(np.int64) << 8) | flat[1:]]
        cut[starts] = True
        part = np.cumsum(cut)
        spot = np.arange(len(flat)) + part
        self._load("pieces", piece=np.arange(len(raw)), spot=spot[starts])
        self._load("tokens", part=part, spot=spot, until=spot + 1, id=self.bytes_to_id[flat])
        self.db.execute("CREATE OR REPLACE TEMP TABLE finished (spot BIGINT, id BIGINT)")
        while self.db.execute("SELECT 1 FROM tokens LIMIT 1").fetchall():
            for step in (CHOOSE, WAIT, FINISH, CONTRACT):
                self.db.execute(step)
        found = self.db.sql(DECODE).to_arrow_table()
        for piece, ids, hexed in zip(*(found.column(c).to_pylist() for c in ("piece", "ids", "hex"))):
            yield pieces[piece], f"{ids}|{hexed}"

    def encode_pieces(self, pieces: Iterable[str], at_once: int = 100_000) -> dict[str, str]:
        """For every distinct piece its ids and, after a bar, the bytes they decode to in hex: plain
        strings, which the garbage collector need not walk."""
        if len(self.recent) > self.remember:
            self.older, self.recent = self.recent, {}
        known, new = {}, []
        for piece in set(pieces):
            found = self.recent.get(piece) or self.older.get(piece)
            if found:
                known[piece] = self.recent[piece] = found
            else:
                new.append(piece)
        for i in range(0, len(new), at_once):
            made = dict(self._encode(new[i : i + at_once]))
            known.update(made)
            self.recent.update(made)
        return known

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes], list[bytes]]:
        """Per text: the number of its tokens, their ids as text, and the bytes they decode to."""
        words, codes, ends = split_words(texts)
        pieces = list(map(SPLIT.findall, words))
        known = self.encode_pieces(chain.from_iterable(pieces))
        found = [[known[p].split("|") for p in ps] for ps in pieces]
        codes_of_words, offsets = pa.array(codes), pa.array(ends, pa.int64())

        def joined(parts: list[bytes], between: bytes) -> list[bytes]:
            lists = pa.LargeListArray.from_arrays(offsets, pa.array(parts, pa.large_binary()).take(codes_of_words))
            return pc.binary_join(lists, pa.scalar(between, pa.large_binary())).to_pylist()

        ids = [x.strip() for x in joined([" ".join([x for x, _ in ps]).encode() for ps in found], b" ")]
        decoded = joined([bytes.fromhex("".join([x for _, x in ps])) for ps in found], b"")
        return np.array([x.count(b" ") + 1 if x else 0 for x in ids], np.int64), ids, decoded


@functools.cache
def sql_encoder(path: str) -> SqlEncoder:
    """One encoder per process, so that tasks share the pieces it has seen."""
    return SqlEncoder(path)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces) and
    ``decoded_sha256`` (of the bytes that the ids decode to) of every text (``doc_id``, ``text``)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                counts, ids, decoded = sql_encoder(ranks).encode(block.column("text"))
                ids, decoded = ([hashlib.sha256(x).hexdigest() for x in texts] for texts in (ids, decoded))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_bpe(spark, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Byte-level BPE ids of all documents, and what they decode to, as digests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_texts(docs, ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
