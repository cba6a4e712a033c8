"""Token ids of whole texts with a tokenizer file, fast on text with many repeated words.

Both kinds of tokenizer used here split text at white space before anything else, so a word gets
the same ids wherever it stands. Each block of texts is split into words, and each distinct word
goes through the tokenizer's own parts (normalizer, splitter, merge model) once.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BLOCK_BYTES = 16_000_000
REMEMBERED_PIECES = 100_000

# White space as the tokenizers' patterns know it; Python's own \s has four more characters.
SPACE = r"\t-\r \x85\xa0  -     　"
WORDS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte: itself where it is
    printable Latin-1, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}


def strings(values: pa.Array) -> list[str]:
    """The values as Python strings, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words of all texts, each with the space before it, as codes into a list of words, and
    where each text's codes start (one more entry than texts). A null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    parts = pc.split_pattern(texts, " ")
    ends = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    coded = pc.dictionary_encode(parts.flatten())
    codes, bare = coded.indices.to_numpy().astype(np.int64), strings(coded.dictionary)
    words = [" " + w for w in bare]
    if not len(texts):
        return words, codes, ends
    # A space beside other white space belongs to a run that a tokenizer sees as a whole.
    apart = np.array([not w or w[-1].isspace() for w in bare], bool)
    runs = np.logical_or.reduceat(apart[codes], ends[:-1])
    # The first word of a text has no space before it.
    first = [bare[c] for c in codes[ends[:-1]]]
    codes[ends[:-1]] = np.arange(len(words), len(words) + len(first))
    words += first
    if runs.any():
        found: dict[str, int] = {}
        each = [codes[a:b] for a, b in zip(ends, ends[1:])]
        for i in np.flatnonzero(runs):
            each[i] = np.array([found.setdefault(w, len(words) + len(found)) for w in WORDS.findall(texts[int(i)].as_py())], np.int64)
        words += found
        codes, ends = np.concatenate(each), np.concatenate([[0], np.cumsum([len(e) for e in each])])
    return words, codes, ends


class WordEncoder:
    """Encodes texts with the tokenizer in ``path``, special tokens' strings as ordinary text.

    The ids of the last ``remember`` words are kept in two Arrow columns, where a word takes some 40
    bytes; as Python objects it would take ten times as much."""

    def __init__(self, path: str, remember: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer, self.splitter = self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # With a normalizer, words are lower-cased and white space is dropped; without, it is kept.
        self.keeps_space = self.normalizer is None
        self.letters = byte_letters()
        self.piece_ids = functools.lru_cache(maxsize=REMEMBERED_PIECES)(self._piece_ids)
        self.remember = remember
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _piece_ids(self, piece: str) -> bytes:
        """Ids of one piece of a word, given as the vocabulary writes it."""
        return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()

    @staticmethod
    def _lowers_plainly(letters: str) -> bool:
        """Whether ``lower`` gives what the normalizer gives: letters for letters, each by itself."""
        return letters.isascii() or "Σ" not in letters and letters.lower().isalpha() and is_normalized("NFC", letters)

    def word_ids(self, word: str) -> bytes:
        """Ids of one word, with its leading space if it has one, as 32-bit integers."""
        bare = word[1:] if word[:1] == " " else word
        letters = bare.rstrip(MARKS)
        if letters.isalpha() and (self.keeps_space or self._lowers_plainly(letters)):
            # Letters, then perhaps punctuation: two pieces under either splitter.
            marks = bare[len(letters) :]
            first = word[: len(word) - len(marks)] if self.keeps_space else letters.lower()
            if self.keeps_space or not first.isascii():
                first = first.encode().decode("latin-1").translate(self.letters)
            return self.piece_ids(first) + self.piece_ids(marks) if marks else self.piece_ids(first)
        lines = word.split("\n")
        if len(lines) > 1 and not any(not x or x.isspace() or x[0].isspace() or x[-1].isspace() for x in [bare, *lines[1:]]):
            # A single line break between words is a piece of its own.
            between = self.piece_ids(self.letters[10]) if self.keeps_space else b""
            return between.join(map(self.word_ids, lines))
        text = word if self.keeps_space else self.normalizer.normalize_str(word)
        return b"".join(self.piece_ids(piece) for piece, _ in self.splitter.pre_tokenize_str(text))

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, each as the bytes of 32-bit integers."""
        places = pc.index_in(words, value_set=self.known)
        new = pc.is_null(places)
        made = pa.array(list(map(self.word_ids, strings(words.filter(new)))), pa.large_binary())
        behind = pa.array(np.cumsum(new.to_numpy(zero_copy_only=False)) - 1 + len(self.known))
        ids = pa.concat_arrays([self.known_ids, made]).take(pc.coalesce(places.cast(pa.int64()), behind))
        # The words seen last stand last; the first ones are forgotten.
        unused = np.delete(np.arange(len(self.known)), places.drop_null().to_numpy())
        kept = pa.array(unused[max(0, len(unused) + len(words) - self.remember) :])
        self.known = pa.concat_arrays([self.known.take(kept), words])
        self.known_ids = pa.concat_arrays([self.known_ids.take(kept), ids])
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids start (one more entry
        than texts). A null text is empty."""
        words, codes, ends = split_words(texts)
        distinct = pa.array(words, pa.large_string()).dictionary_encode()
        ids = self.ids_of(distinct.dictionary).take(distinct.indices.take(pa.array(codes)))
        places = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy() // 4)])
        return np.frombuffer(ids.buffers()[2] or b"", np.uint32)[: places[-1]], places[ends]


@functools.cache
def word_encoder(path: str, remember: int = 500_000) -> WordEncoder:
    """One encoder per process, so that tasks share the last ``remember`` words it has seen."""
    return WordEncoder(path, remember)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Appends ``end_id`` to every text's ids."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
