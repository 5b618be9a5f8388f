"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A batch of texts is one array of UTF-8 bytes. Splitting and hashing work on
that array, so no Python code runs per word or per document. Word classes are
sets of bytes: every separator used here is ASCII, and bytes of longer UTF-8
sequences are always part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Words are what stands between blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK_SEPARATED = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Words are runs of ASCII digits, ASCII letters and non-ASCII characters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

#: Text whose bytes are worked on one by one at a time, so that a long text takes little more memory than its words.
PIECE_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


@dataclass
class Words:
    """Words of a block of texts, in order."""

    data: np.ndarray  # the texts' bytes, one after the other
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    rows: np.ndarray  # for each text its first word, then the number of words

    @property
    def row_of(self) -> np.ndarray:
        """For each word the text that holds it."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a block's texts hold about `max_bytes`, or are one text."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < len(total):
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offsets of each text in them; null counts as empty."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of each text: its longest runs of the given bytes."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # A word never runs on into the next text.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _pieces(sizes: np.ndarray) -> Iterator[slice]:
    """Cut a list of words so that each piece has about `PIECE_BYTES` by `sizes`, or is one word."""
    total = np.cumsum(sizes)
    begin = 0
    while begin < len(total):
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + PIECE_BYTES, side="right")))
        yield slice(begin, end)
        begin = end


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words in any text; `fold_case` ignores A-Z against a-z."""
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    out = np.empty(len(words.starts), np.uint64)
    up, down = np.ones(1, np.uint64), np.ones(1, np.uint64)
    for piece in _pieces(np.diff(words.starts, append=len(words.data))):
        starts, ends = words.starts[piece], words.ends[piece]
        data = words.data[starts[0] : ends[-1]]
        if len(up) <= len(data):
            up, down = (_powers(base, len(data) + 1) for base in (_MULTIPLIER, _INVERSE))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
        out[piece] = mixed((sums[ends - starts[0]] - sums[starts - starts[0]]) * down[starts - starts[0]])
    return out


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """1, `base`, `base` squared and so on, `n` numbers."""
    powers = np.full(n, base)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` neighbouring word hashes; the last `length - 1` places repeat no full run."""
    out = np.zeros(len(hashes), np.uint64)
    for i in range(length):
        out[: len(hashes) - i] = out[: len(hashes) - i] * _MULTIPLIER + hashes[i:]
    return mixed(out)


def run_starts(words: Words, length: int) -> np.ndarray:
    """The words at which a run of `length` words of one text begins."""
    counts = np.maximum(np.diff(words.rows) - length + 1, 0)
    return positions(words.rows[:-1], counts)


def positions(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`firsts[i], firsts[i] + 1, ...`, `counts[i]` numbers for each i, one list after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(firsts - before, counts)


def joined_words(words: Words, firsts: np.ndarray, counts: np.ndarray) -> pa.Array:
    """For each i the `counts[i]` words from `firsts[i]` on, joined by one space."""
    order = positions(firsts, counts)
    # Each word brings the space after it, except the last word of a string.
    lengths = words.ends[order] - words.starts[order] + 1
    ends = np.cumsum(counts)
    last = np.zeros(len(order), bool)
    last[ends[counts > 0] - 1] = True
    stops = np.concatenate([[0], np.cumsum(lengths - last)])
    data = np.empty(stops[-1], np.uint8)
    for piece in _pieces(lengths):
        source = positions(words.starts[order[piece]], lengths[piece])
        spaces = np.cumsum(lengths[piece]) - 1
        source[spaces] = 0
        text = words.data[source]
        text[spaces] = 0x20
        keep = np.ones(len(text), bool)
        keep[spaces[last[piece]]] = False
        data[stops[piece.start] : stops[piece.stop]] = text[keep]
    offsets = stops[np.concatenate([[0], ends])].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets), pa.py_buffer(data))
