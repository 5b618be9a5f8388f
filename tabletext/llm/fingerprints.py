"""Fingerprint documents so that two versions tell which paragraphs differ.

A text is the set of its paragraphs' digests: lines, the long ones cut after words
that their content picks, so that an edit changes only the digests around it. The
fingerprint is an invertible Bloom lookup sketch of that set. Each digest is added
to three cells, which hold a count, the digests' exclusive or and a check. Cells of
one version minus those of the other leave what differs: a cell with a single
digest gives it away, and taking it from its other cells frees more, until none is
left. Where too much differs for the cells to be peeled empty, both texts are
sketched again with more cells.

Fingerprints have a fixed size, whatever the text's length. Two of them compare
without the texts as long as few paragraphs differ.

Defined results: a null text counts as an empty one, which has no paragraphs; two
texts without paragraphs are alike; a paragraph that a text repeats counts each
time; equal texts have equal fingerprints; rows with equal ids are compared one by
one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from tabletext.llm.words import BLANK_SEPARATED, Words, blocks, mixed, split_words, text_bytes, word_hashes

#: Cells of a fingerprint, in three parts: enough for about ten paragraphs that differ.
CELLS = 18
#: How many times more cells a comparison takes when it fails.
GROWTH = 4
#: Words in a passage of a long paragraph, on average.
PASSAGE = 8

_CHECK = np.uint64(0xC2B2AE3D27D4EB4F)
_REPEAT = np.uint64(0x165667B19E3779F9)


@dataclass
class Digests:
    """Distinct paragraph digests of several texts: the text's place and the digest."""

    rows: np.ndarray
    values: np.ndarray

    def of(self, wanted: np.ndarray) -> Digests:
        """The digests of the texts for which `wanted` is true, which are numbered anew."""
        inside = wanted[self.rows]
        return Digests((np.cumsum(wanted) - 1)[self.rows[inside]], self.values[inside])


def paragraph_digests(texts: pa.Array) -> Digests:
    """Digests of all bytes of each text, paragraph by paragraph."""
    data, offsets = text_bytes(texts)
    words = split_words(texts, BLANK_SEPARATED)
    lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
    opens = np.ones(len(words.starts), bool)
    ends_passage = word_hashes(words)[:-1] % np.uint64(PASSAGE) == 0
    opens[1:] = ends_passage | (lines[words.starts[1:]] > lines[words.ends[:-1]])
    opens[words.rows[:-1][np.diff(words.rows) > 0]] = False  # what stands before a text's first word belongs to it
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], words.starts[opens])
    bounds = np.searchsorted(starts, offsets)
    values = word_hashes(Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], bounds))
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    first = np.flatnonzero(new)
    turn = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
    return Digests(rows, np.where(turn > 0, mixed(values + turn.astype(np.uint64) * _REPEAT), values))


def _checks(values: np.ndarray) -> np.ndarray:
    return mixed(values ^ _CHECK) >> np.uint64(32)


def _places(rows: np.ndarray, values: np.ndarray, cells: int) -> list[np.ndarray]:
    """The three cells of each digest, in a table of `cells` for each row."""
    part = cells // 3
    seeds = np.arange(cells * 3, cells * 3 + 3, dtype=np.uint64) * _REPEAT
    return [rows * cells + i * part + (mixed(values + s) % np.uint64(part)).astype(np.int64) for i, s in enumerate(seeds)]


@dataclass
class Sketch:
    """Cells of several texts, one text after the other."""

    counts: np.ndarray
    digests: np.ndarray
    checks: np.ndarray
    cells: int

    @classmethod
    def empty(cls, texts: int, cells: int) -> Sketch:
        return cls(np.zeros(texts * cells, np.int32), *np.zeros((2, texts * cells), np.uint64), cells)

    def add(self, rows: np.ndarray, values: np.ndarray, signs: np.ndarray | int = 1) -> Sketch:
        for place in _places(rows, values, self.cells):
            np.add.at(self.counts, place, signs)
            np.bitwise_xor.at(self.digests, place, values)
            np.bitwise_xor.at(self.checks, place, _checks(values))
        return self

    def minus(self, other: Sketch) -> Sketch:
        return Sketch(self.counts - other.counts, self.digests ^ other.digests, self.checks ^ other.checks, self.cells)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Empty the cells: rows, digests and signs of what was in them, and for each row whether nothing is left."""
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int32))]
        while True:
            single = (np.abs(self.counts) == 1) & (_checks(self.digests) == self.checks)
            at = np.flatnonzero(single)
            rows, values, signs = at // self.cells, self.digests[at], self.counts[at]
            first, second, third = _places(rows, values, self.cells)
            # A digest that is alone in several cells is taken once.
            own = at == np.where(single[first], first, np.where(single[second], second, third))
            if not own.any():
                break
            found.append((rows[own], values[own], signs[own]))
            self.add(rows[own], values[own], -signs[own])
        left = (self.counts != 0) | (self.digests != 0)
        return *(np.concatenate(x) for x in zip(*found, strict=True)), ~left.reshape(-1, self.cells).any(axis=1)

    def texts(self) -> list[str]:
        """Each text's cells in base 64."""
        cells = np.empty(len(self.counts), [("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
        cells["count"], cells["digest"], cells["check"] = self.counts, self.digests, self.checks
        return [base64.b64encode(row.tobytes()).decode() for row in cells.reshape(-1, self.cells)]


def differences(old: Digests, new: Digests, texts: int, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, digests and signs (1: only in the old text, -1: only in the new one) of what differs."""
    found = []
    open_rows = np.arange(texts)
    while len(open_rows):
        old_cells, new_cells = (Sketch.empty(len(open_rows), cells).add(d.rows, d.values) for d in (old, new))
        rows, values, signs, done = old_cells.minus(new_cells).peel()
        whole = done[rows]
        found.append((open_rows[rows[whole]], values[whole], signs[whole]))
        old, new, open_rows, cells = old.of(~done), new.of(~done), open_rows[~done], cells * GROWTH
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int32)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def likeness(old: Digests, new: Digests, texts: int) -> np.ndarray:
    """Part of the paragraphs of both texts that they share, from 0 to 1."""
    both = np.bincount(old.rows, minlength=texts) + np.bincount(new.rows, minlength=texts)
    differ = np.bincount(differences(old, new, texts)[0], minlength=texts)
    return np.where(both > 0, (both - differ) / np.maximum(both, 1), 1.0)


def _extended(df: DataFrame, dropped: list[str], added: list[tuple[str, object]]) -> StructType:
    schema = StructType([f for f in df.schema.fields if f.name not in dropped])
    for name, data_type in added:
        schema = schema.add(name, data_type)
    return schema


def compare_texts(df: DataFrame, column: str, others: dict[str, str]) -> DataFrame:
    """`df` with fingerprints and likenesses in place of its texts.

    `others` maps the text columns that `column` is compared with to short names.
    New columns: `fingerprint`, and `<name>_fingerprint` and `near_<name>` for each.
    """
    texts = [column, *others]
    added = [("fingerprint", StringType())]
    for name in others.values():
        added += [(f"{name}_fingerprint", StringType()), (f"near_{name}", DoubleType())]
    schema = _extended(df, texts, added)
    rest = [c for c in df.columns if c not in texts]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column):
            n = len(block)
            own = paragraph_digests(block.column(column))
            columns = [block.column(c) for c in rest]
            columns.append(pa.array(Sketch.empty(n, CELLS).add(own.rows, own.values).texts(), pa.string()))
            for other in others:
                digests = paragraph_digests(block.column(other))
                columns.append(pa.array(Sketch.empty(n, CELLS).add(digests.rows, digests.values).texts(), pa.string()))
                columns.append(pa.array(likeness(own, digests, n)))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.select(*rest, *texts).mapInArrow(compare, schema)


def changed_paragraphs(versions: DataFrame, old: str, new: str) -> DataFrame:
    """`versions` with the digests of the paragraphs that only one text has (`removed`, `added`) in place of both texts."""
    schema = _extended(versions, [old, new], [("removed", ArrayType(LongType())), ("added", ArrayType(LongType()))])
    rest = [c for c in versions.columns if c not in (old, new)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, old):
            n = len(block)
            rows, values, signs = differences(*(paragraph_digests(block.column(c)) for c in (old, new)), n)
            columns = [block.column(c) for c in rest]
            for side in (1, -1):
                mine = np.flatnonzero(signs == side)
                mine = mine[np.lexsort((values[mine], rows[mine]))]
                bounds = np.searchsorted(rows[mine], np.arange(n + 1)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(bounds, pa.array(values[mine].view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return versions.select(*rest, old, new).mapInArrow(compare, schema)
