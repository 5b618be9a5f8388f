"""The members of JSON objects, whatever their names and types.

A line that the strict check accepts as an object is read token by token into
a tree, without recursion, so that no line nests too deeply. Of duplicate keys
the last one wins at every level. Arrays are kept as text and not entered.

`member_rows` and `member_kinds` work on Arrow batches: a small helper for each
line, with no rows through the driver.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tabletext.functions.json import _SURROGATE, _TOKEN, _decoder, triage_line

# Ship this module's functions to Python workers by value, as the strict check is.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIGINT_DIGITS = 19


class Member:
    """A value in a line: where its text begins and ends, and an object's own members."""

    __slots__ = ("end", "members", "start")

    def __init__(self, start: int, end: int, members: dict[str, Member] | None):
        self.start, self.end, self.members = start, end, members


def _string(token: str) -> str:
    return _SURROGATE.sub("�", json.loads(token))


def object_members(raw: str) -> dict[str, Member]:
    """The members of a line that is known to be one JSON object."""
    top = Member(0, 0, {})
    key: str | None = None
    inside: list[Member] = []
    for token in _TOKEN.finditer(raw):
        text, mark = token[1], token[4]
        if mark and mark in "]}":
            inside.pop().end = token.end()
        elif mark == ",":
            key = None
        elif mark == ":":
            continue
        elif text and key is None and inside and inside[-1].members is not None:
            key = _string(text)
        else:
            start = token.end() - len(token[0].lstrip(" \t\n\r"))
            value = Member(start, token.end(), {} if mark == "{" else None)
            if not inside:
                top = value
            elif inside[-1].members is not None:
                inside[-1].members[key] = value
            if mark:
                inside.append(value)
                key = None
    return top.members


def kind_of(text: str) -> str:
    """Kind of a JSON value, told by its first character."""
    return {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}.get(text[0], "number")


def is_bigint(text: str) -> bool:
    """Whether a number is written without fraction or exponent and fits 64 bits."""
    digits = text.lstrip("-")
    return digits.isdigit() and len(digits) <= BIGINT_DIGITS and -(2**63) <= int(text) < 2**63


MEMBER_SCHEMA = "field string, kind string, text string, number double, nested string"


def member_rows(lines: DataFrame, raw_col: str, keep: list[str]) -> DataFrame:
    """`(*keep, field, kind, text, number, nested)`: one row for each top-level member of each line that is an object.

    A string's or boolean's value is in `text`, a number's in `number`, and an
    array or object as it is written in `nested`. Other lines give no row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder()
        for batch in batches:
            line, rows = [], []
            for i, raw in enumerate(batch.column(len(keep)).to_pylist()):
                if triage_line(raw, decoder)[0] != "object":
                    continue
                for field, member in object_members(raw).items():
                    value = raw[member.start : member.end]
                    kind = kind_of(value)
                    text = _string(value) if kind == "string" else value if kind == "boolean" else None
                    line.append(i)
                    rows.append((field, kind, text, float(value) if kind == "number" else None, value if kind in ("array", "object") else None))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.string(), pa.string(), pa.string(), pa.float64(), pa.string()]
            found = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            kept = [batch.column(k).take(pa.array(line, pa.int64())) for k in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*kept, *found], [*keep, "field", "kind", "text", "number", "nested"])

    kept = ", ".join(f"`{c}` {lines.schema[c].dataType.simpleString()}" for c in keep)
    return lines.select(*keep, raw_col).mapInArrow(read, f"{kept}, {MEMBER_SCHEMA}" if keep else MEMBER_SCHEMA)


def member_kinds(lines: DataFrame, raw_col: str) -> DataFrame:
    """`(field, kind, n)`: how often a field at any depth holds each kind of value, counted batch by batch.

    A field's name is its keys from the top, joined by dots. Numbers are of the
    kind 'bigint' or 'double'.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder()
        for batch in batches:
            kinds: Counter[tuple[str, str]] = Counter()
            for raw in batch.column(0).to_pylist():
                if triage_line(raw, decoder)[0] != "object":
                    continue
                left = [("", object_members(raw))]
                while left:
                    prefix, members = left.pop()
                    for name, member in members.items():
                        value = raw[member.start : member.end]
                        kind = kind_of(value)
                        if kind == "number":
                            kind = "bigint" if is_bigint(value) else "double"
                        kinds[prefix + name, kind] += 1
                        if member.members:
                            left.append((prefix + name + ".", member.members))
            fields, found = zip(*kinds, strict=True) if kinds else ([], [])
            columns = [pa.array(fields, pa.string()), pa.array(found, pa.string()), pa.array(list(kinds.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["field", "kind", "n"])

    return lines.select(raw_col).mapInArrow(count, "field string, kind string, n bigint")
