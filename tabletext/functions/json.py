"""Strict JSON Lines triage.

Each raw line is classed as `object` (exactly one JSON object after the
surrounding JSON whitespace), `other` (exactly one JSON array) or `failed`
(anything else: scalars, `null`, blank lines, single quotes, unquoted keys,
trailing commas, text after the value, NaN). Duplicate keys are allowed and
the last one wins. For objects it also returns the number of distinct
top-level keys, `name` when it is a JSON string and `age` when it is a JSON
number with an integral value in 64 bits (`40.0` gives 40), and `ts` when it
is a JSON string (the record's own time stamp).

Spark's built-in JSON readers are lenient in ways that break these rules
(they accept trailing text or single quotes, or reject duplicate keys), so
the check runs as an Arrow-batched pandas UDF around the standard library
parser: one small helper per batch, no rows through the driver.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Ship this module's functions to Python workers by value, so the check runs
# on executors where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRIAGE_TYPE = StructType(
    [
        StructField("status", StringType()),
        StructField("n_keys", IntegerType()),
        StructField("name", StringType()),
        StructField("age", LongType()),
        StructField("ts", StringType()),
    ]
)

_SURROGATE = re.compile("[\ud800-\udfff]")
_TOKEN = re.compile(
    r"""[ \t\n\r]*(?:("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")"""
    r"""|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)|(true|false|null)|([\[\]{},:]))"""
)


class Number:
    """A JSON number as written, so that no line is too long or too large to check."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


def _reject_constant(token: str):
    raise ValueError(f"not JSON: {token}")


def _decoder() -> json.JSONDecoder:
    """A strict decoder: numbers as written, no NaN or Infinity."""
    return json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=_reject_constant)


def _decode_nested(raw: str, decoder: json.JSONDecoder) -> dict | list:
    """Decode a line that nests too deeply for the decoder, with a stack of open brackets.

    Only the outermost level is kept; what it contains is left out.
    """
    open_ends: list[str] = []
    top, key, expected, at = None, None, "value", 0
    while token := _TOKEN.match(raw, at):
        at = token.end()
        text, mark = token[0].strip(), token[4]
        if mark and mark in "]}":
            if not open_ends or open_ends[-1] != mark or expected not in ("comma", f"item or {mark}"):
                raise ValueError("misplaced bracket")
            open_ends.pop()
            expected = "comma"
        elif mark == "," and expected == "comma" and open_ends:
            expected = "key" if open_ends[-1] == "}" else "value"
        elif mark == ":" and expected == "colon":
            expected = "value"
        elif token[1] and expected in ("key", "item or }"):
            key = decoder.decode(text) if len(open_ends) == 1 else None
            expected = "colon"
        elif mark != "," and mark != ":" and expected in ("value", "item or ]"):
            if len(open_ends) == 1 and open_ends[0] == "}":
                top[key] = None if mark else decoder.decode(text)
            if mark:
                top = ({} if mark == "{" else []) if top is None else top
                open_ends.append("}" if mark == "{" else "]")
                expected = f"item or {open_ends[-1]}"
            else:
                expected = "comma"
        else:
            raise ValueError("misplaced token")
    if top is None or open_ends or raw[at:].strip(" \t\n\r"):
        raise ValueError("not one JSON value")
    return top


def _integral_64(value) -> int | None:
    """The number as a 64-bit integer if it is one, from its digits and exponent alone."""
    if not isinstance(value, Number):
        return None
    mantissa, _, exponent = value.text.lower().partition("e")
    whole, _, fraction = mantissa.lstrip("-").partition(".")
    digits = (whole + fraction).lstrip("0")
    if not digits:
        return 0
    power = exponent.lstrip("+-").lstrip("0") or "0"
    if len(power) > 15:
        return None
    shift = (-int(power) if exponent.startswith("-") else int(power)) - len(fraction)
    kept = digits.rstrip("0")
    shift += len(digits) - len(kept)
    if shift < 0 or len(kept) + shift > 19:
        return None
    number = int(kept) * 10**shift * (-1 if value.text.startswith("-") else 1)
    return number if -(2**63) <= number < 2**63 else None


def _text(value) -> str | None:
    if not isinstance(value, str):
        return None
    return _SURROGATE.sub("\ufffd", value)


_NOT_OBJECT = (None, None, None, None)


def triage_line(raw: str | None, decoder: json.JSONDecoder | None = None) -> tuple:
    """Class one line; returns (status, n_keys, name, age, ts)."""
    if raw is None:
        return ("failed", *_NOT_OBJECT)
    decoder = decoder or _decoder()
    try:
        try:
            value = decoder.decode(raw)
        except RecursionError:
            value = _decode_nested(raw, decoder)
    except ValueError:
        return ("failed", *_NOT_OBJECT)
    if isinstance(value, dict):
        return ("object", len(value), _text(value.get("name")), _integral_64(value.get("age")), _text(value.get("ts")))
    if isinstance(value, list):
        return ("other", *_NOT_OBJECT)
    return ("failed", *_NOT_OBJECT)


@pandas_udf(TRIAGE_TYPE)
def _triage_batch(raw: pd.Series) -> pd.DataFrame:
    decoder = _decoder()
    rows = [triage_line(None if v is None or v is pd.NA else v, decoder) for v in raw]
    out = pd.DataFrame(rows, columns=["status", "n_keys", "name", "age", "ts"])
    out["n_keys"] = out["n_keys"].astype("Int32")
    out["age"] = out["age"].astype("Int64")
    return out


# Not deterministic for the planner, which then never repeats the check in a filter.
_triage_batch = _triage_batch.asNondeterministic()


def json_triage(raw: Column | str) -> Column:
    """Struct column `(status, n_keys, name, age, ts)` for a raw JSON line."""
    return _triage_batch(F.col(raw) if isinstance(raw, str) else raw)
