"""Property tests: generated strings, checked in one DataFrame per property
against plain-Python statements of the same rules."""

from __future__ import annotations

import csv
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from tabletext.functions.text import code_points, count_space_fields, split_fields
from tabletext.operators import words

# Short strings over an alphabet rich in separators, padding and non-ASCII.
ALPHABET = st.sampled_from(list("ab ,\t\r+-09éß́\U0001F600"))
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None)


def jvm_split(s: str, d: str) -> list[str]:
    """Java `String.split` with a one-character literal delimiter."""
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_int32(s: str | None):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


@SETTINGS
@given(TEXTS)
def test_split_matches_jvm(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(
        "s", split_fields("s", " ").alias("sp"), split_fields("s", ",").alias("cm"), count_space_fields("s").alias("n")
    ).collect()
    for r in got:
        assert r["sp"] == jvm_split(r["s"], " ")
        assert r["cm"] == jvm_split(r["s"], ",")
        assert r["n"] == len(jvm_split(r["s"], " "))


@SETTINGS
@given(TEXTS)
def test_code_points_and_word_totals(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    chars = sorted(r["ch"] for r in words.char_pairs(df).collect())
    assert chars == sorted(c for t in texts for c in t)
    counts = words.word_count(df).collect()
    assert sum(r["cnt"] for r in counts) == sum(len(jvm_split(t, " ")) for t in texts)
    again = words.word_count(df.repartition(3)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, counts))
    assert [r[0] for r in df.select(code_points("line")).collect()] == [list(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET | st.sampled_from(['"', "\n", "x"]), max_size=8)), min_size=1, max_size=20))
def test_csv_round_trip(spark, tmp_path_factory, names):
    from tabletext.sources.files import read_csv_lines, write_csv

    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, age bigint")
    path = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(df, path)
    back = []
    for r in read_csv_lines(spark, path).collect():
        name, age = next(csv.reader(io.StringIO(r["line"], newline="")))
        back.append((name, int(age)))
    assert sorted(back) == sorted(("" if n is None else n, i) for i, n in enumerate(names))
