"""Collection-column jobs against DuckDB and Python's own string functions."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tabletext.functions import collections as col
from tabletext.plans import collection_jobs as jobs

EXACT = [
    ("map_filter_values", jobs.map_filter_values, jobs.MAP_FILTER_VALUES_SQL),
    ("map_entries", jobs.map_entries, jobs.MAP_ENTRIES_SQL),
    ("set_add_contains", jobs.set_add_contains, jobs.SET_ADD_CONTAINS_SQL),
    ("array_elements", jobs.array_elements, jobs.ARRAY_ELEMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, scale, name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upper_matches_python_full_mapping(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    src = duckdb.sql(f"SELECT doc_id, words FROM read_parquet('{folder}/token_docs.parquet')").fetchall()
    want = {d: (None if w is None else [x.upper() for x in w]) for d, w in src}
    got = {r["doc_id"]: r["words_upper"] for r in jobs.upper_case_words(spark, folder).collect()}
    assert got == want


def test_upper_special_cases(spark):
    df = spark.createDataFrame([(["straße", "ﬁne", "école"],), (None,), ([],)], "words array<string>")
    got = [r[0] for r in df.select(col.upper_each(F.col("words"))).collect()]
    assert got == [["STRASSE", "FINE", "ÉCOLE"], None, []]


def test_folds_without_seed(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5],), ([7],), ([],)], "xs array<int>")
    add = lambda a, b: a + b
    sub = lambda a, b: a - b
    got = df.select(
        col.fold_left(F.col("xs"), add), col.fold_right(F.col("xs"), add),
        col.fold_left(F.col("xs"), sub), col.fold_right(F.col("xs"), sub),
    ).collect()
    assert [tuple(r) for r in got] == [(15, 15, -13, 3), (7, 7, 7, 7), (None, None, None, None)]


def test_map_filter_example(spark):
    df = spark.createDataFrame(
        [({"XMU": "Xiamen University", "THU": "Tsinghua University", "PKU": "Peking University", "XMUT": "Xiamen University of Technology"},)],
        "m map<string,string>",
    )
    kept = df.select(col.map_values_containing(F.col("m"), "Xiamen")).first()[0]
    assert sorted(kept) == ["XMU", "XMUT"]
