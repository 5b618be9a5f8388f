"""Pair and tag jobs against DuckDB, plus the hand-made cases of the pair jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tabletext.operators import pairs as ops
from tabletext.plans import pair_jobs as jobs

EXACT = [
    ("pair_join_inner", jobs.pair_join_inner, jobs.PAIR_JOIN_INNER_SQL),
    ("join_left", jobs.join_left, jobs.JOIN_LEFT_SQL),
    ("join_right", jobs.join_right, jobs.JOIN_RIGHT_SQL),
    ("cogroup", jobs.cogroup, jobs.COGROUP_SQL),
    ("group_values", jobs.group_values, jobs.GROUP_VALUES_SQL),
    ("reduce_by_key", jobs.reduce_by_key, jobs.REDUCE_BY_KEY_SQL),
    ("pair_keys", jobs.pair_keys, jobs.PAIR_KEYS_SQL),
    ("pair_values", jobs.pair_values, jobs.PAIR_VALUES_SQL),
    ("decode_codes", jobs.decode_codes, jobs.DECODE_CODES_SQL),
    ("array_reduce", jobs.array_reduce, jobs.ARRAY_REDUCE_SQL),
    ("sum_count_mean_by_key", jobs.sum_count_mean_by_key, jobs.SUM_COUNT_MEAN_BY_KEY_SQL),
    ("count_and_concat", jobs.count_and_concat, jobs.COUNT_AND_CONCAT_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
def test_sort_by_key_positions(spark, base):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], base)
    out = jobs.sort_by_key(spark, folder)
    rows = out.orderBy("pos").collect()
    src = spark.read.parquet(f"{folder}/kv_pairs.parquet")
    assert [r["pos"] for r in rows] == list(range(1, src.count() + 1))
    keys = [r["key"] for r in rows]
    nulls = sum(k is None for k in keys)
    assert all(k is None for k in keys[:nulls])
    rest = [k.encode("utf-8") for k in keys[nulls:]]
    assert rest == sorted(rest)
    assert sorted(map(tuple, out.select("key", "value").collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


def test_reduce_ops(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 2147483647), ("b", -3), (None, 5)], "key string, value int")
    got = {r["key"]: r["result"] for r in ops.reduce_by_key(df, "sum").collect()}
    assert got == {"a": 4294967294, "b": -3, None: 5}
    assert {r["key"]: r["result"] for r in ops.reduce_by_key(df, "min").collect()}["a"] == 2147483647
    with pytest.raises(ValueError):
        ops.reduce_by_key(df, "avg")


def test_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([("k", -3), ("k", -4), ("spark", 2), ("spark", 6)], "key string, value int")
    got = {r["key"]: (r["total"], r["n"], r["mean"]) for r in ops.sum_count_mean(df).collect()}
    assert got == {"k": (-7, 2, -3), "spark": (8, 2, 4)}


def test_folds(spark):
    df = spark.createDataFrame([("k", v) for v in [3, 1, 5, 2, 4]] + [("one", 7)], "key string, value int")
    got = {r["key"]: tuple(r)[1:] for r in ops.array_folds(df).collect()}
    assert got == {"k": (5, 15, -13, 3), "one": (1, 7, 7, 7)}


def test_joins_on_small_pairs(spark):
    left = spark.createDataFrame([("spark", 1), ("spark", 2), ("hadoop", 3), ("hadoop", 5), (None, 9)], "key string, v int")
    right = spark.createDataFrame([("spark", "fast"), (None, "n")], "key string, w string")
    inner = sorted(map(tuple, ops.join_inner(left, right).collect()), key=repr)
    assert inner == sorted([("spark", 1, "fast"), ("spark", 2, "fast"), (None, 9, "n")], key=repr)
    left_rows = ops.join_left(left, right).filter(F.col("w").isNull()).collect()
    assert sorted(r["v"] for r in left_rows) == [3, 5]
    co = {r["key"]: (r["vals"], r["ws"]) for r in ops.cogroup(left, right, "v", "w").collect()}
    assert co["spark"] == ([1, 2], ["fast"]) and co["hadoop"] == ([3, 5], [])


def test_count_and_concat_empty(spark):
    empty = spark.createDataFrame([], "key string, tag string")
    assert tuple(ops.count_and_concat(empty).first()) == (0, "")
