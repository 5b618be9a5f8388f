"""A key holding a third of all rows is spread over many tasks, and results
stay whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabletext.operators import pairs


def _skewed(spark, n=30_000):
    # made-up pairs: key "hot" holds a third of the rows, repeated values included
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("key"),
        (F.col("id") % 5).cast("int").alias("value"),
    )


def test_hot_key_aggregates_stay_whole(spark):
    df = _skewed(spark)
    got = {r["key"]: (r["total"], r["n"]) for r in pairs.sum_count_mean(df).collect()}
    assert got["hot"] == (sum(i % 5 for i in range(0, 30_000, 3)), 10_000)
    vals = {r["key"]: r["vals"] for r in pairs.group_values(df).collect()}
    assert len(vals["hot"]) == 10_000 and vals["hot"] == sorted(vals["hot"])
    folds = {r["key"]: tuple(r)[1:] for r in pairs.array_folds(df).collect()}
    xs = sorted(i % 5 for i in range(0, 30_000, 3))
    alt = sum(x if j % 2 == 0 else -x for j, x in enumerate(xs))
    assert folds["hot"] == (10_000, sum(xs), 2 * xs[0] - sum(xs), alt)
