"""Jobs over `kv_pairs` (key, value) and `kv_tags` (key, tag).

Keys compare exactly and null keys form one group that matches itself.
`<NAME>_SQL` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.operators import pairs as ops
from tabletext.session import read_table


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kv_pairs")


def _tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kv_tags")


def pair_join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs joined to tags, one row per matching pair of rows."""
    return ops.join_inner(_pairs(spark, base_dir), _tags(spark, base_dir)).select("key", "value", "tag")


def pair_join_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same join, with keys that are hot on either side counted first and spread over tasks."""
    return ops.join_inner_spread(_pairs(spark, base_dir), _tags(spark, base_dir)).select("key", "value", "tag")


PAIR_JOIN_INNER_SQL = """
SELECT p.key, p.value, t.tag FROM kv_pairs p JOIN kv_tags t ON p.key IS NOT DISTINCT FROM t.key
"""


def join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair row with its tags, or a null tag when its key has none."""
    return ops.join_left(_pairs(spark, base_dir), _tags(spark, base_dir)).select("key", "value", "tag")


JOIN_LEFT_SQL = """
SELECT p.key, p.value, t.tag FROM kv_pairs p LEFT JOIN kv_tags t ON p.key IS NOT DISTINCT FROM t.key
"""


def join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tag row with its matching values, or a null value."""
    return ops.join_right(_pairs(spark, base_dir), _tags(spark, base_dir)).select("key", "value", "tag")


JOIN_RIGHT_SQL = """
SELECT t.key, p.value, t.tag FROM kv_pairs p RIGHT JOIN kv_tags t ON p.key IS NOT DISTINCT FROM t.key
"""


def cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every key on either side, its sorted values and its sorted tags."""
    return ops.cogroup(_pairs(spark, base_dir), _tags(spark, base_dir)).select("key", "vals", "tags")


COGROUP_SQL = """
WITH keys AS (SELECT key FROM kv_pairs UNION SELECT key FROM kv_tags),
v AS (SELECT key, list(value ORDER BY value) AS vals FROM kv_pairs GROUP BY key),
t AS (SELECT key, list(tag ORDER BY tag ASC NULLS FIRST) AS tags FROM kv_tags GROUP BY key)
SELECT k.key, coalesce(v.vals, []::INTEGER[]) AS vals, coalesce(t.tags, []::VARCHAR[]) AS tags
FROM keys k
LEFT JOIN v ON k.key IS NOT DISTINCT FROM v.key
LEFT JOIN t ON k.key IS NOT DISTINCT FROM t.key
"""


def group_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """All values of each key in one ascending list, repeats kept."""
    return ops.group_values(_pairs(spark, base_dir))


GROUP_VALUES_SQL = "SELECT key, list(value ORDER BY value) AS vals FROM kv_pairs GROUP BY key"


def sort_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs in ascending key order with their 1-based position."""
    return ops.sort_by_key(_pairs(spark, base_dir)).select("pos", "key", "value")


def reduce_by_key(spark: SparkSession, base_dir: str, op: str = "sum") -> DataFrame:
    """Each key's values combined by `op`: 'sum', 'min' or 'max'."""
    return ops.reduce_by_key(_pairs(spark, base_dir), op)


REDUCE_BY_KEY_SQL = "SELECT key, sum(value)::BIGINT AS result FROM kv_pairs GROUP BY key"


def pair_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key of every pair, duplicates kept."""
    return _pairs(spark, base_dir).select("key")


PAIR_KEYS_SQL = "SELECT key FROM kv_pairs"


def pair_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The value of every pair, duplicates kept."""
    return _pairs(spark, base_dir).select("value")


PAIR_VALUES_SQL = "SELECT value FROM kv_pairs"


def decode_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair value read as a colour code and translated to its label."""
    df = _pairs(spark, base_dir)
    return df.select("key", "value", ops.decode_label(F.col("value")).alias("label"))


DECODE_CODES_SQL = """
SELECT key, value, CASE value WHEN 1 THEN 'red' WHEN 2 THEN 'green' WHEN 3 THEN 'yellow'
                   ELSE 'Not Allowed' END AS label
FROM kv_pairs
"""


def array_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key's ascending values folded from the left and from the right."""
    return ops.array_folds(_pairs(spark, base_dir))


ARRAY_REDUCE_SQL = """
WITH s AS (SELECT key, list(value::BIGINT ORDER BY value) AS xs FROM kv_pairs GROUP BY key)
SELECT key, len(xs)::BIGINT AS n, list_sum(xs)::BIGINT AS sum_all,
       (2 * xs[1] - list_sum(xs))::BIGINT AS left_diff,
       list_sum(list_transform(xs, lambda x, i: CASE WHEN i % 2 = 1 THEN x ELSE -x END))::BIGINT AS right_diff
FROM s
"""


def sum_count_mean_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: 64-bit sum, count and integer mean truncated toward zero."""
    return ops.sum_count_mean(_pairs(spark, base_dir))


SUM_COUNT_MEAN_BY_KEY_SQL = """
SELECT key, sum(value)::BIGINT AS total, count(*)::BIGINT AS n,
       (sum(value)::BIGINT // count(*))::BIGINT AS mean
FROM kv_pairs GROUP BY key
"""


def count_and_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of the tag list and all tags joined by commas, in one pass."""
    return ops.count_and_concat(_tags(spark, base_dir))


COUNT_AND_CONCAT_SQL = """
SELECT count(*)::BIGINT AS n,
       coalesce(string_agg(tag, ',' ORDER BY key ASC NULLS FIRST, tag ASC), '') AS joined
FROM kv_tags
"""
