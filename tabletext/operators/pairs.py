"""Key/value pair operators: per-key aggregates, joins, cogroup and folds.

Keys compare exactly (case and trailing spaces matter) and null is a key of
its own that matches null, as in pair-RDD joins; joins therefore use
null-safe equality, which Spark still plans as an equi-join.

Skew: one key may hold a third of all rows. Aggregates combine map-side, so
the hot key reaches the shuffle as one partial row per task. Joins against a
small tag table are planned as broadcast hash joins by Spark's own size
check (`spark.sql.autoBroadcastJoinThreshold`, re-checked at run time by
adaptive execution); the right outer join is built as an inner join plus the
unmatched right rows, so the large left side is never the one that must be
co-located by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletext.operators.ordering import number_rows
from tabletext.session import cut_lineage

# Label of each colour code in the code table; other codes get the default.
COLOUR_CODES = {1: "red", 2: "green", 3: "yellow"}
DEFAULT_LABEL = "Not Allowed"

_REDUCERS = {"sum": F.sum, "min": F.min, "max": F.max}


def to_pairs(df: DataFrame, key_col: str) -> DataFrame:
    """`(key, value)`: every row's key paired with 1."""
    return df.select(F.col(key_col).alias("key"), F.lit(1).alias("value"))


def reduce_by_key(pairs: DataFrame, op: str = "sum", key_col: str = "key", value_col: str = "value") -> DataFrame:
    """`(key, result)`: `op` ('sum', 'min' or 'max') over each key's values, in 64 bits."""
    if op not in _REDUCERS:
        raise ValueError(f"op must be one of {sorted(_REDUCERS)}")
    return pairs.groupBy(F.col(key_col).alias("key")).agg(
        _REDUCERS[op](F.col(value_col).cast("bigint")).cast("bigint").alias("result")
    )


def sum_count_mean(pairs: DataFrame, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """`(key, total, n, mean)`: 64-bit sum, count and mean truncated toward zero."""
    return (
        pairs.groupBy(F.col(key_col).alias("key"))
        .agg(F.sum(F.col(value_col).cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", F.expr("total div n"))
    )


def group_values(pairs: DataFrame, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """`(key, vals)`: every value of each key, repeats kept, ascending.

    Equal values of a key are counted first, so that a hot key sends each
    value once; its list is one row, which must fit in one task's memory.
    """
    value = F.col(value_col)
    counted = pairs.groupBy(F.col(key_col).alias("key"), value.alias("_v")).agg(F.count("*").alias("_n"))
    return counted.groupBy("key").agg(_repeated("_v").alias("vals"))


def _repeated(value: str) -> Column:
    """Non-null values, ascending, each as often as the column `_n` says."""
    values = F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(value, "_n"))))
    return F.flatten(F.transform(values, lambda x: F.array_repeat(x[value], x["_n"].cast("int"))))


def cogroup(left: DataFrame, right: DataFrame, left_value: str = "value", right_value: str = "tag", key_col: str = "key") -> DataFrame:
    """`(key, vals, tags)`: both sides' values for every key on either side.

    The sides are tagged and unioned, equal rows counted, and the rest grouped. Values are
    sorted ascending; right values are kept with nulls first. A side without
    the key gives an empty list.
    """
    lt = left.schema[left_value].dataType.simpleString()
    rt = right.schema[right_value].dataType.simpleString()
    boxed = f"struct<v:{rt}>"
    lhs = left.select(F.col(key_col).alias("key"), F.col(left_value).alias("_l"), F.lit(None).cast(boxed).alias("_r"))
    rhs = right.select(F.col(key_col).alias("key"), F.lit(None).cast(lt).alias("_l"), F.struct(F.col(right_value).alias("v")).alias("_r"))
    counted = lhs.unionByName(rhs).groupBy("key", "_l", "_r").agg(F.count("*").alias("_n"))
    return counted.groupBy("key").agg(
        _repeated("_l").alias("vals"),
        F.transform(_repeated("_r"), lambda s: s["v"]).alias(right_value + "s"),
    )


def join_inner(left: DataFrame, right: DataFrame, key_col: str = "key") -> DataFrame:
    """Every matching (left row, right row) combination; null keys match."""
    l, r = left.alias("l"), right.alias("r")
    rest = [F.col(f"r.{c}") for c in right.columns if c != key_col]
    lrest = [F.col(f"l.{c}") for c in left.columns if c != key_col]
    return l.join(r, F.col(f"l.{key_col}").eqNullSafe(F.col(f"r.{key_col}")), "inner").select(
        F.col(f"l.{key_col}").alias(key_col), *lrest, *rest
    )


def join_inner_spread(left: DataFrame, right: DataFrame, key_col: str = "key", task_rows: int = 1_000_000) -> DataFrame:
    """`join_inner` for keys that are hot on both sides, spread over tasks before it runs.

    Keys are counted first. The rows of a key with more than `task_rows` on a side
    are dealt into parts of that size, and every part of one side meets every part
    of the other in a task of its own. Other keys are joined as usual. Adaptive
    execution splits one side of a hot key only, and only at run time.
    """
    counts = [side.groupBy(F.col(key_col).alias("_k")).agg(F.count(F.lit(1)).alias(f"_n{i}")) for i, side in enumerate((left, right))]
    both = counts[0].alias("a").join(counts[1].alias("b"), F.col("a._k").eqNullSafe(F.col("b._k")))
    sizes = [F.ceil(F.col(f"_n{i}") / task_rows).cast("int").alias(f"_parts{i}") for i in (0, 1)]
    # At most one row for every `task_rows` rows of both sides.
    hot = F.broadcast(cut_lineage(both.filter(F.greatest("_n0", "_n1") > task_rows).select("a._k", *sizes)))

    def dealt(side: DataFrame, own: int) -> DataFrame:
        found = side.withColumn("_id", F.monotonically_increasing_id()).join(hot, F.col(key_col).eqNullSafe(F.col("_k")), "left")
        part = F.coalesce(F.pmod("_id", f"_parts{own}"), F.lit(0)).cast("int")
        others = F.sequence(F.lit(0), F.coalesce(f"_parts{1 - own}", F.lit(1)) - 1)
        return found.select(*side.columns, part.alias(f"_part{own}"), F.explode(others).alias(f"_part{1 - own}"))

    l, r = dealt(left, 0).alias("l"), dealt(right, 1).alias("r")
    same = F.col(f"l.{key_col}").eqNullSafe(F.col(f"r.{key_col}"))
    for part in ("_part0", "_part1"):
        same &= F.col(f"l.{part}") == F.col(f"r.{part}")
    rest = [F.col(f"{side}.{c}") for side, df in (("l", left), ("r", right)) for c in df.columns if c != key_col]
    return l.join(r, same).select(F.col(f"l.{key_col}").alias(key_col), *rest)


def join_left(left: DataFrame, right: DataFrame, key_col: str = "key") -> DataFrame:
    """Inner matches plus each unmatched left row with null right columns."""
    l, r = left.alias("l"), right.alias("r")
    rest = [F.col(f"r.{c}") for c in right.columns if c != key_col]
    lrest = [F.col(f"l.{c}") for c in left.columns if c != key_col]
    return l.join(r, F.col(f"l.{key_col}").eqNullSafe(F.col(f"r.{key_col}")), "left").select(
        F.col(f"l.{key_col}").alias(key_col), *lrest, *rest
    )


def join_right(left: DataFrame, right: DataFrame, key_col: str = "key") -> DataFrame:
    """Inner matches plus each unmatched right row with null left columns.

    Built as inner join plus right rows whose key is absent on the left (an
    anti-join against the left's distinct keys), so that the left side, which
    may hold a hot key, is never shuffled by key.
    """
    matched = join_inner(left, right, key_col)
    left_keys = left.select(key_col).distinct()
    unmatched = right.alias("r").join(
        left_keys.alias("k"), F.col(f"r.{key_col}").eqNullSafe(F.col(f"k.{key_col}")), "left_anti"
    )
    fill = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left.columns if c != key_col]
    rest = [F.col(c) for c in right.columns if c != key_col]
    return matched.unionByName(unmatched.select(F.col(key_col), *fill, *rest))


def decode_label(code: Column, codes: dict[int, str] | None = None, default: str = DEFAULT_LABEL) -> Column:
    """Label of a code from a code table, `default` for any other code."""
    table = codes or COLOUR_CODES
    expr = None
    for value, label in table.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(default)


def sort_by_key(pairs: DataFrame, key_col: str = "key") -> DataFrame:
    """Pairs in ascending key order (nulls first) with their 1-based `pos`."""
    return number_rows(pairs, [F.col(key_col).asc_nulls_first()], name="pos")


def array_folds(pairs: DataFrame, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """`(key, n, sum_all, left_diff, right_diff)` of each key's ascending values.

    With x1 <= .. <= xn: left_diff = ((x1 - x2) - ..) - xn = 2*x1 - sum, and
    right_diff = x1 - (x2 - (.. - xn)) is the alternating sum x1 - x2 + x3 - ..
    Equal values are interchangeable, so the rows are first counted per
    (key, value); a value contributes to the alternating sum only when its
    count is odd, with a sign alternating along the odd-count values in
    ascending order. Those positions come from a range-partitioned numbering,
    so no key's values are ranked in a single task.
    """
    counted = pairs.groupBy(F.col(key_col).alias("key"), F.col(value_col).cast("bigint").alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    totals = counted.groupBy("key").agg(
        F.sum("c").alias("n"), F.sum(F.col("v") * F.col("c")).alias("sum_all"), F.min("v").alias("x1")
    )
    odd = number_rows(counted.filter(F.col("c") % 2 == 1), [F.col("key").asc_nulls_first(), F.col("v").asc()])
    first = odd.groupBy("key").agg(F.min("pos").alias("p0"))
    signed = (
        odd.alias("o")
        .join(first.alias("f"), F.col("o.key").eqNullSafe(F.col("f.key")))
        .select(
            F.col("o.key").alias("key"),
            F.when((F.col("pos") - F.col("p0")) % 2 == 0, F.col("v")).otherwise(-F.col("v")).alias("s"),
        )
        .groupBy("key")
        .agg(F.sum("s").alias("right_diff"))
    )
    return (
        totals.alias("t")
        .join(signed.alias("s"), F.col("t.key").eqNullSafe(F.col("s.key")), "left")
        .select(
            F.col("t.key").alias("key"),
            F.col("n"),
            F.col("sum_all"),
            (2 * F.col("x1") - F.col("sum_all")).alias("left_diff"),
            F.coalesce(F.col("right_diff"), F.lit(0)).cast("bigint").alias("right_diff"),
        )
    )


def count_and_concat(df: DataFrame, value_col: str = "tag", order: str = "key ASC NULLS FIRST, tag ASC") -> DataFrame:
    """`(n, joined)`: row count and non-null values joined by commas, in `order`.

    One pass computes both results. The joined string is a single value, so
    the input must be a bounded table (such as a tag list).
    """
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.expr(f"listagg({value_col}, ',') WITHIN GROUP (ORDER BY {order})"), F.lit("")).alias("joined"),
    )
