"""Database tables over JDBC: parallel reads and appends.

A parallel read splits the table into ranges of a numeric column, one task
each. Spark's own split puts rows with a null key in the first range; here
the ranges are written as explicit predicates with a separate `IS NULL`
range, so the rows read never depend on the bounds or the number of ranges,
and a bound that misses real keys still reads them (the first and last
ranges are open).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """WHERE clauses covering every row exactly once: open-ended ranges plus nulls."""
    if num_partitions < 1 or upper < lower:
        raise ValueError("need num_partitions >= 1 and upper >= lower")
    step = max(1, (upper - lower + 1) // num_partitions)
    cuts = [lower + i * step for i in range(1, num_partitions)]
    cuts = [c for c in cuts if c <= upper]
    if not cuts:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {cuts[0]}"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    preds.append(f"{column} IS NULL")
    return preds


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a whole database table, in parallel when a partition column is given."""
    if partition_column is None or num_partitions == 1:
        return spark.read.jdbc(url, table, properties=properties)
    preds = range_predicates(partition_column, lower, upper, num_partitions)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties)


def append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a database table; a rerun appends them again."""
    df.write.jdbc(url, table, mode="append", properties=properties)
