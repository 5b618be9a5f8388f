"""Distinct words by day, from a stored log of sketches that merge.

A day's words are kept as one HyperLogLog sketch of a few kilobytes, in place of
its lines. Sketches merge without loss: the sketch of a union is the union of the
sketches. So a total up to any day takes only the log, a day that is added twice
changes nothing, and a new day costs one pass over its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Registers of a sketch, as a power of two: estimates are off by less than 1 % mostly.
SKETCH_SIZE = 14


def add_days(words: DataFrame, log_path: str) -> DataFrame:
    """Append a sketch of each day's words (`day`, `word`) to the log; returns the log.

    A null word marks a day that has lines but may have no word.
    """
    sketch = F.hll_sketch_agg("word", SKETCH_SIZE).alias("sketch")
    words.groupBy("day").agg(sketch).write.mode("append").parquet(log_path)
    return words.sparkSession.read.parquet(log_path)


def growth(log: DataFrame) -> DataFrame:
    """`(day, n_day, n_total)`: estimated distinct words of each day, and of all days up to it."""
    days = log.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    # One small row for each day of the calendar, so a single task is enough.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = F.hll_union_agg("sketch").over(so_far)
    return days.withColumn("total", total).select(
        "day",
        F.hll_sketch_estimate("sketch").cast("double").alias("n_day"),
        F.hll_sketch_estimate("total").cast("double").alias("n_total"),
    )
