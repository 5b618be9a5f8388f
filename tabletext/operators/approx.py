"""Sketch-based estimates: distinct words, frequent words and quantiles.

HyperLogLog++ (`approx_count_distinct`) and the Greenwald-Khanna quantile
summary (`percentile_approx`) are mergeable, so each task builds a fixed-size
sketch and only the sketches cross the shuffle; results do not depend on row
order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.functions.text import space_words

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _words(lines: DataFrame, line_col: str, keep: list[str] | None = None) -> DataFrame:
    return lines.select(*(keep or []), F.explode(space_words(line_col)).alias("word"))


def distinct_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """`(n_words)`: estimated distinct non-empty space tokens."""
    return _words(lines, line_col).agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("n_words")
    )


def distinct_words_per_file(lines: DataFrame, file_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """`(file_path, n_words)`: estimated distinct tokens of each file with any."""
    return (
        _words(lines, line_col, [F.col(file_col).alias("file_path")])
        .groupBy("file_path")
        .agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("n_words"))
    )


def frequent_words(lines: DataFrame, min_share: float = 0.001, line_col: str = "line") -> DataFrame:
    """`(word, share)`: words whose share of all tokens is at least `min_share`.

    Counts are combined map-side, so the shuffle carries one row per word and
    partition; the total is a scalar subquery, and the shares are exact.
    """
    counts = _words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    total = counts.select(F.sum("cnt")).scalar()
    return counts.select("word", (F.col("cnt") / total).alias("share")).filter(F.col("share") >= min_share)


def quantiles(df: DataFrame, column: str, probabilities: list[float], value_name: str | None = None) -> DataFrame:
    """`(q, <value_name>)`: approximate quantiles of a numeric column, nulls left out."""
    name = value_name or column
    values = F.percentile_approx(F.col(column), probabilities, QUANTILE_ACCURACY)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return df.agg(F.arrays_zip(probs.alias("q"), values.alias("v")).alias("z")).select(
        F.explode("z").alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.v").alias(name))
