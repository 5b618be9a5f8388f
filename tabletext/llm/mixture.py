"""Mix sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
its source's target repetition rate. The count comes from inverting the Poisson
distribution at a number hashed from the document's id, so a rerun, or a retry
after a lost executor, repeats the same documents. Copies are then shuffled
over the whole data set.

Defined results: a null source is a source of its own; rows with the same id
get the same count, and so do equal rows without an id; a source without a rate is left out; an empty table gives
an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.frames import free_name, stored
from tabletext.session import read_table


def unit_interval(*parts: Column) -> Column:
    """A number in [0, 1) fixed by the values of `parts`."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def smoothed_rates(docs: DataFrame, source_col: str = "source", exponent: float = 0.7) -> DataFrame:
    """Repetition rate of each source (`source`, `rate`) under smoothed weights.

    A source with n documents gets a share in proportion to n^exponent, and the
    mix holds as many documents as the input on average. Exponent 1 keeps the
    sources' own shares, 0 makes all sources equal.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    sizes = stored(sizes, "source-sizes")
    total = sizes.agg(F.sum("n").alias("docs"), F.sum(F.pow("n", F.lit(exponent))).alias("weight")).first()
    scale = total["docs"] / total["weight"] if total["docs"] else 0.0
    return sizes.select("source", (F.pow("n", F.lit(exponent - 1.0)) * scale).alias("rate"))


def poisson_cdf(rate: Column) -> Column:
    """P(count <= 0), P(count <= 1), ... up to where it is 1 in double precision."""
    terms = F.sequence(F.lit(1), (rate + 12 * F.sqrt(rate) + 20).cast("int"))
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))

    def add(so_far: Column, k: Column) -> Column:
        log_p = so_far["log_p"] + F.log(rate / k)
        return F.struct(
            log_p.alias("log_p"),
            F.concat(so_far["cdf"], F.array(F.element_at(so_far["cdf"], -1) + F.exp(log_p))).alias("cdf"),
        )

    return F.aggregate(terms, start, add, lambda done: done["cdf"])


def replicate(
    docs: DataFrame,
    rates: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    copy_col: str = "copy",
    seed: int = 1,
) -> DataFrame:
    """Repeat each document by its source's rate and shuffle all copies.

    Returns the columns of `docs` and `copy_col` (1, 2, ... for the copies of a
    document; underscores are added to the name if `docs` has it already).
    """
    cdf, rate_source, copy = (free_name(docs, n) for n in ("source_cdf", "rate_source", copy_col))
    # Stored, so that the planner sees how small the table is and can broadcast it.
    table = stored(
        rates.filter("rate > 0").select(F.col("source").alias(rate_source), poisson_cdf(F.col("rate")).alias(cdf)),
        "source-rates",
    )
    # Null where there is an id, and then without effect on a hash.
    content = F.when(F.col(id_col).isNull(), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    drawn = unit_interval(F.lit(seed), F.col(id_col), content)
    copies = F.size(F.filter(F.col(cdf), lambda p: p <= drawn))
    return (
        docs.join(table, docs[source_col].eqNullSafe(table[rate_source]))
        .withColumn(copy, copies)
        .filter(F.col(copy) > 0)
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copy))).alias(copy))
        .repartition(F.xxhash64(F.lit(seed), id_col, content, copy))
        .sortWithinPartitions(F.xxhash64(F.lit(seed + 1), id_col, content, copy))
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents mixed to smoothed source weights, with their copy numbers."""
    docs = read_table(spark, base_dir, "documents")
    return replicate(docs, smoothed_rates(docs))
