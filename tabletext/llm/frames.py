"""Helpers on DataFrames that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.session import new_output_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the session's shared folder and read it back.

    This cuts the lineage in a place that every executor can read, and gives
    the planner the true size of the result.
    """
    spark = df.sparkSession
    path = new_output_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with as many underscores added as it takes to clash with no column."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def without_ids(docs: DataFrame, rejected: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs`, all columns unchanged, whose id is not in `rejected`; rows without an id stay."""
    name = free_name(docs, "rejected_id")
    ids = rejected.select(F.col(id_col).alias(name))
    return docs.join(ids, docs[id_col] == ids[name], "left_anti")
