"""Prepare a training corpus from the documents table, stage by stage.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next begins, so a lost executor costs one stage's work at
most. All stages but the last return the columns that documents came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.llm.contamination import benchmark_hits, contaminated
from tabletext.llm.frames import free_name, stored, without_ids
from tabletext.llm.language_mix import UNDETERMINED, fit_languages, with_languages
from tabletext.llm.mixture import replicate, smoothed_rates
from tabletext.llm.near_copies import near_copies
from tabletext.llm.shards import assign_shards, text_size
from tabletext.session import read_table

SHARDS = 24


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly in languages which the labels in `lang` teach.

    Texts without a letter go, and so do those that trigrams drawn at random would
    explain better than any mixture of the learned languages.
    """
    judged = with_languages(docs, fit_languages(docs).with_noise())
    language = judged.columns[len(docs.columns)]
    return judged.filter(F.col(language) != UNDETERMINED).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of repeated rows with one id, one stays. Documents without an id are only
    compared for equal texts.
    """
    copies = near_copies(docs).filter("doc_id != component_id")
    turn = free_name(docs, "turn")
    own = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    repeats = Window.partitionBy("doc_id", own).orderBy("text")
    kept = without_ids(docs, copies).withColumn(turn, F.row_number().over(repeats))
    return kept.filter(F.col(turn) == 1).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    found = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return without_ids(docs, found.filter(contaminated()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to smoothed source weights, in random order."""
    return replicate(docs, smoothed_rates(docs)).select(*docs.columns)


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the shard and slot they belong to."""
    return assign_shards(docs, SHARDS, "doc_id", text_size())


STAGES = [
    ("language identification", identify_languages),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take `documents` through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
