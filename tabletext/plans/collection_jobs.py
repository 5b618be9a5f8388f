"""Jobs over collection columns: `token_docs` word lists and `lookup_maps` maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.functions import collections as col
from tabletext.session import read_table


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "token_docs")


def _maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lookup_maps")


def upper_case_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of every list upper-cased, order and length kept."""
    return _docs(spark, base_dir).select("doc_id", col.upper_each(F.col("words")).alias("words_upper"))


def map_filter_values(spark: SparkSession, base_dir: str, needle: str = "University") -> DataFrame:
    """Each map restricted to entries whose value contains `needle`."""
    return _maps(spark, base_dir).select("map_id", col.map_values_containing(F.col("entries"), needle).alias("kept"))


MAP_FILTER_VALUES_SQL = """
SELECT map_id,
       CASE WHEN entries IS NULL THEN NULL
            ELSE map_from_entries(list_filter(map_entries(entries),
                                              lambda e: e.value IS NOT NULL AND contains(e.value, 'University')))
       END AS kept
FROM lookup_maps
"""


def map_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every map entry as its own row."""
    return _maps(spark, base_dir).select("map_id", F.explode("entries").alias("key", "value"))


MAP_ENTRIES_SQL = """
SELECT map_id, unnest(map_keys(entries)) AS key, unnest(map_values(entries)) AS value FROM lookup_maps
"""


def set_add_contains(spark: SparkSession, base_dir: str, word: str = "Scala") -> DataFrame:
    """Each list as a sorted set with `word` added, and whether it held `word` before."""
    words = F.col("words")
    return _docs(spark, base_dir).select(
        "doc_id", col.set_with(words, word).alias("word_set"), col.has_element(words, word).alias("has_w")
    )


SET_ADD_CONTAINS_SQL = """
SELECT doc_id, list_sort(list_distinct(list_append(coalesce(words, []::VARCHAR[]), 'Scala'))) AS word_set,
       coalesce(list_contains(words, 'Scala'), false) AS has_w
FROM token_docs
"""


def array_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per list element with its 0-based position."""
    return _docs(spark, base_dir).select("doc_id", F.posexplode("words").alias("pos", "word"))


ARRAY_ELEMENTS_SQL = """
SELECT doc_id, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word FROM token_docs
"""
