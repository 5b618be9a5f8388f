"""Word, character and line statistics over a table of text lines.

Every operator takes a DataFrame with a string column (default `line`) and
returns a DataFrame. Counting is a `groupBy` on the token, so Spark combines
counts map-side before the shuffle and a very frequent word never crowds one
task with its raw occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletext.functions.text import (
    code_points,
    contains_literal,
    count_space_fields,
    folded_words,
    space_tokens,
    space_words,
)
from tabletext.session import cut_lineage

# Bytes of text that are indexed together.
INDEX_LOT = 4_000_000


def explode_tokens(lines: DataFrame, line_col: str = "line", keep_cols: list[str] | None = None) -> DataFrame:
    """One row per space token of each line (`word`), empty tokens included."""
    keep = [F.col(c) for c in keep_cols or []]
    return lines.select(*keep, F.explode(space_tokens(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """`(word, cnt)`: occurrences of every space token over all lines."""
    return explode_tokens(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def line_index(lines: DataFrame) -> DataFrame:
    """`(word, file_path, n_lines, line_nos)`: the lines of each file that hold a word, ascending, each once.

    Lines are moved instead of words, which are many times as many: a task gets all
    lines of some files and indexes them. The lines of a large file are dealt out to
    several tasks, and their indexes are put together.
    """

    def index(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by("line_no").combine_chunks()
        split = pc.split_pattern(lot["line"].combine_chunks(), " ")
        row = pc.list_parent_indices(split).to_numpy()
        words = pc.list_flatten(split).dictionary_encode()
        files = lot["file_path"].combine_chunks().dictionary_encode("encode")
        word, n_words = words.indices.to_numpy(), len(words.dictionary)
        held = np.flatnonzero(word != words.dictionary.index("").as_py())
        key = files.indices.to_numpy()[row[held]].astype(np.int64) * n_words + word[held]
        order = np.argsort(key, kind="stable")
        key, line_no = key[order], lot["line_no"].to_numpy()[row[held[order]]]
        first = np.diff(key, prepend=-1) != 0
        once = first | (np.diff(line_no, prepend=0) != 0)
        key, starts = key[first], np.append(np.flatnonzero(first[once]), np.count_nonzero(once))
        return pa.table({
            "word": words.dictionary.take(pa.array(key % n_words)),
            "file_path": files.dictionary.take(pa.array(key // n_words)),
            "line_nos": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(line_no[once])),
        })

    def indexed(part: DataFrame, *dealt_by: str) -> DataFrame:
        lot = F.pmod(F.xxhash64(*dealt_by), F.lit(lots))
        dealt = part.select("file_path", F.col("line_no").cast("bigint").alias("line_no"), "line").groupBy(lot)
        return dealt.applyInArrow(index, "word string, file_path string, line_nos array<bigint>")

    sizes = cut_lineage(lines.groupBy("file_path").agg(F.sum(F.octet_length("line") + 1).alias("size")))
    lots = (sizes.agg(F.sum("size")).first()[0] or 0) // INDEX_LOT + 1
    # At most one in each `INDEX_LOT` bytes of text.
    large = F.broadcast(sizes.filter(F.col("size") > INDEX_LOT).select("file_path"))
    parts = indexed(lines.join(large, "file_path", "left_semi"), "file_path", "line_no")
    joined = parts.groupBy("word", "file_path").agg(F.sort_array(F.flatten(F.collect_list("line_nos"))).alias("line_nos"))
    places = indexed(lines.join(large, "file_path", "left_anti"), "file_path").union(joined)
    return places.select("word", "file_path", F.size("line_nos").cast("bigint").alias("n_lines"), "line_nos")


def word_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """`(word, value)`: every token occurrence paired with 1, ungrouped."""
    return explode_tokens(lines, line_col).select("word", F.lit(1).alias("value"))


def map_values(pairs: DataFrame, fn, value_col: str = "value") -> DataFrame:
    """Replace the value column by `fn(value)`, keeping keys and row count."""
    return pairs.withColumn(value_col, fn(F.col(value_col)))


def char_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """`(ch, one)`: every code point of every line paired with 1."""
    return lines.select(F.explode(code_points(line_col)).alias("ch"), F.lit(1).alias("one"))


def count_lines_containing(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """`(n)`: lines that contain `needle` at least once, case-sensitive."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return lines.agg(F.count_if(contains_literal(line_col, needle)).cast("bigint").alias("n"))


def max_words_per_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """`(max_words)`: the largest space-token count of any line; null when empty."""
    return lines.agg(F.max(count_space_fields(line_col)).alias("max_words"))


def word_count_folded(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """`(word, cnt)`: lower-cased words split at runs of whitespace."""
    return (
        lines.select(F.explode(folded_words(line_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def file_word_counts(lines: DataFrame, file_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """`(file_path, word, cnt)` over non-empty space tokens."""
    return (
        lines.select(F.col(file_col).alias("file_path"), F.explode(space_words(line_col)).alias("word"))
        .groupBy("file_path", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def top_words_per_file(lines: DataFrame, k: int = 10, file_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """`(file_path, rank, word, cnt)`: each file's k most frequent words.

    Ties rank by word in code-point order. The rank filter lets Spark insert
    a partial group limit before the shuffle, so each task sends at most k
    rows per file and a file with a huge vocabulary is not ranked in one task.
    """
    order = [F.col("cnt").desc(), F.col("word").asc()]
    counts = file_word_counts(lines, file_col, line_col)
    return (
        counts.withColumn("rank", F.row_number().over(Window.partitionBy("file_path").orderBy(*order)))
        .filter(F.col("rank") <= k)
        .select("file_path", F.col("rank").cast("int"), "word", "cnt")
    )


def word_document_frequency(lines: DataFrame, file_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """`(word, n_files, cnt)`: files containing each word and its total count."""
    return (
        file_word_counts(lines, file_col, line_col)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("cnt").alias("cnt"))
    )


def bigram_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """`(first, second, cnt)`: adjacent non-empty tokens within a line.

    Pairs are counted as one text, `first second`, which takes less memory and
    shuffle than two columns. Tokens hold no space, so it splits exactly.
    """
    w = F.col("_w")
    n = F.size(w)
    pairs = F.when(n >= 2, F.arrays_zip(F.slice(w, 1, n - 1).alias("first"), F.slice(w, 2, n - 1).alias("second")))
    return (
        lines.select(space_words(line_col).alias("_w"))
        .select(F.explode(pairs).alias("p"))
        .select(F.concat("p.first", F.lit(" "), "p.second").alias("pair"))
        .groupBy("pair")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.substring_index("pair", " ", 1).alias("first"), F.substring_index("pair", " ", -1).alias("second"), "cnt")
    )


def line_stats_per_file(lines: DataFrame, file_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """`(file_path, n_lines, n_blank, n_words, max_words, n_distinct_lines)`."""
    words = count_space_fields(line_col)
    return lines.groupBy(F.col(file_col).alias("file_path")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.rtrim(F.col(line_col), F.lit(" ")) == "").cast("bigint").alias("n_blank"),
        F.sum(words).cast("bigint").alias("n_words"),
        F.max(words).alias("max_words"),
        F.count_distinct("line_no").alias("n_distinct_lines"),
    )


def daily_line_totals(lines: DataFrame, time_col: str = "arrived_at", line_col: str = "line", file_col: str = "file_path") -> DataFrame:
    """`(day, n_lines, n_words, n_files)` per calendar day of arrival."""
    return lines.groupBy(F.to_date(F.col(time_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(count_space_fields(line_col)).cast("bigint").alias("n_words"),
        F.count_distinct(file_col).alias("n_files"),
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row."""
    return df.distinct()


def format_pairs(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """`(value)`: each row rendered as `(key,value)`, nothing escaped."""
    return df.select(F.format_string("(%s,%s)", F.col(key_col), F.col(value_col)).alias("value"))


def parse_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """`(line, word, cnt)` from `(word,count)` lines; `cnt` is null where a line has another form."""
    form = r"(?s)\A\((.*),([0-9]+)\)\z"
    good = F.col(line_col).rlike(form)
    parts = [F.when(good, F.regexp_extract(line_col, form, i)) for i in (1, 2)]
    return lines.select(F.col(line_col).alias("line"), parts[0].alias("word"), parts[1].try_cast("bigint").alias("cnt"))
