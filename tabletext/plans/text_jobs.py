"""Jobs over `text_lines`, the lines of text files as a line reader delivers them.

Each job takes the session and the folder holding the tables, and returns a
DataFrame. Jobs with a file or table sink write to a fresh path under the
session's workspace and fail rather than overwrite. Where SQL can state the
result exactly, a DuckDB query over the same tables sits beside the job as
`<NAME>_SQL`; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.functions.text import space_tokens, space_words
from tabletext.operators import approx, words
from tabletext.operators.ordering import number_rows
from tabletext.operators.vocabulary_log import add_days, growth
from tabletext.session import cut_lineage, new_output_path, read_table
from tabletext.sources.files import read_numbered_lines, read_parquet, read_text_lines, write_parquet, write_text


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


# Tokens of a line split at single spaces, JVM style, in DuckDB.
_DUCK_TOKENS = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
_DUCK_FIELD_COUNT = (
    "CASE WHEN line = '' THEN 1 WHEN rtrim(line, ' ') = '' THEN 0 "
    "ELSE length(rtrim(line, ' ')) - length(replace(rtrim(line, ' '), ' ', '')) + 1 END"
)
_DUCK_WORDS = "list_filter(string_split(line, ' '), lambda x: x <> '')"


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every space-separated word, case and punctuation kept."""
    return words.word_count(_lines(spark, base_dir))


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({_DUCK_TOKENS}) AS word FROM text_lines)
GROUP BY word
"""


def word_count_to_text(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Word counts, also saved as `(word,count)` text lines in a new folder."""
    counts = cut_lineage(words.word_count(_lines(spark, base_dir)))
    write_text(words.format_pairs(counts, "word", "cnt"), output_path or new_output_path(spark, "word_counts_text"))
    return counts


def word_count_reload(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Word counts saved as `(word,count)` text lines and read back as a table.

    Lines of another form, such as parts of a word that holds a line feed, are
    saved in a folder of their own beside the text.
    """
    path = output_path or new_output_path(spark, "word_counts_text")
    write_text(words.format_pairs(words.word_count(_lines(spark, base_dir)), "word", "cnt"), path)
    lines = read_text_lines(spark, path, line_sep="\n")
    parsed = words.parse_pairs(lines)
    write_parquet(parsed.filter("cnt is null").select("line"), path + "-set-aside")
    return parsed.filter("cnt is not null").select("word", "cnt")


def word_count_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word of the documents in each language."""
    docs = read_table(spark, base_dir, "documents").filter("text is not null and text != ''")
    # A break at the end starts no further line.
    text = F.regexp_replace("text", r"(\r\n|\r|\n)\z", "")
    lines = docs.select("lang", F.explode(F.split(text, r"\r\n|\r|\n", -1)).alias("line"))
    tokens = lines.select("lang", F.explode(space_tokens("line")).alias("word"))
    return tokens.groupBy("lang", "word").agg(F.count("*").alias("cnt"))


def char_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every code point of every line, paired with 1."""
    return words.char_pairs(_lines(spark, base_dir))


CHAR_PAIRS_SQL = """
SELECT ch, 1::INTEGER AS one
FROM (SELECT unnest(regexp_extract_all(line, '(?s).')) AS ch FROM text_lines)
"""


def word_pairs_times_ten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word occurrence paired with 1, then every value multiplied by ten."""
    pairs = words.word_pairs(_lines(spark, base_dir))
    return words.map_values(pairs, lambda v: (v * 10).cast("int"))


WORD_PAIRS_TIMES_TEN_SQL = f"""
SELECT unnest({_DUCK_TOKENS}) AS word, 10::INTEGER AS value FROM text_lines
"""


def count_lines_containing(spark: SparkSession, base_dir: str, needle: str = "i") -> DataFrame:
    """Number of lines containing `needle` (case-sensitive)."""
    return words.count_lines_containing(_lines(spark, base_dir), needle)


COUNT_LINES_CONTAINING_SQL = """
SELECT (count(*) FILTER (WHERE contains(line, 'i')))::BIGINT AS n FROM text_lines
"""


def max_words_per_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest number of space-separated words on one line."""
    return words.max_words_per_line(_lines(spark, base_dir))


MAX_WORDS_PER_LINE_SQL = f"""
SELECT max({_DUCK_FIELD_COUNT})::INTEGER AS max_words FROM text_lines
"""


def word_count_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-insensitive word counts, split at runs of any whitespace."""
    return words.word_count_folded(_lines(spark, base_dir))


# DuckDB lower-cases U+0130 by the simple mapping; the full mapping gives
# "i" followed by U+0307, so the oracle spells that out first.
WORD_COUNT_FOLDED_SQL = r"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(list_filter(regexp_split_to_array(lower(replace(line, 'İ', 'i̇')), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS word
      FROM text_lines)
GROUP BY word
"""


def top_words_per_file(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words of each file, ties by word."""
    return words.top_words_per_file(_lines(spark, base_dir), k)


TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_path, rank::INTEGER AS rank, word, cnt FROM (
  SELECT file_path, word, cnt,
         row_number() OVER (PARTITION BY file_path ORDER BY cnt DESC, word ASC) AS rank
  FROM (SELECT file_path, word, count(*)::BIGINT AS cnt
        FROM (SELECT file_path, unnest({_DUCK_WORDS}) AS word FROM text_lines)
        GROUP BY file_path, word))
WHERE rank <= 10
"""


def word_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each word, the number of files holding it and its total count."""
    return words.word_document_frequency(_lines(spark, base_dir))


WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_path)::BIGINT AS n_files, count(*)::BIGINT AS cnt
FROM (SELECT file_path, unnest({_DUCK_WORDS}) AS word FROM text_lines)
GROUP BY word
"""


def bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of adjacent word pairs within lines."""
    return words.bigram_counts(_lines(spark, base_dir))


BIGRAM_COUNTS_SQL = f"""
SELECT w[i] AS first, w[i + 1] AS second, count(*)::BIGINT AS cnt
FROM (SELECT w, unnest(range(1, len(w))) AS i FROM (SELECT {_DUCK_WORDS} AS w FROM text_lines))
GROUP BY first, second
"""


def line_stats_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines, blank lines, words, longest line and distinct line numbers."""
    return words.line_stats_per_file(_lines(spark, base_dir))


LINE_STATS_PER_FILE_SQL = f"""
SELECT file_path, count(*)::BIGINT AS n_lines,
       (count(*) FILTER (WHERE rtrim(line, ' ') = ''))::BIGINT AS n_blank,
       sum({_DUCK_FIELD_COUNT})::BIGINT AS n_words,
       max({_DUCK_FIELD_COUNT})::INTEGER AS max_words,
       count(DISTINCT line_no)::BIGINT AS n_distinct_lines
FROM text_lines GROUP BY file_path
"""


def daily_line_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: lines, words and distinct files."""
    return words.daily_line_totals(_lines(spark, base_dir))


DAILY_LINE_TOTALS_SQL = f"""
SELECT CAST(arrived_at AS DATE) AS day, count(*)::BIGINT AS n_lines,
       sum({_DUCK_FIELD_COUNT})::BIGINT AS n_words, count(DISTINCT file_path)::BIGINT AS n_files
FROM text_lines GROUP BY day
"""


def text_lines_dedup(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Lines read in twice kept once, saved as a Parquet table and read back."""
    path = output_path or new_output_path(spark, "text_lines_dedup")
    write_parquet(words.dedup_rows(_lines(spark, base_dir)), path)
    return read_parquet(spark, path)


TEXT_LINES_DEDUP_SQL = "SELECT DISTINCT file_path, line_no, line, arrived_at FROM text_lines"


def text_inverted_index(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Search index of all text files, saved as a Parquet table: where each word occurs."""
    path = output_path or new_output_path(spark, "text_index")
    write_parquet(words.line_index(_lines(spark, base_dir)), path)
    return read_parquet(spark, path)


TEXT_INVERTED_INDEX_SQL = """
SELECT word, file_path, count(DISTINCT line_no)::BIGINT AS n_lines, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_path, line_no, unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word, file_path
"""


def assign_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line numbered from 1 in (file, line number, line, arrival) order."""
    lines = _lines(spark, base_dir)
    order = [F.col(c).asc() for c in ("file_path", "line_no", "line", "arrived_at")]
    numbered = number_rows(lines, order, name="seq")
    return numbered.select("seq", "file_path", "line_no", "line", "arrived_at")


ASSIGN_IDS_SQL = """
SELECT row_number() OVER (ORDER BY file_path, line_no, line, arrived_at)::BIGINT AS seq,
       file_path, line_no, line, arrived_at
FROM text_lines
"""


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct non-empty words (HyperLogLog++, 1% target error)."""
    return approx.distinct_words(_lines(spark, base_dir))


def approx_distinct_words_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct non-empty words of every file."""
    return approx.distinct_words_per_file(_lines(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str, min_share: float = 0.001) -> DataFrame:
    """Words making up at least `min_share` of all words, with their shares."""
    return approx.frequent_words(_lines(spark, base_dir), min_share)


def text_files_numbered(spark: SparkSession, folder: str, name_column: str | None = None) -> DataFrame:
    """Every line of a folder of text files with its file and exact number (see `read_numbered_lines`)."""
    return read_numbered_lines(spark, folder, name_column)


TEXT_FILES_NUMBERED_SQL = r"""
WITH whole AS (SELECT file_path, string_agg(line || chr(10), '' ORDER BY line_no, encode(line)) AS text
               FROM text_lines GROUP BY file_path),
split AS (SELECT file_path, regexp_split_to_array(regexp_replace(text, '\r\n|\r|\n', chr(10), 'g'), '\n') AS lines FROM whole)
SELECT file_path, i AS line_no, lines[i] AS line
FROM (SELECT file_path, lines, unnest(range(1, len(lines))) AS i FROM split)
"""


def add_vocabulary_days(lines: DataFrame, log_path: str) -> DataFrame:
    """Add the days of arrived lines to a stored log of word sketches; returns the distinct words by day.

    `n_day` is the estimated number of distinct words of a day's lines, `n_total`
    that of all lines up to then. Words are split at single spaces, without empty
    ones. Lines of earlier days are not read again.
    """
    day = F.col("arrived_at").cast("date")
    return growth(add_days(lines.select(day.alias("day"), F.explode_outer(space_words("line")).alias("word")), log_path))


VOCABULARY_GROWTH_SQL = """
WITH w AS (SELECT arrived_at::DATE AS day, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM text_lines),
first AS (SELECT word, min(day) AS day FROM w GROUP BY word),
days AS (SELECT DISTINCT arrived_at::DATE AS day FROM text_lines)
SELECT day, (SELECT count(DISTINCT word) FROM w WHERE w.day = days.day)::DOUBLE AS n_day,
       (SELECT count(*) FROM first WHERE first.day <= days.day)::DOUBLE AS n_total
FROM days
"""
