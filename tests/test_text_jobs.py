"""Text-line jobs against DuckDB at sf0.01, plus hand-made edge cases."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from tabletext.operators import words
from tabletext.plans import text_jobs

EXACT = [
    ("word_count", text_jobs.word_count, text_jobs.WORD_COUNT_SQL),
    ("char_pairs", text_jobs.char_pairs, text_jobs.CHAR_PAIRS_SQL),
    ("word_pairs_times_ten", text_jobs.word_pairs_times_ten, text_jobs.WORD_PAIRS_TIMES_TEN_SQL),
    ("count_lines_containing", text_jobs.count_lines_containing, text_jobs.COUNT_LINES_CONTAINING_SQL),
    ("max_words_per_line", text_jobs.max_words_per_line, text_jobs.MAX_WORDS_PER_LINE_SQL),
    ("word_count_folded", text_jobs.word_count_folded, text_jobs.WORD_COUNT_FOLDED_SQL),
    ("top_words_per_file", text_jobs.top_words_per_file, text_jobs.TOP_WORDS_PER_FILE_SQL),
    ("word_document_frequency", text_jobs.word_document_frequency, text_jobs.WORD_DOCUMENT_FREQUENCY_SQL),
    ("bigram_counts", text_jobs.bigram_counts, text_jobs.BIGRAM_COUNTS_SQL),
    ("line_stats_per_file", text_jobs.line_stats_per_file, text_jobs.LINE_STATS_PER_FILE_SQL),
    ("daily_line_totals", text_jobs.daily_line_totals, text_jobs.DAILY_LINE_TOTALS_SQL),
    ("text_lines_dedup", text_jobs.text_lines_dedup, text_jobs.TEXT_LINES_DEDUP_SQL),
    ("text_inverted_index", text_jobs.text_inverted_index, text_jobs.TEXT_INVERTED_INDEX_SQL),
    ("assign_ids", text_jobs.assign_ids, text_jobs.ASSIGN_IDS_SQL),
    ("word_count_to_text", text_jobs.word_count_to_text, text_jobs.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("lot", [2_000, 60_000])
def test_index_of_large_files_matches_sql(spark, sf001, monkeypatch, lot):
    monkeypatch.setattr(words, "INDEX_LOT", lot)
    assert_same_rows(text_jobs.text_inverted_index(spark, sf001), text_jobs.TEXT_INVERTED_INDEX_SQL, sf001)


def test_index_with_blank_and_repeated_lines(spark):
    rows = [("f", 2, "b a  b "), ("f", 1, "a\t a"), ("f", 2, "b a  b "), ("f", 0, ""), ("g", 7, "  "), ("g", 0, "a")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = sorted(tuple(r) for r in words.line_index(lines).collect())
    assert got == [("a", "f", 2, [1, 2]), ("a", "g", 1, [0]), ("a\t", "f", 1, [1]), ("b", "f", 1, [2])]
    assert words.line_index(lines.limit(0)).count() == 0


def test_split_semantics(spark):
    lines = spark.createDataFrame(
        [("spark is fast",), ("Spark  is big ",), ("",), ("  ",)], "line string"
    )
    got = {r["word"]: r["cnt"] for r in words.word_count(lines).collect()}
    assert got == {"spark": 1, "Spark": 1, "is": 2, "": 2, "fast": 1, "big": 1}
    assert words.max_words_per_line(lines).first()["max_words"] == 4
    assert words.count_lines_containing(lines, "i").first()["n"] == 2


def test_word_pairs_are_shuffled_as_one_text(spark):
    lines = spark.createDataFrame([("a b  a b ",), (" a\tb c\r",), ("é é",), ("a",), ("",), ("  ",), (None,)], "line string")
    pairs = words.bigram_counts(lines)
    assert "hashpartitioning(pair#" in pairs._jdf.queryExecution().executedPlan().toString()
    got = sorted(tuple(r) for r in pairs.collect())
    assert got == [("a", "b", 2), ("a\tb", "c\r", 1), ("b", "a", 1), ("é", "é", 1)]
    assert pairs.dtypes == [("first", "string"), ("second", "string"), ("cnt", "bigint")]


def test_empty_table_max_is_null(spark):
    empty = spark.createDataFrame([], "line string")
    assert words.max_words_per_line(empty).first()["max_words"] is None


def test_char_pairs_keeps_astral_and_combining(spark):
    # made-up text with an emoji, a combining accent and a carriage return
    lines = spark.createDataFrame([("a\U0001F600é\r",)], "line string")
    chars = [r["ch"] for r in words.char_pairs(lines).collect()]
    assert chars == ["a", "\U0001F600", "e", "́", "\r"]


def test_top_words_ties_and_short_files(spark):
    lines = spark.createDataFrame(
        [("f1", "b a c a b"), ("f2", ""), ("f3", "z")], "file_path string, line string"
    )
    got = [tuple(r) for r in words.top_words_per_file(lines, k=2).orderBy("file_path", "rank").collect()]
    assert got == [("f1", 1, "a", 2), ("f1", 2, "b", 2), ("f3", 1, "z", 1)]


def test_word_count_to_text_refuses_existing_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "counts")
    counts = text_jobs.word_count_to_text(spark, sf0001, output_path=out)
    # tokens may hold carriage returns, so only line feeds end a saved line
    saved = spark.read.option("lineSep", "\n").text(out)
    assert saved.count() == counts.count() > 0
    assert saved.filter(~saved.value.startswith("(")).count() == 0
    with pytest.raises(FileExistsError):
        text_jobs.word_count_to_text(spark, sf0001, output_path=out)


def test_approx_estimates_within_tolerance(spark, sf001):
    exact_total = text_jobs.word_count(spark, sf001).filter("word <> ''").count()
    est = text_jobs.approx_distinct_words(spark, sf001).first()["n_words"]
    assert abs(est - exact_total) <= 0.05 * exact_total
    per_file = {r["file_path"]: r["n_words"] for r in text_jobs.approx_distinct_words_per_file(spark, sf001).collect()}
    exact = {
        r["file_path"]: r["n"]
        for r in words.file_word_counts(spark.read.parquet(f"{sf001}/text_lines.parquet"))
        .groupBy("file_path").count().withColumnRenamed("count", "n").collect()
    }
    assert set(per_file) == set(exact)
    for f, n in exact.items():
        assert abs(per_file[f] - n) <= 0.05 * n


def test_approx_top_words_shares(spark, sf001):
    counts = text_jobs.word_count(spark, sf001).filter("word <> ''")
    total = sum(r["cnt"] for r in counts.collect())
    truth = {r["word"]: r["cnt"] / total for r in counts.collect()}
    got = {r["word"]: r["share"] for r in text_jobs.approx_top_words(spark, sf001).collect()}
    for w, share in truth.items():
        if share >= 0.001:
            assert w in got and abs(got[w] - share) <= 0.1 * share
        if share < 0.0009:
            assert w not in got
