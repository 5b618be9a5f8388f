"""Extreme input, stopped writes and plan shapes."""

from __future__ import annotations

import os

from tabletext.operators import people, words
from tabletext.plans import people_jobs, text_jobs
from tabletext.sources.files import read_csv_lines, write_csv
from tabletext.streaming import jobs


def test_json_lines_of_any_size_are_checked(spark):
    deep = "[" * 30_000 + "]" * 30_000
    lines = {
        '{"x":1e9999999999999999999}': ("object", None),
        '{"age":1e9999999}': ("object", None),
        '{"age":' + "7" * 5_000 + "}": ("object", None),
        '{"age":4e1, "x":' + deep + "}": ("object", 40),
        '{"age":0e99999999999999999999}': ("object", 0),
        '{"age":1200.00e-2}': ("object", 12),
        '{"age":-9223372036854775808}': ("object", -(2**63)),
        '{"age":9223372036854775808}': ("object", None),
        '{"age":1.5}': ("object", None),
        deep: ("other", None),
        deep[:-1]: ("failed", None),
        deep + "]": ("failed", None),
        '{"x":' + deep + ",}": ("failed", None),
    }
    df = spark.createDataFrame([(raw,) for raw in lines], "raw string")
    got = {r["raw"]: (r["status"], r["age"]) for r in people.triage(df, keep=["raw"]).collect()}
    assert got == lines


def test_filters_do_not_repeat_the_json_check(spark, sf0001):
    plan = people_jobs.people_over_age(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_csv_quotes_only_what_needs_it(spark, tmp_path):
    rows = [("#x", 1), ("a,b", 2), ('q"', 3), ("c\rd", 4), ("e\nf", 5), ("g\r\nh", 6), ("", 7), (None, None), (" s ", 8)]
    write_csv(spark.createDataFrame(rows, "name string, age int"), str(tmp_path / "csv"))
    got = {r["line"] for r in read_csv_lines(spark, str(tmp_path / "csv")).collect()}
    assert got == {"#x,1", '"a,b",2', '"q""",3', '"c\rd",4', '"e\nf",5', '"g\r\nh",6', '"",7', ",", " s ,8"}


def test_stopped_snapshots_are_passed_over(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "counts")
    spark.createDataFrame([("a b a",)], "line string").write.parquet(source)
    os.makedirs(f"{table}-snapshots/stream_batch=20/_temporary/0")
    counts = jobs.stream_word_count(spark, source, table, str(tmp_path / "progress"))
    assert {tuple(r) for r in counts.collect()} == {("a", 2), ("b", 1)}


def test_stream_output_holds_people_only(spark, tmp_path):
    source, output = str(tmp_path / "in"), str(tmp_path / "out")
    # made-up people
    spark.createDataFrame([('{"name":"Ann","age":3}',), ("bad",)], "raw string").write.parquet(source)
    jobs.stream_people_to_parquet(spark, source, output, str(tmp_path / "progress"))
    stored = spark.read.parquet(output)
    assert sorted(stored.columns) == ["age", "name"] and stored.count() == 1
    assert [r["status"] for r in spark.read.parquet(output + "-set-aside").collect()] == ["failed"]


def test_saved_word_counts_read_back(spark, sf0001):
    assert text_jobs.word_count_reload(spark, sf0001).exceptAll(text_jobs.word_count(spark, sf0001)).isEmpty()
    odd = spark.createDataFrame([("(a,b),3)",), ("(,1)",), ("x,1)",), ("(x,)",), ("(a\r,2)",)], "line string")
    got = [(r["word"], r["cnt"]) for r in words.parse_pairs(odd).collect()]
    assert got == [("a,b)", 3), ("", 1), (None, None), (None, None), ("a\r", 2)]


def test_words_by_language(spark, tmp_path):
    docs = [("en", "a b\r\n\r\na  \n"), (None, "a"), ("en", ""), ("en", None), ("de", " \n")]
    spark.createDataFrame(docs, "lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {tuple(r) for r in text_jobs.word_count_by_language(spark, str(tmp_path)).collect()}
    assert got == {("en", "a", 2), ("en", "b", 1), ("en", "", 1), (None, "a", 1)}
