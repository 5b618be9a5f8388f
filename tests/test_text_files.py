"""Numbered lines of text files, bucketed cells, id registers and other jobs that keep state, on small made-up rows."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from conftest import assert_same_rows, duck_connection
from pyspark.sql import functions as F

from tabletext.functions.json_members import member_rows
from tabletext.operators import cells as cell_ops
from tabletext.operators import features, pairs, people
from tabletext.plans import cell_jobs, people_jobs, text_jobs
from tabletext.session import new_output_path, new_table_name, read_table
from tabletext.sources import cell_store, files


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of at most 5,000 bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], 5000)
    spark.conf.set(names[1], 1)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_line_numbers_across_blocks(spark, small_blocks, tmp_path):
    rng = random.Random(1)
    want = set()
    for name in ("plain.txt", "with space+plus é%.txt", "empty.txt", "no end.txt"):
        ends = "" if name == "empty.txt" else "".join(rng.choice("\r\n") if rng.random() < 0.2 else rng.choice("ab é") for _ in range(30_000))
        text = ends + ("x" if name == "no end.txt" else "")
        (tmp_path / name).write_bytes(text.encode())
        lines = re.split("\r\n|\r|\n", text)
        want |= {(name, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)}
    got = [(os.path.basename(r["file_path"]), r["line_no"], r["line"]) for r in files.read_numbered_lines(spark, str(tmp_path)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_written_files_keep_their_names(spark, sf0001, small_blocks):
    folder = new_output_path(spark, "text-files")
    files.write_text_files(read_table(spark, sf0001, "text_lines"), folder, "file_path", ["line_no", "line"], "line")
    assert_same_rows(text_jobs.text_files_numbered(spark, folder, "file_path"), text_jobs.TEXT_FILES_NUMBERED_SQL, sf0001)


def test_vocabulary_growth(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    log = new_output_path(spark, "vocabulary")
    text_jobs.add_vocabulary_days(lines.filter("arrived_at < '2024-05-01'"), log)
    got = {r["day"]: (r["n_day"], r["n_total"]) for r in text_jobs.add_vocabulary_days(lines, log).collect()}
    want = duck_connection(sf001).execute(text_jobs.VOCABULARY_GROWTH_SQL).fetchall()
    assert set(got) == {r[0] for r in want}
    for day, *exact in want:
        assert all(abs(g - e) <= 0.05 * e for g, e in zip(got[day], exact, strict=True))
    blank = spark.createDataFrame([(datetime(2024, 1, 1), "  ")], "arrived_at timestamp_ntz, line string")
    assert [tuple(r) for r in text_jobs.add_vocabulary_days(blank, new_output_path(spark, "none")).collect()] == [(date(2024, 1, 1), 0.0, 0.0)]


def test_people_keep_their_ids(spark, sf001):
    lines = read_table(spark, sf001, "json_lines")
    path = new_output_path(spark, "people-register")
    early = lines.filter("arrived_at < '2024-07-01'")
    first = {tuple(r) for r in people_jobs.register_people(early, path).collect()}
    # A run that stopped while it wrote leaves a folder that counts for nothing.
    early.limit(3).selectExpr("99999L as person_id").write.parquet(f"{path}/part=1/unfinished")
    again = {tuple(r) for r in people_jobs.register_people(early, path).collect()}
    everyone = {tuple(r) for r in people_jobs.register_people(lines, path).collect()}
    assert first == again and first < everyone
    found = people.triage(lines.withColumn("day", F.col("arrived_at").cast("date")), keep=["day"]).filter("status = 'object'")
    want = {tuple(r) for r in found.groupBy("name", "age").agg(F.min("day")).collect()}
    assert {r[1:] for r in everyone} == want and len(everyone) == len(want)
    by_id = sorted(everyone)
    assert [r[0] for r in by_id] == list(range(1, len(want) + 1))
    assert [r[3] for r in by_id] == sorted(r[3] for r in by_id)


#: Made-up lines: duplicate keys, escapes, numbers at the edges, deep nesting and lines that are no objects.
RAW = [
    '{"name":"A\\u00e9","age":3,"age":4.0,"x":{"y":1,"y":null,"z":[{"q":1}]},"":true}',
    ' {"n":9223372036854775807,"m":9223372036854775808,"e":1e2,"s":"\\"}{"} ',
    '{"n":-0,"x":{},"m":null,"s":null}',
    '{"a.b":1,"a":{"b":2.5}}',
    "{}", "[1]", "3", "null", "", "{'a':1}", '{"a":1,}', '{"a":1} x', '{"a":NaN}', None,
    '{"deep":' + '{"d":' * 5000 + "1" + "}" * 5000 + ',"after":[' + "[" * 5000 + "]" * 5000 + "]}",
]


def test_json_members(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(RAW)], "line_no int, raw string")
    got = defaultdict(dict)
    for r in member_rows(df, "raw", ["line_no"]).collect():
        got[r["line_no"]][r["field"]] = (r["kind"], r["text"], r["number"], r["nested"])
    want = [json.loads(r) for r in RAW[:4]]
    for i, members in enumerate(want):
        assert set(got[i]) == set(members)
        for field, value in members.items():
            kind, text, number, nested = got[i][field]
            kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
            assert kind == kinds[type(value)]
            assert text == (value if kind == "string" else json.dumps(value) if kind == "boolean" else None)
            assert number == (float(value) if kind == "number" else None)
            assert (json.loads(nested) if nested else None) == (value if kind in ("object", "array") else None)
    assert set(got) == {0, 1, 2, 3, len(RAW) - 1} and got[len(RAW) - 1]["after"][0] == "array"


def test_json_field_types(spark):
    df = spark.createDataFrame([(r,) for r in RAW[:-1]], "raw string")
    got = {r["field"]: (r["type"], r["n_values"], r["n_nulls"]) for r in people.field_profile(df.repartition(5)).collect()}
    assert got == {
        "name": ("string", 1, 0), "age": ("double", 1, 0), "x": ("object", 2, 0), "x.y": ("string", 0, 1), "x.z": ("array", 1, 0),
        "": ("boolean", 1, 0), "n": ("bigint", 2, 0), "m": ("double", 1, 1), "e": ("double", 1, 0), "s": ("string", 1, 1),
        "a.b": ("double", 2, 0), "a": ("object", 1, 0),
    }


def test_bound_arguments_are_no_sql(spark, sf0001):
    quoted = "' OR '1' = '1"
    assert people_jobs.people_over_age_by_function(spark, sf0001, 20, quoted).count() == 0
    assert_same_rows(people_jobs.people_over_age_by_function(spark, sf0001), people_jobs.PEOPLE_OVER_AGE_SQL, sf0001)


def test_legacy_buckets(spark):
    df = spark.createDataFrame([("Spark love\tspark ",), (" ",), ("",), (None,)], "text string")
    got = {r["term"]: tuple(r)[1:] for r in features.bucket_migration(df).collect()}
    assert (got["spark"][:2], got["love"][:2], set(got)) == ((1105, 1286), (240, 240), {"spark", "love", ""})
    tokens = spark.createDataFrame([(["spark", "love", "spark"],)], "tokens array<string>")
    vector = features.legacy_hashed_counts(tokens).first()["tf"]
    assert (vector.size, dict(zip(vector.indices.tolist(), vector.values.tolist(), strict=True))) == (2000, {240: 1.0, 1105: 2.0})


def test_blank_texts_have_no_tokens(spark):
    texts = spark.createDataFrame([(1, "a"), (2, " \t"), (3, "")], "id int, text string")
    got = {r["id"]: r["tf_idf"] for r in features.hashed_tf_idf(texts).collect()}
    assert set(got) == {1, 3} and abs(got[1] - 0.6931471805599453) < 1e-9  # ln(4 / 2): all three texts count


def test_rows_are_read_by_key_without_moving_cells(spark, sf001):
    store = new_table_name("bucketed")
    cell_store.create_store(spark, store, new_output_path(spark, store))
    cell_store.declare(spark, store, "student", ["info", "tmp"], buckets=8)
    cells = read_table(spark, sf001, "cells").filter("table_name = 'student'")
    for part in (0, 1):
        cell_store.load_unchecked(spark, store, cells.filter(F.pmod(F.xxhash64("value"), F.lit(2)) == part))
    got = cell_jobs.get_student_cells(spark, store, read_table(spark, sf001, "students"))
    assert_same_rows(got, cell_jobs.CELLS_GET_SQL, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        keys = spark.table(f"{store}.student").select("row_key").distinct().limit(50)
        plan = cell_ops.current_of_keys(cell_store.table_cells(spark, store, "student"), keys)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    cell_side = plan[plan.index("SortMergeJoin") :].split("\n:- ")[-1] if "\n:- " in plan else plan[plan.index("SortMergeJoin") :]
    first_scan = cell_side.index("FileScan")
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")] and "Exchange" not in cell_side[:first_scan]


def test_a_key_hot_on_both_sides_is_spread(spark):
    """A third of the rows of both sides share a key; no task gets more than a fraction of its pairs."""
    left, right = (
        spark.range(n).select(F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 > 1, F.col("id").cast("string")).alias("key"), F.col("id").alias(v))
        for n, v in ((3000, "a"), (900, "b"))
    )
    names = ["spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], "false")
    spark.conf.set(names[1], -1)
    try:
        joined = pairs.join_inner_spread(left, right, task_rows=100)
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        rows = Counter(tuple(r) for r in joined.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert rows == Counter(tuple(r) for r in pairs.join_inner(left, right).collect())
    assert len(tasks) == 8 and max(tasks) < 0.35 * sum(tasks)
