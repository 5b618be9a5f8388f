"""Stream jobs fed file by file, stopped and resumed, against the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows_equal
from tabletext.operators import cells as cell_ops
from tabletext.operators import pairs, people, words
from tabletext.streaming import jobs


def _folders():
    root = tempfile.mkdtemp(prefix="tabletext-stream-")
    return [os.path.join(root, n) for n in ("source", "out", "checkpoint")]


def _deliver_in_parts(spark, df, run, parts=3):
    """Write df as `parts` files, running the job after the first part and at the end."""
    source, out, checkpoint = _folders()
    pieces = df.randomSplit([1.0] * parts, seed=7)
    pieces[0].write.mode("append").parquet(source)
    run(spark, source, out, checkpoint)
    for p in pieces[1:]:
        p.write.mode("append").parquet(source)
    return run(spark, source, out, checkpoint)


def test_word_count_resumes(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    got = _deliver_in_parts(spark, lines, jobs.stream_word_count)
    assert rows_equal(got, words.word_count(lines))


def test_pair_sums_resume(spark):
    # made-up pairs with a null key, a negative mean and 32-bit overflow
    df = spark.createDataFrame(
        [("k", -3), ("k", -4), (None, 1), (None, 2), ("big", 2147483647), ("big", 2147483647), ("a ", 5)] * 3,
        "key string, value int",
    )
    got = _deliver_in_parts(spark, df, jobs.stream_pair_sums)
    assert rows_equal(got.select("key", "total", "n", "mean"), pairs.sum_count_mean(df))


def test_json_triage_counts(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/json_lines.parquet")
    got = _deliver_in_parts(spark, lines, jobs.stream_json_triage_counts)
    want = people.triage(lines).groupBy("file_path", "status").agg(F.count(F.lit(1)).alias("cnt"))
    assert rows_equal(got, want)


def test_people_to_parquet_once(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/json_lines.parquet")
    got = _deliver_in_parts(spark, lines, jobs.stream_people_to_parquet)
    assert rows_equal(got, people.people_from_json(lines).select("age", "name"))


def test_cells_latest_any_order(spark, sf0001):
    cells = spark.read.parquet(f"{sf0001}/cells.parquet")
    got = _deliver_in_parts(spark, cells, jobs.stream_cells_latest, parts=4)
    want = cell_ops.current_cells(cells).select(*cell_ops.CELL_COLUMNS)
    assert rows_equal(got, want)


def test_daily_late_drops_rows_behind_watermark(spark):
    # made-up people: the third arrives with a time stamp five days behind
    raw = [
        ('{"name":"a","ts":"2024-01-10T10:00:00Z"}', "2024-01-10 10:00:01"),
        ('{"name":"b"}', "2024-01-10 11:00:00"),
        ('{"name":"c","ts":"2024-01-05T10:00:00Z"}', "2024-01-10 12:00:00"),
        ('{"name":"d","ts":"2024-01-09T23:00:00Z"}', "2024-01-10 13:00:00"),
    ]
    df = spark.createDataFrame(raw, "raw string, arrived_at string").select(
        "raw", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at")
    )
    source, out, checkpoint = _folders()
    df.limit(2).write.parquet(source)
    jobs.stream_people_daily_late(spark, source, out, checkpoint)
    df.subtract(df.limit(2)).coalesce(1).write.mode("append").parquet(source)
    got = {str(r["day"]): r["n_people"] for r in jobs.stream_people_daily_late(spark, source, out, checkpoint).collect()}
    assert got == {"2024-01-10": 2, "2024-01-09": 1}


def test_snapshots_bound_the_log_and_keep_results(spark, monkeypatch):
    # made-up pairs delivered as 7 files, one micro-batch each, a snapshot every 2
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 2)
    monkeypatch.setattr(jobs, "MAX_FILES_PER_TRIGGER", 1)
    df = spark.createDataFrame([(f"k{i % 5}" if i % 7 else None, i - 20) for i in range(70)], "key string, value int")
    source, out, checkpoint = _folders()
    for i in range(7):
        df.filter(F.pmod(F.col("value"), F.lit(7)) == i).coalesce(1).write.mode("append").parquet(source)
    got = jobs.stream_pair_sums(spark, source, out, checkpoint)
    assert rows_equal(got.select("key", "total", "n", "mean"), pairs.sum_count_mean(df))
    assert jobs._batch_ids(spark, out + "-snapshots")


def test_replayed_batch_leaves_the_current_table_unchanged(spark):
    # made-up update-log batches; batch 1 is written twice, as a replay would
    out = _folders()[1]
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "word string, cnt long")
    b1 = spark.createDataFrame([("a", 5)], "word string, cnt long")
    write = jobs._log_writer(out, ["word"])
    write(b0, 0)
    write(b1, 1)
    write(b1, 1)
    got = {r["word"]: r["cnt"] for r in jobs.read_latest(spark, out, ["word"]).collect()}
    assert got == {"a": 5, "b": 2}
