"""Structured Streaming versions of the counting, conversion and loading jobs.

Every job reads a folder of Parquet files as a file stream (new files are
new data), runs with an `availableNow` trigger so it processes what has
arrived and stops, and keeps its progress and state in a checkpoint folder:
a rerun resumes where the last one stopped, neither skipping nor recounting
rows.

Results go to a keyed *update log*: each micro-batch appends the rows it
changed into its own folder `stream_batch=<id>`. A batch replayed after a
failure appends the same rows again, which leaves the latest row of every
key unchanged, so nothing is ever overwritten or deleted. The
current table is the latest row per key (`read_latest`). Every
`SNAPSHOT_EVERY` batches the current table is also written as a snapshot, and
reads start from the newest snapshot, so a read never scans the whole history.
Stateful aggregations keep per-key state in the state store (RocksDB in
sessions from `build_session`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.functions.json import json_triage
from tabletext.functions.text import space_tokens
from tabletext.operators import cells as cell_ops
from tabletext.operators import students as student_ops
from tabletext.sources import paths, tables

BATCH_COLUMN = "stream_batch"
# A snapshot of the current table is written every this many batches.
SNAPSHOT_EVERY = 20
# New files taken per micro-batch: bounds a batch when a backlog has built up.
MAX_FILES_PER_TRIGGER = 1000


def file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of `source`, oldest first."""
    schema = spark.read.parquet(source).schema
    per_trigger = max_files_per_trigger or MAX_FILES_PER_TRIGGER
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(source)


def _snapshots(table_path: str) -> str:
    return table_path + "-snapshots"


def _log_writer(table_path: str, key: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")
        if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            current = read_latest(batch.sparkSession, table_path, key, upto=batch_id)
            current.write.mode("append").parquet(f"{_snapshots(table_path)}/{BATCH_COLUMN}={batch_id}")

    return write


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the finished `stream_batch=<id>` folders directly under `folder`."""
    prefix = BATCH_COLUMN + "="
    return [int(n[len(prefix):]) for n in paths.finished_folders(spark, folder) if n.startswith(prefix)]


def _run(stream: DataFrame, mode: str, sink, checkpoint: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_latest(spark: SparkSession, table_path: str, key: list[str], upto: int | None = None) -> DataFrame:
    """The current rows of an update log: the latest row written for each key.

    Starts from the newest snapshot (at or before `upto`) and adds the
    batches after it; only those batch folders are read.
    """
    snaps = [b for b in _batch_ids(spark, _snapshots(table_path)) if upto is None or b <= upto]
    log = spark.read.parquet(table_path)
    if upto is not None:
        log = log.filter(F.col(BATCH_COLUMN) <= upto)
    if snaps:
        newest = max(snaps)
        base = spark.read.parquet(f"{_snapshots(table_path)}/{BATCH_COLUMN}={newest}").withColumn(
            BATCH_COLUMN, F.lit(newest)
        )
        log = log.filter(F.col(BATCH_COLUMN) > newest).unionByName(base.select(*log.columns))
    values = [c for c in log.columns if c not in key and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return log.groupBy(*key).agg(latest.alias("_v")).select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def stream_word_count(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> DataFrame:
    """Running counts of space-separated words; returns the current counts."""
    lines = file_stream(spark, source)
    counts = lines.select(F.explode(space_tokens("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    _run(counts, "update", _log_writer(table_path, ["word"]), checkpoint)
    return read_latest(spark, table_path, ["word"])


def stream_pair_sums(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> DataFrame:
    """Running per-key 64-bit sum, count and truncated mean of arriving pairs."""
    pairs = file_stream(spark, source)
    sums = pairs.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n"))
    _run(sums, "update", _log_writer(table_path, ["key"]), checkpoint)
    return read_latest(spark, table_path, ["key"]).withColumn("mean", F.expr("total div n"))


def stream_json_triage_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> DataFrame:
    """Running line counts per file and triage status; bad lines never stop it."""
    lines = file_stream(spark, source)
    counts = (
        lines.select("file_path", json_triage("raw").getField("status").alias("status"))
        .groupBy("file_path", "status")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    _run(counts, "update", _log_writer(table_path, ["file_path", "status"]), checkpoint)
    return read_latest(spark, table_path, ["file_path", "status"])


def stream_people_to_parquet(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Convert arriving JSON lines to Parquet people `(age, name)`, each line once.

    Spark's Parquet file sink records every committed batch in the output's
    metadata log, so a replayed batch is never counted twice. Lines that are no
    objects go to a folder of their own, `<output>-set-aside`, in the same way.
    """

    def convert(kept: Column, columns: list[str], folder: str, progress: str) -> None:
        lines = file_stream(spark, source)
        checked = lines.select(F.struct("*").alias("source"), json_triage("raw").alias("found"))
        query = (
            checked.filter(kept)
            .select(*columns)
            .writeStream.format("parquet")
            .option("path", folder)
            .option("checkpointLocation", progress)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    is_object = F.col("found.status") == "object"
    convert(is_object, ["found.age", "found.name"], output, checkpoint)
    convert(~is_object, ["source.*", "found.status"], output + "-set-aside", checkpoint + "-set-aside")
    return spark.read.parquet(output)


def stream_cells_latest(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> DataFrame:
    """The current value of every cell while writes arrive in any order.

    The state keeps the largest (version, value) per cell, so a late write
    with a smaller version never replaces a newer one.
    """
    cells = file_stream(spark, source)
    best = F.max_by(F.struct("value", "version"), F.struct("version", "value"))
    latest = cells.groupBy(*cell_ops.CELL_KEY).agg(best.alias("_c")).select(*cell_ops.CELL_KEY, "_c.value", "_c.version")
    _run(latest, "update", _log_writer(table_path, cell_ops.CELL_KEY), checkpoint)
    return read_latest(spark, table_path, cell_ops.CELL_KEY).select(*cell_ops.CELL_COLUMNS)


def stream_student_batches_once(spark: SparkSession, source: str, table_path: str, checkpoint: str, quarantine: str) -> DataFrame:
    """Append arriving student batches to a batch-loaded table, each line once.

    Each micro-batch merges its good lines into the partitions of their
    batches (existing lines kept, copies dropped), so redeliveries, replays
    and batches split across micro-batches all store every line once.
    """
    lines = file_stream(spark, source)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = student_ops.parse_student_lines(batch).persist()
        parsed.filter(~F.col("good")).select("batch_id", "line_no", "line").write.mode("append").parquet(
            f"{quarantine}/{BATCH_COLUMN}={batch_id}"
        )
        good = parsed.filter("good").select("batch_id", "line_no", *student_ops.STUDENT_COLUMNS)
        tables.merge_batch_lines(good, table_path)
        parsed.unpersist()

    _run(lines, "append", write, checkpoint)
    return tables.read_batch_table(spark, table_path).select(*student_ops.STUDENT_COLUMNS)


def stream_people_daily_late(spark: SparkSession, source: str, table_path: str, checkpoint: str, late: str = "2 days") -> DataFrame:
    """People per day of their own time stamp, rows later than the watermark dropped.

    The time stamp is the record's `ts` when it holds one, else its arrival.
    """
    lines = file_stream(spark, source)
    # Both times are read as UTC instants, so days do not depend on the
    # session time zone: `ts` carries its zone, arrival is a wall-clock time.
    own = F.col("_t.ts").try_cast("timestamp")
    arrival = F.concat(F.col("arrived_at").cast("string"), F.lit("Z")).try_cast("timestamp")
    people = (
        lines.select("arrived_at", json_triage("raw").alias("_t"))
        .filter(F.col("_t.status") == "object")
        .select(F.coalesce(own, arrival).alias("event_time"))
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("w.start")) / F.lit(86_400_000_000)).cast("int"))
    daily = (
        people.withWatermark("event_time", late)
        .groupBy(F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_people"))
        .select(day.alias("day"), "n_people")
    )
    _run(daily, "update", _log_writer(table_path, ["day"]), checkpoint)
    return read_latest(spark, table_path, ["day"])
