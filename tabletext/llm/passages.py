"""Remove passages that earlier documents hold, by super-k-mer partitioning.

Every run of `WINDOW` words is a window. Its minimiser is the smallest hash among
the runs of `MINIMISER` words in it, so equal windows have equal minimisers.
Neighbouring windows mostly share theirs: they travel together, as one packed
string, to the bucket that the minimiser names. There, all windows are sorted
and equal ones counted, which finds the smallest document id for each. Words in
windows that start in an earlier document are then cut from the texts.

With many buckets, a task would send each of them a few words at a time. Then text
goes to lots of buckets first, and from there to the buckets.

A passage that very many documents share would fill a bucket beyond what a task
can hold. All buckets are weighed first, and the windows of overfull ones are
grouped by Spark, one by one and reduced before the shuffle.

Defined results: null texts have no words; document ids are whole numbers, rows
with a null id are neither compared nor cut; rows with equal ids are one
document, from which repeats within it are never cut; ties can't occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.frames import stored
from tabletext.llm.words import (
    BLANK_SEPARATED,
    Words,
    blocks,
    joined_words,
    mixed,
    positions,
    run_hashes,
    run_starts,
    split_words,
    word_hashes,
)
from tabletext.session import read_table

WINDOW = 13
MINIMISER = 3
#: Text in a bucket, and packed text that a task gathers before it sends it on.
BUCKET_BYTES = 1 << 24
SEND_BYTES = 1 << 25
#: Buckets that a task sends text to at once, and buckets whose text a task of a lot passes on.
FAN_OUT, PASSED_ON = 1 << 12, 64
#: Packed text beyond which a bucket is overfull.
FULL_BYTES = 1 << 26

_RUNS = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("words", pa.large_string())])


def minimised_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser: its hash, the first word and the number of windows."""
    windows = run_starts(words, WINDOW)
    orders = run_hashes(word_hashes(words), MINIMISER)
    least, at = orders[windows], windows.copy()
    for i in range(1, WINDOW - MINIMISER + 1):
        smaller = orders[windows + i] < least
        least = np.where(smaller, orders[windows + i], least)
        at = np.where(smaller, windows + i, at)
    row = words.row_of[windows]
    first = np.ones(len(windows), bool)
    first[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(first)
    return least[begin], windows[begin], np.diff(np.append(begin, len(windows)))


def packed_runs(words: Words, ids: pa.Array, buckets: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Bucket, document, first word and words of each run."""
    row = words.row_of[starts]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(buckets),
            ids.cast(pa.int64()).take(pa.array(row)),
            pa.array(starts - words.rows[row], pa.int32()),
            joined_words(words, starts, counts + WINDOW - 1),
        ],
        schema=_RUNS,
    )


def _sent(parts: list[pa.RecordBatch], groups: int) -> pa.RecordBatch:
    """One row for each group of buckets with its runs as a compressed Arrow stream."""
    runs = pa.Table.from_batches(parts)
    group = runs["bucket"].to_numpy() % groups
    order = np.argsort(group, kind="stable")
    runs = runs.combine_chunks().take(pa.array(order)).combine_chunks()
    bounds = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
    streams = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _RUNS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(runs.slice(begin, end - begin))
        streams.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(group[order][bounds[:-1]]), pa.array(streams, pa.binary())], ["part", "runs"])


def sent_on(runs: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """The runs, `SEND_BYTES` at a time, packed for each of so many groups of buckets."""
    parts, held = [], 0
    for part in runs:
        parts.append(part)
        held += part.nbytes
        if held > SEND_BYTES:
            yield _sent(parts, groups)
            parts, held = [], 0
    if held:
        yield _sent(parts, groups)


def _unpacked(streams: pa.Array | pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    return (runs for stream in streams for runs in pa.ipc.open_stream(stream.as_py()))


def repeated_windows(bucket: Iterator[pa.RecordBatch]) -> pa.Table:
    """Spans of windows (`doc_id`, `first`, `last` start) that also start in a document with a smaller id."""
    keys, docs, starts, runs = [], [], [], []
    n_runs = 0
    for part in bucket:
        for block in blocks(iter([part]), "words"):
            words = split_words(block.column("words"), BLANK_SEPARATED)
            hashes = word_hashes(words)
            at = run_starts(words, WINDOW)
            row = words.row_of[at]
            keys.append(np.stack([run_hashes(hashes, WINDOW)[at], run_hashes(mixed(hashes), WINDOW)[at]]))
            docs.append(block.column("doc_id").to_numpy()[row])
            starts.append(block.column("start").to_numpy()[row] + at - words.rows[row])
            runs.append(row + n_runs)
            n_runs += len(block)
    (key, check), doc, start, run = np.concatenate(keys, axis=1), *map(np.concatenate, (docs, starts, runs))
    order = np.lexsort((check, key))
    new = np.ones(len(order), bool)
    new[1:] = (key[order][1:] != key[order][:-1]) | (check[order][1:] != check[order][:-1])
    first = np.flatnonzero(new)
    smallest = np.repeat(np.minimum.reduceat(doc[order], first), np.diff(np.append(first, len(order))))
    late = np.zeros(len(order), bool)
    late[order] = doc[order] > smallest
    doc, start, run = doc[late], start[late], run[late]
    opens = np.ones(len(doc), bool)
    opens[1:] = (run[1:] != run[:-1]) | (start[1:] != start[:-1] + 1)
    closes = np.append(opens[1:], True)[: len(doc)]
    return pa.table({"doc_id": doc[opens], "first": start[opens].astype(np.int32), "last": start[closes].astype(np.int32)})


def overfull_buckets(docs: DataFrame, buckets: int, full_bytes: int) -> np.ndarray:
    """The buckets that more than `full_bytes` of packed text would go to, in order.

    There are at most as many as `full_bytes` goes into all packed text, a few
    megabytes of numbers for 100 TB.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split_words(block.column("text"), BLANK_SEPARATED)
            least, starts, counts = minimised_runs(words)
            bucket, of = np.unique(_bucket(least, buckets), return_inverse=True)
            size = np.bincount(of, words.ends[starts + counts + WINDOW - 2] - words.starts[starts], len(bucket))
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(size.astype(np.int64))], ["bucket", "size"])

    sizes = docs.select("text").mapInArrow(weigh, "bucket bigint, size bigint").groupBy("bucket").agg(F.sum("size").alias("size"))
    return np.sort(sizes.filter(F.col("size") > full_bytes).select("bucket").toArrow()["bucket"].to_numpy())


def _bucket(least: np.ndarray, buckets: int) -> np.ndarray:
    return (least % np.uint64(buckets)).astype(np.int64)


def _repeated_one_by_one(docs: DataFrame, buckets: int, overfull: np.ndarray) -> DataFrame:
    """The spans that `repeated_windows` finds, one for each window, in the overfull buckets."""
    shared = docs.sparkSession.sparkContext.broadcast(overfull)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split_words(block.column("text"), BLANK_SEPARATED)
            least, starts, counts = minimised_runs(words)
            inside = np.isin(_bucket(least, buckets), shared.value)
            at = positions(starts[inside], counts[inside])
            row, hashes = words.row_of[at], word_hashes(words)
            keys = [pa.array(run_hashes(h, WINDOW)[at].view(np.int64)) for h in (hashes, mixed(hashes))]
            ids = block.column("doc_id").cast(pa.int64()).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*keys, ids, pa.array(at - words.rows[row], pa.int32())], ["key", "check", "doc_id", "start"])

    windows = stored(docs.mapInArrow(cut, "key bigint, check bigint, doc_id bigint, start int"), "crowded-windows")
    smallest = windows.groupBy("key", "check").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))
    late = windows.join(smallest.filter("smallest < largest"), ["key", "check"]).filter("doc_id > smallest")
    return late.select("doc_id", F.col("start").alias("first"), F.col("start").alias("last"))


def repeated_spans(docs: DataFrame, full_bytes: int = FULL_BYTES) -> DataFrame:
    """(`doc_id`, `spans`) of the documents that hold windows of earlier ones; spans of window starts."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 3 * size // BUCKET_BYTES  # a run repeats the words it shares with the next
    overfull = overfull_buckets(docs, buckets, full_bytes)
    shared = docs.sparkSession.sparkContext.broadcast(overfull)

    lots = buckets if buckets <= FAN_OUT else math.isqrt(buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split_words(block.column("text"), BLANK_SEPARATED)
            least, starts, counts = minimised_runs(words)
            bucket = _bucket(least, buckets)
            fits = ~np.isin(bucket, shared.value)
            yield packed_runs(words, block.column("doc_id"), bucket[fits], starts[fits], counts[fits])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from sent_on(cut(batches), lots)

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from sent_on((runs for batch in batches for runs in _unpacked(batch.column("runs"))), buckets)

    def find(bucket: pa.Table) -> pa.Table:
        return repeated_windows(_unpacked(bucket.column("runs")))

    packed = docs.mapInArrow(pack, "part bigint, runs binary")
    if lots < buckets:
        # Several tasks share a lot, and none takes from two lots.
        tasks = 1 + buckets // lots // PASSED_ON
        task = F.col("part") * tasks + F.pmod(F.xxhash64("runs"), F.lit(tasks))
        packed = packed.repartitionById(lots * tasks, task.cast("int")).mapInArrow(pass_on, "part bigint, runs binary")
    found = packed.groupBy("part").applyInArrow(find, "doc_id bigint, first int, last int")
    if len(overfull):
        found = found.union(_repeated_one_by_one(docs, buckets, overfull))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def cut_repeated_passages(docs: DataFrame, full_bytes: int = FULL_BYTES) -> DataFrame:
    """`doc_id`, `text` (kept words, joined by spaces), `n_words` (before) and `n_removed` of every document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split_words(block.column("text"), BLANK_SEPARATED)
            spans = block.column("spans")
            row = pa.compute.list_parent_indices(spans).to_numpy()
            base, end = words.rows[row], words.rows[row + 1]
            flat = pa.compute.list_flatten(spans)
            first, last = (pa.compute.struct_field(flat, i).to_numpy() for i in (0, 1))
            depth = np.zeros(len(words.starts) + 1, np.int64)
            # A row with the same id but a shorter text lacks some of the places.
            np.add.at(depth, np.minimum(base + first, end), 1)
            np.add.at(depth, np.minimum(base + last + WINDOW, end), -1)
            stays = np.cumsum(depth)[:-1] == 0
            kept_before = np.concatenate([[0], np.cumsum(stays)])
            rows = kept_before[words.rows]
            words.starts, words.ends = words.starts[stays], words.ends[stays]
            n, kept = np.diff(words.rows), np.diff(rows)
            text = joined_words(words, rows[:-1], kept).cast(pa.string())
            columns = [block.column("doc_id"), text, pa.array(n, pa.int64()), pa.array(n - kept, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.join(repeated_spans(docs, full_bytes), "doc_id", "left")
    return marked.mapInArrow(cut, f"doc_id {id_type}, text string, n_words bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and checksum of the kept words for every document."""
    return cut_repeated_passages(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
