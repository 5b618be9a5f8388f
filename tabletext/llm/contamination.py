"""Find benchmark passages in documents by a prefix-filtered join.

A benchmark item is cut into windows of 13 words. A document that holds a window
holds all its shingles (runs of three words), so looking for one of them is
enough: the one that is rarest in the documents. Documents are searched for
these shingles only. Each find is joined with the windows of its shingle, must
leave room for the window at its place, and is then compared word by word.

A bitmap sorts out most shingles while documents are read. It grows with the
benchmark up to a fixed size; beyond that it fills further, which costs time but
changes no result.

Defined results: null texts and texts without words have no words and no hits;
items without id or words are ignored, repeated items count once; an item of
fewer than 13 words is one window; rows with one id are judged as one document, rows without an id one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.frames import stored
from tabletext.llm.words import (
    ALPHANUMERIC,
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
SHINGLE = 3
#: Fewest and most bits of the bitmap, as powers of two: 2 MB and 128 MB.
BITMAP = 24, 30


def item_windows(items: DataFrame) -> DataFrame:
    """Every window of every item once for each of its shingles, with the shingle's hash and place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split_words(block.column("text"), ALPHANUMERIC)
            hashes = word_hashes(words, fold_case=True)
            sizes = np.diff(words.rows)
            length = np.minimum(sizes, WINDOW)
            counts = np.where(sizes > 0, sizes - length + 1, 0)
            starts = positions(words.rows[:-1], counts)
            row, length = np.repeat(np.arange(len(sizes)), counts), np.repeat(length, counts)
            shingle = np.minimum(length, SHINGLE)
            texts = pa.compute.ascii_lower(joined_words(words, starts, length)).cast(pa.string())
            each = length - shingle + 1
            window = np.repeat(np.arange(len(starts)), each)
            at = positions(starts, each)
            by_size = np.stack([run_hashes(hashes, k) for k in range(1, SHINGLE + 1)]) if len(hashes) else np.zeros((SHINGLE, 0), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("item_id").take(pa.array(row[window])),
                    texts.take(pa.array(window)),
                    pa.array(length[window], pa.int32()),
                    pa.array(at - starts[window], pa.int32()),
                    pa.array(shingle[window], pa.int32()),
                    pa.array(by_size[shingle[window] - 1, at].view(np.int64)),
                ],
                ["item_id", "window", "length", "place", "size", "shingle"],
            )

    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, window string, length int, place int, size int, shingle bigint"
    return items.filter("item_id is not null").select("item_id", "text").mapInArrow(cut, schema)


class ShingleFilter:
    """A bitmap of shingle hashes and the shingle sizes in use."""

    def __init__(self, shingles: DataFrame):
        # Sixteen bits for a shingle let few others pass by chance.
        self.power = min(max(BITMAP[0], (16 * shingles.count()).bit_length()), BITMAP[1])
        bits = F.shiftrightunsigned("shingle", 64 - self.power)
        # One row for 64 bits at most, whatever the benchmark's size.
        found = shingles.groupBy(F.shiftright(bits, 6).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bits, F.lit(64)).cast("int"))).alias("bits")
        ).toArrow()
        self.bitmap = np.zeros(1 << (self.power - 6), np.uint64)
        self.bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        self.sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect())

    def shared(self, spark: SparkSession) -> Broadcast:
        """Bitmap and sizes for every task, as plain values that need no code to read."""
        return spark.sparkContext.broadcast((self.bitmap, self.sizes))


def find_shingles(bitmap: np.ndarray, sizes: list[int], words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (first word) and hashes of the shingles that are in the bitmap."""
    places, values = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    power = np.uint64(65 - (64 * len(bitmap)).bit_length())
    for size in sizes:
        at = run_starts(words, size)
        value = run_hashes(hashes, size)[at]
        bit = value >> power
        hit = (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
        places.append(at[hit])
        values.append(value[hit])
    return np.concatenate(places), np.concatenate(values)


def shingle_counts(docs: DataFrame, wanted: ShingleFilter) -> DataFrame:
    """How often each wanted shingle occurs in all documents."""
    shared = wanted.shared(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split_words(block.column("text"), ALPHANUMERIC)
            _, found = find_shingles(*shared.value, words, word_hashes(words, fold_case=True))
            values, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, wanted: ShingleFilter) -> DataFrame:
    """Finds of wanted shingles with the words around them; each document also has a row without a find."""
    shared = wanted.shared(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split_words(block.column("text"), ALPHANUMERIC)
            places, values = find_shingles(*shared.value, words, word_hashes(words, fold_case=True))
            row = np.searchsorted(words.rows, places, side="right") - 1
            low = np.maximum(places - WINDOW + 1, words.rows[row])
            high = np.minimum(places + WINDOW, words.rows[row + 1])
            around = pa.compute.ascii_lower(joined_words(words, low, high - low)).cast(pa.string())
            n = len(block)
            every = np.arange(n)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").take(pa.array(np.concatenate([every, row]))),
                    block.column("row").take(pa.array(np.concatenate([every, row]))),
                    pa.array(np.diff(words.rows)[np.concatenate([every, row])], pa.int64()),
                    # The rows without a find get spread-out keys, so that no task gets them all.
                    pa.array(np.concatenate([mixed(every.astype(np.uint64)), values]).view(np.int64)),
                    pa.array(np.concatenate([every * 0, places - words.rows[row]]), pa.int64()),
                    pa.array(np.concatenate([every * 0, places - low]), pa.int32()),
                    pa.concat_arrays([pa.nulls(n, pa.string()), around]),
                ],
                ["doc_id", "row", "n_words", "shingle", "at", "before", "around"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, row bigint, n_words bigint, shingle bigint, at bigint, before int, around string"
    # Rows without an id are told apart by their place.
    row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return docs.select("doc_id", row.alias("row"), "text").mapInArrow(search, schema)


def covered(spans: Column) -> Column:
    """Number of places that an array of (`start`, `length`) spans covers."""
    return F.aggregate(
        F.sort_array(spans),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
            (a["n"] + F.greatest(s["start"] + s["length"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`doc_id`, `n_words`, `n_hit` (words inside benchmark windows) and `items` (their ids) of every document."""
    windows = stored(item_windows(items), "item-windows")
    counts = shingle_counts(docs, ShingleFilter(windows))
    rarest = windows.join(counts, "shingle", "left").groupBy("item_id", "window", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "size", "shingle")).alias("rarest")
    )
    # A window with a shingle that no document holds can't occur.
    rarest = stored(rarest.filter("rarest.n > 0").select("item_id", "window", "length", "rarest.*"), "rarest-shingles")
    found = _candidates(docs, ShingleFilter(rarest)).join(rarest.drop("n", "size"), "shingle", "left")
    around = F.split("around", " ")
    first = F.col("before") - F.col("place")
    room = (first >= 0) & (first + F.col("length") <= F.size(around))
    same = F.when(room, F.array_join(F.slice(around, F.greatest(first, F.lit(0)) + 1, F.col("length")), " ") == F.col("window"))
    span = F.struct((F.col("at") - F.col("place")).alias("start"), F.col("length").cast("long").alias("length"))
    hits = found.select("doc_id", "row", "n_words", F.when(same, span).alias("span"), F.when(same, F.col("item_id")).alias("item_id"))
    return hits.groupBy("doc_id", "row").agg(
        F.max("n_words").alias("n_words"), covered(F.collect_set("span")).alias("n_hit"), F.collect_set("item_id").alias("items")
    ).drop("row")


#: A document is contaminated if benchmark windows cover at least one in so many of its words.
ONE_IN = 20


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark hits and verdict of every document."""
    found = benchmark_hits(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
