"""Remove lines that many documents share, against levelled sorted runs of line hashes.

The lines seen so far are kept as runs: catalog tables in buckets, each sorted by
line hash, with the number of documents that hold the line and the largest of
their ids. The lines of a new batch are shuffled once, to the buckets of the runs,
and merge-anti-joined with one run after another, which neither moves nor sorts
these. That drops the hashes that change nothing; the rest becomes a new run.
Two runs of one level are merged, bucket by bucket, into one run of the next, so a
batch meets few runs however many have come. The tables stay in the catalog.

Defined results: a null or empty text is one empty line; rows with the same id
are one document when documents are counted, and each keeps its own row in the
result; rows with a null id count for no line and stay whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.frames import stored
from tabletext.llm.words import blocks
from tabletext.session import new_output_path, new_table_name, read_table

BLANKS = " \t\n\x0b\f\r"
_ORDERED = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def line_keys(lines: pa.Array) -> pa.Array:
    """What lines are compared by: without blanks at either end, A-Z in lower case."""
    return pc.ascii_lower(pc.utf8_trim(lines, characters=BLANKS))


def _hashed(keys: pa.Array) -> list[bytes]:
    return [hashlib.blake2b(k.encode(), digest_size=16).digest() for k in keys.to_pylist()]


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(`line`, `doc_id`): the hash of each line of at least `min_chars` code points, once for each document."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            lines = pc.split_pattern(pc.fill_null(block.column("text"), ""), "\n")
            ids = block.column("doc_id").take(pc.list_parent_indices(lines))
            keys = line_keys(pc.list_flatten(lines))
            long = pc.greater_equal(pc.utf8_length(keys), min_chars)
            hashes = pa.array(_hashed(keys.filter(long)), pa.binary())
            yield pa.RecordBatch.from_arrays([hashes, ids.filter(long)], ["line", "doc_id"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("text", "doc_id").mapInArrow(split, f"line binary, doc_id {id_type}").distinct()


class LineRuns:
    """Runs of line hashes in levels: bucketed, sorted tables under the session's shared folder."""

    def __init__(self, spark: SparkSession, settled_docs: int):
        self.spark = spark
        self.settled_docs = settled_docs
        self.levels: list[str | None] = []
        # As many as the partitions of a shuffle, so new lines arrive in the order of the runs.
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """`line`, `n_docs` and `last_doc` of new lines (`line`, `doc_id`), without those that change nothing.

        A line changes nothing if a run already has it from enough documents and with as large an id.
        """
        new = lines.groupBy("line").agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for run in filter(None, self.levels):
            settled = self.spark.table(run).filter(F.col("n_docs") >= self.settled_docs)
            settled = settled.select(F.col("line").alias("old_line"), F.col("last_doc").alias("old_last")).hint("merge")
            new = new.join(settled, (F.col("line") == F.col("old_line")) & (F.col("last_doc") <= F.col("old_last")), "left_anti")
        return new

    def add(self, lines: DataFrame) -> None:
        """Add the lines (`line`, `doc_id`) of documents that no earlier batch held."""
        with self._in_order():
            run = self._written(self.unsettled(lines))
            for level, other in enumerate(self.levels):
                if other is None:
                    self.levels[level] = run
                    return
                self.levels[level] = None
                run = self._written(self._merged(other, run))
            self.levels.append(run)

    def compacted(self) -> DataFrame:
        """`line`, `n_docs`, `last_doc` over all runs, as one run."""
        with self._in_order():
            run = reduce(lambda small, large: self._written(self._merged(small, large)), filter(None, self.levels))
        self.levels = [None] * (len(self.levels) - 1) + [run]
        return self.spark.table(run)

    @contextmanager
    def _in_order(self) -> Iterator[None]:
        """Lets Spark rely on the order within buckets, so that it merges runs without sorting them again."""
        before = self.spark.conf.get(_ORDERED)
        self.spark.conf.set(_ORDERED, "true")
        try:
            yield
        finally:
            self.spark.conf.set(_ORDERED, before)

    def _merged(self, one: str, other: str) -> DataFrame:
        """Both runs as one, by a merge join of their buckets."""
        a, b = self.spark.table(one).alias("a"), self.spark.table(other).alias("b")
        both = a.join(b.hint("merge"), F.col("a.line") == F.col("b.line"), "full")
        n_docs = F.coalesce("a.n_docs", F.lit(0)) + F.coalesce("b.n_docs", F.lit(0))
        last_doc = F.greatest("a.last_doc", "b.last_doc")
        return both.select(F.coalesce("a.line", "b.line").alias("line"), n_docs.alias("n_docs"), last_doc.alias("last_doc"))

    def _written(self, rows: DataFrame) -> str:
        run = new_table_name("line_run")
        table = rows.write.bucketBy(self.buckets, "line").sortBy("line")
        table.option("path", new_output_path(self.spark, "line-run")).saveAsTable(run)
        return run


def shared_lines(docs: DataFrame, min_docs: int, min_chars: int, batches: int) -> DataFrame:
    """(`doc_id`, `lines`): for each document the hashes of the lines it has to drop."""
    lines = stored(long_lines(docs, min_chars), "line-hashes")
    runs = LineRuns(docs.sparkSession, min_docs)
    for i in range(batches):
        runs.add(lines.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i))
    common = runs.compacted().filter(F.col("n_docs") >= min_docs).select("line", "last_doc")
    return lines.join(common, "line").filter("doc_id < last_doc").groupBy("doc_id").agg(F.collect_list("line").alias("lines"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Documents without the lines that `min_docs` documents or more share.

    A shared line stays only in the document with the largest id among those
    that hold it. Lines of fewer than `min_chars` code points are never removed.
    Returns `doc_id`, `text` (kept lines), `n_lines` (before) and `n_dropped`.
    The documents are taken in as `batches` batches, as new crawls would be.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = pc.fill_null(block.column("text"), "")
            kept, before, dropped = [], pc.add(pc.count_substring(texts, "\n"), 1), []
            for text, drop in zip(texts.to_pylist(), block.column("lines").to_pylist(), strict=True):
                if drop:
                    lines, drop = text.split("\n"), set(drop)
                    stay = [line for line, key in zip(lines, _hashed(line_keys(pa.array(lines))), strict=True) if key not in drop]
                    kept.append("\n".join(stay))
                    dropped.append(len(lines) - len(stay))
                else:
                    kept.append(text)
                    dropped.append(0)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(kept, pa.string()), before.cast(pa.int64()), pa.array(dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    docs = docs.select("doc_id", "text")
    marked = docs.join(shared_lines(docs, min_docs, min_chars, batches), "doc_id", "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(rewrite, f"doc_id {id_type}, text string, n_lines bigint, n_dropped bigint")


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and checksum of the kept text for every document."""
    return drop_shared_lines(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
