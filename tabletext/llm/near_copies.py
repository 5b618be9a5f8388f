"""Find near copies with SetSketch registers.

A text is the set of its pairs of neighbouring words. A sketch holds, for each
of `REGISTERS` hash functions, the smallest hash over the set as the exponent of
an exponentially spaced scale, cut off to 16 bits. Sketches of parts can be
merged by taking the larger register, and two sets agree in a register about as
often as they share elements. Texts that agree in a whole band of registers
become candidates, the likelihood of both sketches together estimates their
similarity, and pairs that may reach the threshold are compared on full sets.

Texts with equal sets are one node from the start. In a bucket every node is
compared with the bucket's smallest. Then all nodes of a bucket that are still
apart are compared with each other: first their sketches, which leaves the nodes
that may have a partner, then the full sets of these. Both happen inside a task,
which writes no pairs but only as many links as join what belongs together. So
the rows written grow with the nodes of a bucket, while no pair is passed over.

A large bucket is dealt into parts, and every two parts meet in a task. The larger
the bucket, the more often this repeats each node. From some size on it takes
fewer rows to group the nodes by their rare word pairs instead: if two sets are
similar enough, they share one of the rarest elements of each, while pages that
have only a template in common do not meet. Both ways find the same links.

Defined results: null and empty texts have no pairs and stay alone; a text of
one word has that word as its only element; rows with equal ids are one document
and their texts are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.components import connected_components
from tabletext.llm.frames import stored
from tabletext.llm.words import BLANK_SEPARATED, blocks, mixed, run_hashes, run_starts, split_words, word_hashes
from tabletext.session import read_table

#: A similarity of 0.8 is missed by all bands with a chance of 2 in a million.
BANDS, BAND_SIZE = 25, 4
REGISTERS = BANDS * BAND_SIZE
#: Scale of the registers: neighbouring values differ by a tenth of a percent.
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
#: Nodes of a bucket that one task compares, and word pairs that count as one more node where texts are long.
PART, LONG = 2000, 1000
#: Sketches fall short of a similarity of 0.8 by more than this about once in a million pairs.
MARGIN = 0.2
#: Counters from which the rarity of word pairs is read; pairs that share one are taken for equally rare.
COUNTERS = 1 << 20
#: Word pairs whose places in the sets are held as a matrix at a time.
WIDTH = 2048

_SEEDS = np.random.default_rng(7).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word pairs of each text: the text's place and the pair's hash, in order."""
    words = split_words(texts, BLANK_SEPARATED)
    hashes = word_hashes(words, fold_case=True)
    firsts, row_of = run_starts(words, 2), words.row_of
    single = words.rows[:-1][np.diff(words.rows) == 1]
    rows = np.concatenate([row_of[firsts], row_of[single]])
    values = np.concatenate([run_hashes(hashes, 2)[firsts], hashes[single]])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


def sketches(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Registers of the sets that begin at `firsts` in `values`."""
    out = np.empty((len(firsts), REGISTERS), np.uint16)
    scratch = np.empty_like(values)
    for i, seed in enumerate(_SEEDS):
        np.multiply(values, seed, out=scratch)
        smallest = (np.minimum.reduceat(scratch, firsts).astype(float) + 1) / 2.0**64
        exponential = -np.log1p(-np.minimum(smallest, 1 - 2.0**-53)) / RATE
        out[:, i] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP)
    return out


def sketched(docs: DataFrame) -> DataFrame:
    """For each document the set's size and fingerprint, its registers and the hash of each band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows, values = word_pairs(block.column("text"))
            sizes = np.bincount(rows, minlength=len(block))
            full = np.flatnonzero(sizes)
            firsts = (np.cumsum(sizes) - sizes)[full]
            prints = np.zeros((len(block), 2), np.uint64)
            bands = np.zeros((len(block), BANDS), np.uint64)
            registers = np.zeros((len(block), REGISTERS), np.uint16)
            if len(full):
                prints[full, 0] = np.add.reduceat(values, firsts)
                prints[full, 1] = np.add.reduceat(mixed(values ^ np.uint64(0x5DEECE66D)), firsts)
                registers[full] = own = sketches(values, firsts)
                key = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(own), axis=0)
                for i in range(BAND_SIZE):
                    key = mixed(key * np.uint64(65537) + own[:, i::BAND_SIZE] + np.uint64(1))
                bands[full] = key
            has = pa.array(sizes > 0)
            lists = pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel())
            columns = [
                pa.array([row.tobytes() for row in prints], pa.binary()),
                pa.array([row.tobytes() for row in registers], pa.binary()),
                lists,
            ]
            columns = [pa.compute.if_else(has, c, pa.scalar(None, c.type)) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), *columns],
                ["doc_id", "n_shingles", "print", "registers", "bands"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {id_type}, n_shingles bigint, print binary, registers binary, bands array<bigint>"
    )


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that makes the two sketches together most likely (registers in rows)."""
    u = size_a / (size_a + size_b)
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    low, high = np.zeros(len(u)), np.minimum(u / (1 - u), (1 - u) / u)

    def log_likelihood(j: np.ndarray) -> np.ndarray:
        def exceeds(x: np.ndarray) -> np.ndarray:
            return -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)

        more, less = exceeds(u - (1 - u) * j), exceeds(1 - u - u * j)
        tiny = 1e-12
        return above * np.log(more + tiny) + below * np.log(less + tiny) + equal * np.log(np.maximum(1 - more - less, tiny))

    for _ in range(30):  # the likelihood has one peak: close in on it by thirds
        third = (high - low) / 3
        left = log_likelihood(low + third) < log_likelihood(high - third)
        low, high = np.where(left, low + third, low), np.where(left, high, high - third)
    return (low + high) / 2


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose full sets share at least `percent` of their union."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS).astype(np.int32)
                for c in ("registers_a", "registers_b")
            )
            sizes = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            near = estimated_similarity(a, b, *sizes) >= percent / 100 - MARGIN
            yield batch.select(["a", "b"]).filter(pa.array(near))

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(iter([batch]), "text_a", 1 << 20):
                (rows_a, values_a), (rows_b, values_b) = (word_pairs(block.column(c)) for c in ("text_a", "text_b"))
                rows, values = np.concatenate([rows_a, rows_b]), np.concatenate([values_a, values_b])
                order = np.lexsort((values, rows))
                rows, values = rows[order], values[order]
                shared = (rows[1:] == rows[:-1]) & (values[1:] == values[:-1])
                both = np.bincount(rows[1:][shared], minlength=len(block))
                union = np.bincount(rows, minlength=len(block)) - both
                yield block.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))

    schema = pairs.select("a", "b").schema
    for side in ("a", "b"):
        own = nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("registers").alias(f"registers_{side}"))
        pairs = pairs.join(own, side)
    # A pair of sets whose sizes differ by more can't reach the threshold.
    sized = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    pairs = stored(pairs.filter(sized).mapInArrow(likely, schema), "likely-pairs")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return stored(pairs.mapInArrow(same, schema), "linked-pairs")


def joining_links(sets: list[np.ndarray], label: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of sets that belong together, as few pairs as join all that links between different labels join."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    minor = np.flatnonzero(label != np.bincount(label).argmax())
    both = np.zeros((len(minor), len(sets)))
    for first in range(0, int(shared.sum()), WIDTH):
        some = slice(*np.searchsorted(column, [first, first + WIDTH]))
        holds = np.zeros((len(sets), WIDTH), np.float32)
        holds[row[some], column[some] - first] = 1
        both += holds[minor] @ holds.T
    near = 100 * both >= percent * (sizes[minor, None] + sizes[None] - both)
    linked = np.zeros((len(sets), len(sets)), bool)
    linked[minor] = near & (label[minor, None] != label[None])
    linked |= linked.T
    left, mine, other = linked.any(axis=1), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in np.flatnonzero(left):
        reached = np.array([start]) if left[start] else np.empty(0, np.int64)
        left[start] = False
        while len(reached):
            reached = np.flatnonzero(linked[reached].any(axis=0) & left)
            left[reached] = False
            mine.append(np.full(len(reached), start))
            other.append(reached)
    return np.concatenate(mine), np.concatenate(other)


def rarest(rows: np.ndarray, values: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each set's rarest elements, and which of them count for the smaller set of a pair.

    Two sets that share `percent` of their union share one of these elements, and
    it counts for the smaller set: that one has to lie in the other with a larger
    part of its elements. Any order that all sets follow would do; rare ones first
    make for small groups.
    """
    order = np.lexsort((values, counts[values % np.uint64(len(counts))], rows))
    sizes = np.bincount(rows)
    rank = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    needed = -(-percent * size // 100)
    needed_of_smaller = -(-2 * percent * size // (100 + percent))
    first = rank <= size - needed
    return order[first], (rank <= size - needed_of_smaller)[first]


def _by_rare_pairs(crowd: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The nodes of `crowd` (`node`, `label`), grouped by rare word pairs as buckets, each with its `size` and `pairs`."""
    texts = texts.join(crowd, "node").select("node", "label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            _, values = word_pairs(block.column("text"))
            places, counts = np.unique(values % np.uint64(COUNTERS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64)), pa.array(counts)], ["place", "held"])

    held = texts.mapInArrow(count, "place bigint, held bigint").groupBy("place").agg(F.sum("held").alias("held")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[held["place"].to_numpy()] = held["held"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows, values = word_pairs(block.column("text"))
            places, smaller = rarest(rows, values, shared.value, percent)
            own = block.select(["node", "label"]).take(pa.array(rows[places]))
            sizes = np.bincount(rows, minlength=len(block))[rows[places]]
            columns = [pa.array(values[places].view(np.int64)), *own.columns, pa.array(sizes), pa.array(smaller)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "node", "label", "n", "smaller"])

    id_type = crowd.schema["node"].dataType.simpleString()
    found = texts.mapInArrow(rare, f"bucket bigint, node {id_type}, label {id_type}, n bigint, smaller boolean")
    found = stored(found, "rare-word-pairs")
    groups = found.groupBy("bucket").agg(
        F.min("label").alias("least"), F.max("label").alias("most"), F.max("smaller").alias("any"), F.count("*").alias("size"), F.sum("n").alias("pairs")
    )
    groups = groups.filter("any and least != most").select("bucket", "size", "pairs")
    return found.join(groups, "bucket").select("bucket", "size", "pairs", "node", "label")


def _crowded(members: DataFrame, found: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Nodes of the buckets that hold several components, dealt so that every two that may link share `bucket`, `low` and `high`.

    Buckets of two nodes are left out, as their only pair was compared before.
    """
    labelled = members.filter("size > 2").join(found, "node", "left").withColumn("label", F.coalesce("component", "node"))
    several = labelled.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least != most")
    labelled = labelled.join(several.select("bucket"), "bucket", "left_semi").select("bucket", "size", "pairs", "node", "label")
    labelled = stored(labelled, "crowded-buckets")
    weight = F.col("size") + F.col("pairs") / LONG
    # A node takes about a row for each part, or one for each of its rarest word pairs.
    parts = F.when(weight <= PART, 1).otherwise(F.least(F.ceil(2 * weight / PART), "size")).cast("int")
    rare_pairs = 1 + (1 - percent / 100) * F.col("pairs") / F.col("size")
    dealt, crowd = labelled.filter(parts <= rare_pairs), labelled.filter(parts > rare_pairs).select("node", "label").distinct()
    if not crowd.isEmpty():
        dealt = dealt.union(_by_rare_pairs(crowd, texts, percent))
    dealt = dealt.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("node", "bucket"), "parts").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("own")) | (F.col("parts") == 1))
    dealt = dealt.withColumn("other", F.explode(others))
    return dealt.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "label")


def _joined_in_buckets(members: DataFrame, nodes: DataFrame, texts: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Links (`a`, `b`) that join all nodes which share a bucket and at least `percent` of their union, but no component yet."""
    keys = ["bucket", "low", "high"]

    def labels(group: pa.Table) -> np.ndarray:
        return group["label"].combine_chunks().dictionary_encode().indices.to_numpy()

    def likely(group: pa.Table) -> pa.Table:
        registers = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        label, n = labels(group), group["n"].to_numpy()
        minor = np.flatnonzero(label != np.bincount(label).argmax())
        wanted = np.zeros(len(label), bool)
        for some in np.array_split(minor, len(minor) // 32 + 1):
            near = (registers[some, None] == registers[None]).sum(axis=2) >= REGISTERS * (percent / 100 - MARGIN)
            near &= label[some, None] != label[None]
            near &= 100 * np.minimum(n[some, None], n[None]) >= percent * np.maximum(n[some, None], n[None])
            wanted[some] |= near.any(axis=1)
            wanted |= near.any(axis=0)
        return group.select([*keys, "node", "label"]).filter(pa.array(wanted)).group_by([*keys, "node", "label"]).aggregate([])

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows, values = word_pairs(block.column("text"))
            sets = np.split(values, np.cumsum(np.bincount(rows, minlength=len(block)))[:-1])
            yield pa.RecordBatch.from_arrays([block.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "set"])

    def confirmed(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["set"]]
        mine, other = joining_links(sets, labels(group), percent)
        return pa.table({"a": group["node"].take(pa.array(mine)), "b": group["node"].take(pa.array(other))})

    id_type = members.schema["node"].dataType.simpleString()
    apart = _crowded(members, found, texts, percent).join(nodes.select("node", "n", "registers"), "node")
    schema = f"bucket bigint, low int, high int, node {id_type}, label {id_type}"
    apart = stored(apart.groupBy(*keys).applyInArrow(likely, schema), "likely-nodes")
    sets = texts.join(apart.select("node").distinct(), "node", "left_semi").select("node", "text")
    sets = stored(sets.mapInArrow(as_sets, f"node {id_type}, set binary"), "likely-sets")
    links = apart.join(sets, "node").groupBy(*keys).applyInArrow(confirmed, f"a {id_type}, b {id_type}")
    return stored(links.distinct(), "bucket-links")


def _texts_of_one_id(base: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (`a`, `b`) between the nodes of the texts that stand under one id."""
    several = base.groupBy("doc_id").agg(F.min("print").alias("least"), F.max("print").alias("most")).filter("doc_id is not null and least < most")
    held = base.join(several.select("doc_id"), "doc_id", "left_semi").join(sets, "print").select("doc_id", "node").distinct()
    return held.join(held.groupBy("doc_id").agg(F.min("node").alias("b")), "doc_id").select(F.col("node").alias("a"), "b")


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` (smallest id that links lead to) of every document."""
    base = stored(sketched(docs), "sketches")
    sets = stored(base.filter("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-sets")
    nodes = base.join(sets, ["print"], "left_semi").join(sets.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    nodes = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "registers", "bands")

    members = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("size"), F.sum("n").alias("pairs")
    )
    shared = stored(shared.filter("first != last").drop("last"), "shared-buckets")
    members = stored(members.drop("n").join(shared, "bucket"), "bucket-members")
    suspects = members.select("node").distinct()
    nodes = stored(nodes.drop("bands").join(suspects, "node", "left_semi"), "suspect-sketches")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(suspects, "node", "left_semi")
    texts = stored(texts, "suspect-texts")

    pairs = members.filter("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = _linked(pairs, nodes, texts, percent)
    new = _joined_in_buckets(members, nodes, texts, connected_components(links), percent)
    found = connected_components(links.union(new).union(_texts_of_one_id(base, sets)))
    label = F.coalesce("component", "node", "doc_id")
    return base.select("doc_id", "n_shingles", "print").join(sets, "print", "left").join(found, "node", "left").select(
        "doc_id", "n_shingles", label.alias("component_id")
    )


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one that stays."""
    found = near_copies(read_table(spark, base_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
