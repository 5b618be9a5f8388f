"""Split records into shards of near-equal bytes, contiguous in key order.

Splitters come from a size-weighted sample of the keys: a record is drawn with
a chance in proportion to its size, so equal numbers of drawn keys stand for
equal bytes. The splitters cut the table into many small ranges, ranges that
came out overfull are subdivided, and the exact bytes and rows of each range
place every record: its shard follows from the bytes before it, its slot from
the records before it. Shards differ by one record's size at most.

Defined results: null keys come first; records with equal keys may be parted,
so one key can fill many shards; sizes below 1 and null sizes count as 1; an
empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.llm.frames import free_name, stored
from tabletext.llm.mixture import unit_interval
from tabletext.session import read_table

#: Ranges that the sample cuts the table into (a power of two), and sampled keys for each.
RANGES = 512
KEYS_PER_RANGE = 32
#: Text that one task sorts at most, about.
PART_BYTES = 1 << 27


def splitters(keyed: DataFrame, total: int, ranges: int = RANGES) -> list[tuple]:
    """Up to `ranges - 1` (key, tie) pairs that cut `keyed` into ranges of about equal bytes."""
    step = max(1.0, total / (ranges * KEYS_PER_RANGE))  # bytes that one drawn key stands for
    drawn = keyed.filter(unit_interval(F.lit(0), "tie") * step < F.col("size"))
    so_far = F.sum(F.greatest("size", F.lit(step))).over(Window.orderBy("key", "tie"))
    # The sample has a bounded number of rows, whatever the table's size.
    cuts = drawn.withColumn("range", F.floor(so_far / (step * KEYS_PER_RANGE))).filter(f"range < {ranges}")
    rows = cuts.groupBy("range").agg(F.min(F.struct("key", "tie")).alias("cut")).orderBy("range").collect()
    return [tuple(r["cut"]) for r in rows if r["range"] > 0][: ranges - 1]


def range_of(df: DataFrame, cuts: list[tuple], name: str) -> DataFrame:
    """Add column `name`: how many splitters are at or before (key, tie), found by halving."""
    key_type = df.schema["key"].dataType
    bounds = F.array(*[F.struct(F.lit(k).cast(key_type).alias("key"), F.lit(t).alias("tie")) for k, t in cuts])
    here = F.struct("key", "tie")
    df = df.withColumn(name, F.lit(0))
    step = 1 << max(0, len(cuts).bit_length() - 1)
    while step and cuts:
        df = df.withColumn(
            name, F.col(name) + F.when(F.get(bounds, F.col(name) + (step - 1)) <= here, step).otherwise(0)
        )
        step //= 2
    return df


def assign_shards(docs: DataFrame, shards: int, key_col: str, size: Column) -> DataFrame:
    """`docs` with `shard` (from 0) and `slot` (gapless from 0 within the shard).

    Underscores are added to the new columns' names if `docs` has them already.
    """
    shard_col, slot_col = free_name(docs, "shard"), free_name(docs, "slot")
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # Stored once, so that ties between equal keys stay as they are in every later pass.
    keyed = stored(
        docs.select(
            F.col(key_col).alias("key"),
            F.greatest(size, F.lit(1)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("tie"),
            record.alias("record"),
        ),
        "keyed-records",
    )
    total = keyed.agg(F.sum("size")).first()[0] or 1
    ranged = range_of(keyed, splitters(keyed, total), "range")

    # Overfull ranges are subdivided; a part is what one task sorts.
    full = min(2 * total / RANGES, PART_BYTES)
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("range_bytes"))
    parts_of = stored(sizes.select("range", F.ceil(F.col("range_bytes") / full).alias("parts")), "range-parts")
    parted = ranged.join(parts_of, "range").withColumn("part", F.pmod(F.xxhash64("tie"), "parts"))

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = stored(
        offsets.select(
            "range",
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        ),
        "part-offsets",
    )

    within = Window.partitionBy("range", "part").orderBy("key", "tie")
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    placed = parted.join(offsets, ["range", "part"]).select(
        "record",
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"),
    )
    firsts = stored(placed.groupBy("shard").agg(F.min("place").alias("first")), "shard-starts")
    return placed.join(firsts, "shard").select(
        "record.*", F.col("shard").alias(shard_col), (F.col("place") - F.col("first")).alias(slot_col)
    )


def text_size(text: str = "text") -> Column:
    """Bytes that a record takes: its text in UTF-8 and 8 bytes for the id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def document_shards(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """Shard, slot, size and text checksum of every document."""
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", text_size().alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, shards, "doc_id", F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
