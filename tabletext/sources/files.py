"""File sources and sinks: text lines, JSON Lines, CSV and Parquet.

File sinks never overwrite: a path that already exists is an error, and the
check happens before any row is written. Readers take explicit schemas where
the caller has one, so no inference pass reads the data twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.session import new_output_path
from tabletext.sources import paths


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """`(line)`: one row per line of the files under `path`."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).withColumnRenamed("value", "line")


def read_json_lines(spark: SparkSession, path: str, schema: str | None = None, unreadable_col: str | None = None) -> DataFrame:
    """JSON Lines with the given schema, or an inferred one (sorted by name).

    If the schema names a string column `unreadable_col`, it holds the whole
    line where some of it does not fit the schema, and null elsewhere.
    """
    reader = spark.read.option("lineSep", "\n").option("allowNonNumericNumbers", False)
    if schema is not None:
        reader = reader.schema(schema)
    if unreadable_col is not None:
        reader = reader.option("columnNameOfCorruptRecord", unreadable_col)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its stored schema; filters and projections reach the scan."""
    return spark.read.parquet(path)


def _refuse_existing(spark: SparkSession, path: str) -> None:
    if paths.exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def write_text(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write one string column as text lines to a new folder."""
    _refuse_existing(df.sparkSession, path)
    col = column or df.columns[0]
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet to a new folder."""
    _refuse_existing(df.sparkSession, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_record(columns: list[str]) -> Column:
    """One headerless RFC 4180 record: nulls are empty, empty strings `""`.

    A field with a comma, quote or line break is quoted, with inner quotes
    doubled; no other value is quoted, and none is trimmed.
    """

    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(value.isNull(), "").when((value == "") | value.rlike('[,"\\r\\n]'), quoted).otherwise(value)

    return F.concat_ws(",", *[field(c) for c in columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV records of all columns to a new folder."""
    write_text(df.select(csv_record(df.columns).alias("line")), path)


def read_csv_lines(spark: SparkSession, path: str, n_fields: int = 2) -> DataFrame:
    """`(line)`: the records of a CSV folder written by `write_csv`.

    A quoted field may hold line breaks, so the CSV reader finds the records,
    reading each file as a stream.
    """
    names = [f"field_{i}" for i in range(n_fields)]
    reader = spark.read.schema(", ".join(f"{n} string" for n in names)).option("multiLine", True).option("escape", '"')
    # A null value that is no text keeps empty fields (null) apart from quoted empty ones.
    records = reader.option("lineSep", "\n").option("nullValue", "\uffff").csv(path)
    return records.select(csv_record(names).alias("line"))


def write_text_files(df: DataFrame, path: str, name_column: str, order: list[str], column: str) -> None:
    """Write one text file for each value of `name_column`, its lines in `order`, each followed by a line feed.

    Files lie in folders `<name_column>=<value>`. A file is written by one task.
    """
    _refuse_existing(df.sparkSession, path)
    rows = df.repartition(name_column).sortWithinPartitions(name_column, *order)
    rows.select(name_column, F.col(column).alias("value")).write.mode("errorifexists").partitionBy(name_column).text(path)


def read_numbered_lines(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """`(file_path, line_no, line)`: every line of the text files under `path` with its number in its file, from 1.

    A line ends at a line feed, a carriage return or both; an end of line at the
    end of a file starts no further line. Large files are read in several blocks,
    each by a task of its own. Lines are numbered within their block as they are
    read, and the lines of the blocks before are added. They are stored in
    between, so that both steps see the same blocks.

    `file_path` is the file's own path or, where `write_text_files` wrote the
    files, the value that `name_column` names them by.
    """
    reader = spark.read
    if name_column is not None:
        reader = reader.schema(f"value string, `{name_column}` string")
    # The path comes as an URI, where a plus sign stands for itself.
    own_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    read = reader.text(path).select(
        (F.col(name_column) if name_column else own_path).alias("file_path"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    stored = new_output_path(spark, "lines_by_block")
    write_parquet(read, stored)
    lines = read_parquet(spark, stored)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    # One row for each block; stored, so that the planner knows its size before it picks a join.
    starts = new_output_path(spark, "block_starts")
    write_parquet(blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), starts)
    return lines.join(read_parquet(spark, starts), ["file", "block"]).select(
        "file_path", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line"
    )
