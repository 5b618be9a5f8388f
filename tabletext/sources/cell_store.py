"""A wide-column cell store: one catalog table for each wide-column table.

A store is a database. Each of its tables is an external Parquet table with one
row per stored cell version; the column families it accepts are kept in its
table properties. Dropping a table takes it out of the catalog, so its cells are
gone for every reader at once, while the files of its folder are left alone, and
a table created again starts in a folder of its own. Writes are bulk appends of
DataFrames; a write holding a cell of an undeclared table or family is rejected
before anything is stored.

Cells lie in buckets by row key, sorted within each file. Reading rows by key, or
grouping by row, then moves no cells between tasks.

Table names follow the catalog's rules: letters, digits and underscores, with
case ignored.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.operators.cells import CELL_COLUMNS
from tabletext.session import new_output_path

_SCHEMA = "row_key BINARY, family STRING, qualifier STRING, value BINARY, version BIGINT"
#: Buckets of a table, unless it is declared with another number.
BUCKETS = 64
_STORED = ["row_key", "family", "qualifier", "value", "version"]


class UndeclaredFamilyError(ValueError):
    """A write held cells of a column family its table does not declare."""


def _properties(table_families: list[str], buckets: int) -> str:
    text = json.dumps(sorted(set(table_families))).replace("\\", "\\\\").replace("'", "\\'")
    return f"('families' = '{text}', 'buckets' = '{buckets}')"


def _buckets(spark: SparkSession, store: str, table: str) -> int:
    return int(spark.sql(f"SHOW TBLPROPERTIES {store}.`{table}` ('buckets')").first()["value"])


def create_store(spark: SparkSession, store: str, location: str | None = None) -> None:
    """Create the store's database, if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {store}{where}")


def tables(spark: SparkSession, store: str) -> list[str]:
    """Names of the store's tables."""
    found = spark.sql(f"SHOW TABLES IN {store}").filter("not isTemporary").select("tableName").collect()
    return sorted(r[0] for r in found)


def families(spark: SparkSession, store: str, table: str) -> list[str]:
    """The column families that a table accepts."""
    return json.loads(spark.sql(f"SHOW TBLPROPERTIES {store}.`{table}` ('families')").first()["value"])


def cells(spark: SparkSession, store: str) -> DataFrame:
    """All cells of all tables."""
    found = spark.createDataFrame([], f"table_name STRING, {_SCHEMA}")
    for table in tables(spark, store):
        found = found.union(spark.table(f"{store}.`{table}`").select(F.lit(table), *_STORED))
    return found.select(*CELL_COLUMNS)


def table_cells(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The cells of one table, in buckets of row keys, so that work by row needs no shuffle."""
    return spark.table(f"{store}.`{table}`").select(*_STORED)


def declare(spark: SparkSession, store: str, table: str, table_families: list[str], buckets: int = BUCKETS) -> None:
    """Create a table with its families, or add families to an existing one.

    Choose `buckets` so that one holds a few hundred megabytes; it stays as it is.
    """
    if table.lower() in tables(spark, store):
        both = families(spark, store, table) + table_families
        spark.sql(f"ALTER TABLE {store}.`{table}` SET TBLPROPERTIES {_properties(both, _buckets(spark, store, table))}")
    else:
        folder = new_output_path(spark, f"{store}-{table}")
        spark.sql(
            f"CREATE TABLE {store}.`{table}` ({_SCHEMA}) USING parquet "
            f"CLUSTERED BY (row_key) SORTED BY (row_key) INTO {buckets} BUCKETS "
            f"LOCATION '{folder}' TBLPROPERTIES {_properties(table_families, buckets)}"
        )


def load_unchecked(spark: SparkSession, store: str, cell_rows: DataFrame) -> None:
    """Bulk-append cells as they are (families unchecked), to restore a store's content."""
    for row in cell_rows.select("table_name").distinct().collect():
        own = cell_rows.filter(F.col("table_name") == row["table_name"]).select(*_STORED)
        # One file for each bucket, however many tasks the cells come from.
        parted = own.repartition(_buckets(spark, store, row["table_name"]), "row_key")
        parted.write.insertInto(f"{store}.`{row['table_name']}`")


def put(spark: SparkSession, store: str, cell_rows: DataFrame) -> None:
    """Bulk-append cells; reject the whole write if any table or family is undeclared."""
    declared = [(t, f) for t in tables(spark, store) for f in families(spark, store, t)]
    known = spark.createDataFrame(declared, "known_table string, known_family string")
    same = (F.lower("table_name") == F.col("known_table")) & (F.col("family") == F.col("known_family"))
    if not cell_rows.join(known, same, "left_anti").isEmpty():
        raise UndeclaredFamilyError("write holds cells of undeclared column families")
    load_unchecked(spark, store, cell_rows)


def drop_table(spark: SparkSession, store: str, table: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {store}.`{table}`")


def recreate_table(spark: SparkSession, store: str, table: str, table_families: list[str]) -> None:
    """Drop `table` if present, then create it again, empty, with `table_families`."""
    drop_table(spark, store, table)
    declare(spark, store, table, table_families)


def max_version(spark: SparkSession, store: str) -> int:
    """The largest stored version, or 0 for an empty store."""
    value = cells(spark, store).agg(F.max("version")).first()[0]
    return int(value or 0)
