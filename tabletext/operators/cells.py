"""Wide-column data as a cell table.

A cell table has one row per stored cell version:
`(table_name, row_key binary, family, qualifier, value binary, version bigint)`.
Families are declared per table, qualifiers are free. A read returns each
cell's current value: the largest version, ties broken by the larger value
in unsigned byte order, so the choice is deterministic. Row keys sort as
bytes. Every operator accepts any DataFrame of this shape, so a connector to
a live store can feed them.

All reads are `groupBy` aggregations with `max_by`, which combine map-side:
a row key or cell with very many versions reaches the shuffle as one partial
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletext.functions.binary import decimal_key, utf8_bytes, utf8_text
from tabletext.functions.parsing import strict_int

CELL_COLUMNS = ["table_name", "row_key", "family", "qualifier", "value", "version"]
CELL_KEY = ["table_name", "row_key", "family", "qualifier"]

# Declared column families of the known tables.
DECLARED_FAMILIES = {"student": ["info"], "test1": ["id"]}
# Qualifiers of the student rows, in column order.
STUDENT_QUALIFIERS = ["name", "gender", "age"]


def _recency() -> Column:
    return F.struct(F.col("version"), F.col("value"))


def current_cells(cells: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per cell with its current value and version."""
    key = key or CELL_KEY
    best = F.max_by(F.struct("value", "version"), _recency())
    return cells.groupBy(*key).agg(best.alias("_c")).select(*key, "_c.value", "_c.version")


def family_cells(cells: DataFrame, table: str, family: str) -> DataFrame:
    """The cells of one table and family (filters reach the scan)."""
    return cells.filter((F.col("table_name") == table) & (F.col("family") == family))


def scan_rows(cells: DataFrame, table: str, family: str, qualifiers: list[str]) -> DataFrame:
    """`(row_key, *qualifiers)`: one row per row key with a cell in `family`.

    Each column is the current value (bytes) of that qualifier, null when the
    cell is missing. One aggregation: a `max_by` per qualifier, the ordering
    being null for other qualifiers' cells.
    """
    rows = family_cells(cells, table, family)
    picks = [
        F.max_by(F.col("value"), F.when(F.col("qualifier") == q, _recency())).alias(q) for q in qualifiers
    ]
    return rows.groupBy("row_key").agg(*picks)


def decoded_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Row key and the given byte columns decoded as UTF-8."""
    return rows.select(utf8_text(F.col("row_key")).alias("row_key"), *[utf8_text(F.col(c)).alias(c) for c in columns])


def count_rows(cells: DataFrame, table: str, family: str) -> DataFrame:
    """`(n_rows)`: distinct row keys with at least one cell in `family`."""
    return family_cells(cells, table, family).agg(F.count_distinct("row_key").alias("n_rows"))


def get_rows(cells: DataFrame, keys: DataFrame, table: str, family: str) -> DataFrame:
    """Current cells `(row_key, family, qualifier, value, version)` of the rows in `keys`.

    `keys` has one binary column `row_key`; a left-semi join keeps the cells
    of those rows (Spark broadcasts the keys when its size check allows).
    """
    return current_of_keys(family_cells(cells, table, family), keys)


def current_of_keys(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Current cells of the rows in `keys`, from the cells of one table."""
    rows = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return current_cells(rows, ["row_key", "family", "qualifier"])


def version_history(cells: DataFrame) -> DataFrame:
    """Per stored cell: rows, distinct versions and values, version span, conflict.

    `conflict` is true when the largest version carries more than one value:
    the largest and the smallest value at that version differ.
    """
    return cells.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_stored"),
        F.count_distinct("version").alias("n_versions"),
        F.count_distinct("value").alias("n_values"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        (
            F.max_by(F.col("value"), F.struct("version", "value"))
            != F.min_by(F.col("value"), F.struct((-F.col("version")).alias("v"), F.col("value")))
        ).alias("conflict"),
    )


def declared_families_frame(spark, declared: dict[str, list[str]] | None = None) -> DataFrame:
    """`(table_name, family)` of the declared families (a small fixed table)."""
    pairs = [(t, f) for t, fams in (declared or DECLARED_FAMILIES).items() for f in fams]
    return spark.createDataFrame(pairs, "table_name string, family string")


def undeclared_cells(cells: DataFrame, declared: DataFrame) -> DataFrame:
    """Stored cells whose family is not declared for their table."""
    return cells.join(F.broadcast(declared), ["table_name", "family"], "left_anti")


def undeclared_summary(rejected: DataFrame) -> DataFrame:
    """`(table_name, family, n_cells, n_row_keys)` of rejected cells."""
    return rejected.groupBy("table_name", "family").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_distinct("row_key").alias("n_row_keys")
    )


def typed_students(cells: DataFrame) -> DataFrame:
    """Student rows as `(row_key_text, id int, name, gender, age int)`.

    `id` is null when the row key is not a signed 32-bit decimal; callers set
    those rows aside.
    """
    rows = scan_rows(cells, "student", "info", STUDENT_QUALIFIERS)
    key_text = utf8_text(F.col("row_key"))
    age_text = utf8_text(F.col("age"))
    return rows.select(
        key_text.alias("row_key_text"),
        strict_int(key_text, "int").alias("id"),
        utf8_text(F.col("name")).alias("name"),
        utf8_text(F.col("gender")).alias("gender"),
        strict_int(age_text, "int").alias("age"),
    )


def students_as_cells(students: DataFrame, version: Column) -> DataFrame:
    """Cells of `student` rows: info:name, info:gender, info:age at `version`.

    One row per non-null field of each student with a non-null id; the table
    is unpivoted in a single projection.
    """
    keyed = students.filter(F.col("id").isNotNull())
    entries = F.array(
        *[
            F.struct(F.lit(q).alias("qualifier"), utf8_bytes(F.col(q).cast("string")).alias("value"))
            for q in STUDENT_QUALIFIERS
        ]
    )
    return (
        keyed.select(decimal_key(F.col("id")).alias("row_key"), F.explode(entries).alias("e"))
        .filter(F.col("e.value").isNotNull())
        .select(
            F.lit("student").alias("table_name"),
            "row_key",
            F.lit("info").alias("family"),
            F.col("e.qualifier").alias("qualifier"),
            F.col("e.value").alias("value"),
            version.cast("bigint").alias("version"),
        )
    )


def test_row_cells(cells: DataFrame, version: Column, table: str = "test1", family: str = "id") -> DataFrame:
    """One new cell per distinct `row<n>` key: `<family>:<n> = value<n>`."""
    keys = cells.filter(F.col("table_name") == table).select("row_key").distinct()
    key_text = utf8_text(F.col("row_key"))
    n = F.regexp_extract(key_text, r"^row(.+)\z", 1)
    return keys.filter(key_text.rlike(r"^row(.+)\z")).select(
        F.lit(table).alias("table_name"),
        "row_key",
        F.lit(family).alias("family"),
        n.alias("qualifier"),
        utf8_bytes(F.concat(F.lit("value"), n)).alias("value"),
        version.cast("bigint").alias("version"),
    )
