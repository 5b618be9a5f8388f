"""Wide-column jobs over a cell table (see `tabletext.operators.cells`).

Read-only jobs take (spark, folder) and read the `cells` table; jobs that
write take a cell store name (`tabletext.sources.cell_store`). `<NAME>_SQL`
constants state results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.functions.binary import decimal_key, utf8_text
from tabletext.operators import cells as ops
from tabletext.session import cut_lineage, new_output_path, read_table
from tabletext.sources import cell_store
from tabletext.sources.files import read_parquet, write_parquet


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cells")


def cells_student_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per student row key with name, gender and age decoded as text."""
    rows = ops.scan_rows(_cells(spark, base_dir), "student", "info", ops.STUDENT_QUALIFIERS)
    return ops.decoded_rows(rows, ops.STUDENT_QUALIFIERS)


def cells_student_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of student rows (distinct row keys), not cells."""
    return ops.count_rows(_cells(spark, base_dir), "student", "info")


CELLS_STUDENT_COUNT_SQL = """
SELECT count(DISTINCT row_key)::BIGINT AS n_rows FROM cells WHERE table_name = 'student' AND family = 'info'
"""


def _student_keys(students: DataFrame) -> DataFrame:
    return students.filter(F.col("id").isNotNull()).select(decimal_key(F.col("id")).alias("row_key"))


def cells_get(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cells of the student rows whose keys are ids of the student table."""
    keys = _student_keys(read_table(spark, base_dir, "students"))
    return ops.get_rows(_cells(spark, base_dir), keys, "student", "info").select(
        "row_key", "family", "qualifier", "value", "version"
    )


def get_student_cells(spark: SparkSession, store: str, students: DataFrame, family: str = "info") -> DataFrame:
    """`cells_get` from a cell store.

    The store keeps cells in buckets by row key, so only the keys are shuffled,
    or broadcast where they are few.
    """
    cells = cell_store.table_cells(spark, store, "student").filter(F.col("family") == family)
    return ops.current_of_keys(cells, _student_keys(students)).select("row_key", "family", "qualifier", "value", "version")


CELLS_GET_SQL = """
WITH k AS (SELECT DISTINCT encode(id::VARCHAR) AS row_key FROM students WHERE id IS NOT NULL),
c AS (SELECT * FROM cells WHERE table_name = 'student' AND family = 'info' AND row_key IN (SELECT row_key FROM k))
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM c GROUP BY row_key, family, qualifier
"""


def cells_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored cell: rows, distinct versions and values, version span, conflict."""
    return ops.version_history(_cells(spark, base_dir))


CELLS_VERSION_HISTORY_SQL = """
WITH top AS (SELECT table_name, row_key, family, qualifier, max(version) AS mv FROM cells
             GROUP BY table_name, row_key, family, qualifier)
SELECT c.table_name, c.row_key, c.family, c.qualifier, count(*)::BIGINT AS n_stored,
       count(DISTINCT c.version)::BIGINT AS n_versions, count(DISTINCT c.value)::BIGINT AS n_values,
       min(c.version) AS first_version, max(c.version) AS last_version,
       count(DISTINCT c.value) FILTER (WHERE c.version = t.mv) > 1 AS conflict
FROM cells c JOIN top t USING (table_name, row_key, family, qualifier)
GROUP BY c.table_name, c.row_key, c.family, c.qualifier
"""


def cells_to_students_typed(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Student rows as a typed table with integer id and age.

    Row keys that are not 32-bit integers are set aside in a quarantine folder.
    """
    typed = cut_lineage(ops.typed_students(_cells(spark, base_dir)))
    write_parquet(
        typed.filter(F.col("id").isNull()).select("row_key_text", "name", "gender", "age"),
        quarantine_path or new_output_path(spark, "cells_bad_student_keys"),
    )
    return typed.filter(F.col("id").isNotNull()).select("id", "name", "gender", "age")


def students_cells_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student id classed as same, differs, only_table or only_cells."""
    students = read_table(spark, base_dir, "students").filter(F.col("id").isNotNull())
    table_side = students.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_table_rows"),
        F.count_distinct(F.struct("name", "gender", "age")).alias("n_distinct"),
        F.any_value(F.struct("name", "gender", "age")).alias("t"),
    )
    cell_side = ops.typed_students(_cells(spark, base_dir)).filter(F.col("id").isNotNull()).select(
        "id", F.struct("name", "gender", "age").alias("c")
    )
    joined = table_side.join(cell_side, "id", "full")
    status = (
        F.when(F.col("c").isNull(), "only_table")
        .when(F.col("t").isNull(), "only_cells")
        .when((F.col("n_distinct") == 1) & F.col("t").eqNullSafe(F.col("c")), "same")
        .otherwise("differs")
    )
    return joined.select("id", status.alias("status"), F.coalesce("n_table_rows", F.lit(0)).alias("n_table_rows"))


def cells_undeclared_family(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Stored cells of undeclared families, counted per (table, family) and quarantined."""
    cells = _cells(spark, base_dir)
    path = quarantine_path or new_output_path(spark, "cells_undeclared")
    write_parquet(ops.undeclared_cells(cells, ops.declared_families_frame(spark)), path)
    return ops.undeclared_summary(read_parquet(spark, path))


CELLS_UNDECLARED_FAMILY_SQL = """
SELECT table_name, family, count(*)::BIGINT AS n_cells, count(DISTINCT row_key)::BIGINT AS n_row_keys
FROM cells
WHERE NOT ((table_name = 'student' AND family = 'info') OR (table_name = 'test1' AND family = 'id'))
GROUP BY table_name, family
"""


def recreate_cell_table(spark: SparkSession, store: str, table: str = "test1", families: list[str] | None = None) -> DataFrame:
    """Drop a table of the store if present and create it again, empty, with its families.

    Returns the store's cells afterwards.
    """
    cell_store.recreate_table(spark, store, table, families or ["id"])
    return cell_store.cells(spark, store)


def bulk_put_students(spark: SparkSession, store: str, students: DataFrame, version: int | None = None) -> DataFrame:
    """Write the student table into the store's `student` rows in one bulk append.

    Every non-null field becomes an info cell at `version` (default: one
    above the largest stored). Returns the current student info cells,
    decoded as text.
    """
    v = version if version is not None else cell_store.max_version(spark, store) + 1
    cell_store.put(spark, store, ops.students_as_cells(students, F.lit(v)))
    current = ops.current_cells(ops.family_cells(cell_store.cells(spark, store), "student", "info"), ["row_key", "qualifier"])
    return current.select(utf8_text(F.col("row_key")).alias("row_key"), "qualifier", utf8_text(F.col("value")).alias("value"), "version")


def put_get_test_rows(spark: SparkSession, store: str, table: str = "test1", family: str = "id", version: int | None = None) -> DataFrame:
    """Put one cell `<family>:<n> = value<n>` per `row<n>` key of `table`, then get all its rows.

    Returns every current cell of the table's rows, decoded as text.
    """
    v = version if version is not None else cell_store.max_version(spark, store) + 1
    stored = cell_store.cells(spark, store)
    new_cells = ops.test_row_cells(ops.family_cells(stored, table, family), F.lit(v), table, family)
    cell_store.put(spark, store, new_cells)
    rows = ops.family_cells(cell_store.cells(spark, store), table, family)
    current = ops.current_cells(rows, ["row_key", "family", "qualifier"])
    return current.select(
        utf8_text(F.col("row_key")).alias("row_key"), "family", "qualifier", utf8_text(F.col("value")).alias("value"), "version"
    )
