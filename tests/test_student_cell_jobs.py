"""Student and wide-column jobs against DuckDB and brute-force Python reads."""

from __future__ import annotations

import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tabletext.operators import cells as cell_ops
from tabletext.plans import cell_jobs
from tabletext.session import new_output_path, read_table
from tabletext.sources import cell_store


def _python_current_cells(folder):
    """Brute force: current value per cell, read with DuckDB and Python."""
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/cells.parquet')").fetchall()
    best = {}
    for table, key, fam, qual, value, version in rows:
        k = (table, bytes(key), fam, qual)
        cand = (version, bytes(value))
        if k not in best or cand > best[k]:
            best[k] = cand
    return best


def _python_student_rows(folder):
    rows = {}
    for (table, key, fam, qual), (_, value) in _python_current_cells(folder).items():
        if table == "student" and fam == "info":
            row = rows.setdefault(key, {})
            row[qual] = value.decode("utf-8", "replace")
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cells_student_read_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = {
        key.decode("utf-8", "replace"): (r.get("name"), r.get("gender"), r.get("age"))
        for key, r in _python_student_rows(folder).items()
    }
    got = {r["row_key"]: (r["name"], r["gender"], r["age"]) for r in cell_jobs.cells_student_read(spark, folder).collect()}
    assert got == want


def _int32(text):
    import re
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_and_reconcile_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    typed = {}
    for key, r in _python_student_rows(folder).items():
        i = _int32(key.decode("utf-8", "replace"))
        if i is not None:
            typed[i] = (r.get("name"), r.get("gender"), _int32(r.get("age")))
    got = {r["id"]: (r["name"], r["gender"], r["age"]) for r in cell_jobs.cells_to_students_typed(spark, folder).collect()}
    assert got == typed
    students = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/students.parquet') WHERE id IS NOT NULL").fetchall()
    by_id = {}
    for i, n, g, a in students:
        by_id.setdefault(i, []).append((n, g, a))
    want = {}
    for i in set(by_id) | set(typed):
        if i not in typed:
            want[i] = ("only_table", len(by_id[i]))
        elif i not in by_id:
            want[i] = ("only_cells", 0)
        else:
            same = len(set(by_id[i])) == 1 and by_id[i][0] == typed[i]
            want[i] = ("same" if same else "differs", len(by_id[i]))
    got = {r["id"]: (r["status"], r["n_table_rows"]) for r in cell_jobs.students_cells_reconcile(spark, folder).collect()}
    assert got == want


def _store(spark, folder):
    store = f"cs_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {store} LOCATION '{new_output_path(spark, store)}'")
    cell_store.create_store(spark, store)
    stored = read_table(spark, folder, "cells")
    present = [r[0] for r in stored.select("table_name").distinct().collect()]
    for table in sorted(set(present) | set(cell_ops.DECLARED_FAMILIES)):
        cell_store.declare(spark, store, table, cell_ops.DECLARED_FAMILIES.get(table, []))
    cell_store.load_unchecked(spark, store, stored)
    return store


def test_recreate_keeps_other_tables(spark, sf001):
    store = _store(spark, sf001)
    for _ in range(2):
        after = cell_jobs.recreate_cell_table(spark, store, "test1", ["id"])
    cols = cell_ops.CELL_COLUMNS
    assert_same_rows(after.select(*cols), "SELECT * FROM cells WHERE table_name <> 'test1'", sf001)
    # the table accepts its declared family and rejects others
    sample = spark.createDataFrame([("test1", b"row1", "id", "1", b"value1", 1)], "table_name string, row_key binary, family string, qualifier string, value binary, version bigint")
    cell_store.put(spark, store, sample)
    with pytest.raises(cell_store.UndeclaredFamilyError):
        cell_store.put(spark, store, sample.withColumn("family", F.lit("tmp")))


def test_bulk_put_latest_wins(spark, sf001):
    store = _store(spark, sf001)
    out = cell_jobs.bulk_put_students(spark, store, read_table(spark, sf001, "students"))
    v = out.agg(F.max("version")).first()[0]
    students = duckdb.sql(f"SELECT * FROM read_parquet('{sf001}/students.parquet') WHERE id IS NOT NULL").fetchall()
    want = {}
    for i, n, g, a in students:
        for q, val in (("name", n), ("gender", g), ("age", None if a is None else str(a))):
            if val is not None:
                k = (str(i), q)
                b = val.encode()
                if k not in want or b > want[k]:
                    want[k] = b
    got = {(r["row_key"], r["qualifier"]): (r["value"], r["version"]) for r in out.collect() if r["version"] == v}
    assert {k: b.decode() for k, b in want.items()} == {k: val for k, (val, _) in got.items()}


def test_put_get_test_rows(spark, sf001):
    store = _store(spark, sf001)
    out = cell_jobs.put_get_test_rows(spark, store).collect()
    v = max(r["version"] for r in out)
    new = [r for r in out if r["version"] == v]
    assert new and all(r["value"] == "value" + r["qualifier"] and r["row_key"] == "row" + r["qualifier"] for r in new)
    keys = {r["row_key"] for r in out}
    assert keys == {r["row_key"] for r in new}


def test_drop_hides_cells_and_recreate_starts_empty(spark, sf001):
    store = _store(spark, sf001)
    before = cell_store.cells(spark, store).filter("table_name = 'student'").count()
    assert before > 0
    cell_store.drop_table(spark, store, "student")
    assert cell_store.cells(spark, store).filter("table_name = 'student'").isEmpty()
    sample = spark.createDataFrame([("student", b"1", "info", "name", b"x", 1)], "table_name string, row_key binary, family string, qualifier string, value binary, version bigint")
    with pytest.raises(cell_store.UndeclaredFamilyError):
        cell_store.put(spark, store, sample)
    assert cell_store.tables(spark, store) == ["test1"]
    cell_store.recreate_table(spark, store, "student", ["info"])
    assert spark.table(f"{store}.student").isEmpty()
    assert cell_store.families(spark, store, "student") == ["info"]
    cell_store.put(spark, store, sample)
    assert cell_store.cells(spark, store).filter("table_name = 'student'").count() == 1
    assert not cell_store.cells(spark, store).filter("table_name = 'test1'").isEmpty()
