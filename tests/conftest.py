"""Shared fixtures: one local session and DuckDB comparison helpers."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tabletext.session import build_session

TABLES = [
    "text_lines", "json_lines", "people_text", "students", "student_text", "cells",
    "kv_pairs", "kv_tags", "train_texts", "score_texts", "token_docs", "lookup_maps",
]


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="tabletext-test-")
    session = build_session(
        master="local[*]",
        app_name="tabletext-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoint, "spark.sql.warehouse.dir": os.path.join(checkpoint, "warehouse")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def _normalized_select(con, table: str) -> str:
    """Select list of `table` with floating columns rounded for comparison."""
    parts = []
    for name, type_name, *_ in con.execute(f"DESCRIBE {table}").fetchall():
        quoted = '"' + name.replace('"', '""') + '"'
        if type_name in ("DOUBLE", "FLOAT"):
            parts.append(f"round({quoted}, 6)")
        elif type_name in ("DOUBLE[]", "FLOAT[]"):
            parts.append(f"list_transform({quoted}, lambda x: round(x, 6))")
        else:
            parts.append(quoted)
    return ", ".join(parts)


def duck_connection(base_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def assert_same_rows(df, sql: str, base_dir: str) -> None:
    """The job's rows equal the SQL's rows as multisets (floats to 6 places)."""
    out = os.path.join(tempfile.mkdtemp(prefix="tabletext-cmp-"), "got")
    df.write.parquet(out)
    con = duck_connection(base_dir)
    con.execute(f"CREATE TABLE want AS {sql}")
    con.execute(f"CREATE TABLE got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert got_cols == want_cols, f"columns {got_cols}, expected {want_cols}"
    g, w = _normalized_select(con, "got"), _normalized_select(con, "want")
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    missing = con.execute(f"SELECT {w} FROM want EXCEPT ALL SELECT {g} FROM got LIMIT 5").fetchall()
    extra = con.execute(f"SELECT {g} FROM got EXCEPT ALL SELECT {w} FROM want LIMIT 5").fetchall()
    assert n_got == n_want and not missing and not extra, (
        f"{n_got} rows, expected {n_want}; missing {missing}; unexpected {extra}"
    )


def rows_equal(a, b) -> bool:
    """Two DataFrames hold the same multiset of rows (columns by position)."""
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
