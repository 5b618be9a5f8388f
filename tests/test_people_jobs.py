"""People jobs (JSON Lines and delimited text) against DuckDB and hand-made lines."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tabletext.functions.json import triage_line
from tabletext.operators import people
from tabletext.plans import people_jobs as jobs

EXACT = [
    ("json_line_triage", jobs.json_line_triage, jobs.JSON_LINE_TRIAGE_SQL),
    ("json_quality_by_file", jobs.json_quality_by_file, jobs.JSON_QUALITY_BY_FILE_SQL),
    ("people_json_to_row_text", jobs.people_json_to_row_text, jobs.PEOPLE_JSON_TO_ROW_TEXT_SQL),
    ("people_json_to_csv", jobs.people_json_to_csv, jobs.PEOPLE_JSON_TO_CSV_SQL),
    ("people_json_to_parquet", jobs.people_json_to_parquet, jobs.PEOPLE_JSON_TO_PARQUET_SQL),
    ("parquet_people_report", jobs.parquet_people_report, jobs.PARQUET_PEOPLE_REPORT_SQL),
    ("people_json_dedup", jobs.people_json_dedup, jobs.PEOPLE_JSON_DEDUP_SQL),
    ("people_age_plus_one", jobs.people_age_plus_one, jobs.PEOPLE_AGE_PLUS_ONE_SQL),
    ("people_over_age", jobs.people_over_age, jobs.PEOPLE_OVER_AGE_SQL),
    ("people_count_by_age", jobs.people_count_by_age, jobs.PEOPLE_COUNT_BY_AGE_SQL),
    ("people_sort_age_name", jobs.people_sort_age_name, jobs.PEOPLE_SORT_AGE_NAME_SQL),
    ("people_username", jobs.people_username, jobs.PEOPLE_USERNAME_SQL),
    ("people_oldest_k", jobs.people_oldest_k, jobs.PEOPLE_OLDEST_K_SQL),
    ("people_text_adults_report", jobs.people_text_adults_report, jobs.PEOPLE_TEXT_ADULTS_REPORT_SQL),
    ("people_text_string_report", jobs.people_text_string_report, jobs.PEOPLE_TEXT_STRING_REPORT_SQL),
    ("people_text_parse_errors", jobs.people_text_parse_errors, jobs.PEOPLE_TEXT_PARSE_ERRORS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, scale, name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize(
    "raw,expected",
    [
        ('{"name":"Michael","age":40}', ("object", 2, "Michael", 40, None)),
        ('{"age":30.0,"name":"Andy","age":31}', ("object", 2, "Andy", 31, None)),
        ('{"age":40.0}', ("object", 1, None, 40, None)),
        ('{"age":"40","name":7}', ("object", 2, None, None, None)),
        ('{"age":3.5}', ("object", 1, None, None, None)),
        ('{"age":9223372036854775808}', ("object", 1, None, None, None)),
        ('{"age":true}', ("object", 1, None, None, None)),
        ("[1,2]", ("other", None, None, None, None)),
        ("3", ("failed", None, None, None, None)),
        ("null", ("failed", None, None, None, None)),
        ("{bad", ("failed", None, None, None, None)),
        ("", ("failed", None, None, None, None)),
        ("   ", ("failed", None, None, None, None)),
        ("{'a':1}", ("failed", None, None, None, None)),
        ('{"a":1,}', ("failed", None, None, None, None)),
        ('{"a":1} x', ("failed", None, None, None, None)),
        ('{"a":NaN}', ("failed", None, None, None, None)),
        (' \t{"Name":"x"}\r\n', ("object", 1, None, None, None)),
    ],
)
def test_triage_cases(raw, expected):
    assert triage_line(raw) == expected


def test_sort_age_desc_ranges(spark, sf001):
    out = jobs.people_sort_age_desc(spark, sf001).orderBy("pos").collect()
    ages = [r["age"] for r in out]
    assert [r["pos"] for r in out] == list(range(1, len(out) + 1))
    known = [a for a in ages if a is not None]
    assert known == sorted(known, reverse=True)
    assert all(a is None for a in ages[len(known):])


def test_csv_round_trip(spark, tmp_path):
    # made-up people, including names with a comma, a quote and a line break
    rows = [("Ann, Jr", 3), ('Bo "B"', None), ("", 5), (None, 7), ("Cy\nD", 1), (" pad ", 2), ("E\rF", 4)]
    df = spark.createDataFrame(rows, "name string, age bigint")
    path = str(tmp_path / "csv")
    from tabletext.sources.files import read_csv_lines, write_csv
    write_csv(df, path)
    lines = [r["line"] for r in read_csv_lines(spark, path).collect()]
    assert len(lines) == len(rows)
    parsed = []
    for line in lines:
        name, age = next(csv.reader(io.StringIO(line, newline="")))
        parsed.append((name, age))
    want = [("" if n is None else n, "" if a is None else str(a)) for n, a in rows]
    assert sorted(parsed) == sorted(want)
    assert '""' + ",5" in lines and ",7" in lines
    with pytest.raises(FileExistsError):
        write_csv(df, path)


def test_delimited_people_cases(spark):
    # made-up lines covering padding, missing and bad fields
    lines = spark.createDataFrame(
        [("Ann",), ("Ann,x",), ("Ann,3,extra",), ("Bo, 40\r",), (",,",), ("",), ("Cy,+7",), ("Di,99999999999",)],
        "line string",
    )
    got = {r["line"]: (r["name"], r["age"], r["reason"]) for r in people.parse_delimited_people(lines).collect()}
    assert got["Ann"][2] == "missing_field"
    assert got["Ann,x"][2] == "bad_age"
    assert got["Ann,3,extra"] == ("Ann", 3, None)
    assert got["Bo, 40\r"] == ("Bo", 40, None)
    assert got[",,"][2] == "missing_field" and got[""][2] == "missing_field"
    assert got["Cy,+7"] == ("Cy", 7, None)
    assert got["Di,99999999999"][2] == "bad_age"


def test_quantiles_within_rank_error(spark, sf001):
    ages = sorted(r["age"] for r in jobs._people(spark, sf001).filter(F.col("age").isNotNull()).collect())
    n = len(ages)
    got = {r["q"]: r["age"] for r in jobs.approx_age_quantiles(spark, sf001).collect()}
    assert set(got) == {0.25, 0.5, 0.75, 0.99}
    import math
    for q, age in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, a in enumerate(ages) if a == age]
        assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_json_check_runs_where_the_package_is_not_installed(tmp_path):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from tabletext.functions import json as json_check

    blob = tmp_path / "check.pkl"
    blob.write_bytes(cloudpickle.dumps(json_check._triage_batch.func))
    script = (
        "import pickle, pandas as pd\n"
        f"f = pickle.load(open({str(blob)!r}, 'rb'))\n"
        "print(f(pd.Series(['{\"name\": \"x\", \"age\": 4}', '[1]', 'bad']))['status'].tolist())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip() == "['object', 'other', 'failed']"


def test_schema_read_keeps_what_fits_and_flags_the_rest(spark, tmp_path):
    # made-up JSON Lines, some of them faulty on purpose
    expected = {
        '{"name":"a","age":1}': [("a", 1, False)],
        '{"age":2,"name":"b","age":3} trailing text': [("b", 3, False)],
        "{'name':'c'}\r": [("c", None, False)],
        '{"name":{"x": 1.50},"Age":4}': [('{"x": 1.50}', None, False)],
        '{"name":"d","age":"40"}': [("d", None, True)],
        '{"age":40.0,"name":"e"}': [("e", None, True)],
        '{"name":"f","age":99999999999999999999}': [("f", None, True)],
        '[{"name":"g","age":"x"},{"name":"h","age":5}]': [("g", None, True), ("h", 5, True)],
        '{"name":"i",}': [(None, None, True)],
        '{"name":"j","age":NaN}': [(None, None, True)],
        "null": [(None, None, True)],
        "[]": [],
        " \t\r": [],
        "": [],
    }
    (tmp_path / "people.json").write_text("\n".join(expected) + "\n", newline="")
    found = jobs.people_json_schema_read(spark, str(tmp_path / "people.json"))
    order = {"key": lambda row: tuple(map(str, row))}
    assert sorted(map(tuple, found.collect()), **order) == sorted(sum(expected.values(), []), **order)
    assert found.select("corrupt").filter("corrupt").count() == 8
