"""People jobs over `json_lines` (raw JSON Lines) and `people_text` ('name, age' lines).

Each job takes the session and the folder holding the tables. Conversions
write to a fresh folder under the workspace and refuse an existing one.
`<NAME>_SQL` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.functions.json_members import member_rows
from tabletext.operators import approx, people
from tabletext.operators.ordering import number_rows
from tabletext.session import cut_lineage, new_output_path, new_table_name, read_table
from tabletext.sources import id_register
from tabletext.sources.files import (
    read_csv_lines,
    read_json_lines,
    read_parquet,
    write_csv,
    write_parquet,
    write_text,
)


def _json(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "json_lines")


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.people_from_json(_json(spark, base_dir))


def _checked(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """People and set-aside lines, from one check of each line whose result is stored."""
    lines = _json(spark, base_dir)
    path = new_output_path(spark, "json_checked")
    write_parquet(people.triage(lines.select(F.struct("*").alias("source")), "source.raw", keep=["source"]), path)
    checked, is_object = read_parquet(spark, path), F.col("status") == "object"
    return checked.filter(is_object).select("name", "age"), checked.filter(~is_object).select("source.*", "status")


# DuckDB statement of the triage: its JSON check also accepts trailing commas
# and NaN, which are rejected here after blanking string literals; duplicate
# keys are read from `json_each`, last one winning.
JSON_TRIAGE_CTE = r"""
WITH t AS (
  SELECT file_path, line_no, raw, arrived_at,
    CASE WHEN coalesce(json_valid(raw), false)
          AND NOT regexp_matches(regexp_replace(raw, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|NaN|Infinity')
         THEN CASE json_type(raw) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'other' ELSE 'failed' END
         ELSE 'failed' END AS status
  FROM json_lines),
objects AS (SELECT * FROM t WHERE status = 'object'),
people AS (
  SELECT o.file_path, o.line_no,
    (SELECT count(DISTINCT j.key) FROM json_each(o.raw) j)::INTEGER AS n_keys,
    (SELECT CASE WHEN j.type = 'VARCHAR' THEN json_extract_string(j.value, '$') END
       FROM json_each(o.raw) j WHERE j.key = 'name' ORDER BY j.id DESC LIMIT 1) AS name,
    (SELECT CASE WHEN j.type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j.value AS BIGINT)
                 WHEN j.type = 'DOUBLE' AND isfinite(j.value::DOUBLE) AND j.value::DOUBLE = floor(j.value::DOUBLE)
                      AND j.value::DOUBLE >= -9223372036854775808.0 AND j.value::DOUBLE < 9223372036854775808.0
                 THEN j.value::DOUBLE::BIGINT END
       FROM json_each(o.raw) j WHERE j.key = 'age' ORDER BY j.id DESC LIMIT 1) AS age
  FROM objects o)
"""


def json_line_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every JSON line classed as object, other or failed, with the object's name and age."""
    return people.triage(_json(spark, base_dir)).select("file_path", "line_no", "status", "n_keys", "name", "age")


JSON_LINE_TRIAGE_SQL = JSON_TRIAGE_CTE + """
SELECT t.file_path, t.line_no, t.status, p.n_keys, p.name, p.age
FROM t LEFT JOIN (SELECT DISTINCT * FROM people) p
  ON t.status = 'object' AND t.file_path = p.file_path AND t.line_no = p.line_no
"""


def json_quality_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: rows by status and repeated rows."""
    return people.quality_by_file(_json(spark, base_dir))


JSON_QUALITY_BY_FILE_SQL = JSON_TRIAGE_CTE + """
SELECT file_path, count(*)::BIGINT AS n_rows,
  (count(*) FILTER (WHERE status = 'object'))::BIGINT AS n_object,
  (count(*) FILTER (WHERE status = 'other'))::BIGINT AS n_other,
  (count(*) FILTER (WHERE status = 'failed'))::BIGINT AS n_failed,
  (count(*) - count(DISTINCT (line_no, raw, arrived_at)))::BIGINT AS n_repeats
FROM t GROUP BY file_path
"""

_DUCK_PEOPLE_ROWS = "SELECT name, age FROM people"


def people_json_to_row_text(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """People as '[age,name]' text lines, saved in a new folder.

    Non-object lines are set aside in a Parquet folder beside the output.
    Values are not escaped, so a name holding a line break spans two saved
    lines; the returned rows are the rendered lines themselves.
    """
    found, set_aside = _checked(spark, base_dir)
    path = output_path or new_output_path(spark, "people_row_text")
    lines = people.row_text(found)
    write_text(lines, path)
    write_parquet(set_aside, path + "-set-aside")
    return lines


PEOPLE_JSON_TO_ROW_TEXT_SQL = JSON_TRIAGE_CTE + """
SELECT '[' || coalesce(age::VARCHAR, 'null') || ',' || coalesce(name, 'null') || ']' AS line FROM people
"""


def people_json_schema_read(spark: SparkSession, path: str) -> DataFrame:
    """`(name, age, corrupt)` from JSON Lines files, read with a fixed schema.

    Spark's own reader decides: an array gives one row for each of its objects,
    a blank line none, and a line that does not fit the schema is corrupt but
    keeps the fields that could be read.
    """
    lines = read_json_lines(spark, path, "name string, age bigint, line string", unreadable_col="line")
    # The reader only flags faults in columns that are asked for, so all are read before any can be pruned.
    return cut_lineage(lines.select("name", "age", F.col("line").isNotNull().alias("corrupt")))


def people_json_to_csv(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """People's name and age saved as headerless CSV, then read back as raw records."""
    path = output_path or new_output_path(spark, "people_csv")
    write_csv(_people(spark, base_dir).select("name", "age"), path)
    return read_csv_lines(spark, path)


_DUCK_CSV_FIELD = (
    "CASE WHEN {v} IS NULL THEN '' WHEN {v} = '' THEN '\"\"' "
    "WHEN regexp_matches({v}, '[,\"\\r\\n]') THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END"
)

PEOPLE_JSON_TO_CSV_SQL = JSON_TRIAGE_CTE + f"""
SELECT {_DUCK_CSV_FIELD.format(v='name')} || ',' || coalesce(age::VARCHAR, '') AS line FROM people
"""


def people_json_to_parquet(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """People written as a Parquet data set (age, name) and read back."""
    found, set_aside = _checked(spark, base_dir)
    path = output_path or new_output_path(spark, "people_parquet")
    write_parquet(found.select("age", "name"), path)
    write_parquet(set_aside, path + "-set-aside")
    return read_parquet(spark, path)


PEOPLE_JSON_TO_PARQUET_SQL = JSON_TRIAGE_CTE + "SELECT age, name FROM people"


def parquet_people_report(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """The people Parquet data queried by SQL and printed as labelled report lines."""
    stored = people_json_to_parquet(spark, base_dir, output_path)
    view = new_table_name("people")
    stored.createOrReplaceTempView(view)
    return people.report_lines(spark.sql(f"SELECT * FROM {view}"))


PARQUET_PEOPLE_REPORT_SQL = JSON_TRIAGE_CTE + """
SELECT 'Name: ' || coalesce(age::VARCHAR, 'null') || '  favorite color:' || coalesce(name, 'null') AS line FROM people
"""


def people_json_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (name, age) pairs with the number of lines carrying each."""
    return _people(spark, base_dir).groupBy("name", "age").agg(F.count(F.lit(1)).alias("n_lines"))


PEOPLE_JSON_DEDUP_SQL = JSON_TRIAGE_CTE + "SELECT name, age, count(*)::BIGINT AS n_lines FROM people GROUP BY name, age"


def people_age_plus_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's name with age + 1 (null stays null)."""
    return _people(spark, base_dir).select("name", (F.col("age") + 1).alias("age_plus_one"))


PEOPLE_AGE_PLUS_ONE_SQL = JSON_TRIAGE_CTE + "SELECT name, age + 1 AS age_plus_one FROM people"


def people_over_age(spark: SparkSession, base_dir: str, bound: int = 20) -> DataFrame:
    """People strictly older than `bound`; a null age never passes."""
    return _people(spark, base_dir).filter(F.col("age") > bound).select("age", "name")


PEOPLE_OVER_AGE_SQL = JSON_TRIAGE_CTE + "SELECT age, name FROM people WHERE age > 20"


def people_count_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of people per age, null age a group of its own."""
    return _people(spark, base_dir).groupBy("age").agg(F.count(F.lit(1)).alias("cnt"))


PEOPLE_COUNT_BY_AGE_SQL = JSON_TRIAGE_CTE + "SELECT age, count(*)::BIGINT AS cnt FROM people GROUP BY age"


def people_sort_age_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """People by age, oldest first and null ages last, with their position."""
    numbered = number_rows(_people(spark, base_dir), [F.col("age").desc_nulls_last()])
    return numbered.select("pos", "age", "name")


def people_sort_age_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """People by age descending then name ascending, with their position."""
    order = [F.col("age").desc_nulls_last(), F.col("name").asc_nulls_first()]
    return number_rows(_people(spark, base_dir), order).select("pos", "age", "name")


PEOPLE_SORT_AGE_NAME_SQL = JSON_TRIAGE_CTE + """
SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, name ASC NULLS FIRST)::BIGINT AS pos, age, name FROM people
"""


def people_username(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with the name column renamed to username."""
    return _people(spark, base_dir).select(F.col("name").alias("username"), "age")


PEOPLE_USERNAME_SQL = JSON_TRIAGE_CTE + "SELECT name AS username, age FROM people"


def approx_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of people's ages."""
    return approx.quantiles(_people(spark, base_dir), "age", [0.25, 0.5, 0.75, 0.99])


def _people_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people_text")


def people_text_adults_report(spark: SparkSession, base_dir: str, bound: int = 20, quarantine_path: str | None = None) -> DataFrame:
    """'name, age' lines parsed into typed people older than `bound`, rendered as report lines.

    Bad lines are written to a quarantine folder with their file, line
    number and reason instead of stopping the job.
    """
    parsed = people.parse_delimited_people(_people_text(spark, base_dir))
    bad = parsed.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    write_parquet(bad, quarantine_path or new_output_path(spark, "people_text_quarantine"))
    good = parsed.filter(F.col("reason").isNull() & (F.col("age") > bound))
    return good.select(
        "name", "age", F.concat(F.lit("Name:"), F.col("name"), F.lit(",Age:"), F.col("age").cast("string")).alias("report")
    )


# Fields of a 'name, age' line split at commas, trailing empty fields dropped.
_DUCK_COMMA_FIELDS = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ','), ',') END"
)
_DUCK_CONTROL_TRIM = r"regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DUCK_PARSED_PEOPLE = f"""
WITH s AS (SELECT file_path, line_no, line, {_DUCK_COMMA_FIELDS} AS f FROM people_text),
p AS (SELECT file_path, line_no, line, f[1] AS name, {_DUCK_CONTROL_TRIM} AS age_text, len(f) AS nf FROM s),
q AS (SELECT *, CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN TRY_CAST(age_text AS INTEGER) END AS age FROM p)
"""

PEOPLE_TEXT_ADULTS_REPORT_SQL = _DUCK_PARSED_PEOPLE + """
SELECT name, age::BIGINT AS age, 'Name:' || name || ',Age:' || age::VARCHAR AS report
FROM q WHERE nf >= 2 AND age IS NOT NULL AND age > 20
"""


def people_text_string_report(spark: SparkSession, base_dir: str, names: str = "name age", quarantine_path: str | None = None) -> DataFrame:
    """'name, age' lines as string columns named at run time, rendered as 'name: ..,age:..'."""
    parsed = people.delimited_as_strings(_people_text(spark, base_dir), names)
    write_parquet(
        parsed.filter("bad").select("file_path", "line_no", "line"),
        quarantine_path or new_output_path(spark, "people_text_short_lines"),
    )
    first, second = names.split(" ")[:2]
    return parsed.filter(~F.col("bad")).select(
        first,
        second,
        F.concat(F.lit(f"{first}: "), F.col(first), F.lit(f",{second}:"), F.col(second)).alias("report"),
    )


PEOPLE_TEXT_STRING_REPORT_SQL = _DUCK_PARSED_PEOPLE + """
SELECT name, age_text AS age, 'name: ' || name || ',age:' || age_text AS report FROM q WHERE nf >= 2
"""


def people_text_parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 'name, age' line that cannot be read, with the reason."""
    parsed = people.parse_delimited_people(_people_text(spark, base_dir))
    return parsed.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


PEOPLE_TEXT_PARSE_ERRORS_SQL = _DUCK_PARSED_PEOPLE + """
SELECT file_path, line_no, line, CASE WHEN nf < 2 THEN 'missing_field' ELSE 'bad_age' END AS reason
FROM q WHERE nf < 2 OR age IS NULL
"""


def people_oldest_k(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k oldest people (ages known), ties by name: a top-k report.

    Spark plans the sort with a limit as a per-task top-k followed by one
    merge of at most k rows per task.
    """
    ranked = _people(spark, base_dir).filter(F.col("age").isNotNull())
    order = [F.col("age").desc(), F.col("name").asc_nulls_first()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("pos"), "age", "name")


PEOPLE_OLDEST_K_SQL = JSON_TRIAGE_CTE + """
SELECT row_number() OVER (ORDER BY age DESC, name ASC NULLS FIRST)::BIGINT AS pos, age, name
FROM people WHERE age IS NOT NULL ORDER BY age DESC, name ASC NULLS FIRST LIMIT 3
"""


def json_object_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every top-level field of every JSON object, with its value by kind; bad lines give no row."""
    return member_rows(_json(spark, base_dir), "raw", keep=["file_path", "line_no"])


def json_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields that the JSON objects hold, at any depth, with the type that fits all values of each."""
    return people.field_profile(_json(spark, base_dir))


def register_people(lines: DataFrame, register_path: str) -> DataFrame:
    """Give every distinct person of delivered JSON lines a lasting number; returns the whole register.

    A person is known by name and age. New people get the next numbers, in order
    of the day they were first delivered, and known people keep theirs. Any number
    of days may be delivered at once, as long as no later one came before.
    """
    day = F.col("arrived_at").cast("date")
    found = people.triage(lines.withColumn("day", day), keep=["day"]).filter(F.col("status") == "object")
    first = found.groupBy("name", "age").agg(F.min("day").alias("first_day"))
    register = id_register.register_rows(first, register_path, "person_id", ["name", "age"], [F.col("first_day").asc()])
    return register.select("person_id", "name", "age", "first_day")


def people_over_age_by_function(spark: SparkSession, base_dir: str, bound: int = 20, name_part: str = "") -> DataFrame:
    """People older than `bound` whose name contains `name_part`, by a SQL table function.

    Both values are bound as arguments and never become part of the statement,
    so quotes in them do no harm. The function lasts as long as the session.
    """
    view, function = new_table_name("people"), new_table_name("people_over")
    _people(spark, base_dir).createOrReplaceTempView(view)
    spark.sql(
        f"CREATE TEMPORARY FUNCTION {function}(bound BIGINT, part STRING) RETURNS TABLE (age BIGINT, name STRING) "
        f"RETURN SELECT age, name FROM {view} WHERE age > bound AND (part = '' OR contains(name, part))"
    )
    return spark.sql(f"SELECT age, name FROM {function}(:bound, :part)", args={"bound": bound, "part": name_part})
