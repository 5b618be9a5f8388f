"""People records from JSON Lines and from 'name, age' delimited text.

JSON lines are triaged (object, other structure, failed) without stopping on
bad lines; people are the object lines, with `name` when it is a JSON string
and `age` when it is an integral JSON number in 64 bits. Delimited lines are
split JVM style at commas; the age is trimmed of characters at or below
U+0020 and must be a signed 32-bit integer, the name is kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.functions.json import json_triage
from tabletext.functions.json_members import member_kinds
from tabletext.functions.parsing import field, strict_int, trim_control
from tabletext.functions.text import split_fields


def triage(json_lines: DataFrame, raw_col: str = "raw", keep: list[str] | None = None) -> DataFrame:
    """`(*keep, status, n_keys, name, age, ts)` for every line, bad ones included."""
    cols = keep if keep is not None else ["file_path", "line_no"]
    return json_lines.select(*cols, json_triage(raw_col).alias("_t")).select(
        *cols, "_t.status", "_t.n_keys", "_t.name", "_t.age", "_t.ts"
    )


def people_from_json(json_lines: DataFrame, raw_col: str = "raw") -> DataFrame:
    """`(name, age)`: one person per object line, repeats included."""
    return triage(json_lines, raw_col, keep=[]).filter(F.col("status") == "object").select("name", "age")


def quality_by_file(json_lines: DataFrame) -> DataFrame:
    """`(file_path, n_rows, n_object, n_other, n_failed, n_repeats)` per file."""
    triaged = triage(json_lines, keep=["file_path", "line_no", "raw", "arrived_at"])
    status = F.col("status")
    return triaged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(status == "object").cast("bigint").alias("n_object"),
        F.count_if(status == "other").cast("bigint").alias("n_other"),
        F.count_if(status == "failed").cast("bigint").alias("n_failed"),
        (F.count(F.lit(1)) - F.count_distinct("line_no", "raw", "arrived_at")).alias("n_repeats"),
    )


def field_profile(json_lines: DataFrame, raw_col: str = "raw") -> DataFrame:
    """`(field, type, n_values, n_nulls)`: each field of the objects, at any depth, and the narrowest type that fits it.

    Types merge like counts do, so one pass over the lines and one row for each
    task, field and kind are enough. Whole numbers widen to 'double' beside other
    numbers; any other mixture, and a field that is always null, is a 'string'.
    """
    value = F.col("kind") != "null"
    fields = member_kinds(json_lines, raw_col).groupBy("field").agg(
        F.coalesce(F.sum(F.when(value, F.col("n"))), F.lit(0)).alias("n_values"),
        F.coalesce(F.sum(F.when(~value, F.col("n"))), F.lit(0)).alias("n_nulls"),
        F.sort_array(F.collect_set(F.when(value, F.col("kind")))).alias("kinds"),
    )
    one, numbers = F.size("kinds") == 1, F.array(F.lit("bigint"), F.lit("double"))
    fitting = F.when(one, F.get("kinds", F.lit(0))).when(F.col("kinds") == numbers, "double").otherwise("string")
    return fields.select("field", fitting.alias("type"), "n_values", "n_nulls")


def row_text(people: DataFrame) -> DataFrame:
    """`(line)`: each person as `[age,name]`, null written `null`."""
    return people.select(F.format_string("[%s,%s]", F.col("age"), F.col("name")).alias("line"))


def report_lines(people: DataFrame, template: str = "Name: %s  favorite color:%s") -> DataFrame:
    """`(line)`: each row rendered by `template` over its columns in stored order."""
    return people.select(F.format_string(template, *[F.col(c) for c in people.columns]).alias("line"))


def parse_delimited_people(lines: DataFrame, line_col: str = "line", delimiter: str = ",") -> DataFrame:
    """Parse 'name, age' lines; adds `name`, `age_text`, `age` and `reason`.

    `reason` is null for a good line, 'missing_field' for fewer than two
    fields and 'bad_age' for an age that is not a signed 32-bit integer.
    """
    parts = split_fields(line_col, delimiter)
    parsed = lines.withColumn("_parts", parts).withColumn("age_text", trim_control(field(F.col("_parts"), 1)))
    age = strict_int(F.col("age_text"), "int")
    return (
        parsed.withColumn("name", field(F.col("_parts"), 0))
        .withColumn("age", age.cast("bigint"))
        .withColumn(
            "reason",
            F.when(F.size("_parts") < 2, F.lit("missing_field")).when(F.col("age").isNull(), F.lit("bad_age")),
        )
        .drop("_parts")
    )


def delimited_as_strings(lines: DataFrame, names: str = "name age", line_col: str = "line", delimiter: str = ",") -> DataFrame:
    """Lines as string columns named at run time (space-separated `names`).

    Every field is kept as text; all fields but the first are trimmed of
    characters at or below U+0020. Adds `bad` for lines with too few fields.
    """
    columns = names.split(" ")
    parts = split_fields(line_col, delimiter)
    out = lines.withColumn("_parts", parts)
    for i, name in enumerate(columns):
        value = field(F.col("_parts"), i)
        out = out.withColumn(name, value if i == 0 else trim_control(value))
    return out.withColumn("bad", F.size("_parts") < len(columns)).drop("_parts")
