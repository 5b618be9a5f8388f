"""Small worked examples: schema inference, TF-IDF weights, classifier scores,
row rendering and sort order of missing values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabletext.operators import features, models, people
from tabletext.sources.files import read_json_lines


def test_json_reader_infers_sorted_columns(spark, tmp_path):
    # made-up people in a JSON Lines file, name before age as written
    path = tmp_path / "people.json"
    path.write_text('{"name":"Michael","age":40}\n{"name":"Andy", "age":30}\n{"name":"Justin", "age":19}\n')
    df = read_json_lines(spark, str(path))
    assert df.columns == ["age", "name"]
    assert dict(df.dtypes)["age"] == "bigint"
    lines = [r["line"] for r in people.report_lines(df).collect()]
    assert "Name: 40  favorite color:Michael" in lines
    assert sorted(r["line"] for r in people.row_text(df).collect()) == ["[19,Justin]", "[30,Andy]", "[40,Michael]"]


def test_tf_idf_of_the_sample_sentences(spark):
    sentences = [
        (0, "I heard about Spark and I love Spark"),
        (0, "I wish Java could use case classes"),
        (1, "Logistic regression models are neat"),
        (1, "Hello world"),
    ]
    df = spark.createDataFrame([(i, lbl, s) for i, (lbl, s) in enumerate(sentences)], "id long, label int, text string")
    got = {r["bucket"]: (r["tf"], round(r["tf_idf"], 4)) for r in features.hashed_tf_idf(df, 2000).filter("id = 0").collect()}
    assert got[1286] == (2.0, 1.8326)
    assert got[1756] == (2.0, 1.0217)
    assert got[673] == (1.0, 0.9163)
    by_term = {r["term"]: (r["tf"], round(r["tf_idf"], 4)) for r in features.term_tf_idf(df, ["id"]).filter("id = 0").collect()}
    assert by_term["spark"] == (2.0, 1.8326) and by_term["i"] == (2.0, 1.0217)


def test_classifier_on_the_four_training_rows(spark):
    train = spark.createDataFrame(
        [(0, "a b c d e spark", 1.0), (1, "b d", 0.0), (2, "spark f g h", 1.0), (3, "hadoop mapreduce", 0.0)],
        "id long, text string, label double",
    )
    texts = ["a b c d e spark", "l m n", "spark b", "apache hadoop", "spark d", "spark a", "spark c", "spark f"]
    score_df = spark.createDataFrame(list(enumerate(texts, start=4)), "id long, text string")
    model = models.fit_classifier(train)
    got = {r["id"]: (r["probability"], r["prediction"]) for r in models.score(model, score_df).collect()}
    expected = {4: 0.9824, 5: 0.0556, 6: 0.3058, 7: 0.0229, 8: 0.3058, 9: 0.8002, 10: 0.8002, 11: 0.7580}
    for i, p in expected.items():
        assert got[i][0] == pytest.approx(p, abs=2e-3)
        assert got[i][1] == (1.0 if got[i][0] > 0.5 else 0.0)


def test_missing_age_renders_null_and_sorts_last(spark):
    # made-up people, one without an age
    df = spark.createDataFrame([("Ann", None), ("Bo", 3)], "name string, age bigint")
    assert sorted(r["line"] for r in people.row_text(df).collect()) == ["[3,Bo]", "[null,Ann]"]
    assert [r["name"] for r in df.orderBy(F.col("age").desc()).collect()] == ["Bo", "Ann"]


def test_idf_formula(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "a"), (3, "c")], "id long, text string")
    got = {r["term"]: (r["df"], r["idf"]) for r in features.term_idf(df).collect()}
    assert got["a"][0] == 2 and got["a"][1] == pytest.approx(math.log(4 / 3))
    assert got["c"][1] == pytest.approx(math.log(4 / 2))
