"""Document operators against plain versions, over texts made up for the test."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabletext.llm import contamination, language_mix, line_runs, mixture, near_copies, outliers, passages, shards

ITEMS = [(1, "Red fox runs over " + " ".join(f"hill{i}" for i in range(20))), (2, "tiny item"), (2, "tiny item"), (3, None), (None, "red fox"), (4, "...")]


def _texts() -> list[str | None]:
    """Random texts with copies, near copies, shared lines and passages, and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"Wört{i}" if i % 7 == 0 else f"word{i}" for i in range(300)]

    def some(n: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    texts: list[str | None] = [some(rng.randint(1, 120)) for _ in range(40)]
    line, passage = some(9), some(30)
    texts += [f"{some(5)}\n  {line.upper()}\t\n{line}\n{some(4)}" for _ in range(6)]
    texts += [f"{some(20)} {passage} {some(20)}" for _ in range(5)]
    base = some(100).split()
    for i in range(12):  # versions that drift away from each other
        base[i * 5] = f"new{i}"
        texts.append(" ".join(base))
    texts += [ITEMS[0][1] + " " + some(50), "A TINY, item!", some(6) + " " + some(12).replace(" ", "\t\t") + "\r\n"]
    texts += [None, "", " \n\t ", "one", "ONE", "# $ % | <>", "日本語 ツール", "a\x00b\x0bc\x85d", texts[0], texts[0]]
    return [*texts, " ".join(rng.choice(vocabulary[:50]) for _ in range(30_000))]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    ids = random.Random(6).sample(range(1000), len(_texts()))
    return list(zip(ids, _texts(), strict=True))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with columns whose names clash with those that operators add."""
    data = [(i, t, None if i % 9 == 0 else f"l{i % 2}", None if i % 5 == 0 else "hot", 1, "x") for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, shard int, copy string").cache()


def _result(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def _sha(df, *columns: str) -> set[tuple]:
    return _result(df.select("doc_id", *columns, F.sha2(F.col("text").cast("binary"), 256)))


def test_near_copies(docs, rows):
    found = near_copies.near_copies(docs)
    assert _result(found.select("*", F.col("doc_id") == F.col("component_id"))) == plain.near_copies(rows)


@pytest.mark.parametrize("part", [near_copies.PART, 40, 4])
def test_near_copies_in_a_crowd(spark, monkeypatch, part):
    """Pairs 0.82 alike find each other among 200 texts that are 0.74 alike, also where the bucket is dealt into parts or by rare word pairs."""
    monkeypatch.setattr(near_copies, "PART", part)
    page = " ".join(f"page{i}" for i in range(241))
    texts = [f"{page} " + " ".join(f"own{i}x{k}" for k in range(42)) for i in range(200)]
    for i in range(100, 140):
        texts[i] = f"{page} " + " ".join([f"both{i // 2}x{k}" for k in range(14)] + [f"own{i}x{k}" for k in range(28)])
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    want = {i: i - i % 2 if 100 <= i < 140 else i for i in range(200)}
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == want


def test_similar_sets_share_a_rare_element():
    rng = np.random.default_rng(3)
    sets = [rng.choice(60, rng.integers(1, 40), replace=False).astype(np.uint64) for _ in range(60)]
    sets += [np.append(s[rng.integers(0, 3) :], np.uint64(99)) for s in sets]
    sets = [np.sort(s) for s in sets]
    rows, values = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    places, smaller = near_copies.rarest(rows, values, np.bincount(values.astype(int) % 7), 80)
    held = [{} for _ in sets]
    for at, counts in zip(places, smaller, strict=True):
        held[rows[at]][values[at]] = counts
    similar = 0
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            both = len(np.intersect1d(x, y))
            if a != b and len(x) <= len(y) and 100 * both >= 80 * (len(x) + len(y) - both):
                similar += 1
                assert any(counts and value in held[b] for value, counts in held[a].items())
    assert similar > 20


def test_a_large_crowd_writes_rows_in_proportion(spark, monkeypatch):
    """Pages of one template: four times the pages make about four times the rows that meet, not sixteen."""
    monkeypatch.setattr(near_copies, "PART", 1)
    page = " ".join(f"page{i}" for i in range(241))

    def meeting(n: int) -> int:
        texts = spark.createDataFrame([(i, f"{page} " + " ".join(f"own{i // 2}x{k}" for k in range(40)) + f" {i}") for i in range(n)], "node long, text string")
        members = texts.select(F.lit(1).alias("bucket"), F.lit(n).alias("size"), F.lit(280 * n).alias("pairs"), "node")
        alone = spark.createDataFrame([], "node long, component long")
        return near_copies._crowded(members, alone, texts, 80).count()

    few, many = meeting(40), meeting(160)
    assert 0 < few and many <= 5 * few


def test_contamination(spark, docs, rows):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = contamination.benchmark_hits(docs, items)
    ids = F.sha2(F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",").cast("binary"), 256)
    found = found.select("doc_id", "n_words", "n_hit", F.size("items"), ids, contamination.contaminated())
    assert _result(found) == plain.contamination(rows, [x for x in ITEMS if x[0] is not None])


def test_text_statistics(docs, rows):
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = outliers.text_statistics(docs).drop("lang", "source").select("*", failed)
    assert _result(stats) == plain.statistics(rows)


def test_shared_lines(docs, rows):
    assert _sha(line_runs.drop_shared_lines(docs, batches=5), "n_lines", "n_dropped") == plain.shared_lines(rows)


@pytest.mark.parametrize("full_bytes", [passages.FULL_BYTES, 0])
def test_repeated_passages(docs, rows, full_bytes):
    """Whether buckets are sorted whole or, being overfull, window by window."""
    assert _sha(passages.cut_repeated_passages(docs, full_bytes), "n_words", "n_removed") == plain.repeated_passages(rows)


def test_repeated_passages_in_many_buckets(docs, rows, monkeypatch):
    """Text goes to lots of buckets first, and several tasks pass on what a lot gets."""
    for name, value in {"BUCKET_BYTES": 5000, "FAN_OUT": 10, "PASSED_ON": 4}.items():
        monkeypatch.setattr(passages, name, value)
    assert _sha(passages.cut_repeated_passages(docs), "n_words", "n_removed") == plain.repeated_passages(rows)


def test_new_lines_meet_the_runs_without_moving_or_sorting_them(spark):
    def lines(*rows):
        return spark.createDataFrame([(bytes([line]), doc) for line, doc in rows], "line binary, doc_id long")

    def plan(df):
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")

    runs = line_runs.LineRuns(spark, settled_docs=2)
    for batch in (lines((1, 1), (1, 2)), lines((2, 2)), lines((1, 0), (2, 3), (2, 4), (3, 4))):
        runs.add(batch)
    small, large = runs.levels
    new = lines((1, 1), (1, 9), (2, 0), (3, 5), (4, 5))
    with runs._in_order():
        found, merged = plan(runs.unsettled(new)), plan(runs._merged(small, large))
    assert found.count("Bucketed: true") == merged.count("Bucketed: true") == 2
    assert found.count("SortMergeJoin") == 2 and found.count("Exchange") == found.count("Sort [") == 1
    assert merged.count("SortMergeJoin") == 1 and "Exchange" not in merged and "Sort [" not in merged
    # Line 2 has enough documents and a larger id in one run; line 1 has a new largest id.
    assert {(r["line"][0], r["n_docs"], r["last_doc"]) for r in runs.unsettled(new).collect()} == {(1, 2, 9), (3, 1, 5), (4, 1, 5)}
    runs.add(new)
    found = sorted((r["line"][0], r["n_docs"], r["last_doc"]) for r in runs.compacted().collect())
    assert found == [(1, 4, 9), (2, 3, 4), (3, 2, 5), (4, 1, 5)]


def test_outliers_are_rejected(spark):
    rng = random.Random(1)
    texts = [" ".join(str(rng.random()) for _ in range(rng.randint(80, 150))) for _ in range(300)]
    texts += [t.replace(" ", " | ") for t in texts[:10]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("a")})
    rejected = {r["doc_id"] for r in outliers.judge_quality(df).filter("not kept").collect()}
    assert rejected == set(range(300, 310))


def test_outliers_of_small_groups_are_rejected(spark):
    rng = random.Random(2)
    texts = [" ".join(str(rng.random()) for _ in range(rng.randint(80, 150))) for _ in range(300)]
    groups = [(f"l{i % 3}", f"s{i % 10}") for i in range(300)] + [("l0", "s0"), ("l1", "alone"), ("new", None)]
    texts += [t.replace(" ", " | ") for t in texts[:3]]
    data = [(i, t, *g) for i, (t, g) in enumerate(zip(texts, groups, strict=True))]
    judged = outliers.judge_quality(spark.createDataFrame(data, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {300, 301, 302}
    assert all(r["distance"] is not None for r in judged)


def test_shards_are_even_and_gapless(docs, rows):
    placed = shards.assign_shards(docs.union(docs.filter("doc_id % 3 = 0")), 5, "doc_id", shards.text_size())
    assert placed.columns == [*docs.columns, "shard_", "slot"]
    got = placed.select("doc_id", shards.text_size().alias("size"), "shard_", "slot").collect()
    assert len(got) == len(rows) + sum(i % 3 == 0 for i, _ in rows)
    sizes = [sum(r["size"] for r in got if r["shard_"] == s) for s in range(5)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)
    for s in range(5):
        slots = sorted(r["slot"] for r in got if r["shard_"] == s)
        assert slots == list(range(len(slots)))


def test_one_key_fills_many_shards(spark):
    hot = spark.range(3000).select(F.lit(7).alias("doc_id"), F.lit("same").alias("text"))
    counts = shards.assign_shards(hot, 6, "doc_id", shards.text_size()).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in counts) == [500] * 6


def test_mixture_follows_the_rates(spark):
    df = spark.range(20_000).selectExpr("id as doc_id", "if(id % 4 = 0, null, 'a') as source", "1 as copy")
    rates = spark.createDataFrame([(None, 3.0), ("a", 0.5), ("b", 1.0)], "source string, rate double")
    out = mixture.replicate(df, rates)
    assert out.columns == ["doc_id", "source", "copy", "copy_"]
    n = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert abs(n[None] / 5000 - 3) < 0.1 and abs(n["a"] / 15000 - 0.5) < 0.03
    assert out.exceptAll(mixture.replicate(df, rates)).isEmpty()
    none = out.filter("source is null").groupBy("doc_id").count().count()
    assert abs(none / 5000 - 0.95) < 0.02  # a Poisson count of mean 3 is 0 for one in twenty


def test_languages_and_mixtures(spark):
    rng = random.Random(2)

    def text(letters: str, n: int) -> str:
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))

    alphabets = {"xa": "abcdéf", "xb": "mnopqr", "xc": "uvwxyz"}
    data = [(i, text(alphabets[k], 40), k) for i, k in enumerate(sorted(alphabets) * 20)]
    data += [(100, None, "xa"), (101, "12 34 !", "xa"), (102, "", None), (103, text("uvwxyz", 70) + " " + text("mnopqr", 30), None)]
    df = spark.createDataFrame(data, "doc_id long, text string, lang string").withColumn("score", F.lit("kept"))
    model = language_mix.fit_languages(df.filter(~language_mix.held_out()))
    out = {r["doc_id"]: r for r in language_mix.with_languages(df, model).collect()}
    assert all(out[i]["lang_pred"] == k and out[i]["score"] == "kept" and out[i]["score_"] > 0.9 for i, _, k in data[:60])
    assert all((out[i]["lang_pred"], out[i]["score_"]) == ("und", 0.0) for i in (100, 101, 102))
    assert out[103]["lang_pred"] == "xc" and abs(out[103]["score_"] - 0.7) < 0.05


def test_a_language_is_found_among_many_relatives(spark):
    """Nine learned languages resemble the first; another makes up 30 % of the text."""
    rng = random.Random(4)

    def text(letters: str, n: int) -> str:
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))

    alphabets = {f"a{i}": "abcdef" + "ghijklmno"[i - 1 : i] for i in range(10)} | {"z": "tuvwxyz"}
    rows = [(text(letters, 300), lang) for lang, letters in alphabets.items() for _ in range(3)]
    model = language_mix.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    parts = model.mixtures(pa.array([text("abcdef", 700) + " " + text("tuvwxyz", 300)]))[0]
    assert abs(parts[model.languages.index("z")] - 0.3) < 0.05


def test_rows_with_one_id_or_none(spark):
    """Equal ids join texts, never cut those of others, and rows without an id stay apart."""
    rng = random.Random(9)
    a, b, c, d = (" ".join(f"w{rng.randint(0, 9999)}" for _ in range(100)) for _ in range(4))
    schema = "doc_id long, text string"
    twice = spark.createDataFrame([(2, a), (3, b), (5, a), (5, b), (7, c), (None, a), (None, None)], schema)
    groups = {(r["doc_id"], r["component_id"]) for r in near_copies.near_copies(twice).filter("doc_id is not null").collect()}
    assert groups == {(2, 2), (3, 2), (5, 2), (7, 7)}

    passage = " ".join(a.split()[:30])
    rows = [(1, passage), (4, f"{b} {passage}"), (4, "short text"), (6, c), (8, d), (None, a), (None, a)]
    cut = passages.cut_repeated_passages(spark.createDataFrame(rows, schema).coalesce(1)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in cut) == [(0, 0), (0, 0), (1, 0), (4, 0), (4, 30), (6, 0), (8, 0)]

    items = spark.createDataFrame([(1, passage)], "item_id int, text string")
    hits = contamination.benchmark_hits(spark.createDataFrame([(None, a), (None, b), (None, None), (1, a), (1, b)], schema), items)
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in hits.collect()) == [(0, 0, 0), (0, 100, 0), (0, 100, 30), (1, 100, 30)]

    many = spark.range(4000).selectExpr("cast(null as long) as doc_id", "concat('t', id) as text", "'s' as source")
    rates = spark.createDataFrame([("s", 0.4)], "source string, rate double")
    assert abs(mixture.replicate(many, rates).count() / 4000 - 0.4) < 0.05


def test_workers_need_no_package(tmp_path):
    """Benchmark passages are found where only Spark's driver can import the package."""
    script = f"""
import sys
sys.path.insert(0, {str(Path(contamination.__file__).parents[2])!r})
from tabletext.llm import contamination
from tabletext.session import build_session
spark = build_session("local[1]", "no-package", 1)
docs = spark.createDataFrame([(1, "a b c d e")], "doc_id int, text string")
print("hit", contamination.benchmark_hits(docs, docs.selectExpr("doc_id as item_id", "text")).first()["n_hit"])
"""
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=300, check=False)
    assert "hit 5" in done.stdout, done.stderr[-2000:]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    assert near_copies.near_copies(none).count() == 0
    assert contamination.benchmark_hits(none, items).count() == 0
    assert contamination.benchmark_hits(docs, items).filter("n_hit > 0").isEmpty()
    assert outliers.judge_quality(none).count() == 0
    assert line_runs.drop_shared_lines(none).count() == 0
    assert passages.cut_repeated_passages(none).count() == 0
    assert shards.assign_shards(none, 3, "doc_id", shards.text_size()).count() == 0
    assert mixture.replicate(none, mixture.smoothed_rates(none)).count() == 0
    assert language_mix.with_languages(none, language_mix.fit_languages(none)).count() == 0
    judged = language_mix.with_languages(docs, language_mix.fit_languages(none))
    assert judged.filter("lang_pred != 'und'").isEmpty()
