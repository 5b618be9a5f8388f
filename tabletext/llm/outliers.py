"""Quality rules with a robust multivariate outlier test.

Each text gets simple statistics. Two fixed rules reject texts that are very
short or mostly repeat themselves. The others are compared with their own kind:
for every language and source, the minimum covariance determinant (the mean and
covariance of those three quarters of the documents that lie closest together)
describes what is usual, and documents whose transformed statistics lie too far
from it, by Mahalanobis distance, are rejected. What is usual in a small group is
mostly taken from its language, and in a small language from all documents.

Defined results: a null text has no words and fails the rules; null languages
and sources are groups of their own; rows with equal ids are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.frames import stored
from tabletext.session import read_table

BLANKS = " \t\n\x0b\f\r"
WINDOW = 8
#: A group of so many documents counts as much as what its language, or all documents, say about it. The weight grows
#: with the square of the size, so that a few odd documents don't make themselves usual.
PRIOR = 100
#: Squared distance that one in a million normally distributed documents exceeds (chi-squared, four dimensions),
#: and the distance that half of them exceed.
FAR, MIDDLE = 33.38, 3.357
#: Share of a group that the estimate is made from, and rounds of refining it.
CORE, ROUNDS = 0.75, 3
#: Transformed statistics, each with a spread below which differences never count.
FEATURES = {"length": 0.3, "word_length": 0.1, "symbols": 0.25, "repetition": 0.1}


def _covered(ordered: str) -> Column:
    """Words covered by the windows that occur twice or more; `ordered` names a column of sorted (hash, place)."""

    def twice(x: Column, at: Column) -> Column:
        near = [F.coalesce(F.get(ordered, at + d)["h"] == x["h"], F.lit(False)) for d in (-1, 1)]
        return near[0] | near[1]

    return F.aggregate(
        F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")),
        lambda a: a["n"],
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the statistics of each text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    df = docs.select(
        "doc_id",
        "lang",
        "source",
        F.filter(F.split(text, "[ \\x09-\\x0D]+"), lambda w: w != "").alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    df = df.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    # A column of its own, so that it is sorted once for each text and not once for each window.
    places = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("ordered", F.when(repeated, places)).drop("windows")
    return df.withColumn("n_repeat_words", F.coalesce(_covered("ordered"), F.lit(0)).cast("long")).drop("ordered")


def _features(stats: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return stats.withColumns(
        {
            "length": F.log1p("n_words"),
            "word_length": F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))),
            "symbols": F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
            "repetition": F.sqrt(F.col("n_repeat_words") / words),
        }
    )


def _with_distance(points: DataFrame, name: str) -> DataFrame:
    """Squared Mahalanobis distance from the columns `m_<i>` (mean) and `l_<i>_<j>` (Cholesky factor)."""
    scratch = []
    for i, feature in enumerate(FEATURES):
        rest = F.col(feature) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        points = points.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
        scratch.append(f"z_{i}")
    return points.withColumn(name, sum(F.col(z) * F.col(z) for z in scratch)).drop(*scratch)


def _factored(moments: DataFrame) -> DataFrame:
    """Add the Cholesky factor of the covariance held in `m_<i>` and `q_<i>_<j>` (mean of products)."""
    for i, floor in enumerate(FEATURES.values()):
        for j in range(i + 1):
            value = F.col(f"q_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}")
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            if i == j:
                value = F.sqrt(F.greatest(value, F.lit(0.0)) + floor * floor)
            else:
                value = value / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    return moments


def _joined(points: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which nulls match."""
    renamed = groups.withColumnsRenamed({k: f"group_{k}" for k in keys})
    on = [points[k].eqNullSafe(renamed[f"group_{k}"]) for k in keys]
    return points.join(renamed, on).drop(*[f"group_{k}" for k in keys])


def _shrunk(groups: DataFrame, values: list[str]) -> DataFrame:
    """Draw `values` of small languages towards those of all documents, then those of small groups towards their language's."""

    def drawn(own: DataFrame, wider: DataFrame, keys: list[str]) -> DataFrame:
        wider = wider.select(*keys, *[F.col(v).alias(f"wider_{v}") for v in values])
        both = _joined(own, wider, keys) if keys else own.crossJoin(wider)
        share = 1 / (1 + F.pow(PRIOR / F.col("n"), F.lit(2.0)))
        return both.select(*own.columns[: -len(values)], *[(share * F.col(v) + (1 - share) * F.col(f"wider_{v}")).alias(v) for v in values])

    groups = groups.select("level", "lang", "source", "n", *values)
    every, languages, sources = (groups.filter(F.col("level") == level) for level in range(3))
    languages = stored(drawn(languages, every, []), "languages-drawn")
    return every.union(languages).union(drawn(sources, languages, ["lang"]))


def covariance_determinants(points: DataFrame) -> DataFrame:
    """Per language and source the mean, Cholesky factor and distance scale of the tightest core found.

    All documents together and each language are estimated the same way, and
    small groups are drawn towards them.

    The search starts from two cores, the documents nearest to the group's
    medians by plain and by scaled distance, and refines each: estimate from
    the core, measure all documents, take the nearest as the new core. The
    start that ends with the smaller determinant wins.
    """
    group, keys = ["level", "lang", "source"], ["level", "lang", "source", "start"]
    # Level 0 holds all documents as one group, 1 the languages, 2 the sources of each language.
    points = points.withColumn("level", F.explode(F.array(*map(F.lit, range(3))))).withColumns(
        {"lang": F.when(F.col("level") > 0, F.col("lang")), "source": F.when(F.col("level") > 1, F.col("source"))}
    )
    quartiles = points.groupBy(*group).agg(
        F.count("*").alias("n"),
        *[F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f"p_{i}") for i, f in enumerate(FEATURES)],
    )
    scaled = F.col("start") == 1
    estimate = quartiles.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    for i, floor in enumerate(FEATURES.values()):
        spread = F.greatest(F.get(f"p_{i}", F.lit(2)) - F.get(f"p_{i}", F.lit(0)), F.lit(floor))
        estimate = estimate.withColumn(f"m_{i}", F.get(f"p_{i}", F.lit(1)))
        estimate = estimate.withColumn(f"l_{i}_{i}", F.when(scaled, spread).otherwise(1.0))
        estimate = estimate.withColumns({f"l_{i}_{j}": F.lit(0.0) for j in range(i)})
    sizes = stored(quartiles.select(*group, "n"), "group-sizes")
    estimate = stored(estimate.drop("n", *[f"p_{i}" for i in range(len(FEATURES))]), "core-start")

    names = list(FEATURES)
    moments = [F.avg(f).alias(f"m_{i}") for i, f in enumerate(names)] + [
        F.avg(F.col(names[i]) * F.col(names[j])).alias(f"q_{i}_{j}") for i in range(len(names)) for j in range(i + 1)
    ]
    for _ in range(ROUNDS):
        measured = _with_distance(_joined(points, estimate, group), "d2").select(*keys, *names, "d2")
        cut = stored(measured.groupBy(*keys).agg(F.percentile_approx("d2", CORE, 1000).alias("cut")), "core-cut")
        core = _joined(measured, cut, keys).filter("d2 <= cut")
        estimate = stored(_factored(core.groupBy(*keys).agg(*moments)), "core")
    log_det = sum(F.log(f"l_{i}_{i}") for i in range(len(names)))
    values = [c for c in estimate.columns if c[:2] in ("m_", "q_")]
    best = estimate.groupBy(*group).agg(F.min_by(F.struct(*values), F.struct(log_det, "start")).alias("best"))
    best = stored(_joined(best.select(*group, "best.*"), sizes, group), "core-best")
    best = stored(_factored(_shrunk(best, values)).drop(*[v for v in values if v[0] == "q"]), "core-drawn")
    middle = _with_distance(_joined(points, best.drop("n"), group), "d2").groupBy(*group)
    middle = stored(middle.agg(F.count("*").alias("n"), F.percentile_approx("d2", 0.5, 1000).alias("middle")), "core-middle")
    scale = _shrunk(middle, ["middle"]).select(*group, F.greatest(F.col("middle") / MIDDLE, F.lit(1.0)).alias("scale"))
    return stored(_joined(best.drop("n"), scale, group).filter("level = 2").drop("level"), "core-scaled")


def judge_quality(docs: DataFrame) -> DataFrame:
    """The statistics of each document with `base_failed`, `distance` (null where not measured) and `kept`."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = stored(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    points = _features(stats)
    cores = covariance_determinants(points.filter("not base_failed"))
    renamed = cores.withColumnsRenamed({"lang": "core_lang", "source": "core_source"})
    same = points["lang"].eqNullSafe(renamed["core_lang"]) & points["source"].eqNullSafe(renamed["core_source"])
    judged = _with_distance(points.join(renamed, same, "left"), "d2").withColumn("distance", F.col("d2") / F.col("scale"))
    near = F.coalesce(F.col("distance") <= FAR, F.lit(True))
    return judged.select(*stats.columns, "distance", (~F.col("base_failed") & near).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_quality(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
