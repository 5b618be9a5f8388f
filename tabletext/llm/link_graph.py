"""Allow or block web pages by rules and by trust spread over the links between hosts.

Rules decide the pages they fit. The pages they allow or block are the seeds for
the other pages: trust flows from allowed pages along links, distrust flows
against the links to the hosts that link to blocked pages. Both are personalised
PageRanks over hosts. A page without a rule is blocked if blocked pages account
for at least `DOUBT` of what reaches its host against the links, and for more
than allowed pages do of what reaches it along the links.

Edges lead from a host to those that its pages link to by an absolute address,
and join a host with its parent domain (www.a.com and a.com), up to domains of
two labels. Linked hosts and parent domains without pages take part too: they
count as many pages as links lead to them, at least one, and are seeds if a rule
fits the whole host.

Defined results: a null url, or one without ://, has an empty host and path, fits
no rule and is allowed; repeated pages and links count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.frames import stored
from tabletext.session import read_table

#: Host or parent domain, start of the path, verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DAMPING = 0.85
DOUBT = 0.4
#: Rounds between two looks at the ranks.
ROUNDS = 4
#: Ranks have settled once none changes by more than this part of the rank of the host's pages.
SETTLED = 1e-3
#: Edges up to which one task follows the whole graph, in some tens of megabytes; larger graphs take a join for each round.
TASK_EDGES = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, A-Z in lower case; empty if there is none."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(`rule`, `verdict`) of the longest rule that fits host and path; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for domain, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(`src`, `dst`, `n`): how many links lead from a host's pages to another host."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?((?:https?:)?//[^/?#"'\s>]+)"""), 1)
    linked = pages.select("host", F.explode(links).alias("link")).select(
        F.col("host").alias("src"), url_host(F.regexp_replace("link", "^(?i)(https?:)?//", "x://")).alias("dst")
    )
    linked = linked.filter("src != dst and src != '' and dst != ''")
    return stored(linked.groupBy("src", "dst").agg(F.count("*").alias("n")), "host-links")


def host_edges(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """(`src`, `dst`, `weight`): links, and steps between domains and their parents; the weights of a source sum to 1."""
    labels, size = F.split("host", r"\."), F.size(F.split("host", r"\."))

    def step(i: Column) -> Column:
        src, dst = (F.array_join(F.slice(labels, at, size), ".") for at in (i, i + 1))
        return F.struct(src.alias("src"), dst.alias("dst"))

    named = hosts.select("host").union(links.select("dst")).distinct()
    # Numeric addresses have no parents.
    named = named.filter((size > 2) & ~F.col("host").rlike(r"\.[0-9]+(:[0-9]*)?$"))
    up = named.select(F.explode(F.transform(F.sequence(F.lit(1), size - 2), step)).alias("step")).select("step.*").distinct()
    up = up.withColumn("n", F.lit(1).cast("long"))
    counted = links.union(up).union(up.select("dst", "src", "n")).groupBy("src", "dst").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("src").agg(F.sum("n").alias("total"))
    return stored(counted.join(totals, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("weight")), "host-edges")


def with_unseen(hosts: DataFrame, links: DataFrame, edges: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """`hosts` and the hosts of `edges` without pages, which rules for whole hosts make seeds."""
    ends = edges.select("src").union(edges.select("dst")).distinct().withColumnRenamed("src", "host")
    linked = links.groupBy(F.col("dst").alias("host")).agg(F.sum("n").alias("n"))
    unseen = ends.join(hosts, "host", "left_anti").join(linked, "host", "left")
    verdict = matching_rule(F.col("host"), F.lit("/"), [r for r in rules if r[1] in ("", "/")])["verdict"]
    pages = F.coalesce("n", F.lit(1)).cast("double")
    seeds = [F.when(verdict == v, pages).otherwise(0.0) for v in ("allow", "block")]
    return stored(hosts.union(unseen.select("host", pages, *seeds)), "all-hosts")


def _settled_in_a_task(base: DataFrame, edges: DataFrame, seeds: list[str]) -> DataFrame:
    """The ranks of a small graph: the same rounds as in `spread`, on arrays."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        is_edge = pc.is_valid(rows["dst"])
        nodes, links = rows.filter(pc.invert(is_edge)), rows.filter(is_edge)
        names = nodes["src"].combine_chunks()
        src, dst = (pc.index_in(links[c], names).to_numpy() for c in ("src", "dst"))
        weight = links["weight"].to_numpy()
        start = np.stack([nodes[s].to_numpy() for s in seeds])
        ranks, moved = start, True
        while moved:
            sent = np.stack([np.bincount(dst, r[src] * weight, len(names)) for r in ranks])
            new = (1 - DAMPING) * start + DAMPING * sent
            moved = bool((np.abs(new - ranks) > SETTLED * new[0]).any())
            ranks = new
        yield pa.RecordBatch.from_arrays([names, *map(pa.array, ranks)], ["host", *seeds])

    nodes = base.select(F.col("host").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(0.0).alias("weight"), *[F.col(f"{s}_0").alias(s) for s in seeds])
    rows = nodes.union(edges.select("src", "dst", "weight", *[F.lit(0.0)] * len(seeds))).coalesce(1)
    return rows.mapInArrow(settle, "host string, " + ", ".join(f"{s} double" for s in seeds))


def spread(hosts: DataFrame, edges: DataFrame, seeds: list[str]) -> DataFrame:
    """Personalised PageRank for several seed columns of `hosts` at once.

    What a host without links has stays with it. Rounds go on until the ranks have
    settled, measured against those of the first column. Returns `host` and the
    ranks, under the names of the seed columns.
    """
    idle = hosts.join(edges, F.col("host") == F.col("src"), "left_anti").select("host", "host", F.lit(1.0))
    edges = stored(edges.select("src", "dst", "weight").union(idle), "all-edges")
    base = stored(hosts.select("host", *[F.col(s).alias(f"{s}_0") for s in seeds]), "host-seeds")
    if edges.count() <= TASK_EDGES:
        return stored(_settled_in_a_task(base, edges, seeds), "host-ranks")
    ranks = base.select("host", *[F.col(f"{s}_0").alias(s) for s in seeds])
    while True:
        before = ranks.select("host", *[F.col(s).alias(f"{s}_old") for s in seeds])
        for _ in range(ROUNDS):
            sums = [F.sum(F.col(s) * F.col("weight")).alias(s) for s in seeds]
            sent = edges.join(ranks, F.col("src") == F.col("host")).groupBy("dst").agg(*sums)
            new = [((1 - DAMPING) * F.col(f"{s}_0") + DAMPING * F.coalesce(s, F.lit(0.0))).alias(s) for s in seeds]
            ranks = base.join(sent, F.col("host") == F.col("dst"), "left").select("host", *new)
        ranks = stored(ranks, "host-ranks")
        moved = [F.abs(F.col(s) - F.col(f"{s}_old")) > SETTLED * F.col(seeds[0]) for s in seeds]
        if ranks.join(before, "host").filter(moved[0] | moved[-1]).isEmpty():
            return ranks


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """`page_id`, `host`, `path`, `rule` and `verdict` of every page (columns `page_id`, `url`, `html`)."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    allowed, blocked = (F.coalesce(F.col("found.verdict") == v, F.lit(False)).cast("double") for v in ("allow", "block"))
    hosts = judged.filter("host != ''").groupBy("host").agg(
        F.count("*").cast("double").alias("pages"), F.sum(allowed).alias("trust"), F.sum(blocked).alias("distrust")
    )
    hosts = stored(hosts, "hosts")
    links = host_links(judged)
    edges = host_edges(hosts, links)
    hosts = with_unseen(hosts, links, edges, rules)
    trusted = spread(hosts, edges, ["pages", "trust"]).select("host", F.expr("trust / pages").alias("trusted"))
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    out = back.groupBy("src").agg(F.sum("weight").alias("total"))
    back = stored(back.join(out, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("weight")), "back-edges")
    doubted = spread(hosts, back, ["pages", "distrust"]).select("host", F.expr("distrust / pages").alias("doubted"))
    bad = stored(trusted.join(doubted, "host").filter(f"doubted >= {DOUBT} and doubted > trusted").select("host", F.lit("block").alias("host_verdict")), "blocked-hosts")
    return judged.drop("html").join(bad, "host", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "host_verdict", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page."""
    return judge_pages(read_table(spark, base_dir, "pages"))
