"""Group spelling variants: words one insertion, deletion or replacement apart.

Candidates come from pivotal grams. Each word's bigrams are ordered by rarity over
all words, and its prefix is the rarest of them, one more than the bigrams that an
edit can touch. Two bigrams of the prefix that don't overlap are its pivots, chosen
by dynamic programming to be the rarest such pair. One edit leaves a pivot whole, and
one half of the word. So of two near words, the one whose prefix ends earlier in the
order has a pivot that is in the other's prefix too, and the words share a half. Pivot
and half together are looked up by an equal join, and the pairs found are verified.

A word's form is its most frequent near word, if that is much more frequent than
the word itself. Following forms to the last one gives the word's root.

Defined results: null texts have no words; words are counted over all rows, repeated
ones included; ties between near words go to the first in code-point order; words
of fewer than six letters, which may lack a second pivot, are not considered.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.llm.frames import stored
from tabletext.llm.words import blocks

#: Letters of a word after A-Z are folded: ASCII and Latin-1.
LETTERS = "a-zÀ-ÿ"
MIN_CHARS = 6
#: A form is at least so many times as frequent as its variant.
DOMINANCE = 5
#: Distinct words that a task counts before it sends them on.
SEND_WORDS = 1 << 18


def frequent_words(docs: DataFrame, min_count: int) -> DataFrame:
    """(`word`, `n`): the runs of at least `MIN_CHARS` letters that occur `min_count` times or more in the texts."""
    pattern = re.compile(f"[{LETTERS}]{{{MIN_CHARS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for block in blocks(batches, "text"):
            for text in pc.ascii_lower(block.column("text")).to_pylist():
                counts.update(pattern.findall(text))
            if len(counts) > SEND_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    parts = docs.select("text").filter("text is not null").mapInArrow(count, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def pivots(prefix: list[tuple[int, int]], wanted: int) -> list[int]:
    """Places in `prefix` of `wanted` bigrams that don't overlap and are the rarest together.

    `prefix` holds (place in the word, frequency), by place. `best[k]` is the
    cheapest choice of k bigrams among those read so far.
    """
    best: list[list[tuple[int, tuple[int, ...]] | None]] = [[(0, ())] + [None] * wanted]
    for i, (place, cost) in enumerate(prefix):
        apart = max((j + 1 for j in range(i) if prefix[j][0] <= place - 2), default=0)
        row = list(best[i])
        for k in range(1, wanted + 1):
            before = best[apart][k - 1]
            if before is not None:
                taken = (before[0] + cost, (*before[1], i))
                row[k] = taken if row[k] is None else min(row[k], taken)
        best.append(row)
    return list(best[-1][wanted][1])


def _indexed(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """The prefix bigrams of each word: the bigram, its place, for a pivot the other pivot's place, and the last rank of the prefix."""
    ordered = sorted(frequency, key=lambda gram: (frequency[gram], gram))
    shared = words.sparkSession.sparkContext.broadcast({gram: (rank, frequency[gram]) for rank, gram in enumerate(ordered)})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = shared.value
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                ranked = [(*grams[word[i : i + 2]], i) for i in range(len(word) - 1)]
                # An edit touches two bigrams at most. All places of the last one belong to the prefix.
                last = sorted(ranked)[2][0]
                prefix = [(i, cost, rank) for rank, cost, i in ranked if rank <= last]
                first, second = (prefix[k][0] for k in pivots([(i, cost) for i, cost, _ in prefix], 2))
                other = {first: second, second: first}
                rows += [(word, len(word), last, rank, i, other.get(i)) for i, _, rank in prefix]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]
            names = ["word", "size", "last", "gram", "place", "other"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return words.select("word").mapInArrow(index, "word string, size int, last int, gram int, place int, other int")


def near_words(words: DataFrame) -> DataFrame:
    """(`word`, `near`): every two of the distinct `words` that one edit parts, both ways round."""
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    # At most one row for every two letters.
    frequency = {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}
    index = stored(_indexed(words, frequency), "word-grams")
    # The halves of a word of `size` letters, such as "rec-" and "-eive"; a near word begins or ends with one of them.
    start, end = F.expr("left(word, size div 2) || '-'"), F.expr("'-' || right(word, size - size div 2)")
    held = index.select(F.col("word").alias("near"), "last", "gram", "size", F.explode(F.array(start, end)).alias("half"))
    sizes = F.explode(F.sequence(F.col("size") - 1, F.col("size") + 1)).alias("size")
    sought = index.filter("other is not null").select("word", F.col("last").alias("own_last"), "gram", "place", "other", sizes)
    # A pivot within the shared half is whole, so the other one needs no look-up.
    start = F.when(F.expr("place < other or other + 2 > size div 2"), start)
    end = F.when(F.expr("place > other or other < length(word) - (size - size div 2)"), end)
    sought = sought.select("word", "own_last", "gram", "size", F.explode(F.array(start, end)).alias("half"))
    # Of two words whose prefixes end alike, one is enough to find the other.
    found = sought.join(held, ["gram", "size", "half"]).filter("own_last < last or own_last = last and word < near")
    found = found.filter(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return found.select(F.inline(both))


def roots(forms: DataFrame) -> DataFrame:
    """(`word`, `root`): where following `form` from word to word ends.

    Each round doubles the steps taken. Forms grow more frequent at every step, so
    the chains are short and have no circles.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        reached = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_count: int = 5) -> DataFrame:
    """`word`, `form`, `root`, `n`, `n_near` and `form_n` of every frequent word of the texts."""
    words = stored(frequent_words(docs, min_count), "frequent-words")
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("most")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), most)
    judged = words.join(near, "word", "left").withColumn("known", -F.col("most.less") >= DOMINANCE * F.col("n"))
    judged = judged.select(
        "word",
        F.when(F.col("known"), F.col("most.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("known"), -F.col("most.less")).alias("form_n"),
    )
    judged = stored(judged, "word-forms")
    found = roots(judged.filter("form is not null"))
    return judged.join(found, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
