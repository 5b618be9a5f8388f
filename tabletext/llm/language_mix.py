"""Identify languages as mixtures.

Training counts the letter trigrams of every labelled text by language. For a
text, each word has a likelihood under each language, the product over its
trigrams. Expectation-maximisation then finds the proportions of languages that
explain the words best, and languages are taken out of the mixture as long as
the likelihood they add is worth less than the penalty for one more language.

Defined results: a null text, or one without a letter, is `und` with score 0;
ties go to the language that comes first in the alphabet; with no labelled text
every text is `und`; rows with equal ids, or with none, are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from tabletext.llm.frames import free_name
from tabletext.llm.words import BLANK_SEPARATED, Words, blocks, split_words
from tabletext.session import read_table

#: Counters that trigrams are hashed into.
BUCKETS = 1 << 14
ROUNDS = 6
UNDETERMINED = "und"

_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


def trigrams(words: Words, offsets: np.ndarray) -> np.ndarray:
    """For each byte the bucket of the three bytes around it; a text is surrounded by spaces."""
    data = _FOLD[words.data]
    before, after = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    before[1:], after[:-1] = data[:-1], data[1:]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    before[firsts] = 32
    after[offsets[1:][offsets[1:] > 0] - 1] = 32
    code = (before << np.uint32(16)) | (data << np.uint32(8)) | after
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _split(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = split_words(texts, BLANK_SEPARATED)
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    return words, np.concatenate([[0], np.cumsum(sizes.astype(np.int64))])


@dataclass
class TrigramModel:
    """Log-probability of each trigram bucket under each language."""

    languages: list[str]
    log_p: np.ndarray

    def with_noise(self) -> TrigramModel:
        """The same model with one more language, `und`, in which all trigrams are as likely.

        It takes the texts that are unlike every learned language.
        """
        noise = np.full((1, BUCKETS), -np.log(BUCKETS))
        return TrigramModel([*self.languages, UNDETERMINED], np.vstack([self.log_p, noise]))

    def mixtures(self, texts: pa.Array) -> np.ndarray:
        """Proportion of each language in each text."""
        words, offsets = _split(texts)
        codes, n_rows, n_lang = trigrams(words, offsets), len(texts), len(self.languages)
        fit = np.empty((len(words.starts), n_lang))
        for k in range(n_lang):
            sums = np.concatenate([[0.0], np.cumsum(self.log_p[k][codes])])
            # Each byte is in three trigrams, so a third of the sum is a word's share of the evidence.
            fit[:, k] = (sums[words.ends] - sums[words.starts]) / 3
        rows = words.row_of
        active = np.ones((n_rows, n_lang), bool)
        fit = np.exp(fit - fit.max(axis=1, keepdims=True, initial=-np.inf))

        parts, score = _maximised(fit, words.rows, rows, active)
        penalty = np.log(np.maximum(np.diff(words.rows), 2)) / 2 + 1
        open_rows = np.ones(n_rows, bool)
        for _ in range(n_lang - 1):
            least = np.where(active, parts, np.inf).argmin(axis=1)
            fewer = active.copy()
            fewer[np.arange(n_rows), least] = False
            new_parts, new_score = _maximised(fit, words.rows, rows, fewer)
            better = open_rows & (score - new_score < penalty)
            active[better], parts[better], score[better] = fewer[better], new_parts[better], new_score[better]
            open_rows = better
            if not better.any():
                break
        return parts


def _by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums over the words of each text."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        sums[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return sums


def _maximised(fit: np.ndarray, bounds: np.ndarray, rows: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the active languages after some rounds, and the log-likelihood."""
    parts = active / np.maximum(active.sum(axis=1, keepdims=True), 1)
    words = np.maximum(np.diff(bounds), 1)[:, None]
    for _ in range(ROUNDS):
        joint = fit * parts[rows]
        joint /= joint.sum(axis=1, keepdims=True) + 1e-300
        parts = np.where(np.diff(bounds)[:, None] > 0, _by_text(joint, bounds) / words, parts)
    return parts, _by_text(np.log((fit * parts[rows]).sum(axis=1) + 1e-300), bounds)


def fit_languages(labelled: DataFrame) -> TrigramModel:
    """Count the trigrams of all texts by language (columns `text`, `lang`)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for block in blocks(batches, "text"):
            words, offsets = _split(block.column("text"))
            codes = trigrams(words, offsets)
            inside = BLANK_SEPARATED[words.data]
            langs = block.column("lang").to_pylist()
            codes_of = [codes[a:b][inside[a:b]] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            for lang in set(langs):
                own = np.concatenate([c for c, x in zip(codes_of, langs, strict=True) if x == lang])
                counts[lang] = counts.get(lang, 0) + np.bincount(own, minlength=BUCKETS)
        for lang, n in counts.items():
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "bucket": found, "n": n[found]})

    rows = (
        labelled.select("text", "lang")
        .filter("text is not null and lang is not null")
        .mapInArrow(count, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("ns"))
        .orderBy("lang")
        .collect()  # at most BUCKETS numbers for each language
    )
    counts = np.full((len(rows), BUCKETS), 0.5)
    for k, row in enumerate(rows):
        counts[k, row["buckets"]] += row["ns"]
    return TrigramModel([r["lang"] for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True)))


def with_languages(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """`docs` with `lang_pred` and `score`, the share of that language in the text.

    Underscores are added to the new columns' names if `docs` has them already.
    """
    letters = free_name(docs, "has_letter")
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_p))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_p = shared.value
        names = np.array([*languages, UNDETERMINED], object)
        for block in blocks(batches, "text"):
            known = block.column(block.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool) & bool(languages)
            best, score = np.full(len(known), len(languages)), np.zeros(len(known))
            if known.any():
                parts = TrigramModel(languages, log_p).mixtures(block.column("text"))
                best, score = np.where(known, parts.argmax(axis=1), best), np.where(known, parts.max(axis=1), score)
            columns = [*block.columns[:-1], pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))]
            yield pa.RecordBatch.from_arrays(columns, out.names)

    out = StructType([*docs.schema.fields]).add(free_name(docs, "lang_pred"), StringType()).add(free_name(docs, "score"), DoubleType())
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(letters, has_letter).mapInArrow(predict, out)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is set aside from training: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of those not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_languages(docs.filter(~held_out()))
    judged = with_languages(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
