"""Text-feature and model jobs: DuckDB for by-term results, brute-force Python
(MurmurHash3, tokenizer, sigmoid) for hashed features and fitted models."""

from __future__ import annotations

import math
import os
import re
import struct

import duckdb
import pytest
from pyspark.sql import functions as F
from tabletext.operators import features, models


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: n * 4]):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4 :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


WS = " \t\n\x0b\f\r"


def tokens(text):
    low = (text or "").lower().rstrip(WS)
    return [""] if low == "" else re.split("[" + re.escape(WS) + "]", low)


def bucket(token, n):
    return murmur3_32(token.encode("utf-8")) % n


def test_spark_bucket_id():
    assert bucket("spark", 2000) == 1286


def _train_rows(folder):
    return duckdb.sql(f"SELECT id, text, label FROM read_parquet('{folder}/train_texts.parquet')").fetchall()


def test_document_mean_counts_unknown_words(spark):
    vectors = spark.createDataFrame([("known", [2.0, 4.0, 6.0])], "word string, vector array<double>")
    docs = spark.createDataFrame([(1, ["known", "unknown"]), (2, None), (3, ["x"])], "doc_id long, words array<string>")
    got = {r["doc_id"]: r["vector"] for r in models.embed_documents(docs, vectors).collect()}
    assert got == {1: [1.0, 2.0, 3.0], 2: [0.0, 0.0, 0.0], 3: [0.0, 0.0, 0.0]}


@pytest.mark.parametrize("vocab_size,min_df", [(3, 2), (25, 5)])
def test_vocabulary_agrees_with_mllib(spark, sf001, vocab_size, min_df):
    from pyspark.ml.feature import CountVectorizer

    docs = spark.read.parquet(f"{sf001}/token_docs.parquet").filter(F.col("words").isNotNull())
    ours = features.learn_vocabulary(docs, vocab_size, min_df).orderBy("term_index").collect()
    stock = CountVectorizer(inputCol="words", outputCol="v", vocabSize=vocab_size, minDF=float(min_df)).fit(docs).vocabulary
    counts = {r["term"]: r["total"] for r in features.doc_term_counts(docs).groupBy("term").agg(F.sum("cnt").alias("total")).collect()}
    boundary = counts[ours[-1]["term"]]
    # terms tied with the last kept count may be chosen either way
    assert {r["term"] for r in ours if counts[r["term"]] > boundary} == {t for t in stock if counts[t] > boundary}
    assert len(ours) == len(stock)
