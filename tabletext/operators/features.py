"""Text features: hashed term counts, inverse document frequencies, TF-IDF and
count vectors, as by-term DataFrames and as MLlib vectors.

Term frequencies of a document are counted with `groupBy` on (row, term);
all tokens of a row sit in one partition, so the map-side combine already
finishes the count and only distinct (row, term) pairs cross the shuffle.
Document frequencies are a `groupBy` on the term over per-row distinct terms.
Sparse MLlib vectors are flattened with `unwrap_udt`, JVM-side.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletext.functions.text import empty_strings, ml_tokens, whitespace_fields

_ROW = "_tt_row"


def tokenize(df: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Adds the text-model tokens of `text_col` as `out`."""
    return df.withColumn(out, ml_tokens(text_col))


def hashed_counts(df: DataFrame, tokens_col: str = "tokens", num_features: int = 2000, out: str = "tf") -> DataFrame:
    """Adds a sparse vector of token counts in `num_features` hash buckets.

    The bucket is the 32-bit MurmurHash3 (x86, seed 42) of the token's UTF-8
    bytes, taken non-negatively modulo `num_features`.
    """
    return HashingTF(numFeatures=num_features, inputCol=tokens_col, outputCol=out).transform(df)


def legacy_bucket(term: Column, num_features: int = 2000) -> Column:
    """The bucket of a term in vectors saved before Spark 3.0.

    Those used the hash of SQL's `hash`, which mixes in each byte after the last
    full block of four as a block of its own. Terms whose length in bytes is a
    multiple of four have the same bucket in both.
    """
    return F.pmod(F.hash(term), F.lit(num_features))


def legacy_hashed_counts(df: DataFrame, tokens_col: str = "tokens", num_features: int = 2000, out: str = "tf") -> DataFrame:
    """`hashed_counts` with the buckets of vectors saved before Spark 3.0, as MLlib vectors."""
    buckets = F.transform(tokens_col, lambda t: legacy_bucket(t, num_features).cast("string"))
    model = vocabulary_model([str(i) for i in range(num_features)], "_tt_buckets", out)
    return model.transform(df.withColumn("_tt_buckets", buckets)).drop("_tt_buckets")


def bucket_migration(texts: DataFrame, num_features: int = 2000, text_col: str = "text") -> DataFrame:
    """`(term, legacy_bucket, bucket, n_sharing)` of every distinct token of the texts.

    `n_sharing` counts the terms in the same legacy bucket. Where it is 1, a saved
    weight can be moved as it is; other weights were learned for several terms.
    """
    terms = texts.select(F.explode(whitespace_fields(text_col)).alias("term")).distinct()
    hashed = hashed_counts(terms.withColumn("tokens", F.array("term")), num_features=num_features)
    today = F.unwrap_udt("tf").getField("indices")[0]
    both = hashed.select("term", legacy_bucket(F.col("term"), num_features).alias("legacy_bucket"), today.alias("bucket"))
    # At most `num_features` rows, whatever the number of terms.
    sharing = both.groupBy("legacy_bucket").agg(F.count(F.lit(1)).alias("n_sharing"))
    return both.join(F.broadcast(sharing), "legacy_bucket").select("term", "legacy_bucket", "bucket", "n_sharing")


def sparse_entries(df: DataFrame, vector_cols: list[str], index_name: str, value_names: list[str], keep: list[str]) -> DataFrame:
    """One row per stored entry of sparse vectors sharing their indices."""
    zipped = F.arrays_zip(
        F.unwrap_udt(vector_cols[0]).getField("indices").alias("i"),
        *[F.unwrap_udt(c).getField("values").alias(f"v{n}") for n, c in enumerate(vector_cols)],
    )
    return df.select(*keep, F.explode(zipped).alias("_e")).select(
        *keep,
        F.col("_e.i").alias(index_name),
        *[F.col(f"_e.v{n}").alias(name) for n, name in enumerate(value_names)],
    )


def bucket_counts(texts: DataFrame, num_features: int = 2000, text_col: str = "text", id_col: str = "id") -> DataFrame:
    """`(id, bucket, cnt)` per text and non-empty hash bucket."""
    hashed = hashed_counts(tokenize(texts, text_col), num_features=num_features)
    entries = sparse_entries(hashed, ["tf"], "bucket", ["cnt"], [id_col])
    return entries.select(id_col, "bucket", F.col("cnt").cast("bigint").alias("cnt"))


def hashed_tf_idf(texts: DataFrame, num_features: int = 2000, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """`(*keep, bucket, tf, tf_idf)`: hashed counts weighted by a fitted IDF.

    A text of only whitespace has no token and gives no row, but counts among
    all rows. IDF is `ln((N + 1) / (df + 1))` over all rows, df counting rows per
    bucket; MLlib folds the per-bucket counts into one vector of
    `num_features` entries, so the model's size is fixed by its parameter.
    """
    keep = keep or ["id"]
    tokens = F.coalesce(whitespace_fields(text_col), empty_strings())
    hashed = hashed_counts(texts.withColumn("tokens", tokens), num_features=num_features)
    model = IDF(inputCol="tf", outputCol="tfidf").fit(hashed)
    weighted = model.transform(hashed)
    return sparse_entries(weighted, ["tf", "tfidf"], "bucket", ["tf", "tf_idf"], keep)


def row_terms(texts: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """`(row, *keep, term, tf)`: raw term counts of each row (repeated rows apart)."""
    rows = texts.select(F.monotonically_increasing_id().alias(_ROW), *keep, ml_tokens(text_col).alias("_tokens"))
    return (
        rows.select(_ROW, *keep, F.explode("_tokens").alias("term"))
        .groupBy(_ROW, *keep, "term")
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    )


def term_idf(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """`(term, df, idf)` with df the rows containing the term and idf = ln((N+1)/(df+1))."""
    n_rows = texts.select(F.count(F.lit(1))).scalar()
    dfs = (
        texts.select(F.explode(F.array_distinct(ml_tokens(text_col))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return dfs.withColumn("idf", F.log((n_rows + 1) / (F.col("df") + 1)))


def term_tf_idf(texts: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """`(*keep, term, tf, tf_idf)` for every term present in each row."""
    tf = row_terms(texts, keep, text_col)
    idf = term_idf(texts, text_col).select("term", "idf")
    return tf.join(idf, "term").select(*keep, "term", "tf", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def doc_term_counts(docs: DataFrame, words_col: str = "words", id_col: str = "doc_id") -> DataFrame:
    """`(doc_id, term, cnt)` of word-list documents; null lists give nothing."""
    return (
        docs.select(id_col, F.explode(words_col).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def learn_vocabulary(docs: DataFrame, vocab_size: int, min_df: int, words_col: str = "words", id_col: str = "doc_id") -> DataFrame:
    """`(term_index, term)`: the `vocab_size` terms in at least `min_df` documents
    with the largest total count, ties by term; the index is the rank from 0.

    The top-k runs as a sort with limit (one bounded candidate list per
    task); only `vocab_size` rows are ranked at the end.
    """
    counts = doc_term_counts(docs, words_col, id_col)
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("cnt").alias("total"))
    top = stats.filter(F.col("df") >= min_df).orderBy(F.col("total").desc(), F.col("term").asc()).limit(vocab_size)
    ranked = top.withColumn("term_index", (F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("term").asc())) - 1).cast("int"))
    return ranked.select("term_index", "term")


def count_vocabulary_terms(docs: DataFrame, vocabulary: DataFrame, words_col: str = "words", id_col: str = "doc_id") -> DataFrame:
    """`(doc_id, term_index, term, cnt)` for vocabulary terms present in each document.

    The vocabulary is a bounded table (its size is a parameter), broadcast
    to every task; words outside it are dropped before the shuffle, so only
    vocabulary terms are counted.
    """
    words = docs.select(id_col, F.explode(words_col).alias("term"))
    return (
        words.join(F.broadcast(vocabulary), "term")
        .groupBy(id_col, "term_index", "term")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(id_col, "term_index", "term", "cnt")
    )


def vocabulary_frame(spark, terms: list[str]) -> DataFrame:
    """`(term_index, term)` of a given list of distinct terms."""
    if len(set(terms)) != len(terms):
        raise ValueError("vocabulary terms must be distinct")
    return spark.createDataFrame(list(enumerate(terms)), "term_index int, term string")


def vocabulary_model(terms: list[str], input_col: str = "words", output_col: str = "counts") -> CountVectorizerModel:
    """An MLlib count-vector model over a fixed vocabulary, for later scoring."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)
