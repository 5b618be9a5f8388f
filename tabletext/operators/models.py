"""Text models: Word2Vec embeddings and a hashed-count logistic regression.

Fitting uses MLlib estimators. Scoring and document embedding are DataFrame
joins and aggregations, so they scale with the data and never broadcast a
vocabulary whose size was not checked by Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.functions.text import ML_TOKENS_SQL
from tabletext.session import cut_lineage

# Settings of the word-vector job: vector size 3, every word kept, window 5,
# one iteration, step size 0.025.
WORD2VEC_SETTINGS = {"vectorSize": 3, "minCount": 0, "windowSize": 5, "maxIter": 1, "stepSize": 0.025}
# Settings of the text classifier: 1000 hashed features, at most 10
# iterations, L2 regularization 0.01.
CLASSIFIER_SETTINGS = {"numFeatures": 1000, "maxIter": 10, "regParam": 0.01}


def fit_word2vec(docs: DataFrame, words_col: str = "words", seed: int = 42, num_partitions: int = 1, **overrides) -> Word2VecModel:
    """Fit word vectors on the non-null word lists.

    With one training partition (the default) a rerun with the same seed and
    input gives the same vectors. More partitions train in parallel, but
    MLlib redistributes the sentences through a shuffle whose fetch order is
    not fixed, so the vectors then vary slightly between runs. MLlib builds
    the vocabulary on the driver; at large scale raise `minCount` to bound it.
    """
    settings = dict(WORD2VEC_SETTINGS, **overrides)
    w2v = Word2Vec(inputCol=words_col, outputCol="_w2v", seed=seed, numPartitions=num_partitions, **settings)
    return w2v.fit(docs.filter(F.col(words_col).isNotNull()).select(words_col))


def word_vectors(model: Word2VecModel) -> DataFrame:
    """`(word, vector array<double>)` of a fitted model."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def embed_documents(docs: DataFrame, vectors: DataFrame, dims: int = 3, words_col: str = "words", id_col: str = "doc_id") -> DataFrame:
    """`(doc_id, vector)`: sum of known words' vectors over the count of all words.

    Unknown words count in the denominator only; empty, null or wholly
    unknown lists give zeros. The sum is a join of exploded words with the
    vector table and a `groupBy` per document.
    """
    parts = vectors.select("word", *[F.col("vector")[i].alias(f"_d{i}") for i in range(dims)])
    sums = (
        docs.select(id_col, F.explode(words_col).alias("word"))
        .join(parts, "word")
        .groupBy(id_col)
        .agg(*[F.sum(f"_d{i}").alias(f"_s{i}") for i in range(dims)])
    )
    sizes = docs.select(id_col, F.coalesce(F.size(words_col), F.lit(0)).alias("_n"))
    joined = sizes.join(sums, id_col, "left")
    mean = [
        F.when(F.col("_n") > 0, F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) / F.col("_n")).otherwise(F.lit(0.0))
        for i in range(dims)
    ]
    return joined.select(id_col, F.array(*mean).alias("vector"))


def classifier_pipeline(text_col: str = "text", label_col: str = "label", **overrides) -> Pipeline:
    """Tokenizer (as SQL, so the saved model carries it), hashed counts and
    logistic regression with intercept and standardization."""
    settings = dict(CLASSIFIER_SETTINGS, **overrides)
    tokens = SQLTransformer(statement=f"SELECT *, {ML_TOKENS_SQL.format(text=f'`{text_col}`')} AS _tokens FROM __THIS__")
    hashing = HashingTF(numFeatures=settings["numFeatures"], inputCol="_tokens", outputCol="_features")
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol=label_col,
        maxIter=settings["maxIter"],
        regParam=settings["regParam"],
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
    )
    return Pipeline(stages=[tokens, hashing, lr])


def fit_classifier(train: DataFrame, text_col: str = "text", label_col: str = "label", **overrides) -> PipelineModel:
    """Fit the classifier on rows with a label."""
    rows = train.filter(F.col(label_col).isNotNull())
    return classifier_pipeline(text_col, label_col, **overrides).fit(rows)


def score(model: PipelineModel, texts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """`(*keep, probability, prediction)`: P(label = 1) and the 0.5-threshold label."""
    keep = keep or ["id"]
    scored = model.transform(texts)
    return scored.select(
        *keep,
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def cross_validate(train: DataFrame, folds: int = 5, id_col: str = "id", text_col: str = "text", label_col: str = "label") -> DataFrame:
    """`(id, label, fold, probability, prediction)`: each labelled text scored by a model that has not seen it.

    Rows with one id are copies and count once. The id decides the fold, and
    each fold is scored by a model trained on the others, so labelled texts are
    needed in two folds at least; with none at all the result is empty.
    """
    labelled = train.filter(F.col(label_col).isNotNull()).dropDuplicates([id_col])
    fold = F.pmod(F.xxhash64(id_col), F.lit(folds)).cast("int")
    labelled = cut_lineage(labelled.select(id_col, label_col, fold.alias("fold"), text_col))
    filled = [r["fold"] for r in labelled.select("fold").distinct().orderBy("fold").collect()]  # one row for each fold
    keep = [id_col, label_col, "fold"]
    scored = [
        score(fit_classifier(labelled.filter(F.col("fold") != k), text_col, label_col), labelled.filter(F.col("fold") == k), keep)
        for k in filled
    ]
    none = labelled.limit(0).select(*keep, F.lit(0.0).alias("probability"), F.lit(0.0).alias("prediction"))
    return reduce(DataFrame.union, scored, none)


def accuracy_by_fold(scored: DataFrame, label_col: str = "label") -> DataFrame:
    """`(fold, n_texts, accuracy)` for each fold, and for all texts under a null fold."""
    right = (F.col(label_col) == F.col("prediction")).cast("double")
    return scored.rollup("fold").agg(F.count("*").alias("n_texts"), F.avg(right).alias("accuracy"))
