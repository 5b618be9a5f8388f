"""Topics of documents: a topic model over word counts, and each document's mix of topics."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.functions.text import WHITESPACE_CLASS
from tabletext.operators import features

# The model holds one weight for each topic and word of the vocabulary, on every
# executor, so the vocabulary has a fixed size: the most frequent words of all documents.
VOCABULARY = 20_000
# Each step learns from a tenth of the documents, drawn anew, so they are read twice in all.
STEPS, STEP_SHARE = 20, 0.1


def document_words(docs: DataFrame) -> DataFrame:
    """(`doc_id`, `words`) of the documents that have a word; case and punctuation stay."""
    words = F.filter(F.split("text", WHITESPACE_CLASS + "+", -1), lambda w: w != "")
    return docs.select("doc_id", words.alias("words")).filter(F.size("words") > 0)


def learned_vocabulary(words: DataFrame) -> list[str]:
    """The most frequent words of the documents."""
    ranked = features.learn_vocabulary(words, VOCABULARY, min_df=1).orderBy("term_index")
    return [r["term"] for r in ranked.collect()]


def word_counts(words: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(`doc_id`, `counts`): how often each document holds each word of the vocabulary, as a vector."""
    return features.vocabulary_model(vocabulary).transform(words).select("doc_id", "counts")


def fit_topics(counts: DataFrame, topics: int = 10, seed: int = 1) -> LDAModel:
    """Topic model of documents given by their word counts, which each step reads again."""
    lda = LDA(k=topics, maxIter=STEPS, subsamplingRate=STEP_SHARE, learningOffset=10.0, seed=seed, featuresCol="counts")
    return lda.fit(counts)


def topic_shares(model: LDAModel, counts: DataFrame) -> DataFrame:
    """(`doc_id`, `topic`, `share`): the mix of every document; without a known word, all topics alike."""
    topics = model.getK()
    shares = vector_to_array("topicDistribution")
    known = F.aggregate(shares, F.lit(0.0), lambda total, share: total + share) > 0
    shares = F.when(known, shares).otherwise(F.array_repeat(F.lit(1 / topics), topics))
    return model.transform(counts).select("doc_id", F.posexplode(shares).alias("topic", "share"))


def typical_words(model: LDAModel, vocabulary: list[str], n_words: int = 10) -> DataFrame:
    """(`topic`, `rank`, `word`, `weight`): the words with the largest weight in each topic."""
    rows = [
        (topic["topic"], rank, vocabulary[term], weight)
        for topic in model.describeTopics(n_words).collect()
        for rank, (term, weight) in enumerate(zip(topic["termIndices"], topic["termWeights"], strict=True), 1)
    ]
    return model.describeTopics(1).sparkSession.createDataFrame(rows, "topic int, rank int, word string, weight double")
