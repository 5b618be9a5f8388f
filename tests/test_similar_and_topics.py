"""Nearest labelled texts against a brute-force search, and topics by what they tell apart."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from tabletext.operators import topics


def brute_force(texts, labelled):
    """Every similarity above 0 as {text id: {labelled id: similarity}}."""
    def counts(text):
        return Counter(w for w in re.split(r"[ \t\n\v\f\r]+", (text or "").lower()) if w)

    corpus = {r["id"]: counts(r["text"]) for r in labelled if r["label"] is not None}
    df = Counter(w for words in corpus.values() for w in words)

    def weights(words):
        found = {w: n * math.log((len(corpus) + 1) / (df[w] + 1)) for w, n in words.items()}
        length = math.sqrt(sum(x * x for x in found.values()))
        return {w: x / length for w, x in found.items() if x > 0}

    holders = defaultdict(list)
    for match, words in corpus.items():
        for w, x in weights(words).items():
            holders[w].append((match, x))
    result = {}
    for r in texts:
        scores = defaultdict(float)
        for w, x in weights(counts(r["text"])).items():
            for match, y in holders[w]:
                scores[match] += x * y
        result[r["id"]] = scores
    return result


def check(found, texts, labelled):
    want = brute_force(texts, labelled)
    labels = {r["id"]: r["label"] for r in labelled if r["label"] is not None}
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r["id"], r["rank"])):
        got[r["id"]].append(r)
    for text, scores in want.items():
        rows = got[text]
        assert [r["rank"] for r in rows] == list(range(1, min(5, len(scores)) + 1))
        assert [r["similarity"] for r in rows] == pytest.approx(sorted(scores.values(), reverse=True)[:5], abs=1e-9)
        assert len({r["match_id"] for r in rows}) == len(rows)
        for r in rows:
            assert r["similarity"] == pytest.approx(scores[r["match_id"]], abs=1e-9) and r["label"] == labels[r["match_id"]]


def test_documents_without_known_words_mix_all_topics(spark):
    def words(*rows):
        return topics.document_words(spark.createDataFrame(list(rows), "doc_id long, text string"))

    docs = words((1, "a b a"), (2, "c d"), (3, None), (4, "  "))
    vocabulary = topics.learned_vocabulary(docs)
    model = topics.fit_topics(topics.word_counts(docs, vocabulary), topics=2)
    other = topics.topic_shares(model, topics.word_counts(words((9, "x y")), vocabulary))
    assert [tuple(r) for r in other.collect()] == [(9, 0, 0.5), (9, 1, 0.5)]
    assert topics.topic_shares(model, topics.word_counts(docs, vocabulary)).count() == 4
