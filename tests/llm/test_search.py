"""Ranked search against scoring every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomhouse.llm import search

TERMS = re.compile(r"(?:[0-9a-z]|[^\x00-\x7f])+")


def terms(text):
    return TERMS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def every_score(docs, query, k):
    """The k best (score, doc_id) of (doc_id, text) rows, each scored in full."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c, c.total()) for doc_id, c in counted if c]
    words, scores = sum(n for *_, n in counted), []
    for doc_id, held, n in counted:
        relative = 100 - 25 + 25 * n * len(counted) // words
        score = 0
        for term in terms(query):
            having = sum(term in c for _, c, _ in counted)
            weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * having + 1)))
            score += weight * (10**9 * held[term] // (1000 * held[term] + 12 * relative))
        scores.append((-score, doc_id is None, doc_id))
    return [(-s, doc_id) for s, _, doc_id in sorted(s for s in scores if s[0] < 0)[:k]]


def test_odd_rows(spark, odd_documents):
    """NULL and empty texts, NULL ids, ties among copies, clashing columns, queries without terms."""
    docs = odd_documents.withColumn("doc_id", F.when(F.col("doc_id") != 32, F.col("doc_id"))).withColumn("rank", F.lit("x"))
    items = [(1, "The CAT sat. the fox"), (2, None), (3, "..."), (None, "éé ééééééé 12345"), (5, "unheard words"), (6, "of and")]
    found = search.ranked(docs, spark.createDataFrame(items, "item_id int, text string"), k=4)
    rows = [(d.doc_id, d.text) for d in docs.collect()]
    expected = [(i, place, doc_id, score) for i, text in items
                for place, (score, doc_id) in enumerate(every_score(rows, text, 4), 1)]
    assert {i for i, *_ in expected} == {1, None, 6}
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_documents_and_no_queries(spark, odd_documents):
    items = spark.createDataFrame([(1, "the")], "item_id int, text string")
    assert search.ranked(odd_documents.limit(0), items).count() == 0
    assert search.ranked(odd_documents, items.limit(0)).count() == 0


def test_queries_in_several_passes(spark, monkeypatch):
    r = random.Random(3)
    docs = [(i, " ".join(r.choices("abcdefgh", k=r.randint(1, 30)))) for i in range(60)]
    items = [(i, " ".join(r.choices("abcdefghi", k=r.randint(1, 9)))) for i in range(8)]
    monkeypatch.setattr(search, "QUERY_BYTES", 40)
    found = search.ranked(spark.createDataFrame(docs, "doc_id int, text string"),
                          spark.createDataFrame(items, "item_id int, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == [
        (i, place, doc_id, score) for i, text in items for place, (score, doc_id) in enumerate(every_score(docs, text, 5), 1)]


@pytest.mark.parametrize("seed", range(8))
def test_a_block_keeps_every_document_that_can_be_among_the_best(seed):
    r = np.random.default_rng(seed)
    held = r.random((3000, 12)) < r.random(12) ** 2
    impacts = np.where(held, r.integers(1, 40, held.shape) ** 2, 0)
    documents, found = np.nonzero(held)
    block = search.Block(np.arange(3000) * 2, held.sum(1), found, impacts[documents, found], 12)
    for _ in range(5):
        query = np.flatnonzero(r.random(12) < 0.5)
        uses = r.integers(1, 4, query.size)
        scores = impacts[:, query] @ uses
        ids, best = block.best(query, uses, 10)
        least = max(1, np.sort(scores)[-10])
        assert dict(zip(ids.tolist(), best.tolist(), strict=True)) == {2 * i: scores[i] for i in np.flatnonzero(scores >= least)}
        ids, best = block.best(query, uses, 10, least=int(least) + 50)
        assert set(ids.tolist()) == {2 * i for i in np.flatnonzero(scores >= least + 50)}
