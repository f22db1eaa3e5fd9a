"""Near copies, neighbours and components against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from bloomhouse.llm import jaccard, neighbours
from bloomhouse.llm.components import components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(nodes, linked):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_linked_groups_are_those_of_all_pairs(spark, odd_documents):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (5, 12, 40, 90, 90, 200)]
    texts = []
    for i in range(150):  # made-up near copies: some words changed, added or upper-cased
        words = list(base[i % len(base)])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
        texts.append(" ".join(words + base[3][:rng.randrange(30)] * (i % 3 == 0)).replace("w1", "W1"))
    made = spark.createDataFrame([(1000 + 3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").unionAll(made).repartition(4)
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[:i]
             if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    want = groups(ids, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.linked_groups(docs).collect()}
    assert got == {d: (len(sets[d]), want[d]) for d in ids}
    assert 1 < len(set(want.values())) < len(ids)


def test_only_similar_sets_have_parities_that_fit(spark):
    # Made-up texts: 20 versions of one with up to 4 edits, and 20 that share its 30 last words by chance.
    rng = random.Random(7)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(20):
        words = list(base)
        for _ in range(i % 5):
            words[rng.randrange(300)] = f"x{rng.randrange(1000)}"
        rows += [(i, " ".join(words)), (100 + i, " ".join([f"y{i}_{k}" for k in range(270)] + base[-30:]))]
    sets = jaccard.set_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    one, other = (sets.select(F.col("doc_id").alias(a), F.col("n_shingles").alias(n), F.col("parities").alias(x))
                  for a, n, x in (("a", "n", "x"), ("b", "m", "y")))
    fit = one.join(other, F.col("a") < F.col("b")).where(jaccard._parities_fit("x", "y", F.col("n") + F.col("m")))
    found = {(r.a, r.b) for r in fit.select("a", "b").collect()}
    known = {d: shingles(t) for d, t in rows}
    similar = {(a, b) for a in known for b in known if a < b and 5 * len(known[a] & known[b]) >= 4 * len(known[a] | known[b])}
    assert similar <= found and all(b < 100 for _, b in found)


def test_one_row_of_each_group_stays_with_shared_and_missing_ids(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "y"), (1, "other words under this id", "x"), (None, "a b c d e f", "x"),
            (None, "only without an id", "x"), (None, "only without an id", "x"), (None, None, "x"), (2, "", "x"), (2, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, ""), (0, "only without an id"), (1, "a b c d e f"), (1, "other words under this id"), (2, ""), (2, "")]


def test_linked_groups_of_no_documents(spark, odd_documents):
    assert jaccard.linked_groups(odd_documents.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)}


def test_neighbours_are_exact_and_rarely_missed(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(0, 1, (1500, 8)).round(2)
    points[200:420] = points[200]  # a large group of equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5001, []), (5002, [0.0] * 8), (5003, [float("nan")] * 8), (5004, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = {}
    for r in neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    assert set(got) == set(range(0, 1500, 50))
    hits = 0
    for query, found in got.items():
        apart = np.sqrt(((points - points[query]) ** 2).sum(1))
        want = sorted((d, i) for i, d in enumerate(apart) if i != query)[:10]
        assert sorted(found) == list(range(1, 11))
        assert all(score == apart[i] for score, i in found.values())
        assert list(found[k] for k in range(1, 11)) == sorted(found.values())
        hits += len({i for _, i in want} & {i for _, i in found.values()})
    assert hits >= 0.9 * 10 * len(got)
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
